"""Web archives (WARC) with an index, and indexed reads of many records at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import NAMESPACE_OID, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import slices, stored

INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "record_type string, payload_bytes long, payload_digest string, payload binary"


def _record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record, compressed by itself so that it can be read alone.

    A revisit keeps the headers of its page, with the payload's length, but not the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid5(NAMESPACE_OID, str(key))}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~', errors='replace')}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:uuid:{uuid5(NAMESPACE_OID, str(refers_to))}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[str, int, str, bytes | None]:
    """Type, payload length, payload digest and payload (null for a revisit) of a compressed record."""
    head, _, block = zlib.decompress(data, wbits=31)[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    kind = fields["WARC-Type"]
    return kind, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload if kind == "response" else None


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 100, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row to archives in ``folder`` and return their stored index.

    The index has ``key``, ``refers_to``, ``file``, ``offset``, ``length``, ``url``
    and ``digest``. Among equal payloads of at least ``least_bytes`` the smallest
    key is kept in full and the others revisit it; rows that repeat that key are
    kept in full too, and a null key always revisits. If all keys are null, all
    are kept. A null ``html`` is an empty payload.

    ``folder`` is new and shared by all executors. Each try of a task writes
    files of its own, and only those of the try that counts are in the index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    # Stored first, so that Spark can split the join where one payload is on very many pages.
    shared = stored(rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    refers = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(shared, "digest", "left").select("key", refers.alias("refers_to"), "url", "payload", "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, at = None, "", 0
        for batch in slices(batches, "payload"):
            places = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= file_bytes:
                    if out:
                        out.close()
                    name, at = f"{uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                k, refers_to, address, payload, digest = row
                data = _record(k, address, payload, digest, refers_to, date)
                out.write(data)
                places.append((name, at, len(data)))
                at += len(data)
            if places:
                files, offsets, lengths = zip(*places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(files), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()),
                     batch.column(2), batch.column(4)], names=[key, "refers_to", "file", "offset", "length", "url", "digest"])
        if out:
            out.close()

    kind = pages.schema[key].dataType.simpleString()
    index = rows.mapInArrow(write, f"`{key}` {kind}, refers_to {kind}, {INDEX}")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str, *, key: str = "page_id", gap: int = 64 << 10, span: int = 8 << 20) -> DataFrame:
    """The records behind rows of an index, with their type, payload length, digest and payload.

    Rows are sorted by place in their file. Ranges with at most ``gap`` bytes
    between them are read together, up to about ``span`` bytes at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(places):
                file, start, size = places[at]
                end, stop = at + 1, start + size
                while end < len(places) and places[end][0] == file and places[end][1] <= stop + gap and stop - start < span:
                    stop = max(stop, sum(places[end][1:]))
                    end += 1
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                source.seek(start)
                data = source.read(stop - start)
                found = [parse_record(data[o - start:o - start + n]) for _, o, n in places[at:end]]
                columns = map(pa.array, zip(*found), [pa.string(), pa.int64(), pa.string(), pa.binary()])
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(5), *columns],
                                                 names=[key, "refers_to", "url", "record_type", "payload_bytes", "payload_digest", "payload"])
                at = end

    kind = selected.schema[key].dataType.simpleString()
    near = selected.select(key, "refers_to", "file", "offset", "length", "url").repartition("file", F.expr(f"offset div {4 * span}"))
    return near.sortWithinPartitions("file", "offset").mapInArrow(read, f"`{key}` {kind}, refers_to {kind}, url string, {RECORD}")
