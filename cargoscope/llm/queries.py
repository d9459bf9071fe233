"""The operators with production settings, each over its whole table.

Every function takes (spark, tables_dir), where ``tables_dir`` has one Parquet
table per name: documents, labels, benchmark, pages, embeddings.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.llm.common import shared_folder, table
from cargoscope.llm.packing import pack
from cargoscope.llm.phrases import collocations
from cargoscope.llm.quality import OrdinalModel, fit, grade
from cargoscope.llm.repeats import remove_repeats
from cargoscope.llm.secrets import PATTERNS, find_secrets
from cargoscope.llm.sharding import shard_by_bytes
from cargoscope.llm.simhash import near_duplicates
from cargoscope.llm.tiling import find_passages
from cargoscope.llm.url_filter import DomainRule, filter_urls
from cargoscope.llm.vectors import nearest
from cargoscope.llm.warc import read_records, write_archives

SEQUENCE_TOKENS = 2048
TOP_CHANCE = 0.5  # least chance of the best grade for a document to stay

URL_RULES = [
    DomainRule("org", "/", "allow"),
    DomainRule("example.org", "/es/", "block"),
    DomainRule("example.org", "/en/1", "block"),
    DomainRule("com", "/fr/", "allow"),
    DomainRule("com", "/de/", "block"),
]
# Files that aren't web pages, wherever they lie.
BLOCKED_URLS = [f"*/**.{kind}" for kind in ("exe", "iso", "jpg", "mp4", "png", "zip")]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: what was stored in full and what refers to it."""
    folder = shared_folder(spark, "archives")
    index = write_archives(table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the rule that fits it and the verdict."""
    return filter_urls(table(spark, tables_dir, "pages"), URL_RULES, BLOCKED_URLS)


def quality_model(spark: SparkSession, tables_dir: str) -> OrdinalModel:
    """Fitted on the rated documents: toxic (0), poor (1), good (2)."""
    ratings = table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade"))
    return fit(table(spark, tables_dir, "documents"), ratings, 3)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their expected grade."""
    graded = grade(table(spark, tables_dir, "documents").select("doc_id", "text"), quality_model(spark, tables_dir))
    return graded.filter(F.col("top_chance") >= TOP_CHANCE).select("doc_id", "expected_grade", "top_chance")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest(table(spark, tables_dir, "embeddings"), F.expr("vec_id % 20 = 0"), 20)


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer's file in ``folder`` (or in the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Training sequences over ``docs``, with a checksum of each piece for its ids."""
    return pack(docs, tokenizer_definition(), SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, copies of a text next to each other."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", text.alias("text"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shard_by_bytes(docs, 8, size=F.col("size"), group=F.col("text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they cover."""
    return find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages of 200 bytes and more that occur elsewhere too."""
    found = remove_repeats(table(spark, tables_dir, "documents"), 200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"))
