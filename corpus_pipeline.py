"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.llm.common import stored, table
from cargoscope.llm.quality import grade
from cargoscope.llm.queries import TOP_CHANCE, packed_pieces, quality_model
from cargoscope.llm.secrets import find_secrets, redacted
from cargoscope.llm.simhash import near_duplicates
from cargoscope.llm.tiling import find_passages


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably toxic or poor."""
    graded = grade(docs, quality_model(spark, tables_dir))
    return graded.filter(F.col("top_chance") >= TOP_CHANCE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, a null id last.

    Rows get keys of their own, so repeated and null ids count like any other.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = near_duplicates(rows.select("row", F.col("doc.text").alias("text")), shingle=3, max_bits=2, key="row")
    ids = rows.select("row", F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row")).alias("place"))
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min("place").alias("place")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items, whatever their ids: equal texts hold the same.

    At least five words must agree, since fewer do so by chance.
    """
    digest = F.sha2(docs["text"].cast("binary"), 256)
    found = find_passages(docs.select(digest.alias("digest"), "text"), table(spark, tables_dir, "benchmark"), key="digest")
    leaks = found.filter("aggregate(tiles, 0, (n, t) -> n + t.words) >= 5").select("digest").distinct()
    return docs.join(leaks, digest == leaks["digest"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret in the texts."""
    found = find_secrets(docs.withColumn("doc", F.struct(*docs.columns)), keep=("doc",))
    clean = redacted(F.col("doc.text"), F.col("spans"))
    return found.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
