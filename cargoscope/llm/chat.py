"""Chat transcripts for training from trees of replies."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

OPEN, CLOSE = "<|turn|>", "<|end|>"
# How control strings of common chat templates and tokenizers go on after their first character.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
ESCAPE, UNESCAPE = rf"([<\[])(\\*){CONTROL}", rf"([<\[])\\(\\*){CONTROL}"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of every control string in it.

    Control strings that have backslashes there already get one more, so ``unescaped`` restores every text.
    """
    return F.regexp_replace(text, F.lit(ESCAPE), F.lit(r"$1\\$2"))


def unescaped(text: str) -> str:
    return re.sub(UNESCAPE, r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part[:-len(CLOSE) - 1].partition("\n")
        turns.append((unescaped(role).replace("\\n", "\n").replace("\\b", "\\"), unescaped(text)))
    return turns


def _ancestors(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of every node that a root leads to, and tables of its ancestors 1, 2, 4, ... steps up.

    Each round joins the table with itself and doubles the steps, so a path of
    any length takes about as many rounds as its logarithm. Nodes on a cycle
    still have ancestors when all real paths have ended; they are left out.
    """
    parents = nodes.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    step = stored(nodes.select("tree", "node", F.col("parent").alias("up"), "score").join(parents, ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), "score"), "replies")
    tables, reach, longest = [], 1, step.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while reach <= longest and not step.filter("up is not null").isEmpty():
        climbing = step.filter("up is not null")
        tables.append(climbing.select("tree", "node", "up"))
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("plus"))
        higher = climbing.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("plus")).alias("score"))
        step = stored(step.filter("up is null").union(higher), "replies")
        reach *= 2
    return step.filter("up is null").select("tree", "node", "depth", "score"), tables


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths from the root to a leaf of every tree, each as one conversation.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null for a
    root), ``role``, ``text`` and ``score``. Branches rank by their mean score, then
    by the smaller leaf. The result has ``tree``, ``leaf``, ``rank``, ``turns``,
    ``formatted`` and ``loss``: the spans (start, end in code points) of what
    assistants said, which is what a model is to learn.

    Null roles and texts count as empty, a null score as 0. A message whose parent
    is missing is a root; one on a cycle belongs to no path. Of rows that repeat
    a node the least by parent, role and text counts. Rows with a null tree or
    node are left out. Only the turns of one conversation are ever gathered together.
    """
    said = F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                          F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")))
    unique = stored(messages.filter("tree is not null and node is not null").groupBy("tree", "node").agg(said.alias("m")).select("tree", "node", "m.*"), "messages")
    nodes, ancestors = _ancestors(unique.select("tree", "node", "parent", "score"))
    leaves = nodes.join(unique.select("tree", F.col("parent").alias("node")).filter("node is not null"), ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= branches)

    def climb(path: DataFrame, table: DataFrame) -> DataFrame:
        both = F.filter(F.array("node", "up"), lambda n: n.isNotNull())
        return path.join(table, ["tree", "node"], "left").select("tree", "leaf", "rank", F.explode(both).alias("node"))

    paths = stored(reduce(climb, reversed(ancestors), chosen.select("tree", F.col("node").alias("leaf"), "rank", "node")), "paths")
    role = escaped(F.replace(F.replace("role", F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))
    turns = paths.join(nodes.select("tree", "node", "depth"), ["tree", "node"]).join(unique.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "rank", "depth", F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("learn"))
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(CLOSE) + 1)
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.when(F.col("learn"), F.struct(start.alias("start"), (start + F.length("body")).alias("end"))))
    rows = F.array_sort(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(CLOSE + "\n")).alias("piece"))))
    return turns.groupBy("tree", "leaf", "rank").agg(
        F.count("*").alias("turns"), F.array_join(F.transform(rows, lambda r: r["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss"))
