"""Connected groups and shortest routes over links that are rows of a table.

Both go in rounds. Each round's rows are written to the shared folder, so a
lost executor costs one round at most and plans don't grow.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read again.

    Only a local session may leave that setting empty; it gets a temporary folder.
    """
    spark = df.sparkSession
    unset = not spark.conf.get("spark.checkpoint.dir", None)
    local = spark.sparkContext.master.startswith("local")
    base = checkpoint_dir(spark, tempfile.mkdtemp(prefix="cargoscope-") if unset and local else None)
    path = f"{base.rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``smallest``.

    ``links`` has the columns ``a`` and ``b``; links count both ways, and links
    of a null are left out. Every node keeps the smallest node it knows of. In
    each round it learns what its neighbours know, and what the node it knows
    of knows itself, so news travels ever further per round.
    """
    both = links.filter("a is not null and b is not null and a <> b")
    both = stored(both.union(both.select("b", "a")).distinct(), "links")
    known = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("smallest")), "groups")
    while True:
        heard = both.join(known, both["b"] == known["node"]).select(F.col("a").alias("node"), "smallest")
        # A node also tells its news to the smallest node it knew so far.
        told = heard.join(known.withColumnRenamed("smallest", "before"), "node").select(F.col("before").alias("node"), "smallest")
        best = stored(known.union(heard).union(told).groupBy("node").agg(F.min("smallest").alias("smallest")), "groups")
        onward = best.select(F.col("node").alias("smallest"), F.col("smallest").alias("further"))
        following = stored(best.join(onward, "smallest").select("node", F.col("further").alias("smallest")), "groups")
        if following.join(known, ["node", "smallest"], "left_anti").isEmpty():
            return following
        known = following


def shortest_routes(starts: DataFrame, lanes: DataFrame) -> DataFrame:
    """The shortest way from each ``source`` to every place it reaches: ``source``, ``place``, ``length``, ``legs``.

    ``starts`` has ``source`` and ``place``, ``lanes`` has ``origin``,
    ``destination`` and a positive whole ``length``. Of equally short ways the
    one with the fewest legs counts. Each round goes one lane further from the
    places that the round before reached on a better way.
    """
    zero = F.lit(0).cast("long")
    lanes = stored(lanes.groupBy("origin", "destination").agg(F.min("length").alias("step")), "lanes")
    best = stored(starts.distinct().select("source", "place", F.struct(
        zero.alias("length"), zero.alias("legs"), F.lit(True).alias("better")).alias("way")), "routes")
    while not best.filter("way.better").isEmpty():
        onward = best.filter("way.better").join(lanes, F.col("place") == F.col("origin")).select(
            "source", F.col("destination").alias("place"),
            F.struct((F.col("way.length") + F.col("step")).alias("length"), (F.col("way.legs") + 1).alias("legs"), F.lit(True).alias("better")).alias("way"))
        # An equal way that was known before sorts first, so it isn't taken up again.
        before = best.withColumn("way", F.col("way").withField("better", F.lit(False)))
        best = stored(before.union(onward).groupBy("source", "place").agg(F.min("way").alias("way")), "routes")
    return best.select("source", "place", "way.length", "way.legs")
