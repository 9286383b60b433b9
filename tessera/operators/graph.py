"""Graph operators over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import SavedTables


def page_rank(edges: DataFrame, damping: float = 0.85, accuracy: float = 1e-4) -> DataFrame:
    """Weighted PageRank of a graph given as edges (src, dst, weight), one row per ordered pair.

    A vertex hands ``damping`` of its score to its successors by weight; the rest, and the score of
    vertices without successors, is shared out evenly. Returns (vertex, score); scores sum to 1.

    Each pass is one join and one aggregation, saved so that no pass repeats those before it. Passes stop
    once every score is proved to lie within ``accuracy`` of its exact value: the error left after a pass
    is at most damping / (1 - damping) times the change it made, and no score is below (1 - damping) / n.
    """
    tables = SavedTables(edges.sparkSession, "page_rank")
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = tables.save(edges.join(out, "src").where("total > 0").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
    scores = tables.save(vertices.withColumn("score", F.lit(None).cast("double")))
    n = scores.count()
    if not n:
        return scores
    saved, scores = scores, scores.withColumn("score", F.lit(1.0 / n))
    while True:
        given = scores.join(shares, F.col("vertex") == F.col("src")).groupBy("dst").agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        after = scores.join(given, F.col("vertex") == F.col("dst"), "left")
        after = tables.save(after.select("vertex", F.col("score").alias("before"), F.coalesce("inflow", F.lit(0.0)).alias("inflow")))
        even = (1 - damping * after.agg(F.sum("inflow")).first()[0]) / n
        scores = after.select("vertex", "before", (damping * F.col("inflow") + even).alias("score"))
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        tables.release(saved)
        if change * damping / (1 - damping) <= accuracy * (1 - damping) / n:
            tables.release(shares)
            return scores.select("vertex", "score")
        saved, scores = after, scores.drop("before")


MOST_LEGS = 1 << 20  # a path's length and number of edges share one number, so that both are compared at once


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Shortest paths between all ordered pairs of different vertices that have one.

    ``edges`` has src, dst and length (a positive whole number), one row per ordered pair. Returns (src, dst,
    length, edges), with the fewest edges among equally short paths. The result has up to a row for each pair of
    vertices, so this is for networks of places, not of people.

    Each pass lengthens by one edge only the paths that the last pass found or shortened, and keeps the best of
    each pair. It ends when no path gets shorter, which takes as many passes as the longest answer has edges.
    """
    tables = SavedTables(edges.sparkSession, "shortest_paths")
    steps = tables.save(edges.where("src <> dst").select("src", "dst", (F.col("length") * MOST_LEGS + 1).alias("cost")))
    best = tables.save(steps.withColumn("fresh", F.lit(True)))
    while not best.where("fresh").isEmpty():
        more = steps.select(F.col("src").alias("via"), F.col("dst").alias("to"), F.col("cost").alias("step"))
        longer = best.where("fresh").join(more, F.col("dst") == F.col("via")).where("src <> to")
        longer = longer.groupBy("src", F.col("to").alias("dst")).agg(F.min(F.col("cost") + F.col("step")).alias("found"))
        merged = best.join(longer, ["src", "dst"], "full").select(
            "src", "dst", F.least("cost", "found").alias("cost"),
            F.coalesce(F.col("found") < F.col("cost"), F.col("cost").isNull()).alias("fresh"),
        )
        before, best = best, tables.save(merged)
        tables.release(before)
    tables.release(steps)
    return best.select("src", "dst", F.expr(f"cost div {MOST_LEGS}").alias("length"), (F.col("cost") % MOST_LEGS).cast("int").alias("edges"))
