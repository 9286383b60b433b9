"""Exact similarity of sets that share members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group

CELL = 500  # sets of one member that meet those of another such group in one place


def shared_members(pairs: DataFrame, set_col: str, member_col: str, cell: int = CELL) -> DataFrame:
    """Members in common for every two sets that have any: (a, b, shared) with a < b.

    ``pairs`` has distinct rows (set, member). Sets meet through their members. The sets of a member that
    is in very many are dealt into groups, and every two groups meet under a key of their own, so that its
    pairs are made by many tasks. They are counted where they are made, before anything is shuffled.
    """
    sizes = pairs.groupBy(member_col).agg(F.ceil(F.count("*") / cell).cast("int").alias("groups"))
    rows = pairs.join(sizes, member_col).select(F.col(set_col).alias("s"), F.col(member_col).alias("m"), "groups")
    rows = rows.withColumn("own", F.pmod(F.hash("s"), F.col("groups")))
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = rows.select(F.col("s").alias("a"), "m", F.col("own").alias("i"), every.alias("j"))
    right = rows.select(F.col("s").alias("b"), "m", F.col("own").alias("j"), every.alias("i"))
    return left.join(right, ["m", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def most_similar(pairs: DataFrame, set_col: str, member_col: str, k: int) -> DataFrame:
    """For each set, the ``k`` others most like it by Jaccard similarity, ties in their own order.

    Columns: set, rank (from 1), other, shared, similarity. Sets that share no member with another have
    no row. NULL sets and members take no part.
    """
    pairs = pairs.select(set_col, member_col).dropna().distinct()
    sizes = pairs.groupBy(set_col).agg(F.count("*").alias("size"))
    size = lambda side: sizes.select(F.col(set_col).alias(side), F.col("size").alias(f"size_{side}"))
    met = shared_members(pairs, set_col, member_col).join(size("a"), "a").join(size("b"), "b")
    alike = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    met = met.select("a", "b", "shared", alike.alias("similarity"))
    both = met.unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared", "similarity"))
    best = top_k_per_group(both, ["a"], [F.desc("similarity"), F.asc("b")], k)
    return best.select(F.col("a").alias(set_col), F.col("rank").cast("int"), F.col("b").alias("other"), "shared", "similarity")
