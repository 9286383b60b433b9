"""Market-basket operators: baskets from order lines, FP-growth itemsets and rules, suggestions."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.session import SavedTables


# Rule tables up to this many distinct antecedents are broadcast to the basket tasks.
RULES_BROADCAST_ROWS = 200_000


def baskets(lines: DataFrame, order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """One row per order: its distinct non-NULL items ascending, and their number.

    Repeated lines and repeated items collapse in the set; an order's lines are
    few, so collecting them per order is bounded.
    """
    return (
        lines.where(F.col(item_col).isNotNull())
        .groupBy(order_col)
        .agg(F.array_sort(F.collect_set(item_col)).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def fit_fpgrowth(
    basket_df: DataFrame, min_support: float, min_confidence: float, items_col: str = "items"
) -> FPGrowthModel:
    """Parallel FP-growth over the baskets.

    An itemset is frequent when it is in at least ceil(min_support * baskets)
    baskets. The conditional trees are built in parallel per item prefix, so
    the basket table is never gathered in one place.
    """
    fp = FPGrowth(
        itemsCol=items_col, minSupport=min_support, minConfidence=min_confidence, predictionCol="suggestions"
    )
    return fp.fit(basket_df)


def itemsets(model: FPGrowthModel, basket_count: int) -> DataFrame:
    """Frequent itemsets with items ascending, size, freq and support."""
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(basket_count))).alias("support"),
    )


def frequent_singles(basket_df: DataFrame, least: int) -> DataFrame:
    """(item, freq) of the items in at least ``least`` baskets."""
    counts = basket_df.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    return counts.where(F.col("freq") >= least)


def frequent_pairs(basket_df: DataFrame, singles: DataFrame, least: int) -> DataFrame:
    """(item, other, freq) of the pairs of frequent items in at least ``least`` baskets, item < other."""
    names = singles.select("item")
    firsts = lookup_join(basket_df.select("items", F.explode("items").alias("item")), names, "item", "inner")
    pairs = firsts.select("item", F.explode(F.filter("items", lambda x: x > F.col("item"))).alias("other"))
    pairs = lookup_join(pairs, names.withColumnRenamed("item", "other"), "other", "inner")
    return pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)


def connected_baskets(basket_df: DataFrame, pairs: DataFrame, key_col: str = "order_id") -> DataFrame:
    """Baskets cut down to the items that can be in a frequent set of three or more.

    Every pair in such a set is frequent, so each of its items has at least two
    frequent partners in the basket. Baskets without such items are left out.
    """
    both = pairs.select("item", "other").union(pairs.select("other", "item"))
    partners = SavedTables(basket_df.sparkSession, "partners").save(both.groupBy("item").agg(F.collect_set("other").alias("partners")))
    items = lookup_join(basket_df.select(key_col, "items", F.explode("items").alias("item")), partners, "item", "inner")
    kept = items.where(F.size(F.array_intersect("partners", "items")) >= 2)
    return kept.groupBy(key_col).agg(F.collect_list("item").alias("items")).select("items")


def mine_itemsets(basket_df: DataFrame, basket_count: int, min_support: float, min_confidence: float) -> DataFrame:
    """All itemsets in at least ceil(min_support * baskets) baskets: items ascending, size, freq and support.

    Single items and pairs are counted by aggregation. FP-growth finds the larger sets, in baskets without the
    items that can't be in one: its trees would otherwise hold nearly every basket in memory.
    """
    spark, least = basket_df.sparkSession, max(math.ceil(min_support * basket_count), 1)
    tables = SavedTables(spark, "small_itemsets")
    singles = tables.save(frequent_singles(basket_df, least))
    pairs = tables.save(frequent_pairs(basket_df, singles, least))
    connected = connected_baskets(basket_df, pairs).repartition(max(spark.sparkContext.defaultParallelism, 1)).checkpoint()
    # The same number of baskets as a share of those left; half a basket less keeps rounding from raising it.
    share = min((least - 0.5) / max(connected.count(), 1), 1.0)
    larger = itemsets(fit_fpgrowth(connected, share, min_confidence), basket_count)
    small = singles.select(F.array("item").alias("items"), "freq").union(pairs.select(F.array("item", "other"), "freq"))
    small = small.select("items", F.size("items").alias("size"), "freq", (F.col("freq") / F.lit(float(basket_count))).alias("support"))
    return small.union(larger.where((F.col("size") > 2) & (F.col("freq") >= least)))


def bracketed(c: str) -> F.Column:
    """An int array as text: '[' + ascending values joined by ', ' + ']' ('[]' when empty)."""
    return F.concat(F.lit("["), F.array_join(F.sort_array(F.col(c)), ", "), F.lit("]"))


def rules_from_itemsets(frequent: DataFrame, basket_count: int, min_confidence: float) -> DataFrame:
    """Association rules X -> {c} derived from a frequent-itemset table by joins.

    For each frequent S with at least two items and each c in S, X = S - {c}
    (frequent too, since every subset of a frequent set is); confidence =
    freq(S) / freq(X), lift = confidence / support({c}). Everything stays
    distributed: nothing is collected to the driver.
    Input columns: items (ascending), freq. Output: antecedent, consequent,
    support, confidence, lift.
    """
    n = F.lit(float(basket_count))
    sets = frequent.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))
    heads = sets.where(F.size("items") >= 2).select("items", "freq", F.explode("items").alias("consequent"))
    heads = heads.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("freq").alias("freq_s")
    )
    # The itemset table grows steeply as support falls: never let it be broadcast.
    bodies = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x")).hint("merge")
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_c")
    )
    r = lookup_join(heads.join(bodies, "antecedent"), singles, "consequent", "inner")
    conf = F.col("freq_s") / F.col("freq_x")
    return r.where(conf >= F.lit(min_confidence)).select(
        "antecedent",
        "consequent",
        (F.col("freq_s") / n).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("freq_c") / n)).alias("lift"),
    )


def needed_rules(rules: DataFrame) -> DataFrame:
    """(antecedent, consequent) of the rules without which a basket could miss a suggestion.

    A rule with several items on its left is left out where one of them suggests the same product
    alone: every basket that the rule fits then gets that product anyway.
    """
    pairs = rules.select("antecedent", "consequent")
    alone, several = pairs.where(F.size("antecedent") == 1), pairs.where(F.size("antecedent") > 1)
    # Like itemsets, rules grow steeply as support falls: never let them be broadcast.
    by_item = alone.select(F.col("antecedent")[0].alias("item"), "consequent").hint("merge")
    covered = several.withColumn("item", F.explode("antecedent")).join(by_item, ["item", "consequent"], "left_semi")
    return alone.union(several.join(covered.hint("merge"), ["antecedent", "consequent"], "left_anti"))


def suggest(basket_df: DataFrame, rule_df: DataFrame, item_freq: DataFrame, key_col: str = "order_id") -> DataFrame:
    """Per basket, the consequents of rules whose antecedent it holds, less its own items, ascending.

    Each rule is keyed by the rarest item of its antecedent (``item_freq``:
    item, freq) and joined only to the baskets holding that item, then
    checked for the rest; a hot item therefore meets only the rules where it
    is the rarest item. The rule table is broadcast when its checked size
    allows, and never collected to the driver. Baskets with no suggestion get [].
    """
    items, tables = basket_df.select(key_col, "items"), SavedTables(rule_df.sparkSession, "keyed_rules")
    rule_df = needed_rules(tables.save(rule_df.select("antecedent", "consequent")))
    # One row per distinct antecedent with all its consequents, keyed by its rarest item.
    bodies = rule_df.groupBy("antecedent").agg(F.collect_set("consequent").alias("consequents"))
    keyed = (
        # The item frequencies are the small side (checked); the antecedents must not be broadcast.
        lookup_join(
            bodies.select("antecedent", "consequents", F.explode("antecedent").alias("item")),
            item_freq.select("item", "freq"),
            "item",
            "inner",
        )
        .groupBy("antecedent")
        .agg(F.min(F.struct("freq", "item"))["item"].alias("item"), F.first("consequents").alias("consequents"))
    )
    # Saved, so that checking their size and joining them doesn't work the rules out twice.
    keyed = tables.save(keyed)
    exploded = items.select(key_col, "items", F.explode("items").alias("item"))
    held = lookup_join(exploded, keyed, "item", "inner", max_rows=RULES_BROADCAST_ROWS).where(
        F.size(F.array_except("antecedent", "items")) == 0
    )
    # The products of whole rules are merged per basket: one row for each would be far more than there are baskets.
    hits = held.groupBy(key_col).agg(F.flatten(F.collect_list("consequents")).alias("found"))
    found = F.coalesce("found", F.array().cast("array<int>"))
    # sort_array compares numbers directly; array_sort would call a function for each comparison.
    return items.join(hits, key_col, "left").select(
        key_col, "items", F.sort_array(F.array_except(found, F.col("items"))).alias("suggestions")
    )


def item_frequencies(frequent: DataFrame) -> DataFrame:
    """(item, freq) of the frequent single items."""
    return frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
