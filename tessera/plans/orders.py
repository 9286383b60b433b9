"""Grocery order jobs: baskets, frequent itemsets, association rules, suggestions and product reports.

Order lines repeat whole now and then; a line is identified by
(order_id, add_to_cart_order), so reports that count lines keep one row per
that pair. Basket jobs need no such step: a basket is a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import strip
from tessera.operators import baskets as bk
from tessera.operators.joins import lookup_join
from tessera.session import SavedTables, run_folder, session_time_zone, work_root
from tessera.sources.tables import load

MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.003


def unique_lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    keep = ["order_id", "add_to_cart_order"] + [c for c in cols if c not in ("order_id", "add_to_cart_order")]
    # Lines sharing (order_id, add_to_cart_order) are whole copies: DISTINCT is exact and hash-based.
    return load(spark, data_dir, "order_lines").select(*keep).distinct()


# --------------------------------------------------------------------------- baskets

BUILD_BASKETS_CHECK = """
SELECT order_id, list_sort(list_distinct(list(product_id))) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_items
FROM order_lines WHERE product_id IS NOT NULL GROUP BY order_id
"""


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of distinct products in each order."""
    lines = load(spark, data_dir, "order_lines").select("order_id", "product_id")
    return bk.baskets(lines)


def _model(spark: SparkSession, data_dir: str):
    """Baskets and frequent itemsets, each written once to the shared checkpoint folder.

    FP-growth scans the baskets several times and its itemset table is
    recomputed on every use unless saved; the saved tables keep each pass from
    re-reading the order lines and survive lost executors. Returns the
    baskets, their count and the itemsets (items, size, freq, support).
    """
    work_root(spark)
    # Spread the baskets over every core: matching them against the rules is CPU work.
    parts = max(spark.sparkContext.defaultParallelism, 1)
    b = build_baskets(spark, data_dir).select("order_id", "items").repartition(parts, "order_id").checkpoint()
    n = b.count()
    return b, n, SavedTables(spark, "itemsets").save(bk.mine_itemsets(b, n, MIN_SUPPORT, MIN_CONFIDENCE))


def _rules(frequent: DataFrame, n: int) -> DataFrame:
    return bk.rules_from_itemsets(frequent, n, MIN_CONFIDENCE)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product sets bought together in at least 0.3% of baskets (FP-growth)."""
    b, n, frequent = _model(spark, data_dir)
    return frequent


def basket_association_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Association rules with support, confidence and lift.

    Writes the frequent itemsets and the rules as Parquet tables, and the
    baskets with their suggestions as CSV, under ``out_dir`` (a fresh folder in
    the shared work area by default). Returns the rules as written.
    """
    out = out_dir or run_folder(spark, "basket_rules")
    b, n, frequent = _model(spark, data_dir)
    frequent.write.parquet(f"{out}/itemsets")
    _rules(frequent, n).write.parquet(f"{out}/rules")
    sugg = bk.suggest(b, spark.read.parquet(f"{out}/rules"), bk.item_frequencies(frequent))
    sugg.select("order_id", bk.bracketed("items").alias("items"), bk.bracketed("suggestions").alias("suggestions")) \
        .write.option("header", True).csv(f"{out}/baskets_csv")
    return spark.read.parquet(f"{out}/rules")


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each basket, the products the rules suggest that it does not already hold."""
    b, n, frequent = _model(spark, data_dir)
    return bk.suggest(b, _rules(frequent, n), bk.item_frequencies(frequent)).select("order_id", "suggestions")


def basket_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write baskets and suggestions as CSV with bracketed arrays; return the rows read back.

    The folder must not exist yet: the write fails rather than overwrite.
    """
    out = out_dir or f"{run_folder(spark, 'basket_csv')}/baskets"
    b, n, frequent = _model(spark, data_dir)
    rows = bk.suggest(b, _rules(frequent, n), bk.item_frequencies(frequent)).select(
        "order_id", bk.bracketed("items").alias("items"), bk.bracketed("suggestions").alias("suggestions")
    )
    rows.write.mode("errorifexists").option("header", True).csv(out)
    return (
        spark.read.option("header", True)
        .schema("order_id bigint, items string, suggestions string")
        .csv(out)
    )


NAMED_BASKETS_CHECK = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
p AS (SELECT product_id,
             regexp_replace(replace(flavor, '''', ''), '^\\s+|\\s+$', '', 'g') || ' - ' ||
             regexp_replace(replace(food, '''', ''), '^\\s+|\\s+$', '', 'g') AS name FROM products)
SELECT b.order_id, list(p.name ORDER BY b.product_id) AS names,
       CAST(count(*) FILTER (WHERE p.product_id IS NULL) AS INTEGER) AS n_unknown
FROM b LEFT JOIN p ON p.product_id = b.product_id GROUP BY b.order_id
"""


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """'flavor - food' per product, with single quotes and surrounding spaces removed from each part."""
    def part(c: str) -> F.Column:
        return strip(F.regexp_replace(F.col(c), "'", ""))

    return load(spark, data_dir, "products").select(
        "product_id", F.concat(part("flavor"), F.lit(" - "), part("food")).alias("name")
    )


def named_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with product ids replaced by readable names, NULL for ids not in the catalogue."""
    items = (
        load(spark, data_dir, "order_lines")
        .select("order_id", "product_id")
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    named = lookup_join(items, product_names(spark, data_dir).withColumn("_known", F.lit(1)), "product_id")
    return named.groupBy("order_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("product_id", "name"))), lambda s: s["name"]
        ).alias("names"),
        F.count_if(F.col("_known").isNull()).cast("int").alias("n_unknown"),
    )


# --------------------------------------------------------------------------- product reports

PRODUCTS_NEVER_ORDERED_CHECK = """
SELECT product_id, product_name, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = p.product_id)
"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that appear on no order line.

    The order side is first reduced to its distinct product ids (partial
    aggregation per task), so the anti join only sees one row per product.
    """
    ordered = load(spark, data_dir, "order_lines").select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return load(spark, data_dir, "products").select("product_id", "product_name", "price").join(
        ordered, "product_id", "left_anti"
    )


PRODUCT_LINE_SHARES_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order, product_id FROM order_lines)
SELECT product_id, count(*) AS lines, count(*) / (SELECT count(*) FROM l) AS share,
       count(DISTINCT order_id) AS orders
FROM l GROUP BY product_id
"""


def product_line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, share of all lines and distinct orders per product id (NULL as its own row).

    Two partial aggregations (product, order) then product replace a
    count-distinct, so the hot product never needs its orders in one set.
    """
    per_order = unique_lines(spark, data_dir, "product_id").groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders")
    )
    # One row per product: saved once, so the grand total is a cheap pass over it.
    work_root(spark)
    per_product = per_product.checkpoint()
    total = per_product.agg(F.sum("lines")).first()[0] or 0
    return per_product.select("product_id", "lines", F.try_divide(F.col("lines"), F.lit(total)).alias("share"), "orders")


ORDER_SIZE_STATS_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order FROM order_lines),
s AS (SELECT order_id, count(*) AS size FROM l GROUP BY order_id)
SELECT count(*) AS orders, sum(size)::BIGINT AS lines, CAST(min(size) AS INTEGER) AS min_size,
       CAST(max(size) AS INTEGER) AS max_size, avg(size) AS mean_size, stddev_samp(size) AS sd_size
FROM s
"""


def order_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table statistics of order size (lines per order, NULL products included)."""
    sizes = unique_lines(spark, data_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("size").cast("bigint").alias("lines"),
        F.min("size").cast("int").alias("min_size"),
        F.max("size").cast("int").alias("max_size"),
        F.avg("size").alias("mean_size"),
        F.stddev_samp("size").alias("sd_size"),
    )


REORDER_RATE_BY_PRODUCT_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order, product_id, reordered FROM order_lines)
SELECT p.product_id, p.product_name, p.price, count(*) AS lines,
       count(*) FILTER (WHERE l.reordered = 1) AS reorders,
       count(*) FILTER (WHERE l.reordered = 1) / count(*) AS fraction
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name, p.price
"""


def reorder_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each catalogue product's lines that are reorders, with name and price.

    Lines are aggregated per product first; the catalogue is joined to the
    small per-product table afterwards.
    """
    per_product = (
        unique_lines(spark, data_dir, "product_id", "reordered")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 1).alias("reorders"))
    )
    catalogue = load(spark, data_dir, "products").select("product_id", "product_name", "price")
    return catalogue.join(per_product, "product_id").select(
        "product_id", "product_name", "price", "lines", "reorders",
        (F.col("reorders") / F.col("lines")).alias("fraction"),
    )


REORDER_RATE_BY_CART_POSITION_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order, reordered FROM order_lines)
SELECT add_to_cart_order AS position, count(*) AS lines, count(*) FILTER (WHERE reordered = 1) AS reorders,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS fraction
FROM l GROUP BY 1
"""


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reorders at each add-to-cart position: are habitual items put in the cart first?"""
    return (
        unique_lines(spark, data_dir, "reordered")
        .groupBy(F.col("add_to_cart_order").alias("position"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 1).alias("reorders"))
        .withColumn("fraction", F.col("reorders") / F.col("lines"))
    )


# --------------------------------------------------------------------------- daily series

DAILY_ORDER_SERIES_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order, CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) AS day FROM order_lines),
c AS (SELECT day, count(DISTINCT order_id) AS orders, count(*) AS lines FROM l GROUP BY day),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT day, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday,
       coalesce(orders, 0) AS orders, coalesce(lines, 0) AS lines,
       avg(coalesce(orders, 0)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7d
FROM d LEFT JOIN c USING (day)
"""


def daily_order_series(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Orders and lines of every calendar day from the first to the last, with the mean over the last ``days``.

    Days are UTC dates. Each day's orders are added to the sums of the days that average over it, so the
    moving average needs no window over the whole series. An average over the first days covers only them.
    """
    tz = session_time_zone(spark)
    lines = unique_lines(spark, data_dir, "ordered_at").select(
        "order_id", F.to_date(F.to_utc_timestamp("ordered_at", tz)).alias("day")
    )
    work_root(spark)
    per_order = lines.groupBy("day", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = per_order.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines")).where("day IS NOT NULL").checkpoint()
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    sums = counts.select("orders", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")).groupBy("day").agg(F.sum("orders").alias("recent"))
    series = calendar.join(counts, "day", "left").join(sums, "day", "left")
    covered = F.least(F.lit(days), F.date_diff("day", "first") + 1)
    return series.select(
        "day",
        F.extract(F.lit("YEAROFWEEK"), "day").cast("int").alias("iso_year"),
        F.weekofyear("day").alias("iso_week"),
        F.dayofmonth("day").alias("day_of_month"),
        F.dayofweek("day").alias("weekday"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        (F.coalesce("recent", F.lit(0)) / covered).alias("orders_7d"),
    )


# --------------------------------------------------------------------------- monthly sales

GROCERY_SALES_REPORT_CHECK = """
WITH l AS (SELECT DISTINCT order_id, add_to_cart_order, product_id, ordered_at FROM order_lines),
s AS (SELECT CAST(date_trunc('month', ordered_at AT TIME ZONE 'UTC') AS DATE) AS month, type, food, order_id, coalesce(price, 0) AS price
      FROM l LEFT JOIN products USING (product_id))
SELECT month, CASE WHEN grouping(type) = 1 THEN 'month' WHEN grouping(food) = 1 THEN 'type' ELSE 'food' END AS level,
       type, food, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(price) AS revenue
FROM s GROUP BY GROUPING SETS ((month, type, food), (month, type), (month))
"""


def grocery_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and revenue per month: for each food, for each product type, and for the whole month.

    ``level`` tells which of the three a row is. Lines of unknown products form a group without type and food, and
    bring no revenue. Months are those of UTC. Lines are summed per order before they are grouped three times.
    """
    lines = unique_lines(spark, data_dir, "product_id", "ordered_at")
    products = load(spark, data_dir, "products").select("product_id", "type", "food", "price")
    month = F.trunc(F.to_date(F.to_utc_timestamp("ordered_at", session_time_zone(spark))), "month")
    sold = lookup_join(lines, products, "product_id").groupBy(month.alias("month"), "type", "food", "order_id")
    sold = sold.agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("price", F.lit(0.0))).alias("paid"))
    levels = [[F.col(c) for c in ("month", "type", "food")[:n]] for n in (3, 2, 1)]
    grouped = sold.groupingSets(levels, "month", "type", "food").agg(
        F.when(F.grouping("type") == 1, "month").when(F.grouping("food") == 1, "type").otherwise("food").alias("level"),
        F.count_distinct("order_id").alias("orders"), F.sum("n").alias("lines"), F.sum("paid").alias("revenue"),
    )
    return grouped.select("month", "level", "type", "food", "orders", "lines", "revenue")
