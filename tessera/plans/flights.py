"""Flight jobs: delay statistics, route reports, lookups, samples and the feed loader.

Every job reads the raw export (``flights``), keeps each ``flight_id`` once
(copies of a record are identical, so one row per id is exact), and reads the
text delay with :func:`delay_minutes`. Deduplication projects first, so only
the columns a job needs are shuffled by ``flight_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform
from tessera.functions.parsing import calendar_date, strip, whole_number
from tessera.operators.graph import page_rank, shortest_paths
from tessera.operators.joins import lookup_join
from tessera.operators.relational import zero_filled_long
from tessera.operators.stats import box_summary, closest_rank_values, equal_width_histogram
from tessera.session import SavedTables, run_folder, work_root
from tessera.sources.tables import load, register_views

LATE_MINUTES = 15


def delay_minutes(c: str = "dep_delay") -> F.Column:
    """Departure delay in whole minutes; 'NA' (cancelled) and any other non-number give NULL."""
    return whole_number(c)


def unique_flights(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The flight records, one per flight_id, with only ``cols`` (plus the id) kept.

    Records sharing a flight_id are whole copies, so DISTINCT over the kept
    columns is exact; it plans as a hash aggregate on those columns (partial
    per task, no sort), cheaper than keeping a first value per id.
    """
    keep = ["flight_id"] + [c for c in cols if c != "flight_id"]
    return load(spark, data_dir, "flights").select(*keep).distinct()


def timed_flights(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Unique flights with a ``delay`` column, cancelled ones (NULL delay) included."""
    return unique_flights(spark, data_dir, "dep_delay", *cols).withColumn("delay", delay_minutes())


# --------------------------------------------------------------------------- delay by month and destination

DELAY_BY_MONTH_DEST_SQL = """
WITH f AS (
  SELECT month, dest, flight_id,
         CASE WHEN regexp_replace(dep_delay, '^\\\\s+|\\\\s+$', '') RLIKE '^[+-]?[0-9]+$'
              THEN try_cast(regexp_replace(dep_delay, '^\\\\s+|\\\\s+$', '') AS INT) END AS delay
  FROM (SELECT DISTINCT flight_id, month, dest, dep_delay FROM flights)
)
SELECT f.month, f.dest, a.name AS dest_name,
       count(*) AS flights,
       count(f.delay) AS delayed_n,
       avg(f.delay) AS mean_delay,
       stddev_samp(f.delay) AS sd_delay
FROM f LEFT JOIN airports a ON a.faa = f.dest
GROUP BY f.month, f.dest, a.name
"""

# DuckDB statement of the same answer, used to check the job.
DELAY_BY_MONTH_DEST_CHECK = """
WITH f AS (
  SELECT DISTINCT flight_id, month, dest,
         CASE WHEN regexp_matches(regexp_replace(dep_delay, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN try_cast(regexp_replace(dep_delay, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS delay
  FROM flights
)
SELECT f.month, f.dest, a.name AS dest_name, count(*) AS flights, count(delay) AS delayed_n,
       avg(delay) AS mean_delay, stddev_samp(delay) AS sd_delay
FROM f LEFT JOIN airports a ON a.faa = f.dest
GROUP BY 1, 2, 3
"""


def delay_by_month_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of departure delay per (month, destination), named from the airport lookup."""
    f = timed_flights(spark, data_dir, "month", "dest")
    agg = f.groupBy("month", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("delay").alias("delayed_n"),
        F.avg("delay").alias("mean_delay"),
        F.stddev_samp("delay").alias("sd_delay"),
    )
    names = load(spark, data_dir, "airports").select(F.col("faa").alias("dest"), F.col("name").alias("dest_name"))
    return lookup_join(agg, names, "dest").select(
        "month", "dest", "dest_name", "flights", "delayed_n", "mean_delay", "sd_delay"
    )


def delay_by_month_dest_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report answered by SQL text over registered session views."""
    register_views(spark, data_dir, "flights", "airports")
    return spark.sql(DELAY_BY_MONTH_DEST_SQL)


# --------------------------------------------------------------------------- route graph

ROUTE_GRAPH_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, distance FROM flights),
e AS (SELECT origin AS src, dest AS dst, count(*) AS flights, avg(distance) AS mean_distance
      FROM f GROUP BY 1, 2)
SELECT e.src, e.dst, e.flights, e.mean_distance, s.name AS src_name, d.name AS dst_name,
       (s.faa IS NULL OR d.faa IS NULL) AS dangling
FROM e LEFT JOIN airports s ON s.faa = e.src LEFT JOIN airports d ON d.faa = e.dst
"""


def route_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed route edges weighted by flights, with endpoint names and dangling ends flagged.

    The graph is a pair of DataFrames: vertices are the airport rows and edges
    are aggregated (origin, dest) pairs; edge triplets come from two lookup joins.
    """
    edges = (
        unique_flights(spark, data_dir, "origin", "dest", "distance")
        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("distance").alias("mean_distance"))
    )
    vertices = load(spark, data_dir, "airports").select("faa", "name")
    src = vertices.select(F.col("faa").alias("src"), F.col("name").alias("src_name"), F.lit(True).alias("_s"))
    dst = vertices.select(F.col("faa").alias("dst"), F.col("name").alias("dst_name"), F.lit(True).alias("_d"))
    triplets = lookup_join(lookup_join(edges, src, "src"), dst, "dst")
    return triplets.select(
        "src", "dst", "flights", "mean_distance", "src_name", "dst_name",
        (F.col("_s").isNull() | F.col("_d").isNull()).alias("dangling"),
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by their weight in the route network, with their arrivals and, where known, their name.

    An airport counts for much when many flights arrive from airports that do. One that no flight
    leaves shares its score out evenly.
    """
    edges = unique_flights(spark, data_dir, "origin", "dest").groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    work_root(spark)
    edges = edges.agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    arrivals = edges.groupBy(F.col("dst").alias("airport")).agg(F.sum("weight").alias("flights_in"))
    scores = page_rank(edges).withColumnRenamed("vertex", "airport").join(arrivals, "airport", "left")
    names = load(spark, data_dir, "airports").select(F.col("faa").alias("airport"), "name")
    return lookup_join(scores, names, "airport").select("airport", "name", F.coalesce("flights_in", F.lit(0)).alias("flights_in"), "score")


def airport_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest way by air between every two airports: miles and number of legs, with as few legs as possible.

    A leg is as long as its shortest recorded flight. Repeated records make no difference, so they aren't removed first.
    """
    flown = load(spark, data_dir, "flights").where("distance > 0")
    legs = flown.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.min("distance").cast("bigint").alias("length"))
    return shortest_paths(legs).withColumnsRenamed({"length": "miles", "edges": "legs"})


# --------------------------------------------------------------------------- speed, categories, calendar, shares

SPEED_BY_CARRIER_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, carrier, distance, air_time FROM flights),
s AS (SELECT carrier, distance / (air_time / 60.0) AS speed FROM f WHERE air_time > 0)
SELECT carrier, count(*) AS flights_used, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM s GROUP BY carrier
"""


def speed_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and top airborne speed (miles per hour) per carrier, over flights with air time."""
    f = unique_flights(spark, data_dir, "carrier", "distance", "air_time").where(F.col("air_time") > 0)
    speed = F.col("distance") / (F.col("air_time") / F.lit(60.0))
    return f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights_used"), F.avg(speed).alias("mean_speed"), F.max(speed).alias("max_speed")
    )


_DUCK_DELAY = """CASE WHEN regexp_matches(regexp_replace(dep_delay, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN try_cast(regexp_replace(dep_delay, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"""

DELAY_CATEGORY_COUNTS_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, carrier, {_DUCK_DELAY} AS delay FROM flights),
c AS (SELECT carrier, CASE WHEN delay IS NULL THEN 'cancelled' WHEN delay < 0 THEN 'early'
                           WHEN delay < 15 THEN 'on_time' WHEN delay < 60 THEN 'late' ELSE 'very_late' END AS category
      FROM f)
SELECT carrier, category, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS share
FROM c GROUP BY 1, 2
"""


def delay_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier in delay categories, with each category's share of the carrier."""
    d = F.col("delay")
    category = (
        F.when(d.isNull(), "cancelled")
        .when(d < 0, "early")
        .when(d < LATE_MINUTES, "on_time")
        .when(d < 60, "late")
        .otherwise("very_late")
    )
    counts = (
        timed_flights(spark, data_dir, "carrier")
        .groupBy("carrier", category.alias("category"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    totals = counts.groupBy("carrier").agg(F.sum("flights").alias("_total"))
    return counts.join(totals, "carrier").select(
        "carrier", "category", "flights", (F.col("flights") / F.col("_total")).alias("share")
    )


MONTHLY_DELAY_CALENDAR_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, year, month, {_DUCK_DELAY} AS delay FROM flights)
SELECT year, month, count(*) AS flights, max(delay) AS max_delay, avg(delay) AS mean_delay
FROM f GROUP BY 1, 2
"""


def monthly_delay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst and average departure delay per calendar (year, month)."""
    return timed_flights(spark, data_dir, "year", "month").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.max("delay").alias("max_delay"), F.avg("delay").alias("mean_delay")
    )


LATE_DEPARTURE_SHARE_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, origin, {_DUCK_DELAY} AS delay FROM flights)
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE delay >= 15) AS late,
       count(*) FILTER (WHERE delay >= 15) / count(*) AS fraction
FROM f WHERE delay IS NOT NULL GROUP BY origin
"""


def late_departure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, departures at least 15 minutes late and their fraction of non-cancelled flights."""
    f = timed_flights(spark, data_dir, "origin").where(F.col("delay").isNotNull())
    return (
        f.groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("delay") >= LATE_MINUTES).alias("late"))
        .withColumn("fraction", F.col("late") / F.col("flights"))
    )


BUSIEST_ROUTE_PER_ORIGIN_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest FROM flights),
r AS (SELECT origin, dest, count(*) AS flights FROM f GROUP BY 1, 2),
t AS (SELECT origin, dest, flights, sum(flights) OVER (PARTITION BY origin) AS total,
             row_number() OVER (PARTITION BY origin ORDER BY flights DESC, dest COLLATE "C" ASC) AS rn
      FROM r)
SELECT origin, dest, flights, flights / total AS share FROM t WHERE rn = 1
"""


def busiest_route_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each origin, the destination with the most flights (ties: smallest code) and its share.

    An arg-max by aggregation (minimum of (-count, dest)) rather than a ranking
    window, so it combines partially per task and needs no sort.
    """
    routes = (
        unique_flights(spark, data_dir, "origin", "dest")
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = routes.groupBy("origin").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("dest").alias("dest"))).alias("top"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "origin",
        F.col("top.dest").alias("dest"),
        (-F.col("top.neg")).alias("flights"),
        ((-F.col("top.neg")) / F.col("total")).alias("share"),
    )


TOP_DELAYED_ROUTES_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, origin, dest, {_DUCK_DELAY} AS delay FROM flights),
r AS (SELECT origin, dest, count(delay) AS n, avg(delay) AS mean_delay FROM f
      WHERE delay IS NOT NULL GROUP BY 1, 2 HAVING count(delay) >= 5)
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, origin COLLATE "C", dest COLLATE "C") AS INTEGER) AS rank,
       origin, dest, n, mean_delay
FROM r QUALIFY rank <= 10
"""


def top_delayed_routes(spark: SparkSession, data_dir: str, top: int = 10, min_timed: int = 5) -> DataFrame:
    """The routes with the highest mean delay among those with at least ``min_timed`` timed departures."""
    routes = (
        timed_flights(spark, data_dir, "origin", "dest")
        .where(F.col("delay").isNotNull())
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_delay"))
        .where(F.col("n") >= min_timed)
    )
    order = [F.col("mean_delay").desc(), F.col("origin").asc(), F.col("dest").asc()]
    # A top-k: the planner keeps only ``top`` rows per task before one small final sort.
    best = routes.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin", "dest", "n", "mean_delay"
    )


# --------------------------------------------------------------------------- zero-filled grids

CARRIER_ORIGIN_CROSSTAB_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, carrier, origin FROM flights),
c AS (SELECT DISTINCT carrier FROM f), o AS (SELECT DISTINCT origin FROM f),
n AS (SELECT carrier, origin, count(*) AS flights FROM f GROUP BY 1, 2)
SELECT c.carrier, o.origin, coalesce(n.flights, 0) AS flights
FROM c CROSS JOIN o LEFT JOIN n ON n.carrier = c.carrier AND n.origin = o.origin
"""


def carrier_origin_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table of flights by carrier and origin, long form, zeros for absent pairs."""
    f = unique_flights(spark, data_dir, "carrier", "origin")
    return zero_filled_long(f, row_col="origin", pivot_col="carrier", value_name="flights").select(
        "carrier", "origin", "flights"
    )


CARRIER_MONTH_GRID_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, carrier, month FROM flights),
c AS (SELECT DISTINCT carrier FROM f), m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
n AS (SELECT carrier, month, count(*) AS flights FROM f GROUP BY 1, 2)
SELECT c.carrier, m.month, coalesce(n.flights, 0) AS flights
FROM c CROSS JOIN m LEFT JOIN n ON n.carrier = c.carrier AND n.month = m.month
"""


def carrier_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights for every carrier in every month 1..12, zero-filled."""
    f = unique_flights(spark, data_dir, "carrier", "month")
    return zero_filled_long(
        f, row_col="carrier", pivot_col="month", value_name="flights", pivot_values=list(range(1, 13))
    ).select("carrier", F.col("month").cast("int").alias("month"), "flights")


# --------------------------------------------------------------------------- distributions

DELAY_HISTOGRAM_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, {_DUCK_DELAY} AS delay FROM flights),
d AS (SELECT CAST(delay AS DOUBLE) AS x FROM f WHERE delay IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM d),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((d.x - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
      FROM d, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper, coalesce(c.n, 0) AS flights
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts of departure delay in equal-width bins: the data behind a distribution plot."""
    return equal_width_histogram(timed_flights(spark, data_dir), "delay", bins)


DELAY_BOX_SUMMARY_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, carrier, {_DUCK_DELAY} AS delay FROM flights),
d AS (SELECT carrier, delay FROM f WHERE delay IS NOT NULL),
q AS (SELECT carrier, count(*) AS n, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS median,
             quantile_cont(delay, 0.75) AS q3 FROM d GROUP BY carrier),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT fe.carrier, fe.n, fe.q1, fe.median, fe.q3, fe.lower_fence, fe.upper_fence,
       min(d.delay) FILTER (WHERE d.delay >= fe.lower_fence) AS whisker_low,
       max(d.delay) FILTER (WHERE d.delay <= fe.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE d.delay < fe.lower_fence OR d.delay > fe.upper_fence) AS outliers
FROM fe JOIN d ON d.carrier = fe.carrier
GROUP BY ALL
"""


def delay_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of departure delay per carrier (exact quartiles, Tukey fences)."""
    return box_summary(timed_flights(spark, data_dir, "carrier"), ["carrier"], "delay")


def delay_deciles_approx(spark: SparkSession, data_dir: str, method: str = "counts", accuracy: int = 10000) -> DataFrame:
    """Deciles of delay per origin airport, built for large inputs.

    ``counts`` (default) works on the (origin, delay) count table: delays are
    whole minutes, so each origin has few distinct values however many flights
    it has, and a hub holding a large share of rows costs no more than any
    other origin. Each decile is the observed delay whose cumulative count is
    closest to p n. ``sketch`` uses the mergeable ``percentile_approx`` sketch
    instead, for value domains too large to count (rank error about n / accuracy).
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    f = timed_flights(spark, data_dir, "origin").where(F.col("delay").isNotNull())
    if method == "counts":
        out = closest_rank_values(f, ["origin"], "delay", probs)
        return out.select("origin", F.col("p").cast("double").alias("p"), F.col("value").cast("int").alias("value"))
    q = f.groupBy("origin").agg(F.percentile_approx("delay", probs, accuracy).alias("vals"))
    return q.select(
        "origin",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("vals").alias("v"))),
    ).select("origin", F.col("col.p").cast("double").alias("p"), F.col("col.v").cast("int").alias("value"))


# --------------------------------------------------------------------------- registrations, lookups, selections

TAIL_NUMBER_COUNTS_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, carrier, tailnum FROM flights)
SELECT carrier,
       count(DISTINCT tailnum) FILTER (WHERE tailnum IS NOT NULL AND trim(tailnum) <> '') AS tails,
       count(*) FILTER (WHERE tailnum IS NULL OR trim(tailnum) = '') AS missing,
       count(*) FILTER (WHERE tailnum IS NULL OR trim(tailnum) = '') > 0 AS any_missing
FROM f GROUP BY carrier
"""


def tail_number_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per carrier, with the count of flights lacking a registration."""
    f = unique_flights(spark, data_dir, "carrier", "tailnum")
    blank = F.col("tailnum").isNull() | (strip("tailnum") == "")
    per_tail = f.groupBy("carrier", F.when(~blank, F.col("tailnum")).alias("tail")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_tail.groupBy("carrier")
        .agg(
            F.count("tail").alias("tails"),
            F.coalesce(F.sum(F.when(F.col("tail").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        )
        .withColumn("any_missing", F.col("missing") > 0)
    )


FLIGHT_AIRPORT_ENRICH_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest FROM flights)
SELECT f.flight_id, f.origin, f.dest, o.name AS origin_name, o.tz AS origin_tz, d.name AS dest_name, d.tz AS dest_tz
FROM f LEFT JOIN airports o ON o.faa = f.origin LEFT JOIN airports d ON d.faa = f.dest
"""


def flight_airport_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with origin and destination names and time zones, unmatched flights kept."""
    airports = load(spark, data_dir, "airports")
    o = airports.select(F.col("faa").alias("origin"), F.col("name").alias("origin_name"), F.col("tz").alias("origin_tz"))
    d = airports.select(F.col("faa").alias("dest"), F.col("name").alias("dest_name"), F.col("tz").alias("dest_tz"))
    f = unique_flights(spark, data_dir, "origin", "dest")
    return lookup_join(lookup_join(f, o, "origin"), d, "dest").select(
        "flight_id", "origin", "dest", "origin_name", "origin_tz", "dest_name", "dest_tz"
    )


FLIGHT_SELECTION_CHECK = """
SELECT DISTINCT flight_id, carrier, tailnum, distance FROM flights
WHERE distance BETWEEN 500 AND 1000 AND carrier NOT IN ('QX', 'ZB')
  AND (tailnum IS NULL OR NOT starts_with(tailnum, 'N1'))
"""


def flight_selection(
    spark: SparkSession,
    data_dir: str,
    min_miles: int = 500,
    max_miles: int = 1000,
    excluded_carriers: tuple[str, ...] = ("QX", "ZB"),
    excluded_prefix: str = "N1",
) -> DataFrame:
    """Medium-haul flights outside some carriers, excluding one registration series.

    ``NOT IN`` alone would drop flights without a registration (NULL), so the
    NULL case is kept explicitly. The filters reach the Parquet scan.
    """
    f = load(spark, data_dir, "flights").select("flight_id", "carrier", "tailnum", "distance")
    keep = (
        F.col("distance").between(min_miles, max_miles)
        & ~F.col("carrier").isin(*excluded_carriers)
        & (F.col("tailnum").isNull() | ~F.col("tailnum").startswith(excluded_prefix))
    )
    return f.where(keep).distinct()


FLIGHT_SAMPLE_CHECK = """
SELECT DISTINCT flight_id, carrier, origin, dest, dep_delay, distance FROM flights
WHERE CAST(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
"""


def flight_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of flights chosen by a hash of the key, independent of partitioning."""
    f = load(spark, data_dir, "flights").select("flight_id", "carrier", "origin", "dest", "dep_delay", "distance")
    return f.where(key_uniform(seed, "flight_id") < fraction).distinct()


FLIGHT_SPLIT_PROFILE_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, duration FROM flights),
s AS (SELECT CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8)) AS BIGINT)
                      / 4294967296.0 < 0.75 THEN 'train' ELSE 'test' END AS split, duration FROM f),
a AS (SELECT split, count(*) AS rows, avg(duration) AS mean_duration, stddev_samp(duration) AS sd_duration,
             min(duration) AS min_duration, max(duration) AS max_duration FROM s GROUP BY split)
SELECT a.*, (SELECT abs(max(mean_duration) FILTER (WHERE split = 'train') - max(mean_duration) FILTER (WHERE split = 'test'))
                    <= 0.1 * abs(max(mean_duration) FILTER (WHERE split = 'train')) FROM a) AS gap_ok
FROM a
"""


def flight_split_profile(spark: SparkSession, data_dir: str, train_fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """Split flights by key hash and compare duration statistics of the two sides."""
    f = unique_flights(spark, data_dir, "duration")
    split = F.when(key_uniform(seed, "flight_id") < train_fraction, "train").otherwise("test")
    sides = f.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("duration").alias("mean_duration"),
        F.stddev_samp("duration").alias("sd_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )
    # ``sides`` has two rows, so comparing them over one window partition is free.
    both = Window.partitionBy()
    train = F.max(F.when(F.col("split") == "train", F.col("mean_duration"))).over(both)
    test = F.max(F.when(F.col("split") == "test", F.col("mean_duration"))).over(both)
    return sides.withColumn("gap_ok", F.abs(train - test) <= 0.1 * F.abs(train))


# --------------------------------------------------------------------------- feed loader

def _raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flights")


def validate_flights(raw: DataFrame) -> DataFrame:
    """Add ``reason``: why a raw record is invalid, or NULL when it is valid."""
    d = strip("dep_delay")
    date = calendar_date("year", "month", "dom")
    reason = (
        F.when(date.isNull(), "not a calendar date")
        .when(F.col("distance").isNull() | (F.col("distance") <= 0), "distance not positive")
        .when(F.col("duration").isNull() | (F.col("duration") <= 0), "duration not positive")
        .when(F.col("origin") == F.col("dest"), "origin equals dest")
        .when(~((d == "NA") | d.rlike(r"^[+-]?[0-9]+$")) | d.isNull(), "unreadable delay")
    )
    return raw.withColumn("flight_date", date).withColumn("reason", reason)


def clean_flights(checked: DataFrame) -> DataFrame:
    """Typed, deduplicated rows of the valid records."""
    d = strip("dep_delay")
    return (
        checked.where(F.col("reason").isNull())
        .distinct()
        .select(
            "flight_id",
            "flight_date",
            "dow",
            "carrier",
            "flight",
            F.when(strip("tailnum") == "", F.lit(None)).otherwise(F.col("tailnum")).alias("tailnum"),
            "origin",
            "dest",
            "depart",
            F.when(d != "NA", d.try_cast("int")).alias("delay_min"),
            (d == "NA").alias("cancelled"),
            "air_time",
            "distance",
            "duration",
            "month",
        )
    )


FEED_COLUMNS = [
    "flight_id", "flight_date", "dow", "carrier", "flight", "tailnum", "origin", "dest", "depart",
    "delay_min", "cancelled", "air_time", "distance", "duration",
]


def flight_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export into a clean flight table, quarantining invalid rows with a reason.

    Writes ``<out_dir>/clean`` (Parquet, partitioned by month) and
    ``<out_dir>/quarantine``. Given the same ``out_dir`` again, a rerun replaces
    both tables rather than appending, so the same input always leaves the same
    tables; without ``out_dir`` each run writes a fresh folder in the shared
    work area. Returns the clean table as read back.
    """
    out = (out_dir or run_folder(spark, "flight_feed")).rstrip("/")
    tables = SavedTables(spark, "flight_feed_checked")
    checked = tables.save(validate_flights(_raw_flights(spark, data_dir)))
    clean_flights(checked).write.mode("overwrite").partitionBy("month").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    tables.release(checked)
    return spark.read.parquet(f"{out}/clean").select(*FEED_COLUMNS)



# --------------------------------------------------------------------------- delay by departure hour

DELAY_BY_HOUR_CHECK = f"""
WITH f AS (SELECT DISTINCT flight_id, carrier, depart, {_DUCK_DELAY} AS delay FROM flights)
SELECT carrier, CAST(floor(depart) AS INTEGER) AS hour, count(*) AS flights, count(delay) AS timed,
       avg(delay) AS mean_delay,
       count(*) FILTER (WHERE delay >= 15) / count(delay) AS late_fraction
FROM f GROUP BY 1, 2 HAVING count(delay) > 0
"""


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and scheduled departure hour: flights, timed departures, mean delay and late share.

    The hour is the whole part of the local departure time (9.5 is 9:30, hour
    9). Only (carrier, hour) cells with at least one timed departure appear;
    late_fraction = departures 15+ minutes late / timed departures.
    """
    f = timed_flights(spark, data_dir, "carrier", "depart")
    return (
        f.groupBy("carrier", F.floor("depart").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("delay").alias("timed"),
            F.avg("delay").alias("mean_delay"),
            F.try_divide(F.count_if(F.col("delay") >= LATE_MINUTES), F.count("delay")).alias("late_fraction"),
        )
        .where(F.col("timed") > 0)
    )


# --------------------------------------------------------------------------- hub dependence

CARRIER_HUB_SHARE_CHECK = """
WITH f AS (SELECT DISTINCT flight_id, carrier, origin, dest FROM flights),
t AS (SELECT carrier, flight_id, origin AS airport FROM f UNION SELECT carrier, flight_id, dest FROM f),
c AS (SELECT carrier, airport, count(*) AS n FROM t GROUP BY 1, 2),
b AS (SELECT carrier, airport, n FROM c
      QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY n DESC, airport COLLATE "C") = 1),
tot AS (SELECT carrier, count(*) AS flights FROM f GROUP BY 1)
SELECT b.carrier, b.airport AS hub, tot.flights, b.n AS hub_flights, b.n / tot.flights AS hub_share
FROM b JOIN tot USING (carrier)
"""


def carrier_hub_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's busiest airport (as origin or destination) and the share of its flights touching it.

    A flight touches both of its airports; a round trip on one airport counts
    once. Ties go to the smallest airport code. Arg-max by aggregation, as in
    busiest_route_per_origin.
    """
    f = unique_flights(spark, data_dir, "carrier", "origin", "dest")
    touches = f.select("carrier", "flight_id", F.explode(F.array_distinct(F.array("origin", "dest"))).alias("airport"))
    per_airport = touches.groupBy("carrier", "airport").agg(F.count(F.lit(1)).alias("n"))
    best = per_airport.groupBy("carrier").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("airport").alias("airport"))).alias("top")
    )
    totals = f.groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"))
    return best.join(totals, "carrier").select(
        "carrier",
        F.col("top.airport").alias("hub"),
        "flights",
        (-F.col("top.neg")).alias("hub_flights"),
        ((-F.col("top.neg")) / F.col("flights")).alias("hub_share"),
    )
