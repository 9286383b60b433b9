import pytest
from conftest import DATA_ROOT
from oracle import same_rows
from pyspark.sql import functions as F

from tessera.plans import flights as fl

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]

CASES = [
    (fl.delay_by_month_dest, fl.DELAY_BY_MONTH_DEST_CHECK),
    (fl.delay_by_month_dest_sql, fl.DELAY_BY_MONTH_DEST_CHECK),
    (fl.route_graph, fl.ROUTE_GRAPH_CHECK),
    (fl.speed_by_carrier, fl.SPEED_BY_CARRIER_CHECK),
    (fl.delay_category_counts, fl.DELAY_CATEGORY_COUNTS_CHECK),
    (fl.monthly_delay_calendar, fl.MONTHLY_DELAY_CALENDAR_CHECK),
    (fl.late_departure_share, fl.LATE_DEPARTURE_SHARE_CHECK),
    (fl.busiest_route_per_origin, fl.BUSIEST_ROUTE_PER_ORIGIN_CHECK),
    (fl.top_delayed_routes, fl.TOP_DELAYED_ROUTES_CHECK),
    (fl.carrier_origin_crosstab, fl.CARRIER_ORIGIN_CROSSTAB_CHECK),
    (fl.carrier_month_grid, fl.CARRIER_MONTH_GRID_CHECK),
    (fl.delay_histogram, fl.DELAY_HISTOGRAM_CHECK),
    (fl.delay_box_summary, fl.DELAY_BOX_SUMMARY_CHECK),
    (fl.tail_number_counts, fl.TAIL_NUMBER_COUNTS_CHECK),
    (fl.flight_airport_enrich, fl.FLIGHT_AIRPORT_ENRICH_CHECK),
    (fl.flight_selection, fl.FLIGHT_SELECTION_CHECK),
    (fl.flight_sample, fl.FLIGHT_SAMPLE_CHECK),
    (fl.flight_split_profile, fl.FLIGHT_SPLIT_PROFILE_CHECK),
]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data_dir):
    same_rows(job(spark, data_dir), data_dir, sql)


def test_deciles_within_rank_error(spark, sf001):
    got = fl.delay_deciles_approx(spark, sf001)
    delays = fl.timed_flights(spark, sf001, "origin").where(F.col("delay").isNotNull())
    joined = (
        got.join(delays, "origin")
        .groupBy("origin", "p", "value")
        .agg(F.count("*").alias("n"), F.count_if(F.col("delay") <= F.col("value")).alias("le"),
             F.count_if(F.col("delay") == F.col("value")).alias("eq"))
    )
    for r in joined.collect():
        # A value repeated t times covers ranks le - t + 1 .. le; p n must fall in that band.
        tol = 0.01 * r.n + 1
        assert r.eq > 0
        assert r.le - r.eq - tol <= r.p * r.n <= r.le + tol
    origins = delays.select("origin").distinct().count()
    assert got.count() == 9 * origins


def test_feed_load_is_idempotent(spark, tmp_path):
    data_dir = f"{DATA_ROOT}/odd"
    out = str(tmp_path / "feed")
    first = fl.flight_feed_load(spark, data_dir, out).collect()
    second = fl.flight_feed_load(spark, data_dir, out).collect()
    assert sorted(first) == sorted(second)
    ids = [r.flight_id for r in first]
    assert len(ids) == len(set(ids))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    for r in first:
        assert r.cancelled == (r.delay_min is None)
        assert r.tailnum is None or r.tailnum.strip() != ""
        assert r.origin != r.dest and r.distance > 0 and r.duration > 0
