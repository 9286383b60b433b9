"""Jobs that hand data on as files: JSON Lines and text. Odd texts are made up for these tests."""

import datetime as dt
import glob
import gzip
import json

from conftest import DATA_ROOT
from oracle import same_rows

from tessera.plans import messages, orders, reviews
from tessera.sources.tables import SCHEMAS

DATA = f"{DATA_ROOT}/sf0.01"


def test_reviews_come_back_unchanged_and_once(spark, tmp_path):
    when = dt.datetime(2024, 3, 31, 1, 30, 0, 123457)
    texts = ["", None, "a\tb\r\nc\n", 'say "hi" \\n \\', "  two  spaces  ", "été 漢字 🙂   \u0000", "null"]
    rows = [(i, "r", "a", t, 5, "s", t, 0, when, 1, None, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[3]], SCHEMAS["reviews"])
    table.write.parquet(str(tmp_path / "in" / "reviews.parquet"))
    want = sorted(table.distinct().collect(), key=lambda r: r.review_id)
    out = str(tmp_path / "out")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = reviews.review_json_exchange(spark, str(tmp_path / "in"), out)
            assert sorted(got.collect(), key=lambda r: r.review_id) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = glob.glob(f"{out}/*/*.json.gz")
    objects = [json.loads(line) for f in files for line in gzip.open(f, "rt", encoding="utf-8", newline="\n")]
    assert sorted(o["review_id"] for o in objects) == list(range(len(texts)))


def test_new_lines_of_the_last_hour(spark, tmp_path):
    at = lambda minutes: dt.datetime(2024, 1, 1, 12, minutes)
    early = dt.datetime(2024, 1, 1, 11, 30)
    lines = [(early, "old"), (early, "two\r\nparts"), (at(30), "edge"), (at(31), "old"), (at(31), "new\rparts"), (at(59), "new"), (at(59), "New "), (at(40), "")]
    rows = [(i, t.replace(hour=t.hour + (t.hour > 11)), line) for i, (t, line) in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["messages"]).write.parquet(str(tmp_path / "messages.parquet"))
    found = {r.line: r.copies for r in messages.capture_new_lines(spark, str(tmp_path)).collect()}
    assert found == {"new": 2, "New ": 1, "edge": 1}


def test_new_lines_and_daily_series_equal_their_statements(spark):
    for data in (DATA, f"{DATA_ROOT}/odd"):
        same_rows(messages.capture_new_lines(spark, data), data, messages.CAPTURE_NEW_LINES_CHECK)
        same_rows(orders.daily_order_series(spark, data), data, orders.DAILY_ORDER_SERIES_CHECK)


def test_daily_series_has_days_without_orders_and_iso_weeks(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 12, d, 23, 59)
    rows = [(1, 5, 1, 0, day(22)), (1, None, 2, 0, day(22)), (1, 5, 1, 0, day(22)), (2, 5, 1, 0, day(30)), (3, 5, 1, 0, day(30))]
    spark.createDataFrame(rows, SCHEMAS["order_lines"]).write.parquet(str(tmp_path / "order_lines.parquet"))
    found = [tuple(r) for r in orders.daily_order_series(spark, str(tmp_path)).orderBy("day").collect()]
    assert len(found) == 9 and found[0][1:] == (2024, 51, 22, 1, 1, 2, 1.0)
    assert found[6][5:] == (0, 0, 1 / 7) and found[8][1:] == (2025, 1, 30, 2, 2, 2, 2 / 7)
