import pytest
from conftest import DATA_ROOT
from oracle import same_rows

from tessera.plans import complaints as cp

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]

CASES = [
    (cp.complaint_record_cleaning, cp.COMPLAINT_RECORD_CLEANING_CHECK),
    (cp.complaint_missing_profile, cp.COMPLAINT_MISSING_PROFILE_CHECK),
    (cp.complaint_duplicate_profile, cp.COMPLAINT_DUPLICATE_PROFILE_CHECK),
    (cp.complaint_sparse_columns, cp.COMPLAINT_SPARSE_COLUMNS_CHECK),
    (cp.complaint_complete_rows, cp.COMPLAINT_COMPLETE_ROWS_CHECK),
]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data_dir):
    same_rows(job(spark, data_dir), data_dir, sql)


def test_row_ids_unique_one_per_row(spark, sf001):
    ids = cp.complaint_row_ids(spark, sf001)
    assert ids.count() == cp.complaints(spark, sf001).count()
    assert ids.select("row_id").distinct().count() == ids.count()


def test_sparse_columns_output_table(spark, tmp_path):
    from pyspark.sql import Row

    # Made-up rows: one column is NULL in 3 of 4 rows, above the 0.7 limit.
    df = spark.createDataFrame([Row(a=1, b=None), Row(a=2, b=None), Row(a=3, b=None), Row(a=4, b="x")])
    from tessera.operators.quality import sparse_columns

    report, dropped = sparse_columns(df, 0.7)
    assert dropped == ["b"]
    assert {r.column_name: r.dropped for r in report.collect()} == {"a": False, "b": True}
