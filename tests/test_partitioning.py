"""The same input laid out differently (more files, shuffled rows) gives the same answers."""

import pytest
from conftest import DATA_ROOT
from pyspark.sql import functions as F

from tessera.plans import flights as fl
from tessera.plans import reviews as rv
from tessera.sources.tables import load

DATA = f"{DATA_ROOT}/sf0.01"
JOBS = [fl.flight_sample, fl.flight_split_profile, fl.delay_by_month_dest, fl.busiest_route_per_origin,
        fl.delay_box_summary, fl.delay_deciles_approx, rv.reviewer_rating_lists, rv.review_tf_idf]


@pytest.fixture(scope="module")
def reshuffled(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("reshuffled")
    for name in ("flights", "airports", "reviews"):
        df = load(spark, DATA, name)
        df.orderBy(F.rand(7)).repartition(13).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_after_repartition(spark, reshuffled, job):
    assert _rows(job(spark, reshuffled)) == _rows(job(spark, DATA))
