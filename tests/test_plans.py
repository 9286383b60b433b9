"""Physical plans: relational jobs stay in the JVM, filters and projections reach the scan."""

import pytest
from conftest import DATA_ROOT

from tessera.plans import complaints, flights, messages, reviews

DATA = f"{DATA_ROOT}/sf0.01"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(flights.flight_selection(spark, DATA))
    assert "PushedFilters: [IsNotNull(distance), GreaterThanOrEqual(distance,500), LessThanOrEqual(distance,1000)" in plan
    assert "ReadSchema: struct<flight_id:bigint,carrier:string,tailnum:string,distance:int>" in plan


def test_lookup_is_broadcast_after_size_check(spark):
    plan = _plan(flights.flight_airport_enrich(spark, DATA))
    assert "BroadcastHashJoin" in plan
