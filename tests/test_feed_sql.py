"""Feed and frame jobs against independent DuckDB SQL (JSON functions), on regular and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tickyard.plans import backfill
from tickyard.streaming import serving


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_backfill_indicators_match_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(backfill.backfill_indicators(spark, folder), folder, backfill.BACKFILL_INDICATORS_SQL)


SERVING = [
    (serving.serving_price_load, serving.SERVING_PRICE_LOAD_SQL),
    (serving.serving_indicator_load, serving.SERVING_INDICATOR_LOAD_SQL),
    (serving.serving_anomaly_load, serving.SERVING_ANOMALY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", SERVING, ids=[c[0].__name__ for c in SERVING])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_serving_loads_match_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), folder, sql)
