"""History backfill, streamed aggregates and rollups: reference SQL, repeated runs and late ticks."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_same
from tickyard.plans import history, store
from tickyard.sources.tables import FEED_SCHEMA
from tickyard.streaming import aggregates

JOBS = [
    (history.analytical_history_backfill, history.HISTORY_BACKFILL_SQL),
    (aggregates.price_aggregates_stream, aggregates.STREAMED_AGGREGATES_SQL),
    (store.indicator_fact_rollup, store.INDICATOR_FACT_ROLLUP_SQL),
    (store.alert_rate_by_symbol, store.ALERT_RATE_SQL),
]
JUNE, JULY = dt.datetime(2025, 6, 2, 12), dt.datetime(2025, 7, 2, 12)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), folder, sql)


def test_second_backfill_appends_nothing(spark, sf0001, tmp_path):
    first = history.analytical_history_backfill(spark, sf0001, out_dir=f"{tmp_path}/out")
    assert first.count() > 0
    for name in history.HISTORY:
        table = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert table.count() == first.where(f"target = '{name}'").count()
        assert table.drop("month").columns == spark.read.parquet(f"{sf0001}/{name}.parquet").columns
    assert history.analytical_history_backfill(spark, sf0001, out_dir=f"{tmp_path}/out").count() == 0


def test_late_ticks_change_only_their_month(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"

    def send(first: int, *ticks: tuple) -> None:
        rows = []
        for n, (at, price) in enumerate(ticks, first):
            payload = json.dumps({"symbol": "A", "price": price, "volume": 2, "timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)})
            rows.append((n, "spot-prices", 0, n, None, payload, JULY))
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{folder}/feed_records.parquet")

    def run() -> dict:
        found = aggregates.price_aggregates_stream(spark, folder, out_dir=out).collect()
        return {r.window_start: (float(r.avg_price), float(r.total_volume), float(r.price_change)) for r in found}

    send(0, (JUNE, 10), (JUNE + dt.timedelta(minutes=9), 20), (JULY, 5))
    assert run() == {JUNE: (15, 4, 100), JULY: (5, 2, 0)}
    send(1, (JUNE + dt.timedelta(minutes=9), 20), (JULY, 5), (JUNE + dt.timedelta(minutes=5), 60), (JUNE - dt.timedelta(minutes=1), 7))  # two copies, two late ticks
    again = run()
    assert again == {JUNE: (30, 6, 100), JULY: (5, 2, 0), JUNE - dt.timedelta(hours=1): (7, 2, 0)}
    months = spark.read.parquet(f"{out}/aggregates").groupBy("month").agg({"version": "max"}).collect()
    assert {month: version > 0 for month, version in months} == {202506: True, 202507: False}
    assert run() == again
