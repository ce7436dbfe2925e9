"""Physical-plan checks: everything stays in the JVM, and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from tickyard.operators.upsert import number_new_rows
from tickyard.plans import backfill
from tickyard.plans import candles, store
from tickyard.sources.feed import with_payload

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Plans print scan metadata (read schema, pushed filters) in full while these tests inspect them."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 backfill.backfill_alerts, store.symbol_dashboard,
                                 store.market_summary, candles.candles_by_period])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_time_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(store.price_history(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp,", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,BTCUSDT\)", plan)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "created_at" not in schema


def test_candles_read_only_needed_columns_and_aggregate_raw_rows_once(spark, sf001):
    plan = _plan(candles.candles_by_period(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert schema == "struct<symbol:string,price:decimal(28,8),volume:decimal(28,8),timestamp:timestamp>"
    # One shuffle for the minutes of raw rows, and one of these minutes for all longer periods.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_numbering_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("if(id < 40, id, null) AS id", "id AS key").mapInArrow(count, "id long, key long")
    numbered = number_new_rows(rows, "id", spark.range(40), ["key"])
    assert sorted(tuple(r) for r in numbered.collect()) == [(n, n) for n in range(100)]
    assert computed.value == 100


def test_fields_read_once_equal_direct_access(spark):
    values = ["1", "-2.5e3", '"7"', '" 8 "', '"1.5d"', '"NaN"', '"x"', '""', "null", "true", "[1]", "{}", "1e40", "123456789012.123456789"]
    payloads = [f'{{"a": {value}}}' for value in values] + ["{}", "[1]", "junk", None]
    feed = spark.createDataFrame([(text,) for text in payloads], "payload string")

    def access(rows, payload):
        found = [payload.present("a"), payload.absent("a"), payload.is_null("a"), payload.text_of("a"), payload.number("a"),
                 payload.decimal("a", 20, 8), payload.non_numeric("a"), payload.null_or_non_numeric("a")]
        return [tuple(r) for r in rows.select("payload", *found).collect()]

    assert access(*with_payload(feed, "a")) == access(*with_payload(feed))
