"""Odd messages, uneven partitions and repeated runs, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickyard.constants import PRICE_TOPIC
from tickyard.operators.candles import partial_candles, roll_up
from tickyard.operators.frames import binance_ticks, coinbase_ticks
from tickyard.plans import candles, maintenance
from tickyard.sources.tables import FEED_SCHEMA

NOON = dt.datetime(2025, 6, 2, 12)


def tick(**fields) -> str:
    return json.dumps({"symbol": "BTCUSDT", "price": 1.5, "timestamp": 1748865600000} | fields)


def messages(spark, payloads, partition=0, at=NOON):
    rows = [(n, PRICE_TOPIC, partition, n, None, payload, at) for n, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_frames_with_odd_times(spark):
    ticker = {"s": "A", "c": 1, "P": 1, "v": 1, "h": 1, "l": 1}
    frames = [("binance", ticker | {"E": e}) for e in (5, 1e30, 1.5)]
    frames += [("coinbase", {"type": "ticker", "product_id": "A/B-USD", "price": "1", "time": t}) for t in ("12:30", "2025", "2025-06-02T12:00:00.5Z")]
    rows = [(n, venue, NOON, json.dumps(body)) for n, (venue, body) in enumerate(frames)]
    frames = spark.createDataFrame(rows, "frame_id long, venue string, received_at timestamp, body string")
    assert [(r.frame_id, r.timestamp) for r in binance_ticks(frames).collect()] == [(0, 5)]
    assert [(r.frame_id, r.symbol, r.timestamp % 1000) for r in coinbase_ticks(frames).collect()] == [(5, "A/BUSD", 500)]


def test_constant_price_has_no_volatility(spark):
    price = spark.range(30).select(
        F.lit("BTCUSDT").alias("symbol"), F.lit("104523.37").cast("decimal(28,8)").alias("price"),
        F.lit(1).cast("decimal(28,8)").alias("volume"), F.lit(NOON).alias("timestamp"), "id")
    parts = partial_candles(price.where("id < 7")).union(partial_candles(price.where("id >= 7")))
    assert {round(r.volatility, 9) for r in roll_up(parts, [5, 60]).collect()} == {0.0}


@pytest.mark.parametrize("job", [candles.candles_1h])
def test_second_run_changes_nothing(spark, sf0001, tmp_path, job):
    first = job(spark, sf0001, out_dir=f"{tmp_path}/table").count()
    assert job(spark, sf0001, out_dir=f"{tmp_path}/table").count() == first


def test_aggregate_table_is_updated_in_place(spark, sf0001, tmp_path):
    first = maintenance.price_aggregates(spark, sf0001, size="2 hours", table_dir=f"{tmp_path}/table").count()
    assert maintenance.price_aggregates(spark, sf0001, size="2 hours", table_dir=f"{tmp_path}/table").count() == first
