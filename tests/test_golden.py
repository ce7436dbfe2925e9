"""Golden cases on small hand-made feed rows (payloads, including malformed ones, are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickyard.functions.epoch import epoch_to_ts
from tickyard.functions.symbols import clean_symbol_list
from tickyard.operators import loaders
from tickyard.operators.upsert import upsert

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FEED = "topic string, kafka_partition int, kafka_offset long, msg_key string, payload string, ingest_ts timestamp"


def _feed(spark, topic, payloads):
    return spark.createDataFrame([(topic, 0, i, "k", p, T0) for i, p in enumerate(payloads)], FEED)


def test_epoch_units(spark):
    df = spark.createDataFrame([(1704067200.0,), (1704067200000.0,), (0.0,), (None,)], "v double")
    got = [r.t for r in df.select(epoch_to_ts(F.col("v"), F.lit(T0 + dt.timedelta(days=1))).alias("t")).collect()]
    day = dt.datetime(2024, 1, 1)
    assert [g.replace(tzinfo=None) for g in got] == [day, day, day + dt.timedelta(days=1), day + dt.timedelta(days=1)]


def test_symbol_list_cleaning():
    assert clean_symbol_list([" btcusdt ", "ab", "BTC-USD"]) == ["BTCUSDT"]
    assert clean_symbol_list(["ab"]) == []
    assert clean_symbol_list(None) is None


def test_serving_price_rows_zero_change_is_null_and_zero_price_rejected(spark):
    payloads = ['{"symbol":"X","price":5,"price_change":0,"volume":0,"timestamp":1704067200000}',
                '{"symbol":"X","price":0,"timestamp":1704067200000}',
                '{"symbol":"ABCDEFGHIJKLMNOPQRSTU","price":1}',
                '{"symbol":null,"price":"x","volume":-1}']
    rows = {r.kafka_offset: r for r in loaders.serving_price_rows(_feed(spark, "spot-prices", payloads)).collect()}
    assert rows[0].reasons == [] and rows[0].change_24h is None and rows[0].volume is None
    assert rows[0].price == Decimal("5.00000000") and rows[0].high_24h is None and rows[0].low_24h is None
    assert rows[1].reasons == ["price_not_positive"]
    assert rows[2].reasons == ["symbol_too_long"]
    assert rows[3].reasons == ["price_not_numeric", "symbol_null", "volume_negative"]


def test_upsert_last_write_wins_and_keeps_creation(spark):
    cur = spark.createDataFrame([("X", T0, 9, Decimal("1"), T0)], "symbol string, ts timestamp, id long, price decimal(20,8), created_at timestamp")
    later = T0 + dt.timedelta(seconds=5)
    upd = spark.createDataFrame([("X", T0, Decimal("2"), later, 2), ("X", T0, Decimal("3"), later, 1),
                                 ("Y", T0, Decimal("4"), later, 1)],
                                "symbol string, ts timestamp, price decimal(20,8), created_at timestamp, seq int")
    got = {r.symbol: r for r in upsert(cur, upd, ["symbol", "ts"], ["price"], ["seq"], id_col="id").collect()}
    assert got["X"].price == 2 and got["X"].id == 9 and got["X"].created_at.replace(tzinfo=None) == dt.datetime(2024, 1, 1)
    assert got["Y"].price == 4 and got["Y"].id is None


def test_snapshot_trends(spark):
    payloads = ['{"symbol":"abc","current_price":1,"price_change_24h":0,"timestamp":1704067200000}',
                '{"symbol":"abc","current_price":1,"price_change_24h":250,"timestamp":1704067200000}']
    rows = {r.kafka_offset: r for r in loaders.trend_rows(_feed(spark, "spot-market-data", payloads)).collect()}
    assert (rows[0].symbol, rows[0].trend_direction, rows[0].strength) == ("ABC", "down", 0.0)
    assert (rows[1].trend_direction, rows[1].strength, rows[1].confidence) == ("up", 1.0, 0.8)
    assert rows[1].end_time - rows[1].start_time == dt.timedelta(hours=1)


def test_alert_trends(spark):
    payloads = ['{"symbol":"X","alert_type":"VOLATILITY_SPIKE","price_change":30}',
                '{"symbol":"X","alert_type":"VOLATILITY_SPIKE","price_change":-3}',
                '{"symbol":"X","alert_type":"VOLUME_SPIKE","volume":5}']
    rows = {r.kafka_offset: r for r in loaders.trend_rows(_feed(spark, "market-anomalies", payloads)).collect()}
    assert [(rows[i].trend_direction, rows[i].strength) for i in range(3)] == [
        ("bullish", 1.0), ("bearish", 0.3), ("sideways", 0.0)]
    assert all(r.confidence == 0.7 and r.volume is None for r in rows.values())
