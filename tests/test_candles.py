"""Candles against reference SQL, plus the candle laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tickyard.operators.candles import candles
from tickyard.plans import candles as jobs


def test_hourly_candles_match_sql(spark, sf001):
    assert_same(jobs.candles_1h(spark, sf001), sf001, jobs.HOURLY_CANDLES_SQL)


def test_five_minute_candles_match_sql(spark, sf001):
    assert_same(jobs.candles_5m(spark, sf001), sf001, jobs.FIVE_MINUTE_CANDLES_SQL)


def test_daily_candles_match_sql(spark, sf001):
    assert_same(jobs.candles_1d(spark, sf001), sf001, jobs.DAILY_CANDLES_SQL)


def test_candles_by_period_match_sql(spark, sf001):
    assert_same(jobs.candles_by_period(spark, sf001), sf001, jobs.CANDLES_BY_PERIOD_SQL)


def test_candles_on_odd_rows_match_sql(spark, odd):
    assert_same(jobs.candles_by_period(spark, odd), odd, jobs.CANDLES_BY_PERIOD_SQL)


def test_golden_candle(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 1)
    rows = [("X", Decimal(p), Decimal(v), t0 + dt.timedelta(seconds=i)) for i, (p, v) in enumerate([(10, 1), (12, 2), (11, 3)])]
    df = spark.createDataFrame(rows, "symbol string, price decimal(28,8), volume decimal(28,8), timestamp timestamp")
    row = candles(df, 60).collect()[0]
    assert (row.open_price, row.close_price, row.high_price, row.low_price) == (10, 11, 12, 10)
    assert abs(row.avg_price - 11) < 1e-12 and row.volume == 6
    assert abs(row.volatility - 0.816496580927726) < 1e-9


def test_tied_open_and_close_take_greatest_price(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 1)
    rows = [("X", Decimal(p), Decimal(1), t0) for p in (3, 5, 4)]
    df = spark.createDataFrame(rows, "symbol string, price decimal(28,8), volume decimal(28,8), timestamp timestamp")
    row = candles(df, 5).collect()[0]
    assert row.open_price == 5 and row.close_price == 5


def test_hour_counts_equal_sum_of_five_minute_counts(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_price_store.parquet")
    hourly = candles(raw, 60, keep_rows=True).select("symbol", "bucket_start", "rows")
    five = (candles(raw, 5, keep_rows=True)
            .groupBy("symbol", F.window("bucket_start", "60 minutes").start.alias("bucket_start"))
            .agg(F.sum("rows").alias("rows")))
    assert hourly.exceptAll(five).count() == 0
    laws = jobs.candles_1h(spark, sf001).where(
        (F.col("low_price") > F.col("open_price")) | (F.col("open_price") > F.col("high_price"))
        | (F.col("low_price") > F.col("close_price")) | (F.col("close_price") > F.col("high_price")))
    assert laws.count() == 0
