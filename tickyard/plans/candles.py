"""Candle jobs over the analytical raw price table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickyard.constants import BAR_PERIODS
from tickyard.operators.candles import CANDLE_COLUMNS, candles, candles_for_periods
from tickyard.session import run_dir, use_utc
from tickyard.sources.tables import read_back, read_table, write_by_month


def _candles_job(spark: SparkSession, folder: str, minutes: int, out_dir: str | None) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, folder, "raw_price_store").select("symbol", "price", "volume", "timestamp")
    bars = candles(raw, minutes)
    path = out_dir or run_dir(spark, f"candles_{minutes}m")
    write_by_month(bars, path, ts_col="bucket_start", mode="overwrite")
    return read_back(spark, path, CANDLE_COLUMNS)


def candles_5m(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """True 5-minute candles per symbol, written to a month-partitioned bar table."""
    return _candles_job(spark, folder, 5, out_dir)


def candles_1h(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """True hourly candles per symbol, written to a month-partitioned bar table."""
    return _candles_job(spark, folder, 60, out_dir)


def candles_1d(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """True daily (UTC) candles per symbol, written to a month-partitioned bar table."""
    return _candles_job(spark, folder, 1440, out_dir)


def candles_by_period(spark: SparkSession, folder: str, periods: Iterable[int] = BAR_PERIODS) -> DataFrame:
    """Candles for every accepted period, built in one aggregation."""
    use_utc(spark)
    raw = read_table(spark, folder, "raw_price_store").select("symbol", "price", "volume", "timestamp")
    return candles_for_periods(raw, periods)


# Reference SQL (DuckDB, tables as views under their names) of the hourly candles.
HOURLY_CANDLES_SQL = """
SELECT symbol,
       to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS bucket_start,
       CAST(60 AS BIGINT) AS period_minutes,
       first(price ORDER BY "timestamp" ASC, price DESC) AS open_price,
       first(price ORDER BY "timestamp" DESC, price DESC) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price,
       avg(CAST(price AS DOUBLE)) AS avg_price,
       CAST(sum(volume) AS DECIMAL(28,8)) AS volume,
       coalesce(stddev_pop(CAST(price AS DOUBLE)), 0) AS volatility
FROM raw_price_store
GROUP BY 1, 2
"""

# Reference SQL of the 5-minute candles.
FIVE_MINUTE_CANDLES_SQL = HOURLY_CANDLES_SQL.replace("3600000000) * 3600", "300000000) * 300").replace(
    "CAST(60 AS BIGINT)", "CAST(5 AS BIGINT)")

# Reference SQL of the daily candles.
DAILY_CANDLES_SQL = HOURLY_CANDLES_SQL.replace("3600000000) * 3600", "86400000000) * 86400").replace(
    "CAST(60 AS BIGINT)", "CAST(1440 AS BIGINT)")

# Reference SQL of the candles for all seven periods.
CANDLES_BY_PERIOD_SQL = """
SELECT symbol, p AS period_minutes,
       to_timestamp(floor(epoch_us("timestamp") / (p * 60000000)) * p * 60) AS bucket_start,
       first(price ORDER BY "timestamp" ASC, price DESC) AS open_price,
       first(price ORDER BY "timestamp" DESC, price DESC) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price,
       avg(CAST(price AS DOUBLE)) AS avg_price,
       CAST(sum(volume) AS DECIMAL(28,8)) AS volume,
       coalesce(stddev_pop(CAST(price AS DOUBLE)), 0) AS volatility
FROM raw_price_store, (SELECT unnest([1, 5, 15, 30, 60, 240, 1440]::BIGINT[]) AS p)
GROUP BY 1, 2, 3
"""
