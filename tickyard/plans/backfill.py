"""Batch recomputation of indicators and alerts over the whole captured price topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickyard.constants import PRICE_TOPIC
from tickyard.operators.alerts import alerts
from tickyard.plans.feed import TICKS_SQL
from tickyard.operators.indicators import windowed_indicators
from tickyard.operators.ticks import ticks_from_feed
from tickyard.session import shared_dir, use_utc
from tickyard.sources.feed import read_feed


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid unique ticks; all alert and indicator branches share their scan, parse and shuffle."""
    use_utc(spark)
    shared_dir(spark)
    return ticks_from_feed(read_feed(spark, folder, [PRICE_TOPIC])).select(
        "kafka_partition", "kafka_offset", "symbol", "price", "price_change", "volume", "timestamp")


def backfill_indicators(spark: SparkSession, folder: str, size: str | int = "20 seconds") -> DataFrame:
    """Indicators per symbol and epoch-aligned window of any size, over every captured tick."""
    return windowed_indicators(_ticks(spark, folder), size)


def backfill_alerts(spark: SparkSession, folder: str, volume_window: str | int = "30 seconds") -> DataFrame:
    """Volatility, price-movement and volume-spike alerts over every captured tick, none lost to lateness."""
    return alerts(_ticks(spark, folder), volume_window)


# Reference SQL (DuckDB) of the 20-second indicator backfill; the EMA is the sequential fold (list_reduce).
BACKFILL_INDICATORS_SQL = TICKS_SQL + """,
w AS (
  SELECT symbol, CAST(floor("timestamp" / 20000) AS BIGINT) AS win,
         list(price ORDER BY "timestamp", kafka_partition, kafka_offset) FILTER (WHERE price > 0) AS p,
         min("timestamp") AS window_start, max("timestamp") AS window_end
  FROM t GROUP BY 1, 2),
n AS (SELECT *, len(p) AS n, least(14, len(p)) AS k FROM w WHERE len(p) > 0),
s AS (SELECT *, p[n - k + 1:n] AS tail, 2.0 / (k + 1) AS a,
             list_transform(range(1, 15), lambda i: p[i + 1] - p[i]) AS d FROM n)
SELECT symbol, list_avg(tail) AS sma,
       list_reduce(p, lambda e, x: x * a + e * (1 - a)) AS ema,
       CASE WHEN n <= 14 THEN 50.0
            WHEN list_sum(list_transform(d, lambda x: greatest(-x, 0))) = 0 THEN 100.0
            ELSE 100 - 100 / (1 + list_sum(list_transform(d, lambda x: greatest(x, 0))) / 14
                                  / (list_sum(list_transform(d, lambda x: greatest(-x, 0))) / 14)) END AS rsi,
       CASE WHEN n < 26 THEN 0.0
            ELSE list_reduce(p, lambda e, x: x * (2.0 / 13) + e * (1 - 2.0 / 13))
               - list_reduce(p, lambda e, x: x * (2.0 / 27) + e * (1 - 2.0 / 27)) END AS macd,
       list_avg(tail) + 2 * list_aggregate(tail, 'stddev_pop') AS bollinger_upper,
       list_avg(tail) - 2 * list_aggregate(tail, 'stddev_pop') AS bollinger_lower,
       p[n] AS current_price, CAST(n AS BIGINT) AS price_count, window_start, window_end,
       (win + 1) * 20000 AS processed_at
FROM s
"""
