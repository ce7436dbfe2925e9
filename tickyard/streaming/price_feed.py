"""The whole price feed as one job: land ticks once, then publish indicators and alerts from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.constants import PRICE_MOVEMENT, PRICE_TOPIC, VOLATILITY_SPIKE, VOLUME_SPIKE
from tickyard.plans.feed import TICKS_SQL
from tickyard.sources.feed import read_feed_stream
from tickyard.streaming.alerts import STREAM_ALERTS_SQL, alert_runs, published_alerts
from tickyard.streaming.indicators import CLOSED_WINDOW_INDICATORS_SQL, indicator_run, published_indicators
from tickyard.streaming.landing import land_ticks, landed_ticks
from tickyard.streaming.runner import StreamDirs, run_all_available, stream_dirs


def run_price_feed(feed: DataFrame, dirs: StreamDirs) -> None:
    """Process what ``feed``, any stream with the columns of the feed table, has available now.

    The topic is parsed once. Indicators, change alerts and volume spikes are
    streams of their own over the landed ticks, so one that stops or lags never
    holds up the others, and each goes on from its own checkpoint.
    """
    spark = feed.sparkSession
    land_ticks(feed, dirs)
    run_all_available([indicator_run(spark, dirs), *alert_runs(spark, dirs)])


def feed_report(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """Ticks, alerts of each kind and indicator records per symbol, over all runs so far."""
    ticks = landed_ticks(spark, dirs).select("symbol", F.lit("ticks").alias("kind"))
    records = published_indicators(spark, dirs).select("symbol", F.lit("indicators").alias("kind"))
    alerts = published_alerts(spark, dirs).select("symbol", F.col("alert_type").alias("kind"))
    kinds = {"ticks": "ticks", "volatility_alerts": VOLATILITY_SPIKE, "movement_alerts": PRICE_MOVEMENT,
             "indicator_records": "indicators", "volume_alerts": VOLUME_SPIKE}
    counts = [F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()]
    return ticks.unionByName(records).unionByName(alerts).groupBy("symbol").agg(*counts)


def price_feed_job(spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
                   start: dt.datetime | str | None = None) -> DataFrame:
    """Streaming job: the price topic of ``folder`` through landing, indicators and alerts; counts per symbol.

    A backlog can be landed in micro-batches of ``max_files_per_trigger`` files, and
    messages that arrived before ``start`` can be left out.
    """
    dirs = stream_dirs(spark, "price_feed", out_dir)
    run_price_feed(read_feed_stream(spark, folder, [PRICE_TOPIC], max_files_per_trigger, start), dirs)
    return feed_report(spark, dirs)


# Reference SQL (DuckDB) of one run over the capture.
PRICE_FEED_SQL = (
    "WITH ticks AS (" + TICKS_SQL + " SELECT symbol FROM t), alerts AS (" + STREAM_ALERTS_SQL + "), records AS ("
    + CLOSED_WINDOW_INDICATORS_SQL + """),
k AS (SELECT symbol, 'ticks' AS kind FROM ticks UNION ALL SELECT symbol, alert_type FROM alerts
      UNION ALL SELECT symbol, 'indicators' FROM records)
SELECT symbol, count(*) FILTER (WHERE kind = 'ticks') AS ticks,
       count(*) FILTER (WHERE kind = 'VOLATILITY_SPIKE') AS volatility_alerts,
       count(*) FILTER (WHERE kind = 'PRICE_MOVEMENT') AS movement_alerts,
       count(*) FILTER (WHERE kind = 'indicators') AS indicator_records,
       count(*) FILTER (WHERE kind = 'VOLUME_SPIKE') AS volume_alerts
FROM k GROUP BY symbol
"""
)
