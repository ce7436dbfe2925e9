"""Indicator stream: 20-second event-time windows per symbol, published as indicator records.

The landed ticks are grouped by Spark's own event-time windows. A window is
published once, when the watermark passes its end, and then leaves the state;
ticks that arrive later are dropped from it. What a window holds is what one
symbol sends in its few seconds; for long windows, or to include late ticks, use
the batch job ``plans.backfill.backfill_indicators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.constants import INDICATOR_TOPIC, INDICATOR_WINDOW, PRICE_TOPIC, WATERMARK_DELAY
from tickyard.functions.indicators import indicators_from_prices
from tickyard.operators.indicators import INDICATOR_COLUMNS
from tickyard.plans.backfill import BACKFILL_INDICATORS_SQL
from tickyard.plans.feed import TICKS_SQL
from tickyard.sources.feed import read_feed_stream
from tickyard.streaming.landing import land_ticks, landed_tick_stream
from tickyard.streaming.runner import StreamDirs, StreamRun, run_all_available, stream_dirs

INDICATOR_SCHEMA = ("symbol string, sma double, ema double, rsi double, macd double, bollinger_upper double, "
                    "bollinger_lower double, current_price double, price_count bigint, window_start bigint, "
                    "window_end bigint, processed_at bigint")


def indicator_records(ticks: DataFrame, size: str = INDICATOR_WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Indicators of each window that the watermark has closed, from a stream of landed ticks."""
    entry = F.struct("timestamp", "kafka_partition", "kafka_offset", "price")
    windows = ticks.withWatermark("event_ts", delay).groupBy("symbol", F.window("event_ts", size).alias("w")).agg(
        F.sort_array(F.collect_list(F.when(F.col("price") > 0, entry))).alias("entries"),
        F.min("timestamp").alias("window_start"), F.max("timestamp").alias("window_end"))
    prices = windows.where(F.size("entries") > 0).select(
        "symbol", F.col("entries.price").alias("prices"), "window_start", "window_end", F.unix_millis("w.end").alias("processed_at"))
    values = indicators_from_prices(F.col("prices"))
    return prices.select("symbol", *[value.alias(name) for name, value in values.items()],
                         "window_start", "window_end", "processed_at").select(*INDICATOR_COLUMNS)


def indicator_run(spark: SparkSession, dirs: StreamDirs) -> StreamRun:
    """Publishes the records of landed ticks as JSON in the indicator topic folder."""
    records = indicator_records(landed_tick_stream(spark, dirs))
    return StreamRun(records.writeStream.format("json").option("path", dirs.table(INDICATOR_TOPIC)), dirs.checkpoint("indicators"))


def published_indicators(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return spark.read.schema(INDICATOR_SCHEMA).json(dirs.table(INDICATOR_TOPIC))


def tick_indicator_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: price topic -> 20 s windows per symbol -> indicator records (JSON) in the indicator topic folder."""
    dirs = stream_dirs(spark, "tick_indicators", out_dir)
    land_ticks(read_feed_stream(spark, folder, [PRICE_TOPIC]), dirs)
    run_all_available([indicator_run(spark, dirs)])
    return published_indicators(spark, dirs)


# Reference SQL (DuckDB) of one run over the capture: the windows closed by the 500 ms watermark.
CLOSED_WINDOW_INDICATORS_SQL = (
    "SELECT * FROM (" + BACKFILL_INDICATORS_SQL + ") WHERE processed_at <= "
    "(SELECT max(\"timestamp\") FROM (" + TICKS_SQL + " SELECT * FROM t)) - 500"
)
