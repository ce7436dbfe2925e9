"""Serving price aggregates that stay current while ticks arrive.

A window is kept as sums, extremes and its first and last price, which merge in
any order. Each micro-batch reduces its new ticks to such partial windows and
merges them into the stored ones of the same months, so late ticks always count
and no window waits for a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.constants import PRICE_TOPIC
from tickyard.functions.intervals import interval_ms
from tickyard.plans.feed import TICKS_SQL
from tickyard.plans.maintenance import AGGREGATE_COLUMNS
from tickyard.session import shared_dir
from tickyard.sources.feed import read_feed_stream
from tickyard.sources.versions import merge_into_months, read_versions
from tickyard.streaming.landing import land_ticks, landed_tick_stream
from tickyard.streaming.runner import StreamDirs, run_available, stream_dirs

KEY = ["symbol", "window_start", "window_end"]
_END = "struct<event_ts: timestamp, kafka_partition: int, kafka_offset: long, price: decimal(20,8)>"
PARTIAL_SCHEMA = ("symbol string, window_start timestamp, window_end timestamp, ticks long, price_sum decimal(38,8), "
                  f"volume_sum decimal(38,8), min_price decimal(20,8), max_price decimal(20,8), first {_END}, last {_END}")


def partial_windows(ticks: DataFrame, size: str) -> DataFrame:
    """Ticks reduced to one mergeable row per symbol and window; values that the serving table forbids are left out."""
    length = interval_ms(size)
    start = F.floor(F.unix_millis("event_ts") / F.lit(length)).cast("long") * length
    exact = lambda name: F.col(name).try_cast("decimal(20,8)").alias(name)
    rows = ticks.select("symbol", "event_ts", "kafka_partition", "kafka_offset", exact("price"), exact("volume"),
                        F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + length).alias("window_end"))
    rows = rows.where((F.col("price") > 0) & (F.col("volume") >= 0))
    end = F.struct("event_ts", "kafka_partition", "kafka_offset", "price")
    total = lambda name: F.sum(name).cast("decimal(38,8)").alias(f"{name}_sum")
    return rows.groupBy(*KEY).agg(F.count("*").alias("ticks"), total("price"), total("volume"), F.min("price").alias("min_price"),
                                  F.max("price").alias("max_price"), F.min(end).alias("first"), F.max(end).alias("last"))


def merged_windows(partials: DataFrame) -> DataFrame:
    """One partial row per window from any number of them."""
    add = lambda name: F.sum(name).cast("decimal(38,8)").alias(name)
    return partials.groupBy(*KEY).agg(F.sum("ticks").alias("ticks"), add("price_sum"), add("volume_sum"), F.min("min_price").alias("min_price"),
                                      F.max("max_price").alias("max_price"), F.min("first").alias("first"), F.max("last").alias("last"))


def finished_windows(partials: DataFrame) -> DataFrame:
    """The serving aggregates that merged partial windows stand for."""
    first, last = F.col("first.price"), F.col("last.price")
    volume = F.when(F.col("volume_sum") > 0, F.col("volume_sum"))
    return partials.select(
        "symbol", F.round(F.col("price_sum") / F.col("ticks"), 8).try_cast("decimal(20,8)").alias("avg_price"), "min_price", "max_price",
        volume.try_cast("decimal(20,8)").alias("total_volume"),
        F.round((last - first).cast("double") / first.cast("double") * 100, 4).try_cast("decimal(10,4)").alias("price_change"),
        "window_start", "window_end").select(*AGGREGATE_COLUMNS)


def aggregate_ticks(spark: SparkSession, dirs: StreamDirs, size: str) -> None:
    """Merge the landed ticks that have arrived since the last run into the aggregate table."""
    table = dirs.table("aggregates")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_months(partial_windows(batch, size), table, PARTIAL_SCHEMA, batch_id, merged_windows, "window_start")

    shared_dir(spark)
    run_available(landed_tick_stream(spark, dirs).writeStream.foreachBatch(merge), dirs.checkpoint("aggregates"))


def price_aggregates_stream(spark: SparkSession, folder: str, size: str = "1 hour", out_dir: str | None = None) -> DataFrame:
    """Keep average, least and greatest price, volume and change per symbol and window up to date from the price topic."""
    dirs = stream_dirs(spark, "aggregates", out_dir)
    land_ticks(read_feed_stream(spark, folder, [PRICE_TOPIC]), dirs)
    aggregate_ticks(spark, dirs, size)
    return finished_windows(read_versions(spark, dirs.table("aggregates"), PARTIAL_SCHEMA))


# Reference SQL (DuckDB) of the hourly aggregates over all captured ticks.
STREAMED_AGGREGATES_SQL = TICKS_SQL + """,
d AS (SELECT symbol, "timestamp" AS ms, kafka_partition, kafka_offset, TRY_CAST(price AS DECIMAL(20,8)) AS price,
             TRY_CAST(volume AS DECIMAL(20,8)) AS volume, CAST(floor("timestamp" / 3600000) AS BIGINT) AS w FROM t),
g AS (SELECT symbol, w, sum(CAST(price * 100000000 AS HUGEINT)) AS s, count(*) AS n, min(price) AS min_price, max(price) AS max_price, sum(volume) AS v,
             arg_min(price, (ms, kafka_partition, kafka_offset)) AS a, arg_max(price, (ms, kafka_partition, kafka_offset)) AS b
      FROM d WHERE price > 0 AND volume >= 0 GROUP BY symbol, w)
SELECT symbol, CAST((2 * s + n) // (2 * n) AS DECIMAL(20,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS avg_price, min_price, max_price,
       TRY_CAST(CASE WHEN v > 0 THEN v END AS DECIMAL(20,8)) AS total_volume,
       TRY_CAST(round((b - a)::DOUBLE / a::DOUBLE * 100, 4) AS DECIMAL(10,4)) AS price_change,
       make_timestamp(w * 3600000000) AS window_start, make_timestamp((w + 1) * 3600000000) AS window_end
FROM g
"""
