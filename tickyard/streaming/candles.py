"""Candle views kept up to date as raw price rows arrive.

Each micro-batch reduces its rows to one-minute partial candles and merges them
into the stored ones of the same months. The views of these months are then
written anew from the minutes; other months are neither read nor written. Late
rows count however late they are, and no bucket is held in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.operators.candles import PARTIAL_SCHEMA, merge_partials, partial_candles, roll_up
from tickyard.session import shared_dir
from tickyard.sources.tables import RAW_PRICE_SCHEMA, read_table_stream, write_by_month
from tickyard.sources.versions import merge_into_months, read_versions, version_path
from tickyard.streaming.runner import run_available, stream_dirs

VIEW_PERIODS = (5, 60, 1440)
CANDLE_VIEW_COLUMNS = ["symbol", "period_minutes", "bucket_start", "open_price", "close_price", "high_price",
                       "low_price", "avg_price", "volume", "volatility"]
KEY = ["symbol", "period_minutes", "bucket_start"]
VIEW_SCHEMA = ("symbol string, period_minutes long, bucket_start timestamp, open_price decimal(28,8), close_price decimal(28,8), "
               "high_price decimal(28,8), low_price decimal(28,8), avg_price double, volume decimal(28,8), volatility double")


def candle_views_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep 5-minute, hourly and daily candles over the raw price table as rows arrive."""
    dirs = stream_dirs(spark, "candle_views", out_dir)
    prices = read_table_stream(spark, folder, "raw_price_store", RAW_PRICE_SCHEMA)
    minutes, views = dirs.table("minutes"), dirs.table("candles")

    def merge(batch: DataFrame, batch_id: int) -> None:
        months = merge_into_months(partial_candles(batch), minutes, PARTIAL_SCHEMA, batch_id, merge_partials, "bucket_start")
        if months:
            changed = read_versions(spark, minutes, PARTIAL_SCHEMA, batch_id + 1).where(F.col("month").isin(months))
            write_by_month(roll_up(changed.drop("version", "month"), VIEW_PERIODS), version_path(views, batch_id), ts_col="bucket_start", mode="overwrite")

    shared_dir(spark)
    run_available(prices.writeStream.foreachBatch(merge), dirs.checkpoint("candles"))
    return read_versions(spark, views, VIEW_SCHEMA).select(*CANDLE_VIEW_COLUMNS)


# Reference SQL (DuckDB) of the final candle views: true candles of 5, 60 and 1440 minutes.
CANDLE_VIEWS_SQL = """
SELECT symbol, p AS period_minutes,
       to_timestamp(floor(epoch_us("timestamp") / (p * 60000000)) * p * 60) AS bucket_start,
       first(price ORDER BY "timestamp" ASC, price DESC) AS open_price,
       first(price ORDER BY "timestamp" DESC, price DESC) AS close_price,
       max(price) AS high_price, min(price) AS low_price, avg(CAST(price AS DOUBLE)) AS avg_price,
       CAST(sum(volume) AS DECIMAL(28,8)) AS volume, coalesce(stddev_pop(CAST(price AS DOUBLE)), 0) AS volatility
FROM raw_price_store, (SELECT unnest([5, 60, 1440]::BIGINT[]) AS p)
GROUP BY 1, 2, 3
"""
