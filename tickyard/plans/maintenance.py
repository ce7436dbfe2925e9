"""Serving-table maintenance: aggregates, source failover, log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.functions.intervals import interval_ms
from tickyard.operators.candles import bucket_start
from tickyard.operators.upsert import upsert
from tickyard.session import run_dir, shared_dir, use_utc
from tickyard.sources.tables import path_exists, read_table, write_by_month

AGGREGATE_COLUMNS = ["symbol", "avg_price", "min_price", "max_price", "total_volume", "price_change",
                     "window_start", "window_end"]
AGGREGATE_KEYS = ["symbol", "window_start", "window_end"]


def window_aggregates(prices: DataFrame, minutes: int = 60) -> DataFrame:
    """Average, min, max price, total volume and open-to-close percent change per symbol and window."""
    key = F.struct("timestamp", "id")
    start = bucket_start(F.col("timestamp"), minutes)
    agg = prices.groupBy("symbol", start.alias("window_start")).agg(
        F.avg("price").alias("_avg"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("volume").alias("_volume"),
        F.min_by("price", key).alias("_open"),
        F.max_by("price", key).alias("_close"),
    )
    change = F.try_divide(F.col("_close") - F.col("_open"), F.col("_open")) * 100
    return agg.select(
        "symbol",
        F.round("_avg", 8).try_cast("decimal(20,8)").alias("avg_price"),
        "min_price", "max_price",
        F.col("_volume").try_cast("decimal(20,8)").alias("total_volume"),
        F.round(change, 4).try_cast("decimal(10,4)").alias("price_change"),
        "window_start",
        (F.col("window_start") + F.expr(f"make_dt_interval(0, 0, {int(minutes)}, 0)")).alias("window_end"),
    )


def merge_aggregates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace earlier values on ``(symbol, window_start, window_end)``; keep other rows."""
    kept = current.join(updates.select(*AGGREGATE_KEYS), AGGREGATE_KEYS, "left_anti")
    return kept.select(*AGGREGATE_COLUMNS).unionByName(updates.select(*AGGREGATE_COLUMNS))


def price_aggregates(spark: SparkSession, folder: str, size: str = "1 hour", table_dir: str | None = None) -> DataFrame:
    """Fill the serving aggregate table at ``table_dir`` from stored prices.

    The first run creates the table; later ones replace windows that they
    compute anew and keep the others. Only months with new windows are rewritten.
    """
    use_utc(spark)
    path = table_dir or run_dir(spark, "price_aggregates")
    merged = window_aggregates(read_table(spark, folder, "price_store"), interval_ms(size) // 60_000)
    if path_exists(spark, path):
        shared_dir(spark)
        merged = merge_aggregates(spark.read.parquet(path), merged).checkpoint()
    write_by_month(merged, path, ts_col="window_start", mode="overwrite")
    return spark.read.parquet(path).select(*AGGREGATE_COLUMNS)


def preferred_source(prices: DataFrame, venue_config: DataFrame, minutes: int = 1) -> DataFrame:
    """Per symbol and bucket keep rows of the best-priority enabled source present.

    ``venue_config`` is the fixed per-venue configuration (one row per venue),
    so it is broadcast. The best rank per group is a partial aggregate joined
    back on the group key; AQE splits a skewed group on the large side.
    """
    ranks = venue_config.where(F.col("enabled")).groupBy("source").agg(F.min("priority").alias("_rank"))
    worst = F.lit(2**31 - 1)
    rows = (prices.join(F.broadcast(ranks), "source", "left")
            .withColumn("_rank", F.coalesce(F.col("_rank"), worst))
            .withColumn("_bucket", bucket_start(F.col("timestamp"), minutes)))
    best = rows.groupBy("symbol", "_bucket").agg(F.min("_rank").alias("_best"))
    kept = rows.join(best, ["symbol", "_bucket"]).where(F.col("_rank") == F.col("_best"))
    return kept.select("id", "symbol", "timestamp", "source", "price")


def preferred_source_ticks(spark: SparkSession, folder: str, bucket: str = "1 minute") -> DataFrame:
    """Connection failover over stored prices: the best enabled source per symbol and minute."""
    use_utc(spark)
    return preferred_source(read_table(spark, folder, "price_store"), read_table(spark, folder, "venue_config"),
                            interval_ms(bucket) // 60_000)


COMPACTED_COLUMNS = ["symbol", "timestamp", "source", "price", "volume", "high_24h", "low_24h", "change_24h", "created_at"]


def raw_updates(raw: DataFrame) -> DataFrame:
    """Raw price rows as serving-price updates: zero volume is NULL, created one second after the tick.

    The sequence is the sort order ``(symbol, timestamp, source, price, volume)``;
    within one key only its ``(price, volume)`` part matters, so it is used
    directly instead of a global row number.
    """
    return raw.select(
        "symbol", "timestamp", "source",
        F.col("price").try_cast("decimal(20,8)").alias("price"),
        F.when(F.col("volume") != 0, F.col("volume")).try_cast("decimal(20,8)").alias("volume"),
        F.lit(None).cast("decimal(20,8)").alias("high_24h"),
        F.lit(None).cast("decimal(20,8)").alias("low_24h"),
        F.lit(None).cast("decimal(10,4)").alias("change_24h"),
        (F.col("timestamp") + F.expr("make_dt_interval(0, 0, 0, 1)")).alias("created_at"),
    ).where(F.col("price") > 0)


def compact_prices(current: DataFrame, updates: DataFrame) -> DataFrame:
    merged = upsert(current, updates.withColumn("_p", F.col("price")).withColumn("_v", F.col("volume")),
                    keys=["symbol", "timestamp", "source"],
                    set_columns=["price", "volume", "high_24h", "low_24h", "change_24h"], seq=["_p", "_v"],
                    created="earliest")
    return merged.select(*COMPACTED_COLUMNS)


def price_store_compaction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolve the appended raw price log into the serving price table; written to a new folder."""
    use_utc(spark)
    current = read_table(spark, folder, "price_store")
    updates = raw_updates(read_table(spark, folder, "raw_price_store"))
    path = out_dir or run_dir(spark, "price_store_compaction")
    compact_prices(current, updates).write.mode("error").parquet(path)
    return spark.read.parquet(path).select(*COMPACTED_COLUMNS)


# Reference SQL (DuckDB) of the hourly serving aggregates.
PRICE_AGGREGATES_SQL = """
SELECT symbol, CAST(round(avg(price), 8) AS DECIMAL(20,8)) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(volume) AS DECIMAL(20,8)) AS total_volume,
       CAST(round((arg_max(price, ("timestamp", id)) - arg_min(price, ("timestamp", id))) / arg_min(price, ("timestamp", id)) * 100, 4)
            AS DECIMAL(10,4)) AS price_change,
       to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) + INTERVAL 1 HOUR AS window_end
FROM price_store GROUP BY symbol, window_start
"""

# Reference SQL of the per-minute best-source rows.
PREFERRED_SOURCE_TICKS_SQL = """
WITH r AS (SELECT p.id, p.symbol, p."timestamp", p.source, p.price,
                  coalesce(c.priority, 2147483647) AS rnk,
                  floor(epoch_us(p."timestamp") / 60000000) AS b
           FROM price_store p LEFT JOIN (SELECT source, min(priority) AS priority FROM venue_config
                                         WHERE enabled GROUP BY source) c ON p.source = c.source)
SELECT id, symbol, "timestamp", source, price FROM r
WHERE rnk = (SELECT min(r2.rnk) FROM r r2 WHERE r2.symbol = r.symbol AND r2.b = r.b)
"""

# Reference SQL of the compacted serving price table.
PRICE_STORE_COMPACTION_SQL = """
WITH u AS (SELECT symbol, "timestamp", source, CAST(price AS DECIMAL(20,8)) AS price,
                  CAST(CASE WHEN volume <> 0 THEN volume END AS DECIMAL(20,8)) AS volume,
                  "timestamp" + INTERVAL 1 SECOND AS created_at
           FROM raw_price_store WHERE price > 0),
     ul AS (SELECT symbol, "timestamp", source,
                   arg_max(price, (price, coalesce(volume, -1))) AS price,
                   arg_max(volume, (price, coalesce(volume, -1))) AS volume,
                   min(created_at) AS created_at
            FROM u GROUP BY 1, 2, 3)
SELECT coalesce(ul.symbol, c.symbol) AS symbol, coalesce(ul."timestamp", c."timestamp") AS "timestamp",
       coalesce(ul.source, c.source) AS source,
       CASE WHEN ul.symbol IS NULL THEN c.price ELSE ul.price END AS price,
       CASE WHEN ul.symbol IS NULL THEN c.volume ELSE ul.volume END AS volume,
       CASE WHEN ul.symbol IS NULL THEN c.high_24h END AS high_24h,
       CASE WHEN ul.symbol IS NULL THEN c.low_24h END AS low_24h,
       CASE WHEN ul.symbol IS NULL THEN c.change_24h END AS change_24h,
       least(coalesce(c.created_at, ul.created_at), coalesce(ul.created_at, c.created_at)) AS created_at
FROM ul FULL OUTER JOIN price_store c
  ON ul.symbol = c.symbol AND ul."timestamp" = c."timestamp" AND ul.source IS NOT DISTINCT FROM c.source
"""
