"""OHLCV candles over price rows.

Every aggregate is a built-in that combines partially on the map side
(``min_by``/``max_by`` on a struct key, ``stddev_pop``, sums), so a hot
symbol is pre-aggregated in every task before the shuffle on
``(symbol, bucket)``, and no bucket is ever collected as a list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDLE_COLUMNS = [
    "symbol", "bucket_start", "period_minutes", "open_price", "close_price", "high_price",
    "low_price", "avg_price", "volume", "volatility",
]


def bucket_start(ts: Column, minutes: int) -> Column:
    """Epoch-aligned UTC bucket start of ``minutes`` length (integer arithmetic on microseconds)."""
    width = int(minutes) * 60_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("long") * F.lit(width))


def _open_close(price: Column, ts: Column) -> tuple[Column, Column]:
    # Earliest and latest time; among tied rows the greatest price.
    open_ = F.min_by(price, F.struct(ts, -price))
    close = F.max_by(price, F.struct(ts, price))
    return open_, close


def candle_aggregates(price: Column, volume: Column, ts: Column) -> list[Column]:
    open_, close = _open_close(price, ts)
    return [
        open_.alias("open_price"),
        close.alias("close_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.avg(price.cast("double")).alias("avg_price"),
        F.sum(volume).alias("_volume"),
        F.coalesce(F.stddev_pop(price.cast("double")), F.lit(0.0)).alias("volatility"),
        F.count(F.lit(1)).alias("rows"),
    ]


def candles(prices: DataFrame, minutes: int, ts_col: str = "timestamp", price_col: str = "price",
            volume_col: str = "volume", keep_rows: bool = False) -> DataFrame:
    """True candles of one period per symbol and bucket over every row."""
    ts, price, volume = F.col(ts_col), F.col(price_col), F.col(volume_col)
    out = (
        prices.groupBy("symbol", bucket_start(ts, minutes).alias("bucket_start"))
        .agg(*candle_aggregates(price, volume, ts))
        .withColumn("period_minutes", F.lit(int(minutes)).cast("long"))
        .withColumn("volume", F.col("_volume").cast("decimal(28,8)"))
    )
    cols = CANDLE_COLUMNS + (["rows"] if keep_rows else [])
    return out.select(*cols)


_FIRST = "struct<at: timestamp, less: decimal(28,8), price: decimal(28,8)>"
_LAST = "struct<at: timestamp, price: decimal(28,8)>"
PARTIAL_SCHEMA = ("symbol string, bucket_start timestamp, first " + _FIRST + ", last " + _LAST + ", high_price decimal(28,8), "
                  "low_price decimal(28,8), volume decimal(38,8), n long, sum_p double, m2 double")


def partial_candles(prices: DataFrame) -> DataFrame:
    """One-minute candles that can be merged: sums, extremes, first and last price, and squared deviations from the mean."""
    price, x = F.col("price").cast("decimal(28,8)"), F.col("price").cast("double")
    at = F.col("timestamp").alias("at")
    return prices.groupBy("symbol", bucket_start(F.col("timestamp"), 1).alias("bucket_start")).agg(
        F.min(F.struct(at, (-price).alias("less"), price.alias("price"))).alias("first"),
        F.max(F.struct(at, price.alias("price"))).alias("last"),
        F.max(price).alias("high_price"), F.min(price).alias("low_price"), F.sum("volume").cast("decimal(38,8)").alias("volume"),
        F.count("*").alias("n"), F.sum(x).alias("sum_p"), (F.coalesce(F.var_pop(x), F.lit(0.0)) * F.count("*")).alias("m2"))


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("symbol", "bucket_start")) -> DataFrame:
    """One partial candle per key from any number of them, in any order.

    Deviations are pooled: those within each part, and the distance of its mean from the common one.
    """
    group = Window.partitionBy(*keys)
    shift = F.col("sum_p") / F.col("n") - F.sum("sum_p").over(group) / F.sum("n").over(group)
    total = lambda name: F.sum(name).alias(name)
    return partials.withColumn("m2", F.col("m2") + F.col("n") * shift * shift).groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.sum("volume").cast("decimal(38,8)").alias("volume"), total("n"), total("sum_p"), total("m2"))


def roll_up(partials: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Candles of several periods (whole minutes) from one-minute partial candles."""
    buckets = [F.struct(F.lit(int(p)).cast("long").alias("period_minutes"), bucket_start(F.col("bucket_start"), int(p)).alias("bucket_start"))
               for p in periods]
    values = [c for c in partials.columns if c not in ("symbol", "bucket_start")]
    longer = partials.select("symbol", F.explode(F.array(*buckets)).alias("_b"), *values).select("symbol", "_b.*", *values)
    merged = merge_partials(longer, ["symbol", "period_minutes", "bucket_start"])
    spread = F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2") / F.col("n"), F.lit(0.0)))).otherwise(F.lit(0.0))
    return merged.select(
        "symbol", "period_minutes", "bucket_start", F.col("first.price").alias("open_price"), F.col("last.price").alias("close_price"),
        "high_price", "low_price", (F.col("sum_p") / F.col("n")).alias("avg_price"), F.col("volume").cast("decimal(28,8)").alias("volume"),
        spread.alias("volatility"))


def candles_for_periods(prices: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Candles of several periods: raw rows are aggregated once, into minutes, and these merge into all longer periods."""
    return roll_up(partial_candles(prices), periods)
