"""Windowed technical indicators per symbol.

Batch plan (any window length, any skew):

1. Every tick gets its position inside (symbol, window) from one global
   range sort (``ordered_positions``), so a hot symbol's window is spread
   over many tasks; non-positive prices sort last and are not counted.
2. One aggregation per (symbol, window) computes, as partial aggregates:
   counts and event-time bounds over all ticks, the EMA sums
   sum(alpha * (1 - alpha)^(rank from end) * price) for the three alphas, and
   the bounded head (first 15) and tail (last 14) prices.
3. A final projection combines them; EMA = sum + (1 - alpha)^n * p1 is the
   sequential recurrence unrolled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.constants import INDICATOR_PERIOD, MACD_FAST, MACD_SLOW
from tickyard.functions import indicators as fx
from tickyard.functions.intervals import interval_ms
from tickyard.operators.positions import ordered_positions

INDICATOR_COLUMNS = ["symbol", "sma", "ema", "rsi", "macd", "bollinger_upper", "bollinger_lower", "current_price",
                     "price_count", "window_start", "window_end", "processed_at"]

_HEAD = INDICATOR_PERIOD + 1
_TAIL = INDICATOR_PERIOD


def _alphas(n: Column) -> dict[str, Column]:
    """Smoothing factors by the name of their sum; that of the EMA depends on the number of prices below 14."""
    return {"_ema": fx.ema_alpha(n), "_fast": F.lit(2.0 / (MACD_FAST + 1)), "_slow": F.lit(2.0 / (MACD_SLOW + 1))}


def window_bound(ts_ms: Column, size_ms: int) -> Column:
    """Epoch-aligned window start (ms) of ``size_ms`` windows."""
    return F.floor(ts_ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def windowed_indicators(ticks: DataFrame, size: str | int = "20 seconds") -> DataFrame:
    """Indicators per symbol and epoch-aligned window of ``size``.

    ``ticks`` needs ``symbol``, ``price``, ``timestamp`` (epoch ms event time),
    ``kafka_partition`` and ``kafka_offset``; each message once.
    """
    size_ms = interval_ms(size)
    base = ticks.select("symbol", "price", "timestamp", "kafka_partition", "kafka_offset",
                        window_bound(F.col("timestamp"), size_ms).alias("_w"))
    group = ["symbol", "_w"]
    # Non-positive prices sort after the positive ones of their window, so
    # positive rows hold positions 0 .. m - 1 among themselves.
    positive = F.coalesce(F.col("price") > 0, F.lit(False))
    rows = ordered_positions(base.withColumn("_np", (~positive).cast("int")), group,
                             ["_np", "timestamp", "kafka_partition", "kafka_offset"], count_if=positive)
    rows = rows.withColumn("_rpos", F.when(F.col("_np") == 0, F.col("_m") - 1 - F.col("_pos")))
    rows = rows.withColumn("_pos", F.when(F.col("_np") == 0, F.col("_pos")))

    pos_ok = F.col("_pos").isNotNull()
    ema_sums = [F.sum(F.when(pos_ok, a * F.pow(1.0 - a, F.col("_rpos")) * F.col("price"))).alias(name)
                for name, a in _alphas(F.col("_m")).items()]
    entry = F.struct(F.col("_pos"), F.col("price"))
    agg = rows.groupBy(*group).agg(
        F.count(F.col("_pos")).alias("n"),
        F.min("timestamp").alias("window_start"),
        F.max("timestamp").alias("window_end"),
        F.max(F.when(F.col("_pos") == 0, F.col("price"))).alias("_p1"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") < _HEAD, entry))).alias("_head"),
        F.sort_array(F.collect_list(F.when(F.col("_rpos") < _TAIL, entry))).alias("_tail"),
        *ema_sums,
    )
    return _finish(agg.where(F.col("n") > 0), size_ms)


def _finish(agg: DataFrame, size_ms: int) -> DataFrame:
    """Indicators from the per-window aggregates, in stages so each array is built once.

    ``tail`` holds the last min(14, n) prices and ``head`` the first 15, so
    SMA, Bollinger bands and RSI come from them.
    """
    n = F.col("n")
    staged = agg.select(
        "symbol", "_w", "n", "window_start", "window_end",
        *[(F.col(name) + F.pow(1.0 - a, n) * F.col("_p1")).alias(name) for name, a in _alphas(n).items()],
        F.transform(F.col("_head"), lambda e: e["price"]).alias("head"),
        F.transform(F.col("_tail"), lambda e: e["price"]).alias("tail"),
    ).withColumn("k", F.size("tail"))
    staged = staged.withColumn("sma", F.try_divide(F.aggregate("tail", F.lit(0.0), lambda a, x: a + x), F.col("k")))
    staged = staged.withColumn("_sd", F.sqrt(F.try_divide(F.aggregate(
        "tail", F.lit(0.0), lambda a, x: a + (x - F.col("sma")) * (x - F.col("sma"))), F.col("k"))))
    macd = F.when(n < MACD_SLOW, F.lit(0.0)).otherwise(F.col("_fast") - F.col("_slow"))
    width = F.lit(fx.BOLLINGER_WIDTH) * F.col("_sd")
    return staged.select(
        "symbol", "sma", F.col("_ema").alias("ema"), fx.rsi_from_head(F.col("head"), n).alias("rsi"), macd.alias("macd"),
        (F.col("sma") + width).alias("bollinger_upper"), (F.col("sma") - width).alias("bollinger_lower"),
        F.element_at("tail", -1).alias("current_price"),
        n.cast("long").alias("price_count"), "window_start", "window_end",
        (F.col("_w") + F.lit(size_ms)).alias("processed_at"),
    )
