"""Alerts from ticks: per-tick volatility and price-movement alerts, windowed volume spikes.

Volume spikes need only constant-size aggregates per (symbol, 30 s window):
count and sum of positive volumes, the latest positive volume
(``max_by`` on the tick order) and the latest event time, so they combine
partially in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.constants import (
    PRICE_MOVEMENT,
    PRICE_MOVEMENT_THRESHOLD,
    VOLATILITY_SPIKE,
    VOLATILITY_THRESHOLD,
    VOLUME_SPIKE,
    VOLUME_SPIKE_FACTOR,
)
from tickyard.functions.intervals import interval_ms
from tickyard.operators.indicators import window_bound

ALERT_COLUMNS = ["symbol", "alert_type", "timestamp", "price_change", "price", "severity", "volume", "mean_volume",
                 "volume_ratio"]


def _shape(df: DataFrame) -> DataFrame:
    for c in ALERT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c == "severity" else "double"))
    return df.select(*ALERT_COLUMNS)


def volatility_spikes(ticks: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """One alert per tick with |24 h change| above the threshold; the change is reported unsigned."""
    rows = ticks.where(F.abs("price_change") > threshold).select(
        "symbol", F.lit(VOLATILITY_SPIKE).alias("alert_type"), F.col("timestamp").cast("long").alias("timestamp"),
        F.abs("price_change").alias("price_change"), "price")
    return _shape(rows)


def price_movements(ticks: DataFrame, threshold: float = PRICE_MOVEMENT_THRESHOLD) -> DataFrame:
    """One alert per tick with |24 h change| above the threshold; signed change, severity medium."""
    rows = ticks.where(F.abs("price_change") > threshold).select(
        "symbol", F.lit(PRICE_MOVEMENT).alias("alert_type"), F.col("timestamp").cast("long").alias("timestamp"),
        "price_change", "price", F.lit("medium").alias("severity"))
    return _shape(rows)


def volume_aggregates(ticks: DataFrame, group: list) -> DataFrame:
    positive = F.col("volume") > 0
    order = F.when(positive, F.struct("timestamp", "kafka_partition", "kafka_offset"))
    return ticks.groupBy(*group).agg(
        F.count_if(positive).alias("_c"),
        F.sum(F.when(positive, F.col("volume"))).alias("_s"),
        F.max_by("volume", order).alias("_last"),
        F.max("timestamp").alias("_ts"),
    )


def spikes_from_aggregates(agg: DataFrame, factor: float = VOLUME_SPIKE_FACTOR) -> DataFrame:
    mean = F.col("_s") / F.col("_c")
    rows = agg.where((F.col("_c") > 0) & (F.col("_last") > F.lit(factor) * mean)).select(
        "symbol", F.lit(VOLUME_SPIKE).alias("alert_type"), F.col("_ts").cast("long").alias("timestamp"),
        F.col("_last").alias("volume"), mean.alias("mean_volume"), (F.col("_last") / mean).alias("volume_ratio"))
    return _shape(rows)


def volume_spikes(ticks: DataFrame, size: str | int = "30 seconds", factor: float = VOLUME_SPIKE_FACTOR) -> DataFrame:
    """Per symbol and window: the latest positive volume above ``factor`` times the mean positive volume."""
    w = window_bound(F.col("timestamp"), interval_ms(size)).alias("_w")
    return spikes_from_aggregates(volume_aggregates(ticks, ["symbol", w]), factor)


def alerts(ticks: DataFrame, volume_window: str | int = "30 seconds") -> DataFrame:
    """All three alert kinds; a tick above both change thresholds yields two alerts."""
    return volatility_spikes(ticks).unionByName(price_movements(ticks)).unionByName(volume_spikes(ticks, volume_window))
