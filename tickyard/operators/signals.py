"""Dashboard labels for stored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rsi_zone(rsi: Column) -> Column:
    """Overbought above 70, Oversold below 30, Normal between; no label for NULL or 0."""
    return (F.when(rsi.isNull() | (rsi == 0), F.lit(None).cast("string"))
            .when(rsi > 70, "Overbought").when(rsi < 30, "Oversold").otherwise("Normal"))


def macd_trend(macd: Column) -> Column:
    """Bullish when positive, Bearish when negative; no label for NULL or 0."""
    return F.when(macd > 0, "Bullish").when(macd < 0, "Bearish").otherwise(F.lit(None).cast("string"))


def price_direction(change: Column) -> Column:
    """up, down or flat from the 24-hour change; NULL counts as flat."""
    return F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")
