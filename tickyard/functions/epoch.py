"""Epoch numbers to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second inside year 9999, and the millisecond threshold.
_MAX_SECONDS = 253402300799
_MS_THRESHOLD = 1e12


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL beyond the year 9999."""
    return F.when(F.abs(ms) <= _MAX_SECONDS * 1000.0 + 999, F.timestamp_millis(ms.try_cast("long")))


def epoch_unit(num: Column) -> Column:
    """'ms' above 1e12, 'seconds' for other positive numbers in range, else NULL."""
    return (
        F.when(num > F.lit(_MS_THRESHOLD), F.when(num <= F.lit(_MAX_SECONDS * 1000.0 + 999), F.lit("ms")))
        .when(num > 0, F.when(num <= F.lit(float(_MAX_SECONDS)), F.lit("seconds")))
    )


def epoch_to_ts(num: Column, fallback: Column) -> Column:
    """Above 1e12 is milliseconds, another positive number seconds; otherwise ``fallback``."""
    unit = epoch_unit(num)
    return (
        F.when(unit == "ms", F.timestamp_millis(F.floor(num).cast("long")))
        .when(unit == "seconds", F.timestamp_micros(F.floor(num * 1_000_000).cast("long")))
        .otherwise(fallback)
    )
