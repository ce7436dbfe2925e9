"""Window sizes given as Spark-style interval text or seconds."""

from __future__ import annotations

_UNITS = {
    "millisecond": 1, "milliseconds": 1, "ms": 1,
    "second": 1000, "seconds": 1000, "s": 1000,
    "minute": 60_000, "minutes": 60_000, "m": 60_000,
    "hour": 3_600_000, "hours": 3_600_000, "h": 3_600_000,
    "day": 86_400_000, "days": 86_400_000, "d": 86_400_000,
}


def interval_ms(size: str | int | float) -> int:
    """'20 seconds', '1 day', '500 milliseconds' or a number of seconds, in milliseconds."""
    if isinstance(size, (int, float)):
        return int(size * 1000)
    amount, unit = str(size).strip().split()
    return int(float(amount) * _UNITS[unit.lower()])
