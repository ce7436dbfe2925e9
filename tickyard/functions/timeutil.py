"""Reference times of the lookup queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickyard.constants import DEFAULT_AS_OF


def as_of_value(as_of: str | dt.datetime | None = None) -> dt.datetime:
    """An explicit "now" (UTC). Strings are ISO times; naive values are UTC."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def cutoff(as_of: str | dt.datetime | None, hours: float) -> Column:
    """``as_of - hours`` as a timestamp literal; lookbacks keep ``ts >= cutoff`` with no upper bound."""
    return F.lit(as_of_value(as_of) - dt.timedelta(hours=hours))
