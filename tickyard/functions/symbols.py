"""Symbol lists and venue pair names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_symbol_list(symbols: Iterable[str] | None) -> list[str] | None:
    """Requested symbols trimmed and upper-cased; only alphanumeric names of 3+ characters stay.

    ``None`` means "all symbols"; a list with no valid entry gives ``[]``
    (no rows). This is parameter handling on the caller's short list.
    """
    if symbols is None:
        return None
    kept = []
    for s in symbols:
        t = str(s).strip().upper()
        if len(t) >= 3 and t.isalnum() and t not in kept:
            kept.append(t)
    return kept


def strip_pair_separators(pair: Column, separators: str = "-/") -> Column:
    """A venue pair without its separators (``SOL-USD`` -> ``SOLUSD``)."""
    return F.translate(pair, separators, "")


def canonical_pair(pair: Column, mapping: dict[str, str], separators: str = "-/") -> Column:
    """Mapped canonical symbol when listed, otherwise the pair without separators."""
    expr = None
    for venue_pair, canonical in mapping.items():
        expr = (F.when(pair == venue_pair, F.lit(canonical)) if expr is None
                else expr.when(pair == venue_pair, F.lit(canonical)))
    fallback = strip_pair_separators(pair, separators)
    return fallback if expr is None else expr.otherwise(fallback)
