"""Latest-row-per-key selection without windows.

``max_by`` over a struct ordering key is a partial aggregate: each task keeps
one candidate per key before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULLs smallest)."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
