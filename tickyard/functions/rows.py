"""Row selection that keeps expensive per-row parsing computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as a one-row-or-none ``explode``.

    A plain filter on a column derived from parsed JSON is pushed below the
    projection that derives it, and Catalyst then inlines the whole parsing
    expression into the filter, evaluating it twice per row. A generator is a
    boundary the optimizer does not inline through, so the projection runs
    once and this step only drops rows.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = df.columns
    return df.select(F.explode(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))).alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in cols])


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores when it has fewer input splits than cores.

    Large inputs already arrive in many splits and pass unchanged; a small
    input of one or two Parquet row groups would otherwise be parsed by one or
    two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
