"""Positions of rows inside ordered groups, without sending a group to one task.

A global range sort on ``(group, order)`` spreads even a very hot group over
many tasks. Each row's index inside its sorted Spark partition comes from
``monotonically_increasing_id``; a small aggregate per (partition, group)
turns those into positions from the start and from the end of the group.
The sorted, tagged rows are written once to the shared folder and read back,
so both uses see the same positions and the sort is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickyard.session import run_dir


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      count_if: Column | None = None) -> DataFrame:
    """Add ``_pos`` (0-based from the first row) and ``_rpos`` (0-based from the last) within each group.

    ``order_cols`` must make the order total inside a group. With
    ``count_if``, ``_m`` also holds the number of rows of the group for which
    it is true (rows ordered first by it get positions 0 .. _m - 1).
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    spark = df.sparkSession
    path = run_dir(spark, "positions")
    (
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    if count_if is not None:
        tagged = tagged.withColumn("_flag", count_if.cast("int"))
    else:
        tagged = tagged.withColumn("_flag", F.lit(0))
    pieces = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"),
                                                     F.sum("_flag").alias("_cnt_if"))
    # One row per (partition, group): at most groups + partitions rows.
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_pid", *group_cols, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"),
        F.sum("_cnt_if").over(by_group).alias("_m"),
    )
    pos = F.col("_before") + F.col("_local") - F.col("_first")
    return (tagged.join(pieces, ["_pid", *group_cols])
            .withColumn("_pos", pos)
            .withColumn("_rpos", F.col("_n") - 1 - pos)
            .drop("_pid", "_local", "_first", "_before", "_flag"))
