"""As-of joins: for each row, the latest row of another table that is not later.

Both tables are sorted together by key and time, and every task carries the
latest row forward through its own slice. What one slice hands over to the next
is a single row for each key, so even one key that holds most rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickyard.session import shared_dir


def asof_join(rows: DataFrame, events: DataFrame, by: Sequence[str], rows_time: str, events_time: str, name: str,
              ties: Sequence[str] = ()) -> DataFrame:
    """Add to ``rows`` the struct column ``name``: the latest row of ``events`` with the same ``by`` and no later time.

    Of events at the same time, the greatest by ``ties`` counts. Rows without such
    an event, or with a null key or time, get NULL. Repeated rows stay.
    """
    by = list(by)
    shared_dir(rows.sparkSession)
    event = F.struct(F.col(events_time).alias("time"), *[c for c in events.columns if c not in (*by, events_time)])
    values = events.where(F.col(events_time).isNotNull()).select(*by, F.col(events_time).alias("_at"), F.lit(0).alias("_asks"), event.alias("_event"))
    kept = F.struct(*rows.columns)
    asked = rows.select(*by, F.col(rows_time).alias("_at"), F.lit(1).alias("_asks"), kept.alias("_row"))
    order = ["_at", "_asks", *[f"_event.{c}" for c in ties]]
    # Slices must stay as they are while two steps use them, also when executors are lost.
    both = asked.unionByName(values, allowMissingColumns=True).repartitionByRange(*by, "_at")
    both = both.withColumn("_slice", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.last("_event", ignorenulls=True).over(within)).where("_asks = 1")
    ends = both.groupBy("_slice", *by).agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("_slice", *by, F.last("_end", ignorenulls=True).over(earlier).alias("_handed")).where(F.col("_handed").isNotNull())
    joined = found.join(handed, ["_slice", *by], "left")
    answer = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_handed"))
    return joined.select("_row.*", answer.alias(name))
