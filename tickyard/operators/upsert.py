"""Last-write-wins merge of updates into a keyed table, without MERGE.

Current rows and updates are unioned and resolved in one aggregation per key:
the update with the greatest sequence sets the values, the earliest
``created_at`` is kept, and a current row without updates passes unchanged.
One shuffle on the key; every aggregate is partial, so hot keys are combined
in each task first. Re-applying the same updates gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.operators.positions import ordered_positions
from tickyard.session import shared_dir


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], set_columns: Sequence[str],
           seq: Sequence[str], keep_columns: Sequence[str] = (), id_col: str | None = None,
           created: str = "keep") -> DataFrame:
    """Resolve ``updates`` into ``current``.

    ``set_columns`` come from the update with the greatest ``seq`` (current rows
    rank below every update); ``keep_columns`` keep the current row's value
    and are NULL for new keys. ``created_at`` keeps the current row's value
    (``created="keep"``) or takes the earliest over the current row and the
    updates (``created="earliest"``); new keys take their earliest update's.
    When ``id_col`` is given, existing rows keep their id and new keys get
    NULL there, for the caller to number. If ``current`` holds the ``seq`` columns
    as well, they say which update set a row, older updates no longer change it,
    and the result holds them too.
    """
    applied = set(seq) <= set(current.columns)
    keys, set_columns, keep_columns = list(keys), list(set_columns), list(keep_columns)
    carried = keep_columns + ([id_col] if id_col else [])
    types = {c: current.schema[c].dataType for c in set_columns + carried}
    upd = updates.select(
        *keys, F.lit(1).alias("_kind"),
        F.struct(*[F.col(s) for s in seq]).alias("_seq"),
        F.struct(*[F.col(c).cast(types[c]).alias(c) for c in set_columns]).alias("_set"),
        F.struct(*[F.lit(None).cast(types[c]).alias(c) for c in carried]).alias("_keep"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    )
    cur = current.select(
        *keys, F.lit(0).alias("_kind"),
        (F.struct(*[F.col(s) for s in seq]) if applied else F.lit(None).cast(upd.schema["_seq"].dataType)).alias("_seq"),
        F.struct(*[F.col(c) for c in set_columns]).alias("_set"),
        F.struct(*[F.col(c) for c in carried]).alias("_keep"),
        F.col("created_at"),
    )
    merged = cur.unionByName(upd).groupBy(*keys).agg(
        F.max_by("_set", F.struct("_seq", "_kind")).alias("_set"),
        F.max("_seq").alias("_seq"),
        F.max_by("_keep", F.struct(-F.col("_kind"))).alias("_keep"),
        F.max("_kind").alias("updated"),
        F.max(F.when(F.col("_kind") == 0, F.col("created_at"))).alias("_cur_created"),
        F.min(F.when(F.col("_kind") == 1, F.col("created_at"))).alias("_upd_created"),
    )
    if created == "keep":
        created_at = F.coalesce("_cur_created", "_upd_created")
    else:
        created_at = F.least("_cur_created", "_upd_created")
    merged = merged.withColumn("created_at", created_at)
    return merged.select(*keys, *[F.col("_set")[c].alias(c) for c in set_columns],
                         *[F.col("_keep")[c].alias(c) for c in carried], "created_at",
                         (F.col("updated") == 1).alias("updated"), *([F.col("_seq")[s].alias(s) for s in seq] if applied else []))


def number_new_rows(df: DataFrame, id_col: str, base: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give rows with a NULL id fresh ids above the largest id of ``base``, dense in ``order``.

    The offset is one scalar aggregate; positions in ``order`` come from a
    distributed range sort (``ordered_positions``), so no single task numbers
    all rows and reruns number the same rows the same way. ``df`` is computed
    once, into the shared checkpoint folder, as old and new rows are read apart.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    start = int(base.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0])
    fresh = ordered_positions(df.where(F.col(id_col).isNull()), [], list(order))
    fresh = fresh.withColumn(id_col, F.lit(start + 1) + F.col("_pos")).drop("_pos", "_rpos", "_n")
    return df.where(F.col(id_col).isNotNull()).unionByName(fresh.select(*df.columns))
