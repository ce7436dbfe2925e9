"""Month-partitioned tables that are rewritten month by month.

Every batch writes the months that it changes under its own number. The table is
the newest version of each month, so a batch that is tried again reads the same
months as before and replaces only its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickyard.sources.tables import month_of, path_exists, write_by_month

VERSION_COLUMNS = ("version", "month")


def version_path(path: str, number: int) -> str:
    return f"{path}/version={number:012d}"


def read_versions(spark: SparkSession, path: str, schema: str | T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of each month, or the newest that batches before ``before`` have written."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = T.StructType([*fields, T.StructField("version", T.LongType()), T.StructField("month", T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], fields)
    rows = spark.read.schema(fields).parquet(path)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    # One row a month; only the names of folders are read for it.
    newest = rows.groupBy("month").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), list(VERSION_COLUMNS))


def merge_into_months(rows: DataFrame, path: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                      ts_col: str) -> list[int]:
    """Write ``merge(rows and what their months held before)`` as version ``batch_id`` of these months, which are returned.

    ``rows`` has the columns of ``schema``. Months without new rows are neither read nor written.
    """
    rows = rows.withColumn("month", month_of(ts_col)).checkpoint()
    months = [r.month for r in rows.select("month").distinct().collect()]
    before = read_versions(rows.sparkSession, path, schema, batch_id).where(F.col("month").isin(months))
    names = [name for name in rows.columns if name != "month"]
    if months:
        merged = merge(rows.select(*names).unionByName(before.select(*names)))
        write_by_month(merged, version_path(path, batch_id), ts_col=ts_col, mode="overwrite")
    return months
