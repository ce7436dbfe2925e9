"""Reading and writing the tables of one data folder.

A data folder holds one Parquet dataset per table, either as a single file
``<name>.parquet`` or as a directory of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

RAW_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DecimalType(28, 8)),
        T.StructField("volume", T.DecimalType(28, 8)),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    return _status(spark, path) is not None


def _is_dir(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with an explicit schema.

    A table stored as a dataset directory ``<name>.parquet/`` is watched as
    that directory; otherwise ``folder`` is watched for files named
    ``<name>*.parquet``. New files are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder.rstrip("/"))


def month_of(ts_col: str) -> F.Column:
    """UTC month of a timestamp as ``yyyyMM`` (the analytical partition key)."""
    return F.date_format(F.col(ts_col), "yyyyMM").cast("int")


def write_by_month(df: DataFrame, path: str, ts_col: str = "timestamp", sort_cols: tuple[str, ...] = ("symbol",),
                   mode: str = "append") -> None:
    """Append rows to a month-partitioned Parquet table, sorted by symbol and time within files.

    A range repartition on (month, symbol, time) gives each task a contiguous
    slice of one month, so a large month is written by many tasks and every
    file covers a narrow symbol and time range (tight row-group statistics).
    ``mode="overwrite"`` replaces the months that occur in ``df`` and keeps others.
    """
    (
        df.withColumn("month", month_of(ts_col))
        .repartitionByRange("month", *sort_cols, ts_col)
        .sortWithinPartitions("month", *sort_cols, ts_col)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table back, with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)
