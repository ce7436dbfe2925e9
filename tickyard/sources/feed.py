"""The captured topic feed: one row per broker message.

``(topic, kafka_partition, kafka_offset)`` identifies a message. Consumer
replays re-deliver exact copies of whole rows, so a message is taken once by
removing identical rows; producer retries carry new offsets and stay separate
messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.functions.payload import Payload
from tickyard.functions.rows import spread
from tickyard.functions.timeutil import as_of_value
from tickyard.sources.tables import FEED_SCHEMA, read_table, read_table_stream

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def on_topic(*endings: str) -> Column:
    """Whether a message belongs to a topic whose name ends in one of ``endings``."""
    found = F.col("topic").endswith(endings[0])
    for ending in endings[1:]:
        found = found | F.col("topic").endswith(ending)
    return found


def read_feed(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of the feed, optionally restricted to some topics (pushed to the scan)."""
    df = read_table(spark, folder, "feed_records")
    if topics is not None:
        df = df.where(on_topic(*topics))
    return spread(df)


def read_feed_stream(spark: SparkSession, folder: str, topics: list[str] | None = None,
                     max_files_per_trigger: int | None = None, start: dt.datetime | str | None = None) -> DataFrame:
    """Streaming read of the feed with its explicit schema.

    ``max_files_per_trigger`` bounds a micro-batch; with ``start``, only messages
    that arrived at that time (UTC) or later are read.
    """
    df = read_table_stream(spark, folder, "feed_records", FEED_SCHEMA, max_files_per_trigger)
    if start is not None:
        df = df.where(F.col("ingest_ts") >= F.lit(as_of_value(start)))
    if topics is not None:
        df = df.where(on_topic(*topics))
    return df


def unique_messages(df: DataFrame) -> DataFrame:
    """Each message once.

    Replayed copies are identical rows, so a row-level ``distinct`` removes
    them with a hash aggregate (partial on the map side). Callers project the
    narrow columns they need first, so the shuffle carries only those.
    """
    return df.distinct()


def with_payload(df: DataFrame, *fields: str) -> tuple[DataFrame, Payload]:
    """Parse the JSON payload once into a variant column ``_v``, and read the named ``fields`` once."""
    out, payload = df.withColumn("_v", F.try_parse_json(F.col("payload"))), Payload("_v", "payload")
    return payload.read_fields(out, *fields) if fields else (out, payload)
