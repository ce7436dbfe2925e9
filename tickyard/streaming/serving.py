"""Serving-table loads: consume the topics as a stream and merge into the serving tables.

Each micro-batch maps the messages that no earlier one has logged. It writes
rejected ones, with reasons, to a quarantine log and accepted rows to an update
log, both under a folder named by the batch id, so a retried batch replaces its
own output. The updates are then merged into the table, month by month, by
last-write-wins on the table key; keys keep their ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickyard.constants import ANOMALY_TOPIC, INDICATOR_TOPIC, MARKET_TOPIC, PRICE_TOPIC
from tickyard.functions.rows import spread
from tickyard.operators import loaders
from tickyard.operators.upsert import number_new_rows, upsert
from tickyard.sources.feed import MESSAGE_KEY, read_feed_stream
from tickyard.sources.tables import FEED_SCHEMA, month_of, read_table, write_by_month
from tickyard.sources.versions import read_versions, version_path
from tickyard.streaming.landing import batch_path, unseen
from tickyard.streaming.runner import StreamDirs, run_available, stream_dirs

PRICE_TABLE_COLUMNS = ["id", "symbol", "price", "timestamp", "volume", "high_24h", "low_24h", "change_24h", "source",
                       "created_at"]
INDICATOR_TABLE_COLUMNS = ["id", "symbol", "sma", "ema", "rsi", "macd", "bollinger_upper", "bollinger_lower",
                           "timestamp", "created_at"]
ANOMALY_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "alert_type", "description", "severity", "timestamp",
                   "metadata"]


def _log_batches(mapper: Callable[[DataFrame], DataFrame], dirs: StreamDirs, update_cols: list[str],
                 merge: Callable[[DataFrame, int], None] | None):
    updates, quarantine = dirs.table("updates"), dirs.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(spread(batch), [updates, quarantine], batch_id)
        rows = mapper(fresh).select(*dict.fromkeys([*update_cols, *MESSAGE_KEY, "msg_key", "reasons"])).distinct().persist()
        rejected = rows.where(F.size("reasons") > 0).select(*MESSAGE_KEY, "msg_key", "reasons")
        rejected.sortWithinPartitions("kafka_offset").write.mode("overwrite").parquet(batch_path(quarantine, batch_id))
        accepted = rows.where(F.size("reasons") == 0).select(*update_cols)
        accepted.sortWithinPartitions("kafka_offset").write.mode("overwrite").parquet(batch_path(updates, batch_id))
        rows.unpersist()
        if merge is not None:
            merge(batch.sparkSession.read.parquet(batch_path(updates, batch_id)), batch_id)

    return write


def _consume(spark: SparkSession, folder: str, topics: list[str], mapper, dirs: StreamDirs, update_cols: list[str],
             merge: Callable[[DataFrame, int], None] | None = None) -> None:
    feed = read_feed_stream(spark, folder, topics)
    run_available(feed.writeStream.foreachBatch(_log_batches(mapper, dirs, update_cols, merge)), dirs.checkpoint("load"))


SEQUENCE = ["ingest_ts", "kafka_partition", "kafka_offset"]


@dataclass(frozen=True)
class ServingTable:
    """A serving table under ``path`` that starts as ``stored`` and takes the newest update of each key."""

    stored: DataFrame
    path: str
    keys: list[str]
    values: list[str]

    def _schema(self) -> StructType:
        return self._begun().schema

    def _begun(self) -> DataFrame:
        """The stored rows, which no message has set yet."""
        kinds = {field.name: field.dataType for field in FEED_SCHEMA}
        return self.stored.select("*", *[F.lit(None).cast(kinds[name]).alias(name) for name in SEQUENCE])

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch of updates. Only months that it touches are read and written, but for the first batch.

        The table keeps which message has set each row, so an older message that arrives late changes nothing.
        """
        spark = updates.sparkSession
        before = read_versions(spark, self.path, self._schema(), batch_id)
        current = self._begun()
        if before.isEmpty():
            before = current
        else:
            months = [r[0] for r in updates.select(month_of("timestamp")).distinct().collect()]
            current = before.where(F.col("month").isin(months)).drop("version", "month")
        merged = upsert(current, updates.withColumn("created_at", F.col("ingest_ts")), keys=self.keys, set_columns=self.values,
                        seq=SEQUENCE, id_col="id").drop("updated")
        merged = number_new_rows(merged, "id", before, self.keys)
        write_by_month(merged, version_path(self.path, batch_id), mode="overwrite")

    def read(self) -> DataFrame:
        return read_versions(self.stored.sparkSession, self.path, self._schema()).select(*self.stored.columns)


def serving_prices(spark: SparkSession, folder: str, dirs: StreamDirs) -> ServingTable:
    stored = read_table(spark, folder, "price_store").select(*PRICE_TABLE_COLUMNS)
    return ServingTable(stored, dirs.table("merged"), ["symbol", "timestamp", "source"], ["price", "volume", "high_24h", "low_24h", "change_24h"])


def serving_price_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply every price and market-data message to the serving price table (last write wins)."""
    dirs = stream_dirs(spark, "serving_prices", out_dir)
    table = serving_prices(spark, folder, dirs)
    cols = [*MESSAGE_KEY, "ingest_ts", "timestamp", "symbol", "source", *table.values]
    _consume(spark, folder, [PRICE_TOPIC, MARKET_TOPIC], loaders.serving_price_rows, dirs, cols, table.merge)
    return table.read()


def serving_indicator_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply every indicator message to the serving indicator table, zeros as NULL (last write wins)."""
    dirs = stream_dirs(spark, "serving_indicators", out_dir)
    values = list(loaders.INDICATOR_FIELDS)
    stored = read_table(spark, folder, "indicator_store").select(*INDICATOR_TABLE_COLUMNS)
    table = ServingTable(stored, dirs.table("merged"), ["symbol", "timestamp"], values)
    cols = [*MESSAGE_KEY, "ingest_ts", "symbol", *values, "timestamp"]
    _consume(spark, folder, [INDICATOR_TOPIC], loaders.serving_indicator_rows, dirs, cols, table.merge)
    return table.read()


def serving_anomaly_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append each anomaly message once to the serving anomaly table; returns the appended rows.

    Rejected messages go to the quarantine folder with their reasons.
    """
    dirs = stream_dirs(spark, "serving_anomalies", out_dir)
    _consume(spark, folder, [ANOMALY_TOPIC], loaders.serving_anomaly_rows, dirs, ["topic", *ANOMALY_COLUMNS])
    return spark.read.parquet(dirs.table("updates")).select(*ANOMALY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_D = "TRY_CAST(TRY_CAST({x} AS DECIMAL(38,18)) AS DECIMAL({p},{s}))"

# Serving price table after applying every price and market-data message.
SERVING_PRICE_LOAD_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, payload, ingest_ts FROM feed_records
           WHERE (topic LIKE '%-prices' OR topic LIKE '%-market-data')),
v AS (SELECT * FROM m WHERE coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false)),
f AS (SELECT *, topic LIKE '%-prices' AS tick,
        json_type(payload, '$.symbol') AS t_s, payload->>'$.symbol' AS s,
        json_type(payload, CASE WHEN topic LIKE '%-prices' THEN '$.price' ELSE '$.current_price' END) AS t_p,
        payload->>(CASE WHEN topic LIKE '%-prices' THEN '$.price' ELSE '$.current_price' END) AS x_p,
        json_type(payload, CASE WHEN topic LIKE '%-prices' THEN '$.volume' ELSE '$.volume_24h' END) AS t_v,
        payload->>(CASE WHEN topic LIKE '%-prices' THEN '$.volume' ELSE '$.volume_24h' END) AS x_v,
        json_type(payload, CASE WHEN topic LIKE '%-prices' THEN '$.price_change' ELSE '$.price_change_24h' END) AS t_c,
        payload->>(CASE WHEN topic LIKE '%-prices' THEN '$.price_change' ELSE '$.price_change_24h' END) AS x_c,
        json_type(payload, '$.high') AS t_h, payload->>'$.high' AS x_h,
        json_type(payload, '$.low') AS t_l, payload->>'$.low' AS x_l,
        json_type(payload, '$.timestamp') AS t_ts, payload->>'$.timestamp' AS x_ts,
        json_type(payload, '$.source') AS t_src, payload->>'$.source' AS src
      FROM v),
g AS (SELECT *, CASE WHEN t_s IS NULL THEN '' ELSE s END AS symbol,
        """ + _D.format(x="x_p", p=20, s=8) + """ AS price,
        CASE WHEN tick THEN """ + _D.format(x="x_h", p=20, s=8) + """ ELSE """ + _D.format(x="x_p", p=20, s=8) + """ END AS high,
        CASE WHEN tick THEN """ + _D.format(x="x_l", p=20, s=8) + """ ELSE """ + _D.format(x="x_p", p=20, s=8) + """ END AS low,
        """ + _D.format(x="x_v", p=20, s=8) + """ AS volume,
        """ + _D.format(x="x_c", p=10, s=4) + """ AS change,
        CASE WHEN TRY_CAST(x_ts AS DOUBLE) IS NULL THEN make_timestamp(0)
             ELSE make_timestamp(CAST(trunc(TRY_CAST(x_ts AS DOUBLE)) AS BIGINT) * 1000) END AS ts
      FROM f),
u AS (SELECT * FROM g
      WHERE symbol IS NOT NULL AND length(symbol) <= 20
        AND t_p IS NOT NULL AND TRY_CAST(x_p AS DOUBLE) IS NOT NULL AND TRY_CAST(x_p AS DOUBLE) > 0
        AND coalesce(TRY_CAST(x_v AS DOUBLE) >= 0, true)
        AND NOT ((t_v IS NOT NULL AND t_v <> 'NULL' AND TRY_CAST(x_v AS DOUBLE) IS NULL)
              OR (t_c IS NOT NULL AND t_c <> 'NULL' AND TRY_CAST(x_c AS DOUBLE) IS NULL)
              OR (t_ts IS NOT NULL AND t_ts <> 'NULL' AND TRY_CAST(x_ts AS DOUBLE) IS NULL)
              OR (tick AND t_h IS NOT NULL AND t_h <> 'NULL' AND TRY_CAST(x_h AS DOUBLE) IS NULL)
              OR (tick AND t_l IS NOT NULL AND t_l <> 'NULL' AND TRY_CAST(x_l AS DOUBLE) IS NULL))
        AND NOT ((TRY_CAST(x_p AS DOUBLE) IS NOT NULL AND price IS NULL)
              OR (TRY_CAST(x_v AS DOUBLE) IS NOT NULL AND volume IS NULL)
              OR (TRY_CAST(x_c AS DOUBLE) IS NOT NULL AND change IS NULL)
              OR (tick AND TRY_CAST(x_h AS DOUBLE) IS NOT NULL AND high IS NULL)
              OR (tick AND TRY_CAST(x_l AS DOUBLE) IS NOT NULL AND low IS NULL))),
l AS (SELECT symbol, ts, CASE WHEN t_src IS NULL THEN CASE WHEN tick THEN 'unknown' ELSE 'coingecko_api' END ELSE src END AS source,
             ingest_ts, kafka_partition, kafka_offset,
             nullif(price, 0) AS price, nullif(volume, 0) AS volume, nullif(high, 0) AS high_24h,
             nullif(low, 0) AS low_24h, nullif(change, 0) AS change_24h
      FROM u),
k AS (SELECT symbol, ts, source,
             arg_max({'price': price, 'volume': volume, 'high_24h': high_24h, 'low_24h': low_24h, 'change_24h': change_24h},
                     (ingest_ts, kafka_partition, kafka_offset)) AS r, min(ingest_ts) AS first_seen
      FROM l GROUP BY 1, 2, 3),
j AS (SELECT c.id, coalesce(k.symbol, c.symbol) AS symbol,
             CASE WHEN k.symbol IS NULL THEN c.price ELSE k.r.price END AS price,
             coalesce(k.ts, c."timestamp") AS "timestamp",
             CASE WHEN k.symbol IS NULL THEN c.volume ELSE k.r.volume END AS volume,
             CASE WHEN k.symbol IS NULL THEN c.high_24h ELSE k.r.high_24h END AS high_24h,
             CASE WHEN k.symbol IS NULL THEN c.low_24h ELSE k.r.low_24h END AS low_24h,
             CASE WHEN k.symbol IS NULL THEN c.change_24h ELSE k.r.change_24h END AS change_24h,
             CASE WHEN k.symbol IS NULL THEN c.source ELSE k.source END AS source,
             coalesce(c.created_at, k.first_seen) AS created_at
      FROM k FULL OUTER JOIN price_store c
        ON k.symbol = c.symbol AND k.ts = c."timestamp" AND k.source IS NOT DISTINCT FROM c.source)
SELECT coalesce(id, (SELECT max(id) FROM price_store)
                    + row_number() OVER (PARTITION BY id IS NULL
                                         ORDER BY symbol NULLS FIRST, "timestamp" NULLS FIRST, source NULLS FIRST)) AS id,
       symbol, price, "timestamp", volume, high_24h, low_24h, change_24h, source, created_at
FROM j
"""

# Serving indicator table after applying every indicator message.
SERVING_INDICATOR_LOAD_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, payload, ingest_ts FROM feed_records
           WHERE topic = 'technical-indicators'),
v AS (SELECT * FROM m WHERE coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false)),
f AS (SELECT *, CASE WHEN json_type(payload, '$.symbol') IS NULL THEN '' ELSE payload->>'$.symbol' END AS symbol,
        [payload->>'$.sma', payload->>'$.ema', payload->>'$.rsi', payload->>'$.macd', payload->>'$.bollinger_upper',
         payload->>'$.bollinger_lower'] AS xs,
        json_type(payload, '$.processed_at') AS t_pa, TRY_CAST(payload->>'$.processed_at' AS DOUBLE) AS pa
      FROM v),
u AS (SELECT *,
        """ + _D.format(x="xs[1]", p=20, s=8) + """ AS sma, """ + _D.format(x="xs[2]", p=20, s=8) + """ AS ema,
        """ + _D.format(x="xs[3]", p=10, s=4) + """ AS rsi, """ + _D.format(x="xs[4]", p=20, s=8) + """ AS macd,
        """ + _D.format(x="xs[5]", p=20, s=8) + """ AS bu, """ + _D.format(x="xs[6]", p=20, s=8) + """ AS bl,
        CASE WHEN t_pa IS NULL THEN ingest_ts ELSE make_timestamp(CAST(trunc(pa) AS BIGINT) * 1000) END AS ts
      FROM f
      WHERE symbol IS NOT NULL AND length(symbol) <= 20
        AND NOT list_bool_or([x IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NULL FOR x IN xs])
        AND NOT (t_pa IS NOT NULL AND pa IS NULL)
        AND coalesce(TRY_CAST(xs[3] AS DOUBLE) BETWEEN 0 AND 100, true)),
w AS (SELECT * FROM u
      WHERE NOT ((TRY_CAST(xs[1] AS DOUBLE) IS NOT NULL AND sma IS NULL) OR (TRY_CAST(xs[2] AS DOUBLE) IS NOT NULL AND ema IS NULL)
              OR (TRY_CAST(xs[3] AS DOUBLE) IS NOT NULL AND rsi IS NULL) OR (TRY_CAST(xs[4] AS DOUBLE) IS NOT NULL AND macd IS NULL)
              OR (TRY_CAST(xs[5] AS DOUBLE) IS NOT NULL AND bu IS NULL) OR (TRY_CAST(xs[6] AS DOUBLE) IS NOT NULL AND bl IS NULL))),
k AS (SELECT symbol, ts,
             arg_max({'sma': nullif(sma, 0), 'ema': nullif(ema, 0), 'rsi': nullif(rsi, 0), 'macd': nullif(macd, 0),
                      'bollinger_upper': nullif(bu, 0), 'bollinger_lower': nullif(bl, 0)},
                     (ingest_ts, kafka_partition, kafka_offset)) AS r, min(ingest_ts) AS first_seen
      FROM w GROUP BY 1, 2),
j AS (SELECT c.id, coalesce(k.symbol, c.symbol) AS symbol,
             CASE WHEN k.symbol IS NULL THEN c.sma ELSE k.r.sma END AS sma,
             CASE WHEN k.symbol IS NULL THEN c.ema ELSE k.r.ema END AS ema,
             CASE WHEN k.symbol IS NULL THEN c.rsi ELSE k.r.rsi END AS rsi,
             CASE WHEN k.symbol IS NULL THEN c.macd ELSE k.r.macd END AS macd,
             CASE WHEN k.symbol IS NULL THEN c.bollinger_upper ELSE k.r.bollinger_upper END AS bollinger_upper,
             CASE WHEN k.symbol IS NULL THEN c.bollinger_lower ELSE k.r.bollinger_lower END AS bollinger_lower,
             coalesce(k.ts, c."timestamp") AS "timestamp", coalesce(c.created_at, k.first_seen) AS created_at
      FROM k FULL OUTER JOIN indicator_store c ON k.symbol = c.symbol AND k.ts = c."timestamp")
SELECT coalesce(id, (SELECT max(id) FROM indicator_store)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY symbol NULLS FIRST, "timestamp" NULLS FIRST)) AS id,
       symbol, sma, ema, rsi, macd, bollinger_upper, bollinger_lower, "timestamp", created_at
FROM j
"""

# Rows appended to the serving anomaly table.
SERVING_ANOMALY_LOAD_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, payload, ingest_ts FROM feed_records
           WHERE topic = 'market-anomalies'),
v AS (SELECT * FROM m WHERE coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false)),
f AS (SELECT *, CASE WHEN json_type(payload, '$.symbol') IS NULL THEN '' ELSE payload->>'$.symbol' END AS symbol FROM v)
SELECT kafka_partition, kafka_offset, symbol, coalesce(payload->>'$.alert_type', 'UNKNOWN') AS alert_type,
       coalesce(payload->>'$.alert_type', 'Unknown') || ' detected for ' || coalesce(payload->>'$.symbol', 'Unknown') AS description,
       CASE WHEN payload->>'$.alert_type' = 'VOLATILITY_SPIKE' THEN 'high' ELSE 'medium' END AS severity,
       CASE WHEN TRY_CAST(payload->>'$.timestamp' AS DOUBLE) IS NULL THEN ingest_ts
            ELSE make_timestamp(CAST(trunc(TRY_CAST(payload->>'$.timestamp' AS DOUBLE)) AS BIGINT) * 1000) END AS "timestamp",
       payload AS metadata
FROM f WHERE symbol IS NOT NULL AND length(symbol) <= 20 AND coalesce(json_type(payload, '$.alert_type'), '') <> 'NULL'
"""
