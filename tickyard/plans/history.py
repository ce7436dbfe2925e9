"""Fill gaps of the analytical tables from the serving tables, which keep what the topics have dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickyard.constants import ANOMALY_CONFIDENCE, UNKNOWN_SOURCE, VOLATILITY_SPIKE
from tickyard.session import run_dir, shared_dir, use_utc
from tickyard.sources.tables import month_of, path_exists, read_table, write_by_month

BACKFILL_COLUMNS = ["target", "id", "symbol", "timestamp", "price", "volume", "source", "sma_20", "ema_12", "rsi", "macd_line",
                    "macd_signal", "bollinger_upper", "bollinger_lower", "anomaly_type", "severity", "description",
                    "confidence_score", "metadata"]


def _money(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28,8)")


def raw_price_history(prices: DataFrame) -> DataFrame:
    """Serving prices as rows of the raw price table."""
    return prices.select("id", "symbol", "timestamp", _money("price").alias("price"),
                         _money(F.coalesce("volume", F.lit(0))).alias("volume"), F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("source"))


def indicator_history_rows(indicators: DataFrame) -> DataFrame:
    """Serving indicators as rows of the analytical indicator table."""
    names = {"sma_20": "sma", "ema_12": "ema", "rsi": "rsi", "macd_line": "macd", "bollinger_upper": "bollinger_upper",
             "bollinger_lower": "bollinger_lower"}
    return indicators.select("id", "symbol", "timestamp", *[_money(old).alias(new) for new, old in names.items()],
                             _money(F.lit(None)).alias("macd_signal"))


def anomaly_history(alerts: DataFrame) -> DataFrame:
    """Serving alerts as rows of the anomaly fact table."""
    kind = F.col("alert_type")
    severity = F.when(kind == VOLATILITY_SPIKE, "high").otherwise("medium")
    description = F.concat(kind, F.lit(" detected for "), "symbol")
    return alerts.select(
        "id", "symbol", "timestamp", kind.alias("anomaly_type"), F.coalesce("severity", severity).alias("severity"),
        F.coalesce("description", description).alias("description"), F.lit(ANOMALY_CONFIDENCE).alias("confidence_score"),
        F.coalesce("metadata", F.lit("{}")).alias("metadata"))


# Analytical table: the serving table that fills it, how, and what identifies a row.
HISTORY = {
    "raw_price_store": ("price_store", raw_price_history, ["symbol", "timestamp", "source"]),
    "indicator_fact_store": ("indicator_store", indicator_history_rows, ["symbol", "timestamp"]),
    "anomaly_fact_store": ("alert_store", anomaly_history, ["symbol", "timestamp", "anomaly_type"]),
}


def missing_rows(rows: DataFrame, tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """``rows`` whose keys none of ``tables`` holds; null equals null.

    Only the span of time and, where a table is partitioned by month, the months of
    ``rows`` are read, and only the keys of them.
    """
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    for table in tables if first is not None else []:
        held = table.where(F.col("timestamp").between(first, last))
        if "month" in table.columns:
            months = [r[0] for r in rows.select(month_of("timestamp")).distinct().collect()]
            held = held.where(F.col("month").isin(months))
        held = held.select(*[F.col(key).alias(f"held_{key}") for key in keys]).distinct()
        same = F.lit(True)
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.col(f"held_{key}"))
        rows = rows.join(held, same, "left_anti")
    return rows


def analytical_history_backfill(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append to each analytical table what only the serving tables still hold; returns the appended rows.

    New rows go to month-partitioned tables under ``out_dir``, beside the stored
    ones of ``folder``, with exactly the columns of those. A repeated run with the
    same ``out_dir`` finds them there and appends nothing.
    """
    use_utc(spark)
    shared_dir(spark)
    out, appended = out_dir or run_dir(spark, "history"), None
    for name, (serving, convert, keys) in HISTORY.items():
        stored, path = read_table(spark, folder, name), f"{out}/{name}"
        tables = [stored]
        if path_exists(spark, path):
            tables.append(spark.read.schema(T.StructType([*stored.schema, T.StructField("month", T.IntegerType())])).parquet(path))
        rows = missing_rows(convert(read_table(spark, folder, serving)), tables, keys).checkpoint()
        write_by_month(rows.select(*stored.columns), path)
        rows = rows.withColumn("target", F.lit(name))
        appended = rows if appended is None else appended.unionByName(rows, allowMissingColumns=True)
    return appended.select(*BACKFILL_COLUMNS)


# Reference SQL (DuckDB, tables as views) of the rows that a first run appends.
HISTORY_BACKFILL_SQL = """
WITH p AS (SELECT id, symbol, "timestamp", price::DECIMAL(28,8) AS price, coalesce(volume, 0)::DECIMAL(28,8) AS volume,
                  coalesce(source, 'unknown') AS source FROM price_store),
i AS (SELECT id, symbol, "timestamp", sma::DECIMAL(28,8) AS sma_20, ema::DECIMAL(28,8) AS ema_12, rsi::DECIMAL(28,8) AS rsi,
             macd::DECIMAL(28,8) AS macd_line, NULL::DECIMAL(28,8) AS macd_signal, bollinger_upper::DECIMAL(28,8) AS bollinger_upper,
             bollinger_lower::DECIMAL(28,8) AS bollinger_lower FROM indicator_store),
a AS (SELECT id, symbol, "timestamp", alert_type AS anomaly_type,
             coalesce(severity, CASE WHEN alert_type = 'VOLATILITY_SPIKE' THEN 'high' ELSE 'medium' END) AS severity,
             coalesce(description, alert_type || ' detected for ' || symbol) AS description, 0.8::DOUBLE AS confidence_score,
             coalesce(metadata, '{}') AS metadata FROM alert_store)
SELECT 'raw_price_store' AS target, id, symbol, "timestamp", price, volume, source, NULL AS sma_20, NULL AS ema_12, NULL AS rsi,
       NULL AS macd_line, NULL AS macd_signal, NULL AS bollinger_upper, NULL AS bollinger_lower, NULL AS anomaly_type,
       NULL AS severity, NULL AS description, NULL AS confidence_score, NULL AS metadata
FROM p WHERE NOT EXISTS (FROM raw_price_store t WHERE t.symbol = p.symbol AND t."timestamp" = p."timestamp" AND t.source = p.source)
UNION ALL BY NAME
SELECT 'indicator_fact_store' AS target, * FROM i
WHERE NOT EXISTS (FROM indicator_fact_store t WHERE t.symbol = i.symbol AND t."timestamp" = i."timestamp")
UNION ALL BY NAME
SELECT 'anomaly_fact_store' AS target, * FROM a
WHERE NOT EXISTS (FROM anomaly_fact_store t WHERE t.symbol = a.symbol AND t."timestamp" = a."timestamp" AND t.anomaly_type = a.anomaly_type)
"""
