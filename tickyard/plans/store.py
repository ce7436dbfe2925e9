"""Queries over the stored serving and analytical tables.

Every lookback is ``timestamp >= as_of - hours`` with no upper bound, and
``as_of`` is an explicit argument (default: the end of the captured week), so
results never depend on the wall clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickyard.constants import BAR_PERIODS, PRICE_TOPIC, SERVING_ANOMALY_TABLE, SERVING_INDICATOR_TABLE
from tickyard.functions.symbols import clean_symbol_list
from tickyard.functions.timeutil import cutoff
from tickyard.operators.candles import bucket_start
from tickyard.operators.latest import latest_per_key
from tickyard.operators.signals import macd_trend, price_direction, rsi_zone
from tickyard.session import run_dir, use_utc
from tickyard.sources.feed import on_topic
from tickyard.sources.tables import read_table

PRICE_COLUMNS = ["symbol", "price", "timestamp", "volume", "high_24h", "low_24h", "change_24h", "source"]
INDICATOR_VALUES = ["sma", "ema", "rsi", "macd", "bollinger_upper", "bollinger_lower"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


# ---------------------------------------------------------------- raw prices


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's latest raw price and volume with its time (ties: greatest price, then volume)."""
    raw = _read(spark, folder, "raw_price_store")
    out = latest_per_key(raw, ["symbol"], ["timestamp", "price", "volume"], ["price", "volume", "timestamp"])
    return out.select("symbol", "price", "volume", F.col("timestamp").alias("latest_time"))


# ---------------------------------------------------------------- stored bars


def price_analytics_report(spark: SparkSession, folder: str, symbol: str = "BTCUSDT", period: int = 60,
                           hours: float = 24, as_of: str | None = None, limit: int = 1000) -> DataFrame:
    """One symbol's stored bars of one period regrouped into buckets, with change and percent change."""
    bars = _read(spark, folder, "bar_store")
    rows = bars.where((F.col("symbol") == symbol) & (F.col("period_minutes") == int(period))
                      & (F.col("timestamp") >= cutoff(as_of, hours)))
    if int(period) not in BAR_PERIODS:
        rows = _empty_like(rows)
    grouped = rows.groupBy(bucket_start(F.col("timestamp"), int(period)).alias("bucket_start")).agg(
        # Earliest and latest bar; among bars with the same time the lowest open and the highest close.
        F.min_by("open_price", F.struct("timestamp", "open_price")).alias("open_price"),
        F.max_by("close_price", F.struct("timestamp", "close_price")).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.avg(F.col("avg_price").cast("double")).alias("avg_price"),
        F.sum("volume").cast("decimal(28,8)").alias("volume"),
    )
    change = (F.col("close_price") - F.col("open_price")).cast("double")
    return (
        grouped.withColumn("price_change", change)
        .withColumn("price_change_percent",
                    F.when(F.col("open_price") != 0, change / F.col("open_price").cast("double") * 100))
        .orderBy(F.col("bucket_start").desc())
        .limit(int(limit))
    )


def volatility_analysis(spark: SparkSession, folder: str, symbols: Sequence[str] = ("BTCUSDT", "ETHUSDT"),
                        hours: float = 24, as_of: str | None = None, period: int | None = None) -> DataFrame:
    """Stored bar volatility per requested symbol (at most 20), highest average first."""
    symbols = list(symbols)
    if len(symbols) > 20:
        raise ValueError("at most 20 symbols")
    bars = _read(spark, folder, "bar_store")
    cond = F.col("symbol").isin(symbols) & (F.col("timestamp") >= cutoff(as_of, hours))
    if period is not None:
        cond = cond & (F.col("period_minutes") == int(period))
    rows = bars.where(cond) if symbols else _empty_like(bars)
    return (
        rows.groupBy("symbol").agg(
            F.avg(F.col("volatility").cast("double")).alias("avg_volatility"),
            F.max("volatility").alias("max_volatility"),
            F.min("volatility").alias("min_volatility"),
            F.coalesce(F.stddev_pop(F.col("volatility").cast("double")), F.lit(0.0)).alias("volatility_stddev"),
            F.count(F.lit(1)).alias("data_points"),
        )
        .orderBy(F.col("avg_volatility").desc(), F.col("symbol"))
    )


def market_overview(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """One row over the daily bars of the last day: symbols, average range percent, total volume."""
    bars = _read(spark, folder, "bar_store")
    day = bars.where((F.col("period_minutes") == 1440) & (F.col("timestamp") >= cutoff(as_of, 24)))
    agg = day.agg(
        F.count_distinct("symbol").alias("total_symbols"),
        F.avg((F.col("high_price") - F.col("low_price")).cast("double")).alias("_range"),
        F.avg(F.col("low_price").cast("double")).alias("_low"),
        F.sum("volume").alias("_volume"),
    )
    return agg.select(
        F.col("total_symbols").cast("long").alias("total_symbols"),
        F.when(F.col("_low") > 0, F.col("_range") / F.col("_low") * 100).otherwise(F.lit(0.0)).alias("avg_price_change_percent"),
        F.coalesce(F.col("_volume"), F.lit(0)).cast("decimal(38,8)").alias("total_volume"),
    )


# ---------------------------------------------------------------- serving prices


def _gainer_candidates(prices: DataFrame, as_of: str | None) -> DataFrame:
    recent = prices.where((F.col("timestamp") >= cutoff(as_of, 1)) & F.col("change_24h").isNotNull())
    return latest_per_key(recent, ["symbol"], ["timestamp", "change_24h", "id"], ["price", "change_24h", "timestamp"])


def _ranked(rows: DataFrame, order: list, k: int) -> DataFrame:
    top = rows.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "price", "change_24h", "timestamp")


def top_gainers(spark: SparkSession, folder: str, k: int = 5, as_of: str | None = None) -> DataFrame:
    """The k symbols with the largest 24-hour change among those priced in the last hour."""
    cands = _gainer_candidates(_read(spark, folder, "price_store"), as_of)
    return _ranked(cands, [F.col("change_24h").desc(), F.col("symbol")], k)


def top_gainers_by_symbol(spark: SparkSession, folder: str, k: int = 5, as_of: str | None = None) -> DataFrame:
    """The dashboard's 'top gainers' listing: the first k symbols alphabetically among recent changes."""
    cands = _gainer_candidates(_read(spark, folder, "price_store"), as_of)
    return _ranked(cands, [F.col("symbol")], k)


def market_summary(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """One row: symbols ever seen, active in the last hour, anomalies of the last day, five listed gainers.

    Each part is pre-aggregated to at most five rows, then one global
    aggregation over their union builds the row (no join).
    """
    prices = _read(spark, folder, "price_store")
    alerts = _read(spark, folder, "alert_store")
    hour = cutoff(as_of, 1)
    counts = prices.agg(
        F.count_distinct("symbol").alias("total_symbols"),
        F.count_distinct(F.when(F.col("timestamp") >= hour, F.col("symbol"))).alias("active_symbols"),
    )
    recent = alerts.where(F.col("timestamp") >= cutoff(as_of, 24)).agg(F.count(F.lit(1)).alias("recent_anomalies"))
    gainers = (_gainer_candidates(prices, as_of).orderBy("symbol").limit(5)
               .select(F.struct("symbol", "price", "change_24h").alias("gainer")))
    parts = counts.unionByName(recent, allowMissingColumns=True).unionByName(gainers, allowMissingColumns=True)
    return parts.agg(
        F.coalesce(F.max("total_symbols"), F.lit(0)).cast("long").alias("total_symbols"),
        F.coalesce(F.max("active_symbols"), F.lit(0)).cast("long").alias("active_symbols"),
        F.coalesce(F.max("recent_anomalies"), F.lit(0)).cast("long").alias("recent_anomalies"),
        F.sort_array(F.collect_list("gainer")).alias("top_gainers"),
    )


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and latest timestamp of each serving table."""
    topic = _read(spark, folder, "feed_records").where(on_topic(PRICE_TOPIC)).select("topic").first()
    price_table = (topic[0] if topic else PRICE_TOPIC.strip("-")).replace("-", "_")
    parts = [
        _read(spark, folder, table).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                        F.max("timestamp").alias("latest_timestamp"))
        for table, name in (("price_store", price_table), ("indicator_store", SERVING_INDICATOR_TABLE),
                            ("alert_store", SERVING_ANOMALY_TABLE))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_prices(spark: SparkSession, folder: str, symbols: Sequence[str] | None = None, limit: int = 100) -> DataFrame:
    """Newest stored price per symbol across sources, ordered by symbol."""
    prices = _read(spark, folder, "price_store")
    wanted = clean_symbol_list(symbols)
    if wanted is not None:
        prices = prices.where(F.col("symbol").isin(wanted)) if wanted else _empty_like(prices)
    latest = latest_per_key(prices, ["symbol"], ["timestamp", "id"], PRICE_COLUMNS[1:])
    return latest.orderBy("symbol").limit(int(limit)).select(*PRICE_COLUMNS)


def price_history(spark: SparkSession, folder: str, symbol: str = "BTCUSDT", hours: float = 24, limit: int = 1000,
                  as_of: str | None = None) -> DataFrame:
    """One symbol's stored prices over recent hours, newest first."""
    prices = _read(spark, folder, "price_store")
    rows = prices.where((F.col("symbol") == symbol) & (F.col("timestamp") >= cutoff(as_of, hours)))
    return rows.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(int(limit)).select("id", *PRICE_COLUMNS)


def export_prices_json(spark: SparkSession, folder: str, hours: float = 24, as_of: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Stored prices of recent hours as JSON documents, written as JSON lines to an export folder."""
    prices = _read(spark, folder, "price_store")
    rows = prices.where(F.col("timestamp") >= cutoff(as_of, hours))
    iso = F.concat(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    doc = F.struct(
        F.col("symbol"), F.col("price").cast("double").alias("price"), iso.alias("timestamp"),
        *[F.col(c).cast("double").alias(c) for c in ("volume", "high_24h", "low_24h", "change_24h")],
        F.col("source"),
    )
    out = rows.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))
    path = out_dir or run_dir(spark, "export_prices_json")
    out.select("json").write.mode("error").text(path)
    return out


def price_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored price row labelled up, down or flat from its 24-hour change."""
    prices = _read(spark, folder, "price_store")
    return prices.select("id", "symbol", "timestamp", "change_24h", price_direction(F.col("change_24h")).alias("direction"))


# ---------------------------------------------------------------- indicators and anomalies


def latest_indicators(spark: SparkSession, folder: str, symbol: str = "BTCUSDT") -> DataFrame:
    """The newest stored indicator row of one symbol, or nothing."""
    ind = _read(spark, folder, "indicator_store")
    return (ind.where(F.col("symbol") == symbol).orderBy(F.col("timestamp").desc()).limit(1)
            .select("symbol", *INDICATOR_VALUES, "timestamp"))


def indicator_history(spark: SparkSession, folder: str, symbol: str = "BTCUSDT", hours: float = 24,
                      as_of: str | None = None) -> DataFrame:
    """One symbol's stored indicators over recent hours, newest 100."""
    ind = _read(spark, folder, "indicator_store")
    rows = ind.where((F.col("symbol") == symbol) & (F.col("timestamp") >= cutoff(as_of, hours)))
    return rows.orderBy(F.col("timestamp").desc()).limit(100).select("symbol", "timestamp", *INDICATOR_VALUES)


def rsi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored RSI value labelled Overbought, Oversold or Normal."""
    ind = _read(spark, folder, "indicator_store")
    return ind.select("id", "symbol", "timestamp", "rsi", rsi_zone(F.col("rsi")).alias("rsi_zone"))


def macd_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored MACD value labelled Bullish or Bearish."""
    ind = _read(spark, folder, "indicator_store")
    return ind.select("id", "symbol", "timestamp", "macd", macd_trend(F.col("macd")).alias("macd_trend"))


def indicator_fact_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean RSI and shares of overbought and oversold readings per symbol and UTC day of the analytical indicators."""
    facts = _read(spark, folder, "indicator_fact_store")
    share = lambda beyond: F.try_divide(F.count_if(beyond), F.count("rsi"))
    return facts.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count("rsi").alias("readings"), F.avg(F.col("rsi").cast("double")).alias("mean_rsi"),
        share(F.col("rsi") > 70).alias("overbought_share"), share(F.col("rsi") < 30).alias("oversold_share"))


def alert_rate_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per symbol, hour and type from the anomaly facts, to find symbols that are noisy."""
    facts = _read(spark, folder, "anomaly_fact_store")
    return facts.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour_start"), "anomaly_type").agg(F.count("*").alias("alerts"))


def recent_anomalies(spark: SparkSession, folder: str, hours: float = 24, limit: int = 100,
                     as_of: str | None = None) -> DataFrame:
    """The newest stored anomalies of all symbols over recent hours."""
    alerts = _read(spark, folder, "alert_store")
    rows = alerts.where(F.col("timestamp") >= cutoff(as_of, hours))
    return (rows.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(int(limit))
            .select("id", "symbol", "alert_type", "description", "severity", "timestamp", "metadata"))


def critical_alerts(spark: SparkSession, folder: str, hours: float = 24, k: int = 3, as_of: str | None = None) -> DataFrame:
    """Of the newest 100 anomalies of the window, the first k whose severity is 'high' (any case)."""
    alerts = _read(spark, folder, "alert_store")
    order = [F.col("timestamp").desc(), F.col("id").desc()]
    newest = alerts.where(F.col("timestamp") >= cutoff(as_of, hours)).orderBy(*order).limit(100)
    high = newest.where(F.lower(F.regexp_replace(F.col("severity"), r"^\s+|\s+$", "")) == "high")
    return high.orderBy(*order).limit(int(k)).select("id", "symbol", "alert_type", "severity", "timestamp", "description")


def recent_market_trends(spark: SparkSession, folder: str, symbol: str | None = None, hours: float = 24,
                         as_of: str | None = None) -> DataFrame:
    """The 100 most confident trend rows that started in the window, optionally of one symbol."""
    trends = _read(spark, folder, "trend_store")
    cond = F.col("start_time") >= cutoff(as_of, hours)
    if symbol is not None:
        cond = cond & (F.col("symbol") == symbol)
    # Rows tied on confidence and start time are ordered by their remaining columns, so the cut is reproducible.
    order = [F.col("confidence").desc_nulls_last(), F.col("start_time").desc()] + [
        F.col(c).asc_nulls_first() for c in ("symbol", "trend_direction", "strength", "duration_hours", "end_time",
                                             "timestamp", "volume", "market_cap")]
    return trends.where(cond).orderBy(*order).limit(100)


# ---------------------------------------------------------------- dashboard


SERIES_TIME_COLUMNS = ("t", "timestamp", "period_start")
SERIES_PRICE_COLUMNS = ("p", "c", "price", "close_price", "avg_price")


def series_columns(df: DataFrame) -> tuple[str, str]:
    """The chart's (time, price) columns: the first present of each candidate list."""
    time_col = next(c for c in SERIES_TIME_COLUMNS if c in df.columns)
    price_col = next(c for c in SERIES_PRICE_COLUMNS if c in df.columns)
    return time_col, price_col


def price_series(spark: SparkSession, folder: str, symbol: str = "BTCUSDT", range_hours: int = 24,
                 as_of: str | None = None) -> DataFrame:
    """Chart series (time, price) of one symbol from the serving prices and from stored bars."""
    if int(range_hours) not in (6, 24, 168):
        raise ValueError("range_hours must be 6, 24 or 168")
    parts = []
    for table, label in (("price_store", "prices"), ("bar_store", "bars")):
        df = _read(spark, folder, table)
        t, p = series_columns(df)
        parts.append(df.where((F.col("symbol") == symbol) & (F.col(t) >= cutoff(as_of, range_hours)))
                     .select(F.lit(label).alias("series"), F.col(t).alias("time"), F.col(p).cast("double").alias("price")))
    return parts[0].unionByName(parts[1])


def symbol_dashboard(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """One row per priced symbol: latest price and direction, latest indicator zones, alerts of the last day."""
    prices = _read(spark, folder, "price_store")
    ind = _read(spark, folder, "indicator_store")
    alerts = _read(spark, folder, "alert_store")
    latest_price = latest_per_key(prices, ["symbol"], ["timestamp", "id"], ["price", "change_24h", "timestamp"])
    latest_ind = latest_per_key(ind, ["symbol"], ["timestamp"], ["rsi", "macd"])
    counts = (alerts.where(F.col("timestamp") >= cutoff(as_of, 24)).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("alerts_24h")))
    joined = latest_price.join(latest_ind, "symbol", "left").join(counts, "symbol", "left")
    return joined.select(
        "symbol", "price", "change_24h", F.col("timestamp").alias("price_time"),
        price_direction(F.col("change_24h")).alias("direction"),
        "rsi", rsi_zone(F.col("rsi")).alias("rsi_zone"),
        "macd", macd_trend(F.col("macd")).alias("macd_trend"),
        F.coalesce(F.col("alerts_24h"), F.lit(0)).cast("long").alias("alerts_24h"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_AS_OF_SQL = "TIMESTAMPTZ '2025-06-09 00:00:00+00'"

# Latest raw quote per symbol.
LATEST_QUOTES_SQL = """
SELECT symbol, arg_max(price, ("timestamp", price, volume)) AS price,
       arg_max(volume, ("timestamp", price, volume)) AS volume, max("timestamp") AS latest_time
FROM raw_price_store GROUP BY symbol
"""

# Volatility summary of BTCUSDT and ETHUSDT over the last day.
VOLATILITY_ANALYSIS_SQL = f"""
SELECT symbol, avg(CAST(volatility AS DOUBLE)) AS avg_volatility, max(volatility) AS max_volatility,
       min(volatility) AS min_volatility, coalesce(stddev_pop(CAST(volatility AS DOUBLE)), 0) AS volatility_stddev,
       count(*) AS data_points
FROM bar_store
WHERE symbol IN ('BTCUSDT', 'ETHUSDT') AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
GROUP BY symbol ORDER BY avg_volatility DESC, symbol
"""

# One-row market overview over the daily bars of the last day.
MARKET_OVERVIEW_SQL = f"""
SELECT count(DISTINCT symbol) AS total_symbols,
       CASE WHEN avg(CAST(low_price AS DOUBLE)) > 0
            THEN avg(CAST(high_price - low_price AS DOUBLE)) / avg(CAST(low_price AS DOUBLE)) * 100 ELSE 0 END
         AS avg_price_change_percent,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(38,8)) AS total_volume
FROM bar_store WHERE period_minutes = 1440 AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 1 DAY
"""

# Row count and latest time of the three serving tables.
TABLE_STATS_SQL = """
SELECT (SELECT replace(min(topic), '-', '_') FROM feed_records WHERE topic LIKE '%-prices') AS table_name, count(*) AS row_count, max("timestamp") AS latest_timestamp FROM price_store
UNION ALL SELECT 'technical_indicators', count(*), max("timestamp") FROM indicator_store
UNION ALL SELECT 'market_anomalies', count(*), max("timestamp") FROM alert_store
"""

# Newest price per symbol, first 100 symbols.
LATEST_PRICES_SQL = """
SELECT symbol, price, "timestamp", volume, high_24h, low_24h, change_24h, source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id DESC) AS rn FROM price_store)
WHERE rn = 1 ORDER BY symbol LIMIT 100
"""

# BTCUSDT stored prices of the last day, newest first.
PRICE_HISTORY_SQL = f"""
SELECT id, symbol, price, "timestamp", volume, high_24h, low_24h, change_24h, source FROM price_store
WHERE symbol = 'BTCUSDT' AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
ORDER BY "timestamp" DESC, id DESC LIMIT 1000
"""

# Newest BTCUSDT indicator row.
LATEST_INDICATORS_SQL = """
SELECT symbol, sma, ema, rsi, macd, bollinger_upper, bollinger_lower, "timestamp" FROM indicator_store
WHERE symbol = 'BTCUSDT' ORDER BY "timestamp" DESC LIMIT 1
"""

# Newest 100 anomalies of the last day.
RECENT_ANOMALIES_SQL = f"""
SELECT id, symbol, alert_type, description, severity, "timestamp", metadata FROM alert_store
WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR ORDER BY "timestamp" DESC, id DESC LIMIT 100
"""

# Newest 100 BTCUSDT indicator rows of the last day.
INDICATOR_HISTORY_SQL = f"""
SELECT symbol, "timestamp", sma, ema, rsi, macd, bollinger_upper, bollinger_lower FROM indicator_store
WHERE symbol = 'BTCUSDT' AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR ORDER BY "timestamp" DESC LIMIT 100
"""

_GAINER_CANDIDATES_SQL = f"""
SELECT symbol, price, change_24h, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, change_24h DESC, id DESC) AS rn
  FROM price_store WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 1 HOUR AND change_24h IS NOT NULL)
WHERE rn = 1
"""

# Five largest 24-hour changes among symbols priced in the last hour.
TOP_GAINERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY change_24h DESC, symbol) AS INTEGER) AS rank, symbol, price, change_24h, "timestamp"
FROM ({_GAINER_CANDIDATES_SQL}) ORDER BY change_24h DESC, symbol LIMIT 5
"""

# First five symbols alphabetically among those with a change in the last hour.
TOP_GAINERS_BY_SYMBOL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rank, symbol, price, change_24h, "timestamp"
FROM ({_GAINER_CANDIDATES_SQL}) ORDER BY symbol LIMIT 5
"""

# First three high-severity rows among the newest 100 anomalies of the last day.
CRITICAL_ALERTS_SQL = f"""
SELECT id, symbol, alert_type, severity, "timestamp", description FROM (
  SELECT * FROM alert_store WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
  ORDER BY "timestamp" DESC, id DESC LIMIT 100)
WHERE lower(regexp_replace(severity, '^\\s+|\\s+$', '', 'g')) = 'high' ORDER BY "timestamp" DESC, id DESC LIMIT 3
"""

# RSI zone of every stored indicator row.
RSI_ZONES_SQL = """
SELECT id, symbol, "timestamp", rsi,
       CASE WHEN rsi IS NULL OR rsi = 0 THEN NULL WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold'
            ELSE 'Normal' END AS rsi_zone
FROM indicator_store
"""

# MACD trend of every stored indicator row.
MACD_TRENDS_SQL = """
SELECT id, symbol, "timestamp", macd,
       CASE WHEN macd > 0 THEN 'Bullish' WHEN macd < 0 THEN 'Bearish' END AS macd_trend
FROM indicator_store
"""

# Direction of every stored price row.
PRICE_DIRECTIONS_SQL = """
SELECT id, symbol, "timestamp", change_24h,
       CASE WHEN change_24h > 0 THEN 'up' WHEN change_24h < 0 THEN 'down' ELSE 'flat' END AS direction
FROM price_store
"""

# BTCUSDT chart series of the last day from prices and bars.
PRICE_SERIES_SQL = f"""
SELECT 'prices' AS series, "timestamp" AS time, CAST(price AS DOUBLE) AS price FROM price_store
WHERE symbol = 'BTCUSDT' AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
UNION ALL
SELECT 'bars', "timestamp", CAST(close_price AS DOUBLE) FROM bar_store
WHERE symbol = 'BTCUSDT' AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
"""

# One dashboard row per priced symbol.
SYMBOL_DASHBOARD_SQL = f"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id DESC) rn
                          FROM price_store) WHERE rn = 1),
     i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) rn
                          FROM indicator_store) WHERE rn = 1),
     a AS (SELECT symbol, count(*) AS n FROM alert_store WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR GROUP BY symbol)
SELECT p.symbol, p.price, p.change_24h, p."timestamp" AS price_time,
       CASE WHEN p.change_24h > 0 THEN 'up' WHEN p.change_24h < 0 THEN 'down' ELSE 'flat' END AS direction,
       i.rsi,
       CASE WHEN i.rsi IS NULL OR i.rsi = 0 THEN NULL WHEN i.rsi > 70 THEN 'Overbought' WHEN i.rsi < 30 THEN 'Oversold'
            ELSE 'Normal' END AS rsi_zone,
       i.macd, CASE WHEN i.macd > 0 THEN 'Bullish' WHEN i.macd < 0 THEN 'Bearish' END AS macd_trend,
       coalesce(a.n, 0) AS alerts_24h
FROM p LEFT JOIN i ON p.symbol = i.symbol LEFT JOIN a ON p.symbol = a.symbol
"""

# One-row market summary.
MARKET_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT symbol) FROM price_store) AS total_symbols,
       (SELECT count(DISTINCT symbol) FROM price_store WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 1 HOUR) AS active_symbols,
       (SELECT count(*) FROM alert_store WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR) AS recent_anomalies,
       (SELECT coalesce(list({{'symbol': symbol, 'price': price, 'change_24h': change_24h}} ORDER BY symbol), [])
        FROM (SELECT * FROM ({_GAINER_CANDIDATES_SQL}) ORDER BY symbol LIMIT 5)) AS top_gainers
"""

# BTCUSDT hourly bars of the last day regrouped by bucket, newest first.
PRICE_ANALYTICS_REPORT_SQL = f"""
SELECT bucket_start, open_price, close_price, high_price, low_price, avg_price, volume,
       CAST(close_price - open_price AS DOUBLE) AS price_change,
       CASE WHEN open_price <> 0 THEN CAST(close_price - open_price AS DOUBLE) / CAST(open_price AS DOUBLE) * 100 END
         AS price_change_percent
FROM (SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS bucket_start,
             arg_min(open_price, ("timestamp", open_price)) AS open_price,
             arg_max(close_price, ("timestamp", close_price)) AS close_price,
             max(high_price) AS high_price, min(low_price) AS low_price, avg(CAST(avg_price AS DOUBLE)) AS avg_price,
             CAST(sum(volume) AS DECIMAL(28,8)) AS volume
      FROM bar_store
      WHERE symbol = 'BTCUSDT' AND period_minutes = 60 AND "timestamp" >= {_AS_OF_SQL} - INTERVAL 24 HOUR
      GROUP BY 1)
ORDER BY bucket_start DESC LIMIT 1000
"""

# The 100 most confident trend rows that started in the last day.
RECENT_MARKET_TRENDS_SQL = f"""
SELECT * FROM trend_store WHERE start_time >= {_AS_OF_SQL} - INTERVAL 24 HOUR
ORDER BY confidence DESC NULLS LAST, start_time DESC, symbol NULLS FIRST, trend_direction NULLS FIRST,
         strength NULLS FIRST, duration_hours NULLS FIRST, end_time NULLS FIRST, "timestamp" NULLS FIRST,
         volume NULLS FIRST, market_cap NULLS FIRST
LIMIT 100
"""

# Reference SQL of the daily indicator summary.
INDICATOR_FACT_ROLLUP_SQL = """
SELECT symbol, CAST("timestamp" AS DATE) AS day, count(rsi) AS readings, avg(rsi::DOUBLE) AS mean_rsi,
       count(*) FILTER (WHERE rsi > 70) / nullif(count(rsi), 0) AS overbought_share,
       count(*) FILTER (WHERE rsi < 30) / nullif(count(rsi), 0) AS oversold_share
FROM indicator_fact_store GROUP BY 1, 2
"""

# Reference SQL of the hourly alert counts.
ALERT_RATE_SQL = """
SELECT symbol, date_trunc('hour', "timestamp") AS hour_start, anomaly_type, count(*) AS alerts
FROM anomaly_fact_store GROUP BY 1, 2, 3
"""
