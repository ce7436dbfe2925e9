"""How far feeds and tables can be trusted: silent sources, price differences, trends that came true, stores that disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickyard.constants import PRICE_TOPIC, UNKNOWN_SOURCE
from tickyard.functions.intervals import interval_ms
from tickyard.functions.rows import keep_where
from tickyard.operators.asof import asof_join
from tickyard.session import use_utc
from tickyard.sources.feed import read_feed, with_payload
from tickyard.sources.tables import read_table


def silences(arrivals: DataFrame, silence: str = "30 seconds") -> DataFrame:
    """Each pause of more than ``silence`` between successive arrivals (``ingest_ts``) of a ``source``.

    Two arrivals in one slot of that length are never so far apart. Tasks therefore
    reduce each slot to its first and last arrival, and only these few rows are
    put in order, however many messages a source sends.
    """
    length = interval_ms(silence) * 1000
    slot = F.floor(F.unix_micros("ingest_ts") / F.lit(length))
    slots = arrivals.groupBy("source", slot.alias("slot")).agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("source").orderBy("slot"))
    pause = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    gaps = slots.select("source", before.alias("silent_from"), F.col("first").alias("silent_to"))
    return gaps.where(pause > length).withColumn("silent_seconds", pause / 1_000_000)


def source_outages(spark: SparkSession, folder: str, silence: str = "30 seconds") -> DataFrame:
    """Every silence of each source in the price topic: when a failover was needed, and for how long."""
    use_utc(spark)
    df, payload = with_payload(read_feed(spark, folder, [PRICE_TOPIC]))
    arrivals = df.select(F.when(payload.is_object(), payload.string("source")).alias("source"), "ingest_ts")
    return silences(keep_where(arrivals, F.col("source").isNotNull()), silence)


def price_spread(prices: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """How far the latest positive prices of two or more sources lie apart, per symbol and bucket."""
    length = interval_ms(bucket) * 1000
    start = F.timestamp_micros((F.floor(F.unix_micros("timestamp") / F.lit(length)) * length).cast("long"))
    latest = prices.where("price > 0").groupBy("symbol", start.alias("bucket_start"), "source").agg(
        F.max(F.struct("timestamp", "price")).alias("newest")).withColumn("price", F.col("newest.price"))
    spread = latest.groupBy("symbol", "bucket_start").agg(
        F.count("*").alias("sources"), F.min(F.struct("price", "source")).alias("low"), F.min(F.struct(-F.col("price"), "price", "source")).alias("high"))
    low, high = F.col("low.price"), F.col("high.price")
    return spread.where("sources > 1").select(
        "symbol", "bucket_start", "sources", low.alias("low_price"), high.alias("high_price"), F.col("low.source").alias("low_source"),
        F.col("high.source").alias("high_source"), ((high - low).cast("double") / low.cast("double") * 100).alias("spread_percent"))


def source_price_spread(spark: SparkSession, folder: str, bucket: str = "1 minute") -> DataFrame:
    """The jump in price that a failover between sources would bring, for each minute of the raw prices."""
    use_utc(spark)
    return price_spread(read_table(spark, folder, "raw_price_store"), bucket)


def outcomes(trends: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the prices at the start and the end of each trend, their change, and whether it went as claimed.

    The end price must be newer than the start. An unchanged price counts as down,
    as it does when trends are labelled; sideways trends have no verdict.
    """
    prices = prices.where("price > 0").select("symbol", "timestamp", "price")
    found = asof_join(trends, prices, ["symbol"], "start_time", "timestamp", "begins", ties=["price"])
    found = asof_join(found, prices, ["symbol"], "end_time", "timestamp", "ends", ties=["price"])
    start, end = F.col("start_price"), F.col("end_price")
    found = found.withColumns({
        "start_price": F.col("begins.price"),
        "end_price": F.when(F.col("ends.time") > F.col("start_time"), F.col("ends.price")),
    })
    rose = F.col("trend_direction").isin("up", "bullish")
    fell = F.col("trend_direction").isin("down", "bearish")
    return found.drop("begins", "ends").withColumns({
        "price_change_percent": (end - start).cast("double") / start.cast("double") * 100,
        "held": F.when(rose, end > start).when(fell, end <= start),
    })


def trend_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trend with what the market did within its time span."""
    use_utc(spark)
    trends = read_table(spark, folder, "trend_store").select("symbol", "trend_direction", "confidence", "start_time", "end_time")
    return outcomes(trends, read_table(spark, folder, "raw_price_store"))


def reconciled(serving: DataFrame, analytical: DataFrame) -> DataFrame:
    """Per UTC day, how many keys only one side holds, and on how many held by both they agree.

    Both sides have ``symbol``, ``timestamp``, ``kind`` and ``values``. A key of the first
    three counts once; it matches if some row of each side has the same values, and
    null values equal nothing. Rows are reduced before each shuffle, so repeats are cheap.
    """
    key = ["symbol", "timestamp", "kind"]
    both = serving.select(*key, "values", F.lit(1).alias("side")).union(analytical.select(*key, "values", F.lit(2)))
    valued = both.groupBy(*key, "values").agg(F.bit_or("side").alias("side"))
    agree = (F.col("side") == 3) & F.col("values").isNotNull()
    keys = valued.groupBy(*key).agg(F.bit_or("side").alias("side"), F.max(agree).alias("same"))
    return keys.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_if(F.col("side") == 1).alias("serving_only"), F.count_if(F.col("side") == 2).alias("analytical_only"),
        F.count_if("same").alias("matching"), F.count_if((F.col("side") == 3) & ~F.col("same")).alias("differing"))


# Serving indicator column: the analytical one, and the decimals that the serving table keeps.
INDICATOR_PAIRS = {"sma": ("sma_20", 8), "ema": ("ema_12", 8), "rsi": ("rsi", 4), "macd": ("macd_line", 8),
                   "bollinger_upper": ("bollinger_upper", 8), "bollinger_lower": ("bollinger_lower", 8)}


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the serving and the analytical stores, which load the same topics on their own, day by day."""
    use_utc(spark)
    table = lambda name: read_table(spark, folder, name)

    def numbers(**scales: int) -> Column:
        """Rounded values in one struct; NULL equals 0."""
        rounded = [F.round(F.coalesce(name, F.lit(0)), scale).cast("decimal(28,8)") for name, scale in scales.items()]
        return F.struct(*[value.alias(f"v{n}") for n, value in enumerate(rounded)]).alias("values")

    shape = lambda rows, kind, values: rows.select("symbol", "timestamp", kind.alias("kind"), values.alias("values"))
    source, none = F.coalesce("source", F.lit(UNKNOWN_SOURCE)), F.lit("")
    prices = [shape(table(name), source, numbers(price=8, volume=8)) for name in ("price_store", "raw_price_store")]
    indicators = [shape(table("indicator_store"), none, numbers(**{name: scale for name, (_, scale) in INDICATOR_PAIRS.items()})),
                  shape(table("indicator_fact_store"), none, numbers(**dict(INDICATOR_PAIRS.values())))]
    alerts = [shape(table("alert_store"), F.col("alert_type"), F.col("severity")),
              shape(table("anomaly_fact_store"), F.col("anomaly_type"), F.col("severity"))]
    days = [reconciled(*pair).select(F.lit(name).alias("dataset"), "*")
            for name, pair in {"prices": prices, "indicators": indicators, "alerts": alerts}.items()]
    return days[0].union(days[1]).union(days[2])


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Pauses of more than 30 seconds between successive arrivals of a source.
SOURCE_OUTAGES_SQL = """
WITH a AS (SELECT CASE WHEN json_type(payload, '$.source') = 'VARCHAR' THEN payload->>'$.source' END AS source, ingest_ts
           FROM (SELECT * FROM feed_records WHERE topic LIKE '%-prices'
                 AND coalesce(try(json_valid(payload) AND json_type(payload) = 'OBJECT'), false))),
b AS (SELECT source, lag(ingest_ts) OVER (PARTITION BY source ORDER BY ingest_ts) AS silent_from, ingest_ts AS silent_to
      FROM a WHERE source IS NOT NULL)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1000000 AS silent_seconds FROM b
WHERE epoch_us(silent_to) - epoch_us(silent_from) > 30000000
"""

# Differences between the latest prices of the sources in each minute.
SOURCE_PRICE_SPREAD_SQL = """
WITH s AS (SELECT symbol, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS bucket_start, source,
                  arg_max(price, ("timestamp", price)) AS price
           FROM raw_price_store WHERE price > 0 GROUP BY ALL)
SELECT symbol, bucket_start, count(*) AS sources, min(price) AS low_price, max(price) AS high_price,
       arg_min(source, (price, source)) AS low_source, arg_min(source, (-price, source)) AS high_source,
       (max(price) - min(price))::DOUBLE / min(price)::DOUBLE * 100 AS spread_percent
FROM s GROUP BY symbol, bucket_start HAVING count(*) > 1
"""

# Trends and the prices that followed.
TREND_OUTCOMES_SQL = """
WITH p AS (SELECT symbol, "timestamp" AS t, max(price) AS price FROM raw_price_store WHERE price > 0 GROUP BY ALL),
s AS (SELECT r.*, p.price AS start_price FROM trend_store r ASOF LEFT JOIN p ON r.symbol = p.symbol AND r.start_time >= p.t),
e AS (SELECT s.*, CASE WHEN p.t > s.start_time THEN p.price END AS end_price
      FROM s ASOF LEFT JOIN p ON s.symbol = p.symbol AND s.end_time >= p.t)
SELECT symbol, trend_direction, confidence, start_time, end_time, start_price, end_price,
       (end_price - start_price)::DOUBLE / start_price::DOUBLE * 100 AS price_change_percent,
       CASE WHEN trend_direction IN ('up', 'bullish') THEN end_price > start_price
            WHEN trend_direction IN ('down', 'bearish') THEN end_price <= start_price END AS held
FROM e
"""

# Keys and values of both stores, day by day.
STORE_RECONCILIATION_SQL = """
WITH d AS (
  SELECT 'prices' AS dataset, true AS serving, symbol, "timestamp" AS t, coalesce(source, 'unknown') AS kind,
         [coalesce(price, 0)::DECIMAL(28,8), coalesce(volume, 0)::DECIMAL(28,8)]::VARCHAR AS v FROM price_store
  UNION ALL SELECT 'prices', false, symbol, "timestamp", coalesce(source, 'unknown'),
         [coalesce(price, 0)::DECIMAL(28,8), coalesce(volume, 0)::DECIMAL(28,8)]::VARCHAR FROM raw_price_store
  UNION ALL SELECT 'indicators', true, symbol, "timestamp", '',
         [coalesce(x, 0)::DECIMAL(28,8) FOR x IN [sma::DECIMAL(28,8), ema, rsi, macd, bollinger_upper, bollinger_lower]]::VARCHAR FROM indicator_store
  UNION ALL SELECT 'indicators', false, symbol, "timestamp", '',
         [coalesce(x, 0)::DECIMAL(28,8) FOR x IN [sma_20, ema_12, round(rsi, 4)::DECIMAL(28,8), macd_line, bollinger_upper, bollinger_lower]]::VARCHAR
         FROM indicator_fact_store
  UNION ALL SELECT 'alerts', true, symbol, "timestamp", alert_type, severity FROM alert_store
  UNION ALL SELECT 'alerts', false, symbol, "timestamp", anomaly_type, severity FROM anomaly_fact_store),
k AS (SELECT DISTINCT dataset, symbol, t, kind FROM d),
m AS (SELECT k.*, EXISTS (FROM d WHERE d.serving AND d.dataset = k.dataset AND d.symbol = k.symbol AND d.t = k.t AND d.kind = k.kind) AS a,
             EXISTS (FROM d WHERE NOT d.serving AND d.dataset = k.dataset AND d.symbol = k.symbol AND d.t = k.t AND d.kind = k.kind) AS b,
             EXISTS (FROM d JOIN d e ON d.dataset = e.dataset AND d.symbol = e.symbol AND d.t = e.t AND d.kind = e.kind AND d.v = e.v
                     WHERE d.serving AND NOT e.serving AND d.dataset = k.dataset AND d.symbol = k.symbol AND d.t = k.t AND d.kind = k.kind) AS same
      FROM k)
SELECT dataset, CAST(t AS DATE) AS day, count(*) FILTER (WHERE a AND NOT b) AS serving_only, count(*) FILTER (WHERE b AND NOT a) AS analytical_only,
       count(*) FILTER (WHERE same) AS matching, count(*) FILTER (WHERE a AND b AND NOT same) AS differing
FROM m GROUP BY 1, 2
"""
