"""Jobs over captured exchange frames and the venue symbol map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.constants import DEFAULT_SYMBOLS, MARKET_TOPIC, PRICE_TOPIC
from tickyard.operators import frames as fr
from tickyard.session import run_dir, shared_dir, use_utc
from tickyard.sources.tables import read_table


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "venue_frames")


def _publish(spark: SparkSession, rows: DataFrame, columns: list[str], topic: str, out_dir: str | None) -> DataFrame:
    """Write the messages as JSON lines (key, value) to the topic folder; return the normalized rows."""
    path = out_dir or f"{run_dir(spark, 'frames')}/{topic.strip('-')}"
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    fr.encode_messages(rows, columns).write.mode("error").json(path)
    return rows.select(*columns)


def binance_frame_ticks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Binance 24-hour ticker frames as tick messages, published to the price topic folder."""
    return _publish(spark, fr.binance_ticks(_frames(spark, folder)), fr.TICK_MESSAGE_COLUMNS, PRICE_TOPIC, out_dir)


def coinbase_frame_ticks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Coinbase ticker frames as tick messages with canonical symbols."""
    return _publish(spark, fr.coinbase_ticks(_frames(spark, folder)), fr.TICK_MESSAGE_COLUMNS, PRICE_TOPIC, out_dir)


def kraken_frame_ticks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Kraken ticker arrays as tick messages with canonical symbols."""
    return _publish(spark, fr.kraken_ticks(_frames(spark, folder)), fr.TICK_MESSAGE_COLUMNS, PRICE_TOPIC, out_dir)


def gecko_frame_snapshots(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """CoinGecko market responses exploded into one snapshot message per coin."""
    return _publish(spark, fr.gecko_snapshots(_frames(spark, folder)), fr.SNAPSHOT_COLUMNS, MARKET_TOPIC, out_dir)


def canonical_symbol_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue pair seen in ticker frames with its canonical symbol and frame count."""
    return fr.canonical_symbols(_frames(spark, folder), read_table(spark, folder, "symbol_map"))


def venue_subscription_symbols(spark: SparkSession, folder: str, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Configured canonical symbols as each venue's pair names; unlisted symbols drop out."""
    use_utc(spark)
    symbol_map = read_table(spark, folder, "symbol_map")
    requested = spark.createDataFrame([(s,) for s in dict.fromkeys(symbols)], "requested string")
    listed = symbol_map.where(F.col("venue").isin("coinbase", "kraken") & F.col("symbol").isNotNull()).select(
        "venue", "venue_symbol", F.upper("symbol").alias("_canon")).distinct()
    joined = requested.join(F.broadcast(listed), F.upper(requested["requested"]) == listed["_canon"])
    return joined.select("venue", "requested", "venue_symbol")


# Reference SQL (DuckDB) of the canonical symbol map.
CANONICAL_SYMBOL_MAP_SQL = """
WITH pairs AS (
  SELECT venue, CASE WHEN venue = 'coinbase' THEN body->>'$.product_id' ELSE body->>'$[3]' END AS venue_symbol
  FROM venue_frames
  WHERE (venue = 'coinbase' AND coalesce(try(json_type(body) = 'OBJECT' AND body->>'$.type' = 'ticker'), false))
     OR (venue = 'kraken' AND coalesce(try(json_type(body) = 'ARRAY' AND json_array_length(body) >= 4), false))),
counted AS (SELECT venue, venue_symbol, count(*) AS frames FROM pairs WHERE venue_symbol IS NOT NULL GROUP BY 1, 2),
mapped AS (SELECT venue, venue_symbol, min(symbol) AS symbol FROM symbol_map WHERE symbol IS NOT NULL GROUP BY 1, 2)
SELECT c.venue, c.venue_symbol, coalesce(m.symbol, regexp_replace(c.venue_symbol, '[-/]', '', 'g')) AS symbol, c.frames
FROM counted c LEFT JOIN mapped m ON c.venue = m.venue AND c.venue_symbol = m.venue_symbol
"""

# Reference SQL of the subscription pair names of the five default symbols.
VENUE_SUBSCRIPTION_SYMBOLS_SQL = """
SELECT DISTINCT m.venue, r.requested, m.venue_symbol
FROM (SELECT unnest(['BTCUSDT', 'ETHUSDT', 'DOGEUSDT', 'BNBUSDT', 'XRPUSDT']) AS requested) r
JOIN symbol_map m ON upper(m.symbol) = upper(r.requested)
WHERE m.venue IN ('coinbase', 'kraken')
"""

# Reference SQL of the Binance ticker normalizer.
BINANCE_FRAME_TICKS_SQL = """
SELECT frame_id, s AS symbol, c AS price, pp AS price_change, v AS volume, h AS high, l AS low,
       CAST(e AS BIGINT) AS "timestamp", 'binance_websocket' AS source
FROM (SELECT frame_id, body->>'$.s' AS s,
             TRY_CAST(body->>'$.c' AS DOUBLE) AS c, TRY_CAST(body->>'$.P' AS DOUBLE) AS pp,
             TRY_CAST(body->>'$.v' AS DOUBLE) AS v, TRY_CAST(body->>'$.h' AS DOUBLE) AS h,
             TRY_CAST(body->>'$.l' AS DOUBLE) AS l, TRY_CAST(body->>'$.E' AS DOUBLE) AS e
      FROM venue_frames
      WHERE venue = 'binance' AND coalesce(try(json_type(body) = 'OBJECT'), false))
WHERE s IS NOT NULL AND c IS NOT NULL AND pp IS NOT NULL AND v IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL
  AND e IS NOT NULL AND e = floor(e)
"""

# Reference SQL of the Coinbase ticker normalizer.
COINBASE_FRAME_TICKS_SQL = """
SELECT frame_id,
       CASE pid WHEN 'BTC-USD' THEN 'BTCUSDT' WHEN 'ETH-USD' THEN 'ETHUSDT' WHEN 'DOGE-USD' THEN 'DOGEUSDT'
                WHEN 'XRP-USD' THEN 'XRPUSDT' ELSE replace(replace(pid, '-', ''), '/', '') END AS symbol,
       price, 0.0 AS price_change,
       CASE WHEN t_v IS NULL THEN 0.0 ELSE v END AS volume,
       CASE WHEN t_h IS NULL THEN price ELSE h END AS high,
       CASE WHEN t_l IS NULL THEN price ELSE l END AS low,
       epoch_ms(ts) AS "timestamp", 'coinbase_websocket' AS source
FROM (SELECT frame_id, body->>'$.product_id' AS pid, TRY_CAST(body->>'$.price' AS DOUBLE) AS price,
             json_type(body, '$.volume_24h') AS t_v, TRY_CAST(body->>'$.volume_24h' AS DOUBLE) AS v,
             json_type(body, '$.high_24h') AS t_h, TRY_CAST(body->>'$.high_24h' AS DOUBLE) AS h,
             json_type(body, '$.low_24h') AS t_l, TRY_CAST(body->>'$.low_24h' AS DOUBLE) AS l,
             TRY_CAST(body->>'$.time' AS TIMESTAMPTZ) AS ts
      FROM venue_frames
      WHERE venue = 'coinbase' AND coalesce(try(json_type(body) = 'OBJECT'), false) AND body->>'$.type' = 'ticker')
WHERE pid IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
  AND (t_v IS NULL OR v IS NOT NULL) AND (t_h IS NULL OR h IS NOT NULL) AND (t_l IS NULL OR l IS NOT NULL)
"""

# Reference SQL of the Kraken ticker normalizer.
KRAKEN_FRAME_TICKS_SQL = """
SELECT frame_id,
       CASE pair WHEN 'XBT/USD' THEN 'BTCUSDT' WHEN 'ETH/USD' THEN 'ETHUSDT' WHEN 'DOGE/USD' THEN 'DOGEUSDT'
                 WHEN 'XRP/USD' THEN 'XRPUSDT' ELSE replace(pair, '/', '') END AS symbol,
       price, 0.0 AS price_change,
       CASE WHEN t_v IS NULL THEN 0.0 ELSE v END AS volume,
       CASE WHEN t_h IS NULL THEN 0.0 ELSE h END AS high,
       CASE WHEN t_l IS NULL THEN 0.0 ELSE l END AS low,
       epoch_ms(received_at) AS "timestamp", 'kraken_websocket' AS source
FROM (SELECT frame_id, received_at, body->>'$[3]' AS pair, TRY_CAST(body->>'$[1].c[0]' AS DOUBLE) AS price,
             json_type(body, '$[1].v') AS t_v, TRY_CAST(body->>'$[1].v[1]' AS DOUBLE) AS v,
             json_type(body, '$[1].h') AS t_h, TRY_CAST(body->>'$[1].h[1]' AS DOUBLE) AS h,
             json_type(body, '$[1].l') AS t_l, TRY_CAST(body->>'$[1].l[1]' AS DOUBLE) AS l,
             json_type(body, '$[1]') AS t_1, json_type(body, '$[1].c') AS t_c
      FROM venue_frames
      WHERE venue = 'kraken' AND coalesce(try(json_type(body) = 'ARRAY' AND json_array_length(body) >= 4), false))
WHERE t_1 = 'OBJECT' AND t_c IS NOT NULL AND pair IS NOT NULL AND price IS NOT NULL
  AND (t_v IS NULL OR v IS NOT NULL) AND (t_h IS NULL OR h IS NOT NULL) AND (t_l IS NULL OR l IS NOT NULL)
"""

# Reference SQL of the CoinGecko response explosion.
GECKO_FRAME_SNAPSHOTS_SQL = """
SELECT frame_id, c->>'$.id' AS id, upper(c->>'$.symbol') AS symbol, c->>'$.name' AS name,
       TRY_CAST(c->>'$.current_price' AS DOUBLE) AS current_price, TRY_CAST(c->>'$.market_cap' AS DOUBLE) AS market_cap,
       TRY_CAST(c->>'$.price_change_percentage_24h' AS DOUBLE) AS price_change_24h,
       TRY_CAST(c->>'$.total_volume' AS DOUBLE) AS volume_24h, epoch_ms(received_at) AS "timestamp",
       'coingecko_api' AS source
FROM (SELECT frame_id, received_at, unnest(json_extract(body, '$[*]')) AS c FROM venue_frames
      WHERE venue = 'coingecko' AND coalesce(try(json_type(body) = 'ARRAY'), false))
WHERE json_type(c) = 'OBJECT' AND c->>'$.id' IS NOT NULL AND c->>'$.symbol' IS NOT NULL
  AND TRY_CAST(c->>'$.current_price' AS DOUBLE) IS NOT NULL
"""
