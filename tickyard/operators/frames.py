"""Normalizers from captured exchange frames to tick and snapshot messages.

Each venue's frames are parsed once into a VARIANT; fields are read with
``try_variant_get`` so acks, heartbeats, errors and malformed frames simply
yield no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.constants import (
    BINANCE_SOURCE,
    COINBASE_PAIRS,
    COINBASE_SOURCE,
    GECKO_SOURCE,
    KRAKEN_PAIRS,
    KRAKEN_SOURCE,
    PRODUCER_ID,
)
from tickyard.functions.payload import Payload, as_number
from tickyard.functions.rows import keep_where, spread
from tickyard.functions.symbols import canonical_pair, strip_pair_separators

TICK_MESSAGE_COLUMNS = ["frame_id", "symbol", "price", "price_change", "volume", "high", "low", "timestamp", "source"]
SNAPSHOT_COLUMNS = ["frame_id", "id", "symbol", "name", "current_price", "market_cap", "price_change_24h",
                    "volume_24h", "timestamp", "source"]


# A full ISO-8601 date and time, as against a bare year or time of day.
ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d:?\d\d)?$"


def _parsed(frames: DataFrame, venue: str) -> tuple[DataFrame, Payload]:
    df = spread(frames.where(F.col("venue") == venue)).withColumn("_v", F.try_parse_json(F.col("body")))
    return df, Payload("_v", "body")


def _kept(df: DataFrame) -> DataFrame:
    return keep_where(df, "_ok").drop("_ok")


def _at(var: str, path: str, kind: str = "string") -> Column:
    return F.expr(f"try_variant_get({var}, '{path}', '{kind}')")


def _num_at(var: str, path: str) -> Column:
    return as_number(_at(var, path))


def _present_at(var: str, path: str) -> Column:
    return F.expr(f"variant_get({var}, '{path}')").isNotNull()


def binance_ticks(frames: DataFrame) -> DataFrame:
    """24-hour ticker objects holding s, c, P, v, h, l (numbers or numeric strings) and an integer E."""
    df, p = _parsed(frames, "binance")
    nums = {name: p.number(name) for name in ("c", "P", "v", "h", "l", "E")}
    ok = p.is_object() & p.text_of("s").isNotNull()
    for value in nums.values():
        ok = ok & value.isNotNull()
    ok = ok & (F.abs(nums["E"]) < 2.0**63) & (nums["E"] % 1 == 0)
    return _kept(df.select(
        ok.alias("_ok"), "frame_id", p.text_of("s").alias("symbol"), nums["c"].alias("price"), nums["P"].alias("price_change"),
        nums["v"].alias("volume"), nums["h"].alias("high"), nums["l"].alias("low"),
        nums["E"].try_cast("long").alias("timestamp"), F.lit(BINANCE_SOURCE).alias("source"), "received_at",
    ))


def coinbase_ticks(frames: DataFrame) -> DataFrame:
    """'ticker' objects with product id, numeric price and ISO time; optional 24 h fields default."""
    df, p = _parsed(frames, "coinbase")
    price = p.number("price")
    time = p.text_of("time")
    when = F.when(time.rlike(ISO_TIME), F.try_to_timestamp(time))
    optional_bad = p.null_or_non_numeric("volume_24h") | p.null_or_non_numeric("high_24h") | p.null_or_non_numeric("low_24h")
    ok = (p.is_object() & (p.text_of("type") == "ticker") & p.text_of("product_id").isNotNull()
          & price.isNotNull() & when.isNotNull() & ~optional_bad)

    def opt(name: str, default: Column) -> Column:
        return F.when(p.absent(name), default).otherwise(p.number(name))

    return _kept(df.select(
        ok.alias("_ok"), "frame_id", canonical_pair(p.text_of("product_id"), COINBASE_PAIRS, "-").alias("symbol"),
        price.alias("price"), F.lit(0.0).alias("price_change"), opt("volume_24h", F.lit(0.0)).alias("volume"),
        opt("high_24h", price).alias("high"), opt("low_24h", price).alias("low"),
        F.unix_millis(when).alias("timestamp"), F.lit(COINBASE_SOURCE).alias("source"), "received_at",
    ))


def _kraken_shape(p: Payload) -> tuple[Column, Column]:
    """Whether the frame is an array of at least four items, and its pair name (item 3)."""
    items = F.expr("try_variant_get(_v, '$', 'array<variant>')")
    return p.is_array() & (F.size(items) >= 4), _at("_v", "$[3]")


def kraken_ticks(frames: DataFrame) -> DataFrame:
    """Ticker arrays [channel, {c, v, h, l, ...}, 'ticker', pair]; time is the frame's arrival."""
    df, p = _parsed(frames, "kraken")
    is_array4, pair = _kraken_shape(p)
    has_c = F.expr("schema_of_variant(variant_get(_v, '$[1]'))").startswith("OBJECT") & _present_at("_v", "$[1].c")
    price = _num_at("_v", "$[1].c[0]")

    def second(name: str) -> tuple[Column, Column]:
        absent = ~_present_at("_v", f"$[1].{name}")
        value = F.when(absent, F.lit(0.0)).otherwise(_num_at("_v", f"$[1].{name}[1]"))
        return value, ~absent & value.isNull()

    volume, bad_v = second("v")
    high, bad_h = second("h")
    low, bad_l = second("l")
    ok = is_array4 & has_c & pair.isNotNull() & price.isNotNull() & ~bad_v & ~bad_h & ~bad_l
    return _kept(df.select(
        ok.alias("_ok"), "frame_id", canonical_pair(pair, KRAKEN_PAIRS, "/").alias("symbol"), price.alias("price"),
        F.lit(0.0).alias("price_change"), volume.alias("volume"), high.alias("high"), low.alias("low"),
        F.unix_millis("received_at").alias("timestamp"), F.lit(KRAKEN_SOURCE).alias("source"), "received_at",
    ))


def gecko_snapshots(frames: DataFrame) -> DataFrame:
    """One snapshot per coin object of a market response; the response's arrival time is shared."""
    df, p = _parsed(frames, "coingecko")
    coins = df.select(
        "frame_id", "received_at", F.explode(F.expr("try_variant_get(_v, '$', 'array<variant>')")).alias("_c"))
    c = Payload("_c", "_c")
    is_obj = F.expr("schema_of_variant(_c)").startswith("OBJECT")
    ok = is_obj & c.text_of("id").isNotNull() & c.text_of("symbol").isNotNull() & c.number("current_price").isNotNull()
    return _kept(coins.select(
        ok.alias("_ok"), "frame_id", c.text_of("id").alias("id"), F.upper(c.text_of("symbol")).alias("symbol"),
        c.text_of("name").alias("name"), c.number("current_price").alias("current_price"),
        c.number("market_cap").alias("market_cap"), c.number("price_change_percentage_24h").alias("price_change_24h"),
        c.number("total_volume").alias("volume_24h"), F.unix_millis("received_at").alias("timestamp"),
        F.lit(GECKO_SOURCE).alias("source"), "received_at",
    ))


def encode_messages(rows: DataFrame, columns: list[str], key: str = "symbol") -> DataFrame:
    """Topic messages: the symbol as key and the row as JSON, with ``produced_at`` and ``producer_id``.

    ``produced_at`` is the frame's arrival time, so re-running a capture
    produces the same messages.
    """
    produced = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    value = F.to_json(F.struct(*[F.col(c) for c in columns if c != "frame_id"], produced.alias("produced_at"),
                               F.lit(PRODUCER_ID).alias("producer_id")), {"ignoreNullFields": "false"})
    return rows.select("frame_id", F.col(key).alias("key"), value.alias("value"))


def ticker_pairs(frames: DataFrame) -> DataFrame:
    """Venue pair names carried by ticker frames: coinbase 'ticker' product ids and kraken array item 3."""
    parsed = frames.where(F.col("venue").isin("coinbase", "kraken")).withColumn("_v", F.try_parse_json(F.col("body")))
    p = Payload("_v", "body")
    coinbase = (F.col("venue") == "coinbase") & p.is_object() & (p.text_of("type") == "ticker")
    items = F.expr("try_variant_get(_v, '$', 'array<variant>')")
    kraken = (F.col("venue") == "kraken") & p.is_array() & (F.size(items) >= 4)
    pair = F.when(coinbase, p.text_of("product_id")).when(kraken, _at("_v", "$[3]"))
    return parsed.select("venue", pair.alias("venue_symbol")).where(F.col("venue_symbol").isNotNull())


def canonical_symbols(frames: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Every pair seen in ticker frames with its canonical symbol and frame count.

    Frames are counted per pair first; the fixed venue symbol map is then
    broadcast-joined to the counted pairs.
    """
    counts = ticker_pairs(frames).groupBy("venue", "venue_symbol").agg(F.count(F.lit(1)).alias("frames"))
    mapped = symbol_map.where(F.col("symbol").isNotNull()).groupBy("venue", "venue_symbol").agg(
        F.min("symbol").alias("_mapped"))
    joined = counts.join(F.broadcast(mapped), ["venue", "venue_symbol"], "left")
    return joined.select("venue", "venue_symbol",
                         F.coalesce("_mapped", strip_pair_separators(F.col("venue_symbol"))).alias("symbol"), "frames")
