"""Row mappers from topic messages to the serving and analytical tables.

Each mapper takes feed rows of its topic(s) and returns the table's columns
plus the message key; serving mappers also return the sorted, distinct list
of reasons a row would be rejected (empty for a valid row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.constants import (
    ALERT_TREND_CONFIDENCE,
    ANOMALY_CONFIDENCE,
    ANOMALY_TOPIC,
    GECKO_SOURCE,
    INDICATOR_TOPIC,
    MARKET_TOPIC,
    MAX_SYMBOL_LENGTH,
    PRICE_TOPIC,
    SNAPSHOT_TREND_CONFIDENCE,
    UNKNOWN_SOURCE,
    VOLATILITY_SPIKE,
)
from tickyard.functions.epoch import epoch_to_ts, millis_to_ts
from tickyard.functions.payload import Payload
from tickyard.functions.rows import keep_where
from tickyard.sources.feed import on_topic, with_payload

KEY = ["topic", "kafka_partition", "kafka_offset"]
D20 = (20, 8)
D10 = (10, 4)
D28 = (28, 8)


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in pairs]))))


def _dec(p: Payload, name: str, spec: tuple[int, int]) -> Column:
    return p.decimal(name, *spec)


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _nullif_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def _out_of_range(p: Payload, name: str, spec: tuple[int, int]) -> Column:
    return p.number(name).isNotNull() & _dec(p, name, spec).isNull()


def _symbol_checks(symbol: Column) -> list[tuple[Column, str]]:
    return [(symbol.isNull(), "symbol_null"), (F.length(symbol) > MAX_SYMBOL_LENGTH, "symbol_too_long")]


# ---------------------------------------------------------------- serving prices


def serving_price_rows(messages: DataFrame) -> DataFrame:
    """Ticks and market snapshots as serving price rows with reject reasons.

    Zero, null or absent optional values become NULL; the symbol is ''
    when absent; time is the payload's epoch milliseconds (absent: epoch 0).
    """
    df, p = with_payload(messages.where(on_topic(PRICE_TOPIC, MARKET_TOPIC)), "symbol", "source", "timestamp", "price", "volume",
                         "price_change", "high", "low", "current_price", "volume_24h", "price_change_24h")
    tick = on_topic(PRICE_TOPIC)
    def pick(tick_field: str, snap_field: str, fn):
        return F.when(tick, fn(tick_field)).otherwise(fn(snap_field))

    symbol = F.when(p.absent("symbol"), F.lit("")).otherwise(p.text_of("symbol"))
    price = pick("price", "current_price", lambda f: _dec(p, f, D20))
    price_num = pick("price", "current_price", p.number)
    price_present = pick("price", "current_price", p.present)
    price_nonnum = pick("price", "current_price", p.null_or_non_numeric)
    volume = pick("volume", "volume_24h", lambda f: _dec(p, f, D20))
    change = pick("price_change", "price_change_24h", lambda f: _dec(p, f, D10))
    high = F.when(tick, _dec(p, "high", D20)).otherwise(price)
    low = F.when(tick, _dec(p, "low", D20)).otherwise(price)
    ts_num = p.number("timestamp")
    timestamp = F.when(ts_num.isNull(), F.timestamp_millis(F.lit(0))).otherwise(millis_to_ts(ts_num))
    source = F.when(p.absent("source"), F.when(tick, F.lit(UNKNOWN_SOURCE)).otherwise(F.lit(GECKO_SOURCE))).otherwise(
        p.text_of("source"))
    tick_fields = ("volume", "high", "low", "price_change", "timestamp")
    snap_fields = ("volume_24h", "price_change_24h", "timestamp")
    nonnum = F.when(tick, _any([p.non_numeric(f) for f in tick_fields])).otherwise(
        _any([p.non_numeric(f) for f in snap_fields]))
    vol_num = pick("volume", "volume_24h", p.number)
    range_checks = F.when(tick, _any([_out_of_range(p, f, D20) for f in ("price", "volume", "high", "low")]
                                      + [_out_of_range(p, "price_change", D10)])).otherwise(
        _any([_out_of_range(p, f, D20) for f in ("current_price", "volume_24h")]
             + [_out_of_range(p, "price_change_24h", D10)]))
    not_object = ~p.is_object()
    reasons = F.when(not_object, F.array(F.lit("not_object"))).otherwise(_reasons(
        *_symbol_checks(symbol),
        (price_present & price_nonnum, "price_not_numeric"),
        (~price_present | (price_num <= 0), "price_not_positive"),
        (vol_num < 0, "volume_negative"),
        (nonnum, "field_not_numeric"),
        (range_checks | timestamp.isNull(), "out_of_range"),
    ))
    return df.select(
        *KEY, "msg_key", "ingest_ts",
        symbol.alias("symbol"), price.alias("price"), timestamp.alias("timestamp"),
        _nullif_zero(volume).alias("volume"), _nullif_zero(high).alias("high_24h"), _nullif_zero(low).alias("low_24h"),
        _nullif_zero(change).alias("change_24h"), source.alias("source"),
        reasons.alias("reasons"),
    )


# ---------------------------------------------------------------- serving indicators

INDICATOR_FIELDS = ("sma", "ema", "rsi", "macd", "bollinger_upper", "bollinger_lower")


def serving_indicator_rows(messages: DataFrame) -> DataFrame:
    """Indicator messages as serving rows: zeros as NULL, stamped with ``processed_at``."""
    df, p = with_payload(messages.where(on_topic(INDICATOR_TOPIC)))
    symbol = F.when(p.absent("symbol"), F.lit("")).otherwise(p.text_of("symbol"))
    spec = {f: (D10 if f == "rsi" else D20) for f in INDICATOR_FIELDS}
    values = {f: _nullif_zero(_dec(p, f, spec[f])) for f in INDICATOR_FIELDS}
    pa = p.number("processed_at")
    timestamp = F.when(p.absent("processed_at"), F.col("ingest_ts")).otherwise(millis_to_ts(pa))
    rsi = p.number("rsi")
    reasons = F.when(~p.is_object(), F.array(F.lit("not_object"))).otherwise(_reasons(
        *_symbol_checks(symbol),
        (_any([p.non_numeric(f) for f in INDICATOR_FIELDS + ("processed_at",)]), "field_not_numeric"),
        ((rsi < 0) | (rsi > 100), "rsi_out_of_range"),
        (_any([_out_of_range(p, f, spec[f]) for f in INDICATOR_FIELDS]) | (pa.isNotNull() & timestamp.isNull()), "out_of_range"),
        (p.present("processed_at") & pa.isNull(), "timestamp_missing"),
    ))
    return df.select(*KEY, "msg_key", "ingest_ts", symbol.alias("symbol"),
                     *[values[f].alias(f) for f in INDICATOR_FIELDS], timestamp.alias("timestamp"),
                     reasons.alias("reasons"))


# ---------------------------------------------------------------- anomalies


def _description(p: Payload, symbol_fallback: bool) -> Column:
    kind = F.coalesce(p.text_of("alert_type"), F.lit("Unknown"))
    sym = F.coalesce(p.text_of("symbol"), F.lit("Unknown")) if symbol_fallback else p.text_of("symbol")
    return F.concat(kind, F.lit(" detected for "), sym)


def _alert_type(p: Payload) -> Column:
    return F.coalesce(p.text_of("alert_type"), F.lit("UNKNOWN"))


def _severity(p: Payload) -> Column:
    return F.when(p.text_of("alert_type") == VOLATILITY_SPIKE, F.lit("high")).otherwise(F.lit("medium"))


def serving_anomaly_rows(messages: DataFrame) -> DataFrame:
    """Anomaly messages as serving rows; the whole payload is kept as metadata."""
    df, p = with_payload(messages.where(on_topic(ANOMALY_TOPIC)))
    symbol = F.when(p.absent("symbol"), F.lit("")).otherwise(p.text_of("symbol"))
    ts = p.number("timestamp")
    timestamp = F.coalesce(millis_to_ts(ts), F.col("ingest_ts"))
    reasons = F.when(~p.is_object(), F.array(F.lit("not_object"))).otherwise(_reasons(
        *_symbol_checks(symbol), (p.is_null("alert_type"), "alert_type_null")))
    return df.select(
        *KEY, "msg_key", "ingest_ts", symbol.alias("symbol"), _alert_type(p).alias("alert_type"),
        _description(p, True).alias("description"), _severity(p).alias("severity"),
        timestamp.alias("timestamp"), F.col("payload").alias("metadata"), reasons.alias("reasons"),
    )


# ---------------------------------------------------------------- analytical tables


def _event_time(p: Payload, name: str = "timestamp") -> Column:
    return epoch_to_ts(p.number(name), F.col("ingest_ts"))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _present_value(p: Payload, name: str) -> Column:
    return p.present(name) & ~p.is_null(name)


def analytical_price_rows(messages: DataFrame) -> DataFrame:
    """Raw price rows (zeros and repeats kept) and period-1 bars for every accepted price message.

    Returns the shared columns of both tables plus an ``ok`` flag per table;
    callers select the table they load.
    """
    df, p = with_payload(messages.where(on_topic(PRICE_TOPIC, MARKET_TOPIC)))
    tick = on_topic(PRICE_TOPIC)
    sym_text = p.text_of("symbol")
    symbol = F.when(tick, sym_text).otherwise(F.upper(sym_text))
    price_f = F.when(tick, _dec(p, "price", D28)).otherwise(_dec(p, "current_price", D28))
    has_price = F.when(tick, _present_value(p, "price")).otherwise(_present_value(p, "current_price"))
    price_bad = F.when(tick, p.non_numeric("price")).otherwise(p.non_numeric("current_price"))
    vol_name_bad = F.when(tick, p.null_or_non_numeric("volume")).otherwise(p.null_or_non_numeric("volume_24h"))
    volume = F.when(tick, F.when(p.absent("volume"), F.lit(0)).otherwise(_dec(p, "volume", D28))).otherwise(
        F.when(p.absent("volume_24h"), F.lit(0)).otherwise(_dec(p, "volume_24h", D28))).cast("decimal(28,8)")
    needs_ts = F.when(tick, F.lit(True)).otherwise(_present_value(p, "timestamp"))
    base_ok = p.is_object() & _nonempty(sym_text) & has_price & ~price_bad & needs_ts & price_f.isNotNull()
    raw_ok = base_ok & ~vol_name_bad & volume.isNotNull()
    source = F.when(p.absent("source"), F.when(tick, F.lit(UNKNOWN_SOURCE)).otherwise(F.lit(GECKO_SOURCE))).otherwise(
        p.text_of("source"))
    # Bars: ticks use their 24 h high and low (price when absent) and |24 h change| as volatility.
    high = F.when(tick, F.when(p.absent("high"), price_f).otherwise(_dec(p, "high", D28))).otherwise(price_f)
    low = F.when(tick, F.when(p.absent("low"), price_f).otherwise(_dec(p, "low", D28))).otherwise(price_f)
    vol_t = F.when(tick, F.when(p.absent("price_change"), F.lit(0)).otherwise(F.abs(_dec(p, "price_change", D28)))).otherwise(
        F.coalesce(F.abs(_dec(p, "price_change_24h", D28)), F.lit(0))).cast("decimal(28,8)")
    bar_bad = F.when(tick, _any([p.null_or_non_numeric(f) for f in ("high", "low", "price_change")])).otherwise(
        p.non_numeric("price_change_24h"))
    bar_ok = raw_ok & ~bar_bad & high.isNotNull() & low.isNotNull()
    return df.select(
        *KEY, symbol.alias("symbol"), price_f.alias("price"), volume.alias("volume"),
        _event_time(p).alias("timestamp"), source.alias("source"),
        high.cast("decimal(28,8)").alias("high_price"), low.cast("decimal(28,8)").alias("low_price"),
        vol_t.alias("volatility"), raw_ok.alias("raw_ok"), bar_ok.alias("bar_ok"),
    )


TREND_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "symbol", "trend_direction", "strength", "confidence",
                 "duration_hours", "start_time", "end_time", "timestamp", "volume", "market_cap"]


def trend_rows(messages: DataFrame) -> DataFrame:
    """One-hour trend rows from market snapshots (up/down) and from alerts (bullish/bearish/sideways)."""
    df, p = with_payload(messages.where(on_topic(MARKET_TOPIC, ANOMALY_TOPIC)))
    snap = on_topic(MARKET_TOPIC)
    sym_text = p.text_of("symbol")
    c = F.coalesce(p.number("price_change_24h"), F.lit(0.0))
    change = F.coalesce(p.number("price_change"), F.lit(0.0))
    is_vol = p.text_of("alert_type") == VOLATILITY_SPIKE
    direction = F.when(snap, F.when(c > 0, "up").otherwise("down")).otherwise(
        F.when(is_vol & (change > 0), "bullish").when(is_vol, "bearish").otherwise("sideways"))
    strength = F.when(snap, F.least(F.abs(c) / 100, F.lit(1.0))).otherwise(F.least(F.abs(change) / 10, F.lit(1.0)))
    confidence = F.when(snap, F.lit(SNAPSHOT_TREND_CONFIDENCE)).otherwise(
        F.when(p.absent("confidence"), F.lit(ALERT_TREND_CONFIDENCE)).otherwise(p.number("confidence")))
    volume = F.when(snap, F.when(p.absent("volume_24h"), F.lit(0)).otherwise(_dec(p, "volume_24h", D28)))
    market_cap = F.when(snap, F.when(p.absent("market_cap"), F.lit(0)).otherwise(_dec(p, "market_cap", D28)))
    snap_ok = _present_value(p, "current_price") & _present_value(p, "timestamp") & ~_any(
        [p.non_numeric(f) for f in ("current_price", "price_change_24h", "volume_24h", "market_cap")])
    alert_ok = ~_any([p.non_numeric(f) for f in ("price_change", "confidence")])
    ok = p.is_object() & _nonempty(sym_text) & F.when(snap, snap_ok).otherwise(alert_ok)
    start = _event_time(p)
    out = df.select(
        ok.alias("_ok"), *KEY, F.when(snap, F.upper(sym_text)).otherwise(sym_text).alias("symbol"),
        direction.alias("trend_direction"), strength.cast("double").alias("strength"),
        confidence.cast("double").alias("confidence"), F.lit(1).cast("long").alias("duration_hours"),
        start.alias("start_time"), (start + F.expr("make_dt_interval(0, 1, 0, 0)")).alias("end_time"),
        start.alias("timestamp"),
        volume.cast("decimal(28,8)").alias("volume"), market_cap.cast("decimal(28,8)").alias("market_cap"),
    )
    return keep_where(out, "_ok").drop("_ok")


ANOMALY_FACT_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "anomaly_type", "severity", "description",
                        "confidence_score", "timestamp", "metadata"]


def anomaly_fact_rows(messages: DataFrame) -> DataFrame:
    """Alert messages as analytical anomaly facts."""
    df, p = with_payload(messages.where(on_topic(ANOMALY_TOPIC)))
    sym = p.text_of("symbol")
    conf = F.when(p.absent("confidence"), F.lit(ANOMALY_CONFIDENCE)).otherwise(p.number("confidence"))
    rows = df.select(
        (p.is_object() & _nonempty(sym)).alias("_ok"),
        "topic", "kafka_partition", "kafka_offset", sym.alias("symbol"), _alert_type(p).alias("anomaly_type"),
        _severity(p).alias("severity"), _description(p, False).alias("description"),
        conf.cast("double").alias("confidence_score"), _event_time(p).alias("timestamp"),
        F.col("payload").alias("metadata"),
    )
    return keep_where(rows, "_ok").drop("_ok")


INDICATOR_FACT_FIELDS = {"sma_20": "sma", "ema_12": "ema", "rsi": "rsi", "macd_line": "macd",
                         "macd_signal": "macd_signal", "bollinger_upper": "bollinger_upper",
                         "bollinger_lower": "bollinger_lower"}
INDICATOR_FACT_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "timestamp", *INDICATOR_FACT_FIELDS]


def indicator_fact_rows(messages: DataFrame) -> DataFrame:
    """Indicator messages under the analytical column names, zeros kept."""
    df, p = with_payload(messages.where(on_topic(INDICATOR_TOPIC)))
    sym = p.text_of("symbol")
    pa = p.number("processed_at")
    when_ = F.when(pa.isNull() | (pa == 0), p.number("timestamp")).otherwise(pa)
    bad = _any([p.non_numeric(f) for f in INDICATOR_FACT_FIELDS.values()])
    rows = df.select(
        (p.is_object() & _nonempty(sym) & ~bad).alias("_ok"),
        "topic", "kafka_partition", "kafka_offset", sym.alias("symbol"),
        epoch_to_ts(when_, F.col("ingest_ts")).alias("timestamp"),
        *[_dec(p, src, D28).alias(dst) for dst, src in INDICATOR_FACT_FIELDS.items()],
    )
    return keep_where(rows, "_ok").drop("_ok")
