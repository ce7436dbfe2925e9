"""Streaming jobs equal their batch counterparts, and survive a stop and restart."""

from __future__ import annotations

import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tickyard.operators.candles import candles_for_periods
from tickyard.plans import backfill
from tickyard.sources.tables import read_table
from tickyard.streaming import alerts, candles, indicators, price_feed, serving


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def split_feed(sf001):
    """The feed split by arrival order (capture sequence) into two files, the second added after a first run."""
    first = tempfile.mkdtemp(prefix="feed-split-")
    src = f"{sf001}/feed_records.parquet"
    con = duckdb.connect()
    half = con.execute(f"SELECT median(record_id) FROM read_parquet('{src}')").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE record_id <= {half}) "
                f"TO '{first}/feed_records_1.parquet' (FORMAT parquet)")
    second = f"{first}/feed_records_2.parquet"
    rest = f"COPY (SELECT * FROM read_parquet('{src}') WHERE record_id > {half}) TO '{second}' (FORMAT parquet)"
    return first, lambda: con.execute(rest)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_alert_stream_matches_backfill(spark, request, data):
    sf001 = request.getfixturevalue(data)
    streamed = alerts.tick_alert_stream(spark, sf001)
    batch = backfill.backfill_alerts(spark, sf001)
    per_tick = ["VOLATILITY_SPIKE", "PRICE_MOVEMENT"]
    _same(streamed.where(F.col("alert_type").isin(per_tick)), batch.where(F.col("alert_type").isin(per_tick)))
    spikes = streamed.where(F.col("alert_type") == "VOLUME_SPIKE")
    assert spikes.exceptAll(batch.where(F.col("alert_type") == "VOLUME_SPIKE")).count() == 0


def test_indicator_stream_windows_match_backfill(spark, sf001):
    streamed = indicators.tick_indicator_stream(spark, sf001)
    batch = backfill.backfill_indicators(spark, sf001)
    joined = streamed.alias("s").join(batch.alias("b"), ["symbol", "processed_at"])
    assert joined.count() == streamed.count() > 0.9 * batch.count()
    off = joined.where((F.abs(F.col("s.ema") - F.col("b.ema")) > 1e-9 * F.abs(F.col("b.ema")))
                       | (F.col("s.price_count") != F.col("b.price_count"))
                       | (F.col("s.window_start") != F.col("b.window_start")))
    assert off.count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_candle_views_equal_batch(spark, request, data):
    sf001 = request.getfixturevalue(data)
    streamed = candles.candle_views_stream(spark, sf001)
    raw = read_table(spark, sf001, "raw_price_store")
    batch = candles_for_periods(raw, candles.VIEW_PERIODS).select(*candles.CANDLE_VIEW_COLUMNS)
    exact = [c for c in candles.CANDLE_VIEW_COLUMNS if c not in ("avg_price", "volatility")]
    _same(streamed.select(*exact), batch.select(*exact))
    close = streamed.alias("s").join(batch.alias("b"), candles.KEY).where(
        (F.abs(F.col("s.avg_price") - F.col("b.avg_price")) > 1e-9 * F.abs(F.col("b.avg_price")) + 1e-12)
        | (F.abs(F.col("s.volatility") - F.col("b.volatility")) > 1e-6 * F.col("b.avg_price") + 1e-9))
    assert close.count() == 0


def test_candle_partials_merge_across_batches(spark, sf001):
    raw = read_table(spark, sf001, "raw_price_store")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    merged = candles.roll_up(candles.partial_candles(halves[0]).unionByName(candles.partial_candles(halves[1])), candles.VIEW_PERIODS)
    whole = candles_for_periods(raw, candles.VIEW_PERIODS).select(*candles.CANDLE_VIEW_COLUMNS)
    exact = [c for c in candles.CANDLE_VIEW_COLUMNS if c not in ("avg_price", "volatility")]
    _same(merged.select(*exact), whole.select(*exact))
    off = merged.alias("s").join(whole.alias("b"), candles.KEY).where(
        F.abs(F.col("s.volatility") - F.col("b.volatility")) > 1e-6 * F.col("b.avg_price") + 1e-9)
    assert off.count() == 0


def test_serving_price_load_replay_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="serving-")
    first = serving.serving_price_load(spark, sf001, out_dir=out)
    keys = first.select("symbol", "timestamp", "source")
    assert keys.distinct().count() == first.count()
    assert first.where(F.col("price") <= 0).count() == 0
    before = sorted(map(repr, first.collect()))
    table = serving.serving_prices(spark, sf001, serving.StreamDirs(out))
    table.merge(spark.read.parquet(f"{out}/updates").drop("batch"), 1)
    assert spark.read.parquet(f"{out}/merged").where("version = 1").count() == len(before)
    assert sorted(map(repr, table.read().collect())) == before


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_serving_anomaly_load_once_per_message(spark, request, data):
    sf001 = request.getfixturevalue(data)
    rows = serving.serving_anomaly_load(spark, sf001)
    assert rows.count() == rows.select("kafka_partition", "kafka_offset").distinct().count()


def test_indicator_stream_restart_emits_each_window_once(spark, sf001, split_feed):
    folder, add_second = split_feed
    out = tempfile.mkdtemp(prefix="indicators-")
    first = indicators.tick_indicator_stream(spark, folder, out_dir=out).count()
    add_second()
    again = indicators.tick_indicator_stream(spark, folder, out_dir=out)
    assert again.count() > first
    assert again.select("symbol", "processed_at").distinct().count() == again.count()
    batch = backfill.backfill_indicators(spark, sf001)
    both = again.alias("s").join(batch.alias("b"), ["symbol", "processed_at", "price_count"])
    assert both.where(F.abs(F.col("s.ema") - F.col("b.ema")) <= 1e-9 * F.col("b.ema")).count() >= 0.9 * again.count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_candle_views_match_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(candles.candle_views_stream(spark, folder), folder, candles.CANDLE_VIEWS_SQL)


STREAM_SQL = [
    (indicators.tick_indicator_stream, indicators.CLOSED_WINDOW_INDICATORS_SQL),
    (alerts.tick_alert_stream, alerts.STREAM_ALERTS_SQL),
    (price_feed.price_feed_job, price_feed.PRICE_FEED_SQL),
    (serving.serving_anomaly_load, serving.SERVING_ANOMALY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_SQL, ids=[j.__name__ for j, _ in STREAM_SQL])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_single_run_streams_match_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), folder, sql)


def test_serving_price_load_keeps_ids_over_a_restart(spark, sf001, split_feed):
    folder, add_second = split_feed
    out = tempfile.mkdtemp(prefix="serving-restart-")
    shutil.copy(f"{sf001}/price_store.parquet", f"{folder}/price_store.parquet")
    key = ["symbol", "timestamp", "source", "id"]
    first = set(serving.serving_price_load(spark, folder, out_dir=out).select(key).collect())
    add_second()
    again = serving.serving_price_load(spark, folder, out_dir=out)
    assert again.count() > len(first)
    assert first <= set(again.select(key).collect())
    assert again.select("id").distinct().count() == again.count()
    _same(serving.serving_price_load(spark, folder, out_dir=out), again)
    once_dir = tempfile.mkdtemp(prefix="serving-once-")
    _same(again.drop("id"), serving.serving_price_load(spark, sf001, out_dir=once_dir).drop("id"))
    rejected = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert rejected.count() == rejected.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    _same(rejected, spark.read.parquet(f"{once_dir}/quarantine").drop("batch"))


def test_price_feed_restart_neither_loses_nor_repeats(spark, sf001, split_feed):
    folder, add_second = split_feed
    out, whole = tempfile.mkdtemp(prefix="price-feed-"), tempfile.mkdtemp(prefix="price-feed-whole-")
    price_feed.price_feed_job(spark, folder, out_dir=out)
    first_alerts = spark.read.schema(alerts.ALERT_SCHEMA).json(f"{out}/market-anomalies/changes")
    assert first_alerts.count() > 0
    add_second()
    again = {r.symbol: r for r in price_feed.price_feed_job(spark, folder, out_dir=out).collect()}
    once = {r.symbol: r for r in price_feed.price_feed_job(spark, sf001, out_dir=whole).collect()}
    exact = ("ticks", "volatility_alerts", "movement_alerts")
    assert {s: [r[c] for c in exact] for s, r in again.items()} == {s: [r[c] for c in exact] for s, r in once.items()}
    # Late ticks may miss their window after a restart, but no window is published twice.
    for column in ("indicator_records", "volume_alerts"):
        assert 0.9 * sum(r[column] for r in once.values()) <= sum(r[column] for r in again.values())
    records = indicators.published_indicators(spark, price_feed.StreamDirs(out))
    assert records.count() == records.select("symbol", "processed_at").distinct().count()
    quarantine = [spark.read.parquet(f"{path}/quarantine").select("kafka_partition", "kafka_offset", "reject_reason") for path in (out, whole)]
    _same(*quarantine)
    third = {r.symbol: r for r in price_feed.price_feed_job(spark, folder, out_dir=out).collect()}
    assert third == again
