"""Alert stream: per-tick change alerts and 30-second volume spikes, published to the anomaly topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.constants import ANOMALY_TOPIC, PRICE_TOPIC, VOLUME_WINDOW, WATERMARK_DELAY
from tickyard.operators.alerts import ALERT_COLUMNS, price_movements, spikes_from_aggregates, volatility_spikes, volume_aggregates
from tickyard.plans.feed import BACKFILL_ALERTS_SQL, TICKS_SQL
from tickyard.sources.feed import read_feed_stream
from tickyard.streaming.landing import land_ticks, landed_tick_stream
from tickyard.streaming.runner import StreamDirs, StreamRun, run_all_available, stream_dirs

ALERT_SCHEMA = ("symbol string, alert_type string, timestamp bigint, price_change double, price double, "
                "severity string, volume double, mean_volume double, volume_ratio double")


def alert_runs(spark: SparkSession, dirs: StreamDirs) -> list[StreamRun]:
    """Publish the alerts of landed ticks as JSON in the anomaly topic folder.

    Change alerts look at one tick each, so late ticks raise them as well;
    volume spikes aggregate windows that the watermark closes.
    """
    ticks = landed_tick_stream(spark, dirs)
    changes = volatility_spikes(ticks).unionByName(price_movements(ticks))
    windows = volume_aggregates(ticks.withWatermark("event_ts", WATERMARK_DELAY),
                                ["symbol", F.window("event_ts", VOLUME_WINDOW).alias("w")])
    publish = lambda rows, name: StreamRun(
        rows.writeStream.format("json").option("path", dirs.table(f"{ANOMALY_TOPIC}/{name}")), dirs.checkpoint(name))
    return [publish(changes, "changes"), publish(spikes_from_aggregates(windows), "volume")]


def published_alerts(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    read = lambda name: spark.read.schema(ALERT_SCHEMA).json(dirs.table(f"{ANOMALY_TOPIC}/{name}"))
    return read("changes").unionByName(read("volume")).select(*ALERT_COLUMNS)


def tick_alert_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: volatility and price-movement alerts per tick (late ticks included) and volume spikes."""
    dirs = stream_dirs(spark, "tick_alerts", out_dir)
    land_ticks(read_feed_stream(spark, folder, [PRICE_TOPIC]), dirs)
    run_all_available(alert_runs(spark, dirs))
    return published_alerts(spark, dirs)


# Reference SQL (DuckDB) of one run over the capture: every change alert, and volume spikes of closed windows.
STREAM_ALERTS_SQL = (
    "SELECT * FROM (" + BACKFILL_ALERTS_SQL + ") WHERE alert_type <> 'VOLUME_SPIKE' OR "
    "(floor(\"timestamp\" / 30000) + 1) * 30000 <= (SELECT max(\"timestamp\") FROM (" + TICKS_SQL
    + " SELECT * FROM t)) - 500"
)
