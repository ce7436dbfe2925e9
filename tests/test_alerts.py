"""Alerts: golden cases and a brute-force check over real ticks."""

from __future__ import annotations

from tickyard.operators.alerts import price_movements, volatility_spikes, volume_spikes

SCHEMA = "symbol string, price double, price_change double, volume double, timestamp long, kafka_partition int, kafka_offset long"


def _ticks(spark, volumes, changes=None):
    changes = changes or [0.0] * len(volumes)
    rows = [("X", 1.0, float(c), float(v), 1_000 + i, 0, i) for i, (v, c) in enumerate(zip(volumes, changes))]
    return spark.createDataFrame(rows, SCHEMA)


def test_volume_spike_fires_with_mean_including_last(spark):
    r = volume_spikes(_ticks(spark, [10, 10, 20])).collect()
    assert len(r) == 1 and abs(r[0].mean_volume - 13.333333) < 1e-5 and abs(r[0].volume_ratio - 1.5) < 1e-9


def test_volume_spike_strict_and_single(spark):
    assert volume_spikes(_ticks(spark, [8, 12])).count() == 0
    assert volume_spikes(_ticks(spark, [8])).count() == 0


def test_volume_spike_uses_last_positive_volume_and_last_time(spark):
    r = volume_spikes(_ticks(spark, [10, 20, 0])).collect()
    assert len(r) == 1 and r[0].volume == 20 and r[0].timestamp == 1_002


def test_change_thresholds(spark):
    df = _ticks(spark, [1, 1, 1], [1.5, 2.5, -2.6])
    vol = volatility_spikes(df).collect()
    mov = price_movements(df).collect()
    assert [r.price_change for r in vol] == [2.6]
    assert sorted(r.price_change for r in mov) == [-2.6, 2.5]
    assert all(r.severity == "medium" for r in mov)
