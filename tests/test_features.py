"""Window features against a pandas statement, small hand-made series and edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from gaugecast.operators.features import all_row_features, build_features, numbered_readings
from gaugecast.operators.holdout import persistence_forecast

from helpers import assert_same_rows
from pandas_features import feature_frame

SCHEMA = (
    "fecha timestamp_ntz, lluvia_mm double, temperatura_C double, impermeabilidad_pct double, "
    "caudal_m3s double, estacion string, ingested_at timestamp_ntz, lote bigint"
)


def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def series(station, values, start=dt.datetime(2025, 1, 1), imp=50.0):
    """Rows every 6 hours: values are (rain, temp, flow) tuples."""
    out = []
    for i, (rain, temp, flow) in enumerate(values):
        t = start + dt.timedelta(hours=6 * i)
        out.append((t, rain, temp, imp, flow, station, t, 1))
    return out


@pytest.mark.parametrize("chunk", [1 << 17, 37])
def test_feature_frame_matches_pandas(spark, odd, chunk):
    raw = spark.read.parquet(f"{odd}/gauge_readings.parquet")
    actual = build_features(raw, 3, chunk_rows=chunk, bucket_rows=chunk).toPandas()
    expected = feature_frame(pd.read_parquet(f"{odd}/gauge_readings.parquet"), 3)
    assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9)


def test_ramp_keeps_three_rows(spark):
    rows = series("ramp", [(float(i), 20.0 + i, 100.0 + i) for i in range(14)])
    out = build_features(readings(spark, rows), 3).orderBy("pos").toPandas()
    assert out["pos"].tolist() == [9, 10, 11]
    assert out["api_4"].tolist() == [26.0, 30.0, 34.0]
    assert out["api_8"].tolist() == [36.0, 44.0, 52.0]
    assert out["api_20"].tolist() == [36.0, 45.0, 55.0]
    assert np.allclose(out["rain_ema_8"], [4.968719, 5.864559, 6.783546], atol=1e-6)
    assert out["temp_ma_4"].tolist() == [26.5, 27.5, 28.5]
    assert out["lag_q_1"].tolist() == [107.0, 108.0, 109.0]
    assert out["lag_q_8"].tolist() == [100.0, 101.0, 102.0]
    assert out["lag_q_h"].tolist() == [105.0, 106.0, 107.0]
    assert out["y_target"].tolist() == [111.0, 112.0, 113.0]


@pytest.mark.parametrize(
    "rain,expected",
    [
        ([9.0, 0.0, 18.0], [9.0, 7.0, 9.444444]),
        ([None, 9.0, None, 18.0], [None, 9.0, 9.0, 11.417910]),
    ],
)
def test_ewma_examples(spark, rain, expected):
    rows = series("s", [(r, 20.0, 1.0) for r in rain])
    numbered = numbered_readings(readings(spark, rows))
    out = all_row_features(numbered, 3).orderBy("pos").select("rain_ema_8").toPandas()["rain_ema_8"]
    for got, want in zip(out.tolist(), expected):
        if want is None:
            assert got is None or np.isnan(got)
        else:
            assert abs(got - want) < 1e-6


def test_ewma_repeats_through_long_gap_across_chunks(spark):
    values = [(float(i % 7), 20.0, 1.0) for i in range(30)] + [(None, 20.0, 1.0)] * 300 + [(5.0, 20.0, 1.0)]
    rows = series("gap", values)
    numbered = numbered_readings(readings(spark, rows))
    out = all_row_features(numbered, 3, chunk_rows=25).orderBy("pos").toPandas()["rain_ema_8"].to_numpy()
    expected = pd.Series([v[0] for v in values], dtype=float).ewm(span=8, adjust=False).mean().to_numpy()
    assert np.allclose(out, expected, rtol=1e-12, atol=1e-12)
    assert np.all(out[30:330] == out[29])


def test_station_of_eleven_rows_has_no_feature_row_and_twelve_has_one(spark):
    rows = series("a", [(1.0, 20.0, 1.0)] * 11) + series("b", [(1.0, 20.0, 1.0)] * 12)
    out = build_features(readings(spark, rows), 3).toPandas()
    assert out["estacion"].tolist() == ["b"]


def test_null_flow_removes_target_and_lag_rows(spark):
    values = [(1.0, 20.0, 1.0 + i) for i in range(40)]
    t = 20
    values[t] = (1.0, 20.0, None)
    out = build_features(readings(spark, series("s", values)), 3).toPandas()
    kept = set(out["pos"] - 1)
    for gone in [t - 3, t + 1, t + 2, t + 3, t + 4, t + 8]:
        assert gone not in kept
    assert t in kept


def test_infinite_rain_is_skipped_by_windows_but_drops_its_row(spark):
    values = [(1.0, 20.0, 1.0 + i) for i in range(40)]
    t = 20
    values[t] = (float("inf"), 20.0, 21.0)
    out = build_features(readings(spark, series("s", values)), 3).toPandas()
    kept = set(out["pos"] - 1)
    for gone in [t, t + 1, t + 2, t + 4]:
        assert gone not in kept
    assert t + 3 in kept
    row = out[out["pos"] == t + 4].iloc[0]
    assert row["api_4"] == 3.0


def test_persistence_uses_feature_rows_not_readings(spark, odd):
    raw = pd.read_parquet(f"{odd}/gauge_readings.parquet")
    feats = feature_frame(raw, 3)
    feats["pred"] = feats.groupby("estacion")["y_target"].shift(3)
    expected = feats.dropna(subset=["pred"])[["estacion", "pos", "fecha", "y_target", "pred"]].rename(columns={"y_target": "real"})
    spark_feats = build_features(spark.read.parquet(f"{odd}/gauge_readings.parquet"), 3)
    actual = persistence_forecast(spark_feats, 3).toPandas()
    assert_same_rows(actual, expected)


def test_ewma_carries_state_across_arrow_batches(spark, small):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        raw = spark.read.parquet(f"{small}/gauge_readings.parquet")
        actual = build_features(raw, 3, chunk_rows=200, bucket_rows=200).toPandas()
    finally:
        spark.conf.set(key, before)
    expected = feature_frame(pd.read_parquet(f"{small}/gauge_readings.parquet"), 3)
    assert_same_rows(actual, expected)
