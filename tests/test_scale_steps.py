"""Steps whose room and moved rows must not grow with penalties, groups or models."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugecast.config import SERIES_CHUNK_ROWS
from gaugecast.operators import joins, linear, series, training
from gaugecast.operators.features import all_row_features, build_features, numbered_readings
from gaugecast.operators.holdout import block_starts, pooled_blocks, with_blocks
from gaugecast.operators.materialize import materialize
from gaugecast.operators.moments import D, Moments, merged_moments, row_moments
from gaugecast.operators.scoring import score_with_models


@pytest.fixture(scope="module")
def feats(spark, small):
    return build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3).persist()


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_meet_station_terms_before_they_are_repeated_per_penalty(spark, feats, monkeypatch):
    sides = []
    stored = training.stored_side
    monkeypatch.setattr(training, "stored_side", lambda df: sides.append(stored(df)) or sides[-1])
    training.search_sets(feats, "ridge", [0.1, 1.0, 10.0])
    own = next(s for s in sides if "own" in s.columns)
    # Folds follow the stations, so at most one station a fold is both trained on and tested.
    assert own.count() <= 5
    assert own.groupBy("fold", "estacion").count().where("count > 1").isEmpty()


def test_block_starts_place_every_row_in_its_block(feats):
    rows, order = feats.withColumn("data_set", F.lit("")), ["estacion", "pos"]
    expected = pooled_blocks(rows, within=["data_set"])
    found = with_blocks(rows, block_starts(expected, order, ["data_set"]), order, ["data_set"])
    key = ["estacion", "pos", "block"]
    assert found.select(*key).exceptAll(expected.select(*key)).isEmpty() and found.count() == expected.count()
    few = rows.limit(5)
    assert with_blocks(few, block_starts(pooled_blocks(few, within=["data_set"]), order, ["data_set"]), order, ["data_set"]).where("block IS NOT NULL").isEmpty()


def test_moments_of_many_groups_are_merged_in_bounded_room():
    rng = np.random.default_rng(5)
    rows = [(g, Moments(3.0, rng.normal(size=D), np.eye(D))) for g in np.repeat(np.arange(50), 3)]

    def summarize(part):
        return (((g,), m) for g, m in (rows[i] for i in part["row"]))

    batches = [pd.DataFrame({"row": range(a, a + 10)}) for a in range(0, 150, 10)]
    frames = list(merged_moments(["g"], summarize, held=8)(iter(batches)))
    assert max(map(len, frames)) <= 9
    out = pd.concat(frames)
    assert out["g"].tolist() == list(range(50))
    for got, g in zip(row_moments(out), out["g"]):
        parts = [m for k, m in rows if k == g]
        want = parts[0].merge(parts[1]).merge(parts[2])
        assert got.n == want.n and np.allclose(got.mean, want.mean) and np.allclose(got.m2, want.m2)


def test_python_gets_only_the_rain_of_a_feature_row(spark, small):
    plan = plan_of(build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3))
    assert "MapInPandas" not in plan and "ArrowEvalPython" in plan


def test_scoring_joins_no_feature_row_on_a_model(spark, feats):
    """Rows that share a model, or lack one, would all go to one task."""
    names = feats.select("estacion").distinct().orderBy("estacion")
    first = names.first()["estacion"]
    model = spark.createDataFrame([(first, 7)], "estacion string, model_id long")
    terms = spark.createDataFrame(
        [(7, "intercept", None, None, None, 0.5), (7, "lluvia_mm", None, 1.0, 2.0, 0.25), (7, "indicator", first, 0.0, 1.0, 0.125)],
        "model_id long, term string, estacion string, center double, scale double, coef double",
    )
    scored = score_with_models(materialize(feats), model, terms, ["estacion"])
    assert plan_of(scored).count("Join ") == 1
    rows = scored.select("estacion", "model_id", "pred", "lluvia_mm").toPandas()
    own = rows["estacion"] == first
    assert rows.loc[~own, ["model_id", "pred"]].isna().all(axis=None) and own.any()
    assert np.allclose(rows.loc[own, "pred"], np.expm1(0.625 + 0.25 * (rows.loc[own, "lluvia_mm"] - 1.0) / 2.0))


def test_lasso_steps_do_not_grow_with_the_stations(monkeypatch):
    rng = np.random.default_rng(3)
    per_station = {}
    for k in range(400):
        x = rng.normal(size=(60, D)) + rng.normal(size=D)
        x[:, -1] = x[:, :3].sum(axis=1) + rng.normal(size=3) @ x[:, :3].T * 0.1 + rng.normal(size=60)
        rest = x - x.mean(0)
        per_station[f"s{k}"] = Moments(60.0, x.mean(0), rest.T @ rest)
    jumps, jump = [], linear.LassoFit.jump
    monkeypatch.setattr(linear.LassoFit, "jump", lambda self: jumps.append(1) or jump(self))
    design, system = linear.arrow_system(per_station)
    linear.lasso_arrow(design, system, 0.001)
    assert len(jumps) < 60


def test_series_of_one_chunk_are_not_numbered_again_for_the_average(spark, small):
    """Only longer series need the states that enter their chunks: the others are left out where lengths are known."""
    lines = plan_of(build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3)).splitlines()
    longer = [i for i, line in enumerate(lines) if "Filter" in line and f"> {SERIES_CHUNK_ROWS})" in line]
    assert longer and all("Relation" in lines[i + 1] for i in longer)


def test_series_of_one_chunk_are_moved_and_sorted_once(spark, small):
    plan = build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_many_lead_times_add_no_window_of_their_own(spark, small):
    numbered = numbered_readings(spark.read.parquet(f"{small}/gauge_readings.parquet"))
    one, many = (plan_of(all_row_features(numbered, 3, with_ewma=False, extra_horizons=list(range(1, far + 1)))) for far in (3, 24))
    assert one.count("windowspecdefinition") == many.count("windowspecdefinition")


def test_shared_coefficients_join_last(spark, feats):
    """No shuffle to the stations' terms then carries them."""
    model = spark.createDataFrame([(7,)], "model_id long")
    terms = spark.createDataFrame([(7, "intercept", None, None, None, 0.5)], "model_id long, term string, estacion string, center double, scale double, coef double")
    scored = score_with_models(materialize(feats), model, terms, [])
    outermost = next(line for line in plan_of(scored).splitlines() if "Join " in line)
    assert "rightHint=(strategy=broadcast)" in outermost
    assert np.allclose(scored.select("pred").toPandas()["pred"], np.expm1(0.5))


def test_rows_stay_where_they_are_when_a_side_table_is_small(spark, monkeypatch):
    """A station with many rows would otherwise go to one task, whatever limit the session sets for broadcasts."""
    rows = materialize(spark.range(1000).select((F.col("id") % 10).alias("station"), "id"))
    side = spark.range(8).select(F.col("id").alias("station"), (F.col("id") * 2).alias("twice"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        joined = rows.join(joins.stored_side(side), "station", "left")
        assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("twice = 2 * station").count() == 800 and joined.count() == 1000
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        large = rows.join(joins.stored_side(side), "station", "left")
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert large.exceptAll(joined).isEmpty() and large.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_only_long_groups_need_offsets(spark, monkeypatch):
    sides, stored = [], series.stored_side
    monkeypatch.setattr(series, "stored_side", lambda df: sides.append(stored(df)) or sides[-1])
    rows = spark.createDataFrame([(f"s{k}", 2 * i) for k in range(6) for i in range(25 if k == 3 else 4)], "estacion string, pos long")
    numbered = series.number_within(rows, "pos", "fpos", bucket_rows=10).toPandas()
    assert (numbered["fpos"] == numbered["pos"] // 2 + 1).all() and len(numbered) == 45
    assert {r["estacion"] for r in sides[0].collect()} == {"s3"}
