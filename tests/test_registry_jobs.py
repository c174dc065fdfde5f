"""Jobs that train, publish and score in one go, against dense single-machine fits."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugecast.config import RIDGE_ALPHAS
from gaugecast.operators.features import build_features
from gaugecast.operators.materialize import materialize, new_shared_folder
from gaugecast.operators.moments import moment_frame, station_moments
from gaugecast.operators.training import fit_path
from gaugecast.plans import evaluation, models
from gaugecast.sources import registry as reg

from dense_models import cv_r2, design, predict, ridge, scaler


@pytest.fixture(scope="module")
def feats(spark, small):
    return materialize(build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3))


def test_backtest_trains_on_the_past_of_all_stations(spark, small, feats):
    f = feats.toPandas()
    f["key"] = f["estacion"].map(lambda s: s.encode())
    f = f.sort_values(["fecha", "key", "pos"]).reset_index(drop=True)
    size = len(f) // 6
    cuts = [len(f) - (5 - k) * size for k in range(5)]
    naive = f.sort_values("pos").groupby("estacion")["y_target"].shift(3)
    scores = {}
    for a in RIDGE_ALPHAS:
        for k, cut in enumerate(cuts):
            train, test = f.iloc[:cut], f.iloc[cut : cut + size]
            stations = sorted(train["estacion"].unique())
            x, names, t = design(train, stations)
            pred = predict(design(test, stations)[0], *ridge(x, names, t, a))
            real = test["y_target"].to_numpy()
            scores[a, k] = (cv_r2(real, pred), np.sqrt(((real - pred) ** 2).mean()), (~test["estacion"].isin(stations)).sum())
    best = min(RIDGE_ALPHAS, key=lambda a: np.mean([scores[a, k][1] for k in range(5)]))
    got = models.backtest_pooled_over_time(spark, small).toPandas().sort_values("fold").reset_index(drop=True)
    assert len(got) == 5 and set(got["alpha"]) == {best}
    for k, row in got.iterrows():
        test, known = f.iloc[cuts[k] : cuts[k] + size], naive.reindex(f.index)[cuts[k] : cuts[k] + size]
        assert np.allclose([row["r2"], row["rmse"]], scores[best, k][:2], rtol=1e-6)
        assert [row["n_train"], row["n_test"], row["n_unseen"]] == [cuts[k], size, scores[best, k][2]]
        assert (row["first_fecha"], row["last_fecha"]) == (test["fecha"].min(), test["fecha"].max())
        assert row["n_baseline"] == known.notna().sum()
        assert np.isclose(row["rmse_baseline"], np.sqrt(((test["y_target"] - known) ** 2).mean()))


def test_retraining_replaces_the_pooled_model_that_scoring_reads(spark, small, feats):
    models_before = spark.read.parquet(f"{small}/forecast_models.parquet")
    terms_before = spark.read.parquet(f"{small}/model_terms.parquet")
    folder = new_shared_folder(spark, "registry-test")
    reg.publish(spark, folder, models_before, terms_before)
    meta, terms = models.train_pooled(spark, feats, "ridge", 3, [1.0, 100.0])
    for _ in range(2):
        models.publish_pooled(spark, folder, meta, terms)
    after, terms_after = reg.read_registry(spark, folder)
    largest = max(models_before.agg(F.max("model_id")).first()[0], terms_before.agg(F.max("model_id")).first()[0])
    current = after.where("scope = 'pooled' AND horizon = 3 AND status = 'active'").collect()
    assert [r["model_id"] for r in current] == [largest + 2]
    assert terms_after.count() == terms_before.count() + 2 * terms.count()
    others = "NOT (scope = 'pooled' AND horizon = 3)"
    assert after.where(others).exceptAll(models_before.where(others).select(after.columns)).isEmpty()
    assert after.count() == models_before.count() + 2

    # A version without its last file is the trace of a publisher that stopped half way.
    spark.createDataFrame([], reg.MODEL_SCHEMA).write.parquet(f"{folder}/version=9/models")
    assert reg.read_registry(spark, folder)[0].count() == after.count()
    models.publish_pooled(spark, folder, meta, terms)
    assert reg.read_registry(spark, folder)[0].count() == after.count() + 1


def test_retrained_scores_equal_a_dense_fit(spark, small, feats):
    got = models.retrain_and_score_pooled(spark, small).toPandas().sort_values(["estacion", "pos"])
    f = feats.toPandas().sort_values(["estacion", "pos"])
    x, names, t = design(f)
    alpha = models.train_pooled_model(spark, small).first()["best_alpha"]
    assert got["model_id"].nunique() == 1 and len(got) == len(f)
    assert np.allclose(got["pred"], predict(x, *ridge(x, names, t, alpha)), rtol=1e-6, atol=1e-8)


def test_station_forecasts_equal_dense_fits(spark, small):
    readings = spark.read.parquet(f"{small}/gauge_readings.parquet")
    rows = build_features(readings, 3, by="estacion", require_target=False).toPandas()
    got = models.refit_stations_and_forecast(spark, small).toPandas().set_index("estacion")
    assert len(got) == models.station_names(readings).count() and set(got["status"]) == {"ok", "too_short"}
    for station, row in got[got["status"] == "ok"].iterrows():
        mine = rows[rows["estacion"] == station].sort_values("pos")
        known = mine[mine["y_target"].notna()]
        x, names, t = design(known, [station])
        pred = predict(design(mine.tail(1), [station])[0], *ridge(x, names, t, row["best_alpha"]))
        assert row["n_samples"] == len(known) and row["pos"] == mine["pos"].iloc[-1]
        assert np.isclose(row["pred"], pred[0], rtol=1e-6)


def test_short_series_reach_the_lasso_optimum(spark, small):
    one = build_features(spark.read.parquet(f"{small}/gauge_readings.parquet"), 3, by="estacion")
    counts = one.groupBy("estacion").count().where("count > 40").orderBy("count", "estacion").first()
    rows = materialize(one.where(F.col("estacion") == counts["estacion"]).orderBy("pos").limit(20).withColumn("block", F.lit(0)))
    x, names, t = design(rows.toPandas())
    z = (x - x.mean(0)) / scaler(x, names)[1]
    _, fits = fit_path(station_moments(moment_frame(rows, ["estacion", "block"]).toPandas()), "lasso", [0.1, 0.001, 0.00005])
    for alpha, b in fits.items():
        slope = z.T @ (t - t.mean() - z @ b) / len(t)
        assert np.abs(slope).max() <= alpha * (1 + 1e-4)
        assert np.allclose(slope[b != 0], alpha * np.sign(b[b != 0]), rtol=1e-4)


def test_station_types_are_chosen_by_their_errors(spark, small):
    got = models.choose_station_model_type(spark, small).toPandas().set_index("estacion")
    ridges = models.train_station_models(spark, small).toPandas().set_index("estacion").loc[got.index]
    ok = got["status"] == "ok"
    assert np.allclose(got["rmse_ridge"], ridges["rmse_cv_mean"], equal_nan=True)
    assert (got[ok]["model_type"] == np.where(got[ok]["rmse_lasso"] < got[ok]["rmse_ridge"], "lasso", "ridge")).all()
    assert got[~ok].drop(columns=["status", "n_samples"]).isna().all().all()


def test_flood_warnings_match_pandas(spark, small):
    forecasts = evaluation.evaluate_holdout_pooled(spark, small).toPandas()
    readings = spark.read.parquet(f"{small}/gauge_readings.parquet").toPandas()
    readings["estacion"] = readings["estacion"].fillna("nan")
    got = evaluation.evaluate_flood_warnings(spark, small).toPandas().set_index("estacion")
    assert set(got.index) == set(forecasts["estacion"])
    for station, mine in forecasts.groupby("estacion"):
        past = readings[readings["estacion"] == station]
        past = past[past["fecha"] <= past["fecha"].max() - pd.Timedelta(days=30)]
        flows = np.sort(past["caudal_m3s"][np.isfinite(past["caudal_m3s"])].to_numpy())
        row = got.loc[station]
        if not len(flows):
            assert row.drop("n").isna().all()
            continue
        limit = flows[-(-99 * len(flows) // 100) - 1]
        event, warning = mine["real"] > limit, mine["pred"] > limit
        assert [row["threshold"], row["n"], row["hits"], row["misses"], row["false_alarms"]] == [
            limit, len(mine), (event & warning).sum(), (event & ~warning).sum(), (~event & warning).sum(),
        ]


def test_training_jobs_publish_what_they_train(spark, small):
    registry = new_shared_folder(spark, "registry-test")
    meta = models.train_pooled_lasso_model(spark, small, registry=registry).first()
    stations = models.train_station_models(spark, small, registry=registry).toPandas()
    stored, terms = (frame.toPandas() for frame in reg.read_registry(spark, registry))
    pooled = stored[stored["scope"] == "pooled"].iloc[0]
    assert (pooled["model_type"], pooled["alpha"]) == ("lasso", meta["best_alpha"])
    assert (terms["model_id"] == pooled["model_id"]).sum() == meta["n_features"] + 1
    ok = stations[stations["status"] == "ok"].set_index("estacion")["best_alpha"]
    assert stored[stored["scope"] == "station"].set_index("estacion")["alpha"].to_dict() == ok.to_dict()
