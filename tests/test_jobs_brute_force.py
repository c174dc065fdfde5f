"""Jobs against single-machine pandas statements of their rules, on the odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
import regex

from gaugecast.config import FEATURES, STATION_FEATURES, STATION_RIDGE_ALPHAS
from gaugecast.plans import evaluation, models, readings

from helpers import assert_same_rows
from pandas_features import all_rows, feature_frame
from dense_models import cv_r2, design, ridge


@pytest.fixture(scope="module")
def raw(odd):
    return pd.read_parquet(f"{odd}/gauge_readings.parquet")


def slug(name: str) -> str:
    s = regex.sub(r"[^\p{L}\p{N}_]+", "_", name.lower().strip(" "))
    s = regex.sub(r"^_+|_+$", "", s)
    return s or "est"


def test_station_slugs_and_collisions(spark, odd, raw):
    names = sorted(raw["estacion"].dropna().unique())
    expected = pd.DataFrame({"estacion": names, "slug": [slug(n) for n in names]})
    assert_same_rows(readings.station_slugs(spark, odd).toPandas(), expected)
    groups = expected.groupby("slug")["estacion"].apply(lambda s: sorted(s)).reset_index()
    groups = groups[groups["estacion"].map(len) > 1]
    exp = pd.DataFrame({"slug": groups["slug"], "names": groups["estacion"], "n_names": groups["estacion"].map(len)})
    got = readings.slug_collisions(spark, odd).toPandas()
    assert_same_rows(got, exp.reset_index(drop=True))
    assert slug("Canal Cañaveralejo") == "canal_cañaveralejo" and slug("***") == "est"


def test_upsert_keeps_latest_version(spark, odd, raw):
    got = readings.upsert_reading_corrections(spark, odd).toPandas()
    keyed = raw[raw["estacion"].notna() & raw["fecha"].notna()]
    latest = keyed.sort_values(["ingested_at", "lote"]).groupby(["estacion", "fecha"]).tail(1)
    assert len(got) == len(latest)
    merged = got.merge(latest, on=["estacion", "fecha"], suffixes=("", "_x"))
    assert (merged["ingested_at"] == merged["ingested_at_x"]).all()
    assert (merged["lote"] == merged["lote_x"]).all()


def test_flow_quantiles_within_rank_tolerance(spark, odd, raw):
    got = readings.approx_flow_quantiles(spark, odd).toPandas().set_index("estacion")
    flows = raw[raw["estacion"].notna() & np.isfinite(raw["caudal_m3s"])]
    for station, g in flows.groupby("estacion"):
        v = np.sort(g["caudal_m3s"].to_numpy())
        n = len(v)
        assert got.loc[station, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = np.flatnonzero(v == got.loc[station, col]) + 1
            assert ranks.size and np.min(np.abs(ranks - math.ceil(q * n))) <= 0.01 * n, (station, col)


def current_model(models_pd: pd.DataFrame, scope: str, horizon: int = 3, station=None):
    m = models_pd[(models_pd["scope"] == scope) & (models_pd["status"] == "active") & (models_pd["horizon"] == horizon)]
    if station is not None:
        m = m[m["estacion"] == station]
    if m.empty:
        return None
    return int(m.sort_values(["trained_at", "model_id"]).iloc[-1]["model_id"])


def term_rule(f: pd.DataFrame, terms: pd.DataFrame) -> np.ndarray:
    out = np.zeros(len(f))
    for r in terms.itertuples():
        center = 0.0 if pd.isna(r.center) else r.center
        scale = 1.0 if pd.isna(r.scale) or r.scale == 0 else r.scale
        if r.term == "intercept" and pd.isna(r.estacion):
            out += r.coef
            continue
        if pd.isna(r.estacion):
            if r.term not in FEATURES:
                continue
            x = f[r.term].to_numpy(float)
        else:
            own = (f["estacion"] == r.estacion).to_numpy()
            if r.term == "indicator":
                x = own.astype(float)
            elif r.term in STATION_FEATURES:
                x = np.where(own, f[r.term].to_numpy(float), 0.0)
            else:
                continue
        out += r.coef * (x - center) / scale
    return np.expm1(out)


def test_score_readings_pooled_and_forecast(spark, odd, raw):
    models_pd = pd.read_parquet(f"{odd}/forecast_models.parquet")
    terms_pd = pd.read_parquet(f"{odd}/model_terms.parquet")
    mid = current_model(models_pd, "pooled")
    f = feature_frame(raw)
    f["model_id"] = mid
    f["pred"] = term_rule(f, terms_pd[terms_pd["model_id"] == mid])
    exp = f[["estacion", "pos", "fecha", "model_id", "pred"]]
    assert_same_rows(evaluation.score_readings_pooled(spark, odd).toPandas(), exp)
    p = all_rows(raw)
    ok = np.ones(len(p), bool)
    for c in FEATURES:
        ok &= np.isfinite(p[c]).to_numpy()
    last = p[ok].sort_values("pos").groupby("estacion").tail(1).copy()
    last["model_id"] = mid
    last["pred"] = term_rule(last, terms_pd[terms_pd["model_id"] == mid])
    exp = last[["estacion", "pos", "fecha", "model_id", "pred"]]
    assert_same_rows(evaluation.forecast_next_flow(spark, odd).toPandas(), exp)


def holdout_test_rows(raw: pd.DataFrame, days: int = 30) -> pd.DataFrame:
    r = raw.copy()
    r["estacion"] = r["estacion"].fillna("nan")
    cut = r.groupby("estacion")["fecha"].transform("max") - pd.Timedelta(days=days)
    return r[r["fecha"] > cut]


def metrics(real, pred):
    err = real - pred
    ss_res = float((err ** 2).sum())
    ss_tot = float(((real - real.mean()) ** 2).sum())
    r2 = None if ss_tot == 0 or real.max() == real.min() else 1 - ss_res / ss_tot
    return len(real), r2, math.sqrt(ss_res / len(real))


def test_holdout_metrics_and_baseline(spark, odd, raw):
    models_pd = pd.read_parquet(f"{odd}/forecast_models.parquet")
    terms_pd = pd.read_parquet(f"{odd}/model_terms.parquet")
    mid = current_model(models_pd, "pooled")
    f = feature_frame(holdout_test_rows(raw))
    f["pred"] = term_rule(f, terms_pd[terms_pd["model_id"] == mid])
    n, r2, rmse = metrics(f["y_target"].to_numpy(), f["pred"].to_numpy())
    got = evaluation.holdout_metrics(spark, odd).first()
    assert got["n"] == n and abs(got["rmse"] - rmse) < 1e-9 * max(1, rmse)
    assert (got["r2"] is None and r2 is None) or abs(got["r2"] - r2) <= 1e-9 * max(1.0, abs(r2))
    f["base"] = f.sort_values("pos").groupby("estacion")["y_target"].shift(3)
    b = f.dropna(subset=["base"])
    rows = [(s, *metrics(g["y_target"].to_numpy(), g["base"].to_numpy())) for s, g in b.groupby("estacion")]
    exp = pd.DataFrame(rows, columns=["estacion", "n", "r2", "rmse"])
    assert_same_rows(evaluation.baseline_holdout_by_station(spark, odd).toPandas(), exp)


def station_clean(raw: pd.DataFrame) -> pd.DataFrame:
    """The fraction rule applied per station, then features per station."""
    parts = []
    r = raw.copy()
    r["estacion"] = r["estacion"].fillna("nan")
    for _, g in r.groupby("estacion"):
        parts.append(feature_frame(g))
    return pd.concat(parts, ignore_index=True)


def test_train_station_models_matches_brute_force(spark, small):
    raw = pd.read_parquet(f"{small}/gauge_readings.parquet")
    feats = station_clean(raw)
    expected = {station: ("too_short", None, None, None, 0) for station in raw["estacion"].fillna("nan")}
    for station, g in feats.groupby("estacion"):
        g = g.sort_values("pos").reset_index(drop=True)
        n = len(g)
        if n < 6:
            expected[station] = ("too_short", None, None, None, n)
            continue
        t = n // 6
        first = n - 5 * t
        scores = {}
        for a in STATION_RIDGE_ALPHAS:
            r2s, rmses = [], []
            for k in range(5):
                train, test = g.iloc[: first + k * t], g.iloc[first + k * t : first + (k + 1) * t]
                x, names, y = design(train, [station])
                c, b, center, scale = ridge(x, names, y, a)
                xt, _, _ = design(test, [station])
                pred = np.expm1(c + ((xt - center) / scale) @ b)
                real = test["y_target"].to_numpy(float)
                r2s.append(cv_r2(real, pred))
                rmses.append(float(np.sqrt(((real - pred) ** 2).mean())))
            scores[a] = (float(np.mean(r2s)), float(np.mean(rmses)))
        best = min(scores, key=lambda a: (scores[a][1], a))
        expected[station] = ("ok", best, scores[best][0], scores[best][1], n)
    got = models.train_station_models(spark, small).toPandas().set_index("estacion")
    assert set(got.index) == set(expected)
    for station, (status, alpha, r2, rmse, n) in expected.items():
        row = got.loc[station]
        assert row["status"] == status and row["n_samples"] == n
        if status == "ok":
            assert row["best_alpha"] == alpha, station
            assert abs(row["rmse_cv_mean"] - rmse) <= 1e-6 * max(1.0, rmse)
            if r2 is None or np.isnan(r2):
                assert row["r2_cv_mean"] is None or np.isnan(row["r2_cv_mean"])
            else:
                assert abs(row["r2_cv_mean"] - r2) <= 1e-6 * max(1.0, abs(r2))


def test_compare_models_and_missing_station_models(spark, small):
    pooled = evaluation.holdout_metrics_by_station(spark, small).toPandas().set_index("estacion")
    own = evaluation.evaluate_holdout_by_station(spark, small).toPandas().set_index("estacion")
    base = evaluation.baseline_holdout_by_station(spark, small).toPandas().set_index("estacion")
    got = evaluation.compare_models_holdout(spark, small).toPandas().set_index("estacion")
    assert set(got.index) == set(pooled.index) | set(own.index) | set(base.index)
    for s, row in got.iterrows():
        options = [
            ("pooled", pooled["rmse"].get(s)),
            ("station", own["rmse"].get(s)),
            ("baseline", base["rmse"].get(s)),
        ]
        present = [(v, k, name) for k, (name, v) in enumerate(options) if v is not None and not pd.isna(v)]
        expected = min(present)[2] if present else None
        assert row["best"] == expected or (expected is None and pd.isna(row["best"])), s
    missing = evaluation.stations_without_model(spark, small).toPandas()
    scored = evaluation.score_readings_by_station(spark, small).toPandas()
    unscored = scored[scored["model_id"].isna()].groupby("estacion").size()
    assert dict(zip(missing["estacion"], missing["n_rows"])) == unscored.to_dict()


def test_warm_start_holdout(spark, odd, raw):
    models_pd = pd.read_parquet(f"{odd}/forecast_models.parquet")
    terms_pd = pd.read_parquet(f"{odd}/model_terms.parquet")
    mid = current_model(models_pd, "pooled")
    f = feature_frame(raw)
    r = raw.assign(estacion=raw["estacion"].fillna("nan"))
    cut = (r.groupby("estacion")["fecha"].max() - pd.Timedelta(days=30)).rename("cut")
    f = f.join(cut, on="estacion")
    f = f[f["fecha"] > f["cut"]].copy()
    f["pred"] = term_rule(f, terms_pd[terms_pd["model_id"] == mid])
    expected = f[["estacion", "pos", "fecha", "y_target", "pred"]].rename(columns={"y_target": "real"})
    assert_same_rows(evaluation.evaluate_holdout_warm_start(spark, odd).toPandas(), expected.reset_index(drop=True))


def test_holdout_by_station_models(spark, odd, raw):
    models_pd = pd.read_parquet(f"{odd}/forecast_models.parquet")
    terms_pd = pd.read_parquet(f"{odd}/model_terms.parquet")
    test = holdout_test_rows(raw)
    rows = []
    for station, g in test.groupby("estacion"):
        f = feature_frame(g)
        if f.empty:
            continue
        mid = current_model(models_pd, "station", 3, station)
        if mid is None:
            rows.append((station, None, len(f), None, None))
            continue
        pred = term_rule(f, terms_pd[terms_pd["model_id"] == mid])
        n, r2, rmse = metrics(f["y_target"].to_numpy(), pred)
        rows.append((station, mid, n, r2, rmse))
    expected = pd.DataFrame(rows, columns=["estacion", "model_id", "n", "r2", "rmse"])
    got = evaluation.evaluate_holdout_by_station(spark, odd).toPandas()
    got["model_id"] = got["model_id"].astype("float")
    expected["model_id"] = expected["model_id"].astype("float")
    assert_same_rows(got, expected, rtol=1e-9, atol=1e-9)


def test_holdout_fit_and_evaluate(spark, small):
    from dense_models import pooled_ridge_cv, predict
    from gaugecast.config import RIDGE_ALPHAS

    raw = pd.read_parquet(f"{small}/gauge_readings.parquet")
    r = raw.assign(estacion=raw["estacion"].fillna("nan"))
    cut = r.groupby("estacion")["fecha"].transform("max") - pd.Timedelta(days=30)
    train = feature_frame(r[r["fecha"] <= cut])
    test = feature_frame(r[r["fecha"] > cut])
    scores = pooled_ridge_cv(train, RIDGE_ALPHAS)
    alpha = min(scores, key=lambda a: (scores[a][1], a))
    stations = sorted(train["estacion"].unique())
    x, names, t = design(train, stations)
    c, b, center, scale = ridge(x, names, t, alpha)
    xt, _, _ = design(test, stations)
    n, r2, rmse = metrics(test["y_target"].to_numpy(float), predict(xt, c, b, center, scale))
    got = models.holdout_fit_and_evaluate(spark, small).first()
    assert got["alpha"] == alpha and got["n"] == n
    assert abs(got["rmse"] - rmse) <= 1e-6 * max(1.0, rmse)
    assert (got["r2"] is None and r2 is None) or abs(got["r2"] - r2) <= 1e-6 * max(1.0, abs(r2))


def test_merge_corrections_is_repeatable(spark, small):
    import os
    import tempfile

    raw = spark.read.parquet(f"{small}/gauge_readings.parquet")
    run = tempfile.mkdtemp(prefix="gaugecast-merge-")
    table, quarantine = os.path.join(run, "current"), os.path.join(run, "quarantine")
    early = raw.where("lote % 2 = 0")
    late = raw.where("lote % 2 = 1")
    readings.merge_corrections(spark, early, table, quarantine)
    readings.merge_corrections(spark, late, table, quarantine)
    last = readings.merge_corrections(spark, late, table, quarantine)
    got = spark.read.parquet(last).toPandas()
    expected = readings.upsert_reading_corrections(spark, small).toPandas()
    assert len(got) == len(expected)
    keys = ["estacion", "fecha", "ingested_at", "lote"]
    assert_same_rows(got[keys], expected[keys])
