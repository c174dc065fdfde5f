"""Dense single-machine statements of the model fits, used only to check the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from gaugecast.config import FEATURES, STATION_FEATURES

EPS = np.finfo(float).eps


def design(feats: pd.DataFrame, stations: list[str] | None = None):
    """Dense design (25 shared + 4 per station), column names, target ln(1+y)."""
    stations = sorted(feats["estacion"].unique()) if stations is None else stations
    cols = [feats[FEATURES].to_numpy(float)]
    names = [(f, None) for f in FEATURES]
    for s in stations:
        m = (feats["estacion"] == s).to_numpy(float)
        for v in STATION_FEATURES:
            cols.append((feats[v].to_numpy(float) * m)[:, None])
            names.append((v, s))
        cols.append(m[:, None])
        names.append(("indicator", s))
    return np.column_stack(cols), names, np.log1p(feats["y_target"].to_numpy(float))


def scaler(x: np.ndarray, names):
    center = x.mean(0)
    var = x.var(0)
    n = len(x)
    constant = var <= n * EPS * var + (n * center * EPS) ** 2 + 1e-300
    scale = np.where(constant, 1.0, np.sqrt(var))
    for j, (term, _) in enumerate(names):
        if term == "indicator":
            center[j], scale[j] = 0.0, 1.0
    return center, scale


def ridge(x, names, t, alpha):
    center, scale = scaler(x, names)
    z = (x - center) / scale
    zc = z - z.mean(0)
    b = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ (t - t.mean()))
    c = t.mean() - z.mean(0) @ b
    return c, b, center, scale


def predict(x, c, b, center, scale):
    return np.expm1(c + ((x - center) / scale) @ b)


def cv_r2(real, pred):
    if len(real) < 2:
        return np.nan
    ss_res = float(((real - pred) ** 2).sum())
    ss_tot = float(((real - real.mean()) ** 2).sum())
    if ss_tot == 0:
        return 1.0 if ss_res == 0 else 0.0
    return 1 - ss_res / ss_tot


def pooled_ridge_cv(feats: pd.DataFrame, alphas, splits=5):
    f = feats.sort_values(["estacion", "pos"]).reset_index(drop=True)
    n = len(f)
    t_size = n // (splits + 1)
    first = n - splits * t_size
    out = {}
    for a in alphas:
        r2s, rmses = [], []
        for k in range(splits):
            train = f.iloc[: first + k * t_size]
            test = f.iloc[first + k * t_size : first + (k + 1) * t_size]
            stations = sorted(train["estacion"].unique())
            x, names, t = design(train, stations)
            c, b, center, scale = ridge(x, names, t, a)
            xt, _, _ = design(test, stations)
            pred = predict(xt, c, b, center, scale)
            real = test["y_target"].to_numpy(float)
            r2s.append(cv_r2(real, pred))
            rmses.append(float(np.sqrt(((real - pred) ** 2).mean())))
        out[a] = (float(np.mean(r2s)), float(np.mean(rmses)))
    return out
