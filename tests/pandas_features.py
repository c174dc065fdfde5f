"""A single-machine pandas statement of the feature frame, used only to check the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from gaugecast.config import FEATURES

ORDER = ["estacion", "fecha", "ingested_at", "lote", "lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s"]


def clean(p: pd.DataFrame) -> pd.DataFrame:
    p = p.copy()
    for c in ["lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s"]:
        p[c] = p[c].astype(float)
    p["lluvia_mm"] = p["lluvia_mm"].clip(lower=0)
    if p["impermeabilidad_pct"].max() <= 1:
        p["impermeabilidad_pct"] = p["impermeabilidad_pct"] * 100
    p["impermeabilidad_pct"] = p["impermeabilidad_pct"].clip(0, 100)
    p["estacion"] = p["estacion"].fillna("nan")
    return p


def all_rows(raw: pd.DataFrame, horizon: int = 3) -> pd.DataFrame:
    p = clean(raw).sort_values(ORDER, na_position="last", kind="mergesort")
    g = p.groupby("estacion", sort=False)
    p["pos"] = g.cumcount() + 1
    rain = p["lluvia_mm"].where(np.isfinite(p["lluvia_mm"]))
    temp = p["temperatura_C"].where(np.isfinite(p["temperatura_C"]))
    by = p["estacion"]
    for n in [4, 8, 20]:
        s = rain.groupby(by).transform(lambda x: x.rolling(n, min_periods=1).sum())
        cnt = rain.groupby(by).transform(lambda x: x.rolling(n, min_periods=1).count())
        p[f"api_{n}"] = s.where(cnt > 0)
    for n in [4, 8]:
        p[f"rain_ma_{n}"] = rain.groupby(by).transform(lambda x: x.rolling(n, min_periods=1).mean())
        p[f"temp_ma_{n}"] = temp.groupby(by).transform(lambda x: x.rolling(n, min_periods=1).mean())
    p["rain_ema_8"] = rain.groupby(by).transform(lambda x: x.ewm(span=8, adjust=False).mean())
    for k in [1, 2, 4, 8]:
        p[f"lag_q_{k}"] = g["caudal_m3s"].shift(k)
    p["lag_q_h"] = g["caudal_m3s"].shift(horizon)
    for k in [1, 2, 4]:
        p[f"lag_rain_{k}"] = g["lluvia_mm"].shift(k)
    p["y_target"] = g["caudal_m3s"].shift(-horizon)
    p["rain_x_imp"] = p["lluvia_mm"] * p["impermeabilidad_pct"]
    p["api4_x_imp"] = p["api_4"] * p["impermeabilidad_pct"]
    m, h = p["fecha"].dt.month, p["fecha"].dt.hour
    p["month_sin"], p["month_cos"] = np.sin(2 * np.pi * m / 12), np.cos(2 * np.pi * m / 12)
    p["hour_sin"], p["hour_cos"] = np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24)
    return p


def feature_frame(raw: pd.DataFrame, horizon: int = 3) -> pd.DataFrame:
    p = all_rows(raw, horizon)
    keep = p["y_target"].notna()
    for c in FEATURES:
        keep &= np.isfinite(p[c])
    return p[keep][["estacion", "pos", "fecha", "y_target"] + FEATURES].reset_index(drop=True)
