"""Request parsing and validation against Python's json module on the request tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from gaugecast.plans import evaluation

from helpers import assert_same_rows

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(:(\d{2}))?$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
MEASURES = ["lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s"]


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def time_of(v):
    if not isinstance(v, str):
        return None
    m = TIME.match(v.strip())
    if not m:
        return None
    try:
        return dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[7] or 0))
    except ValueError:
        return None


def number_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v.strip()):
        return float(v.strip())
    return None


def load(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def record_ok(r):
    if not isinstance(r, dict):
        return False
    if any(r.get(k) is None for k in ["fecha", "lluvia_mm", "temperatura_C", "impermeabilidad_pct", "estacion"]):
        return False
    if time_of(r["fecha"]) is None or not isinstance(r["estacion"], str):
        return False
    if any(number_of(r[m]) is None for m in MEASURES[:3]):
        return False
    return r.get("caudal_m3s") is None or number_of(r["caudal_m3s"]) is not None


@pytest.fixture(scope="module")
def bodies(data_root):
    return pd.read_parquet(f"{data_root}/odd/scoring_requests.parquet")


def test_model_term_check(spark, odd):
    models = pd.read_parquet(f"{odd}/forecast_models.parquet")
    terms = pd.read_parquet(f"{odd}/model_terms.parquet")
    required = ["intercept", "lluvia_mm", "temperatura_C", "impermeabilidad_pct", "api_4", "api_8", "api_20",
                "rain_ma_4", "rain_ma_8", "rain_ema_8", "temp_ma_4", "temp_ma_8", "lag_q_1", "lag_q_2", "lag_q_4",
                "lag_q_8", "lag_q_h", "lag_rain_1", "lag_rain_2", "lag_rain_4", "rain_x_imp", "api4_x_imp",
                "month_sin", "month_cos", "hour_sin", "hour_cos"]
    rows = []
    for m in models.itertuples():
        t = terms[terms["model_id"] == m.model_id]
        shared = set(t[t["estacion"].isna()]["term"])
        missing = tuple(x for x in required if x not in shared)
        st = t[t["estacion"].notna()]
        per = st.groupby("estacion")["term"].apply(set)
        incomplete = sum(1 for s in per if not {"lluvia_mm", "api_4", "lag_q_1", "indicator"} <= s)
        foreign = 0 if m.scope != "station" else int((st["estacion"] != m.estacion).sum())
        rows.append((m.model_id, m.scope, len(t), missing, len(per), incomplete, foreign,
                     not missing and incomplete == 0 and foreign == 0))
    cols = ["model_id", "scope", "n_terms", "missing", "n_stations", "incomplete_stations", "foreign_terms", "usable"]
    assert_same_rows(evaluation.model_term_check(spark, odd).toPandas(), pd.DataFrame(rows, columns=cols))
