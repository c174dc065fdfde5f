"""All lead times at once against a job, or a pandas statement, for each of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from gaugecast.operators.materialize import new_shared_folder
from gaugecast.plans import evaluation, models
from gaugecast.sources import registry as reg

HORIZONS = [1, 2, 3, 4, 5]


@pytest.fixture(scope="module")
def readings(spark, small):
    return spark.read.parquet(f"{small}/gauge_readings.parquet")


def test_only_better_station_models_are_promoted(spark, small, readings):
    registry = new_shared_folder(spark, "registry-test")
    models_before = models.read_models(spark, small)
    reg.publish(spark, registry, models_before, models.read_terms(spark, small))
    report = models.promote_better_models(spark, readings, registry).toPandas().set_index("estacion")
    assert len(report) == models.station_names(readings).count()
    stored = evaluation.evaluate_holdout_by_station(spark, small).toPandas().set_index("estacion")
    ok = report[report["status"] == "ok"]
    assert len(ok) and (ok["n"] == stored["n"].reindex(ok.index)).all()
    assert np.allclose(ok["rmse_old"], stored["rmse"].reindex(ok.index), equal_nan=True)
    assert (ok["promoted"] == (ok["rmse_old"].isna() | (ok["rmse_new"] < ok["rmse_old"] * (1 - 1e-9)))).all()
    assert not report.loc[report["status"] != "ok", "promoted"].any()
    after = reg.read_registry(spark, registry)[0].toPandas()
    before = models_before.toPandas()
    added = after[~after["model_id"].isin(before["model_id"])]
    assert set(added["estacion"]) == set(report.index[report["promoted"]])
    changed = before.merge(after, on="model_id").query("status_x != status_y")
    assert set(changed["estacion_x"]) <= set(added["estacion"]) and set(changed["status_y"]) <= {"retired"}
    assert pd.isna(report.loc[report["status"] == "no_test", "rmse_new"]).all()
