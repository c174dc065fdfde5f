"""Report files written by the holdout evaluation read back to the same rows."""

from __future__ import annotations

import json
import os
import tempfile

from gaugecast.plans import evaluation

from helpers import assert_same_rows


def test_holdout_report_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="gaugecast-report-")
    evaluation.report_holdout(spark, small, out)
    preds = evaluation.evaluate_holdout_pooled(spark, small).toPandas()
    back = evaluation.read_predictions(spark, os.path.join(out, "predictions.csv")).toPandas()
    assert_same_rows(back, preds, rtol=1e-12, atol=1e-12)
    metrics = spark.read.json(os.path.join(out, "metrics.json")).first()
    expected = evaluation.holdout_metrics(spark, small).first()
    assert metrics["n"] == expected["n"]
    assert abs(metrics["rmse"] - expected["rmse"]) < 1e-12
    per_station = spark.read.option("header", True).schema(evaluation.STATION_METRIC_SCHEMA).csv(
        os.path.join(out, "metrics_by_station.csv")
    ).toPandas()
    assert per_station["estacion"].tolist() == sorted(per_station["estacion"].tolist())
    baseline = [json.loads(line) for f in os.listdir(os.path.join(out, "baseline.json")) if f.endswith(".json")
                for line in open(os.path.join(out, "baseline.json", f))]
    assert baseline and baseline[0]["horizon"] == 3 and "r2" in baseline[0]


def test_station_model_export_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="gaugecast-export-")
    evaluation.export_station_models(spark, small, out)
    meta, terms = evaluation.load_station_models(spark, out)
    report = evaluation.save_station_models(spark, small).toPandas()
    assert_same_rows(meta.select(*report.columns).toPandas(), report)
    stored = spark.read.parquet(f"{small}/model_terms.parquet").toPandas()
    expected = stored.merge(report[["estacion", "model_id"]].rename(columns={"estacion": "station"}), on="model_id")
    back = terms.select(*expected.columns).toPandas()
    assert_same_rows(back, expected[list(expected.columns)])
