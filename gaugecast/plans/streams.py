"""Streaming jobs run over the reading table as an arriving stream.

Each job reads ``gauge_readings`` with the streaming file source, runs to the
end of the available data (``availableNow``) with its progress in a fresh
folder under the shared checkpoint folder, and returns the current result
table.  The same ``start_*`` functions serve a long-running deployment by
pointing them at a landing folder and a fixed checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugecast.config import DEFAULT_HORIZON
from gaugecast.operators.features import build_features, reading_features
from gaugecast.operators.scoring import current_pooled_model, score_with_models
from gaugecast.sources.tables import read_models, read_terms
from gaugecast.streaming import jobs


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append arriving readings to a readings table, exactly once across restarts."""
    run = jobs.run_folder(spark, "ingest")
    stream = jobs.readings_source(spark, tables_dir)
    jobs.run_to_end(jobs.start_ingest(stream, os.path.join(run, "table"), os.path.join(run, "checkpoint")))
    return spark.read.parquet(os.path.join(run, "table"))


def stream_daily_station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain totals, peak flow and reading counts per station, late rows included."""
    run = jobs.run_folder(spark, "daily")
    stream = jobs.readings_source(spark, tables_dir)
    partials = os.path.join(run, "partials")
    jobs.run_to_end(jobs.start_daily_totals(stream, partials, os.path.join(run, "checkpoint")))
    return jobs.current_daily_totals(spark, partials)


def rain_sums(history: DataFrame, share_max: float | None) -> DataFrame:
    feats = reading_features(history, DEFAULT_HORIZON, known_max=share_max, with_ewma=False)
    return feats.select("estacion", "pos", "fecha", "api_4", "api_8", "api_20")


def stream_rain_accumulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Antecedent-rain sums per reading, revised as late readings arrive."""
    run = jobs.run_folder(spark, "rain")
    stream = jobs.readings_source(spark, tables_dir)
    out = os.path.join(run, "output")
    q = jobs.start_revising(stream, os.path.join(run, "store"), out, os.path.join(run, "checkpoint"), rain_sums)
    jobs.run_to_end(q)
    return jobs.read_revised(spark, out)


def pooled_scorer(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON):
    """A function scoring a reading history with the current pooled model."""
    model = current_pooled_model(read_models(spark, tables_dir), horizon).select("model_id")
    terms = read_terms(spark, tables_dir)

    def score(history: DataFrame, share_max: float | None) -> DataFrame:
        feats = build_features(history, horizon, known_max=share_max)
        return score_with_models(feats, model, terms, []).select("estacion", "pos", "fecha", "model_id", "pred")

    return score


def stream_score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled-model scores of every feature row, revised as late readings arrive."""
    run = jobs.run_folder(spark, "score")
    stream = jobs.readings_source(spark, tables_dir)
    out = os.path.join(run, "output")
    scorer = pooled_scorer(spark, tables_dir)
    q = jobs.start_revising(stream, os.path.join(run, "store"), out, os.path.join(run, "checkpoint"), scorer)
    jobs.run_to_end(q)
    return jobs.read_revised(spark, out)
