"""Streaming jobs across restarts, with late rows, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from gaugecast.streaming import jobs

from helpers import assert_same_rows

READING_COLUMNS = ["fecha", "lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s", "estacion", "ingested_at", "lote"]


def land(spark, readings: pd.DataFrame, folder: str, start: int, stop: int, parts: int = 12) -> None:
    """Write arrival batches start..stop-1 of the readings (ordered by arrival) as files."""
    ordered = readings.sort_values("ingested_at", kind="mergesort").reset_index(drop=True)
    bounds = [len(ordered) * k // parts for k in range(parts + 1)]
    for k in range(start, stop):
        chunk = ordered.iloc[bounds[k] : bounds[k + 1]]
        spark.createDataFrame(chunk, jobs.READING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{k:03d}"))


def first_rows(small: str, n: int = 3000) -> pd.DataFrame:
    p = pd.read_parquet(f"{small}/gauge_readings.parquet")
    return p.iloc[:n][READING_COLUMNS]


def test_ingest_survives_restarts_without_loss_or_repeats(spark, small):
    rows = first_rows(small)
    run = tempfile.mkdtemp(prefix="gaugecast-ingest-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    for start, stop in [(0, 4), (4, 9), (9, 12)]:
        land(spark, rows, landing, start, stop)
        stream = jobs.reading_stream(spark, landing + "/*", max_files_per_trigger=2)
        jobs.run_to_end(jobs.start_ingest(stream, table, ckpt))
    jobs.run_to_end(jobs.start_ingest(jobs.reading_stream(spark, landing + "/*"), table, ckpt))
    got = spark.read.parquet(table).select(*READING_COLUMNS).toPandas()
    assert_same_rows(got, rows.reset_index(drop=True))


def test_daily_totals_with_late_rows_equal_batch(spark, small):
    rows = first_rows(small)
    run = tempfile.mkdtemp(prefix="gaugecast-daily-")
    landing, partials, ckpt = (os.path.join(run, x) for x in ("landing", "partials", "checkpoint"))
    os.makedirs(landing)
    for start, stop in [(0, 6), (6, 12)]:
        land(spark, rows, landing, start, stop)
        stream = jobs.reading_stream(spark, landing + "/*", max_files_per_trigger=3)
        jobs.run_to_end(jobs.start_daily_totals(stream, partials, ckpt))
    got = jobs.current_daily_totals(spark, partials).toPandas()
    p = rows[rows["fecha"].notna() & rows["estacion"].notna()].copy()
    p["rain"] = p["lluvia_mm"].clip(lower=0).where(lambda s: s.abs() != float("inf"))
    p["day"] = p["fecha"].dt.date
    expected = p.groupby(["estacion", "day"]).agg(
        n_readings=("fecha", "size"), rain_mm=("rain", lambda s: s.sum(min_count=1)), max_flow=("caudal_m3s", "max")
    ).reset_index()
    got["day"] = pd.to_datetime(got["day"]).dt.date
    assert_same_rows(got, expected)


def test_score_stream_revises_to_batch_scores(spark, small):
    from gaugecast.plans import evaluation
    from gaugecast.plans.streams import pooled_scorer

    rows = first_rows(small, 2500)
    run = tempfile.mkdtemp(prefix="gaugecast-score-")
    landing, store, out, ckpt = (os.path.join(run, x) for x in ("landing", "store", "output", "checkpoint"))
    os.makedirs(landing)
    scorer = pooled_scorer(spark, small)
    for start, stop in [(0, 7), (7, 12)]:
        land(spark, rows, landing, start, stop)
        stream = jobs.reading_stream(spark, landing + "/*", max_files_per_trigger=3)
        jobs.run_to_end(jobs.start_revising(stream, store, out, ckpt, scorer))
    got = jobs.read_revised(spark, out).toPandas()
    tables = os.path.join(run, "tables")
    spark.createDataFrame(rows, jobs.READING_SCHEMA).write.parquet(os.path.join(tables, "gauge_readings.parquet"))
    for name in ["forecast_models", "model_terms"]:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(os.path.join(tables, f"{name}.parquet"))
    expected = evaluation.score_readings_pooled(spark, tables).toPandas()
    assert_same_rows(got, expected)
