"""Jobs on tables that grow, and files that must read back as they were written."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugecast.operators import series
from gaugecast.operators.ewma import _seeded
from gaugecast.operators.materialize import new_shared_folder
from gaugecast.plans import evaluation, models, readings, streams
from gaugecast.streaming.jobs import READING_SCHEMA


def rows(station: str, days: range, flow: float = 1.0) -> list[tuple]:
    start = dt.datetime(2024, 1, 1)
    return [(start + dt.timedelta(days=d), 1.0 + d % 5, 10.0, 40.0, flow + d % 3, station, start + dt.timedelta(days=d, hours=1), d) for d in days]


def append(spark, tables: str, data: list[tuple]) -> None:
    spark.createDataFrame(data, READING_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(tables, "gauge_readings.parquet"))


def test_positions_follow_a_growing_table(spark):
    tables = new_shared_folder(spark, "growing")
    append(spark, tables, rows("A", range(20)))
    assert readings.order_series_positions(spark, tables).count() == 20
    append(spark, tables, rows("A", range(20, 40)) + rows("B", range(5)))
    got = readings.order_series_positions(spark, tables).toPandas()
    assert sorted(got[got["estacion"] == "A"]["pos"]) == [*range(1, 41)] and sorted(got[got["estacion"] == "B"]["pos"]) == [*range(1, 6)]


def test_one_wrong_time_leaves_other_buckets_small(spark):
    data = rows("A", range(360)) + [(dt.datetime(1900, 1, 1), *rows("A", range(1))[0][1:])]
    df = spark.createDataFrame(data, READING_SCHEMA)
    sizes = series._bucketed(df, 50).groupBy("_untimed", "_bucket").count().toPandas()["count"]
    assert sizes.max() <= 51 and sizes.sum() == 361
    numbered = series.number_series(df, bucket_rows=50).orderBy("fecha").toPandas()
    assert numbered["pos"].tolist() == [*range(1, 362)] and set(numbered["_station_rows"]) == {361}


def test_average_keeps_its_weight_over_long_gaps():
    values = np.concatenate([[1.0, 5.0], np.full(9000, np.nan), [7.0, 3.0]])
    whole = pd.Series(values).ewm(span=2001, adjust=False, ignore_na=False).mean().to_numpy()
    assert np.allclose(_seeded(values[5000:], whole[1], 4998, 2001), whole[5000:], rtol=1e-12)


def test_every_station_gets_a_training_row(spark):
    tables = new_shared_folder(spark, "stations")
    append(spark, tables, rows("long", range(120)) + rows("short", range(8)) + rows("one", range(1)))
    got = models.train_station_models(spark, tables).toPandas().set_index("estacion")
    assert got["status"].to_dict() == {"long": "ok", "short": "too_short", "one": "too_short"}
    assert got.loc["one", "n_samples"] == 0 and np.isnan(got.loc["short", "best_alpha"])


def test_station_names_survive_the_report_files(spark):
    folder = new_shared_folder(spark, "report")
    names = ["A ", " a/b", "007", 'say "x", y\\']
    preds = spark.createDataFrame([(n, i, dt.datetime(2024, 1, 1), 1.0, 2.0) for i, n in enumerate(names)], evaluation.PREDICTION_SCHEMA)
    evaluation.write_holdout_report(preds, preds, folder)
    assert {r["estacion"] for r in evaluation.read_predictions(spark, os.path.join(folder, "predictions.csv")).collect()} == set(names)


def test_merging_a_batch_again_changes_nothing(spark):
    folder = new_shared_folder(spark, "merge")
    table, quarantine = os.path.join(folder, "current"), os.path.join(folder, "quarantine")
    batch = spark.createDataFrame(rows("A", range(4)) + [(None, *rows("A", range(1))[0][1:])], READING_SCHEMA)
    counts = []
    for _ in range(2):
        version = readings.merge_corrections(spark, batch, table, quarantine)
        counts.append((spark.read.parquet(version).count(), spark.read.parquet(quarantine).count()))
    assert counts == [(4, 1), (4, 1)]


@pytest.mark.parametrize("job", ["stream_ingest_readings", "stream_daily_station_totals", "stream_rain_accumulation", "stream_score_readings"])
def test_stream_jobs_read_a_table_of_many_files(spark, small, job):
    tables = new_shared_folder(spark, "folder-table")
    source = spark.read.parquet(f"{small}/gauge_readings.parquet").limit(1500)
    source.repartition(3).write.parquet(os.path.join(tables, "gauge_readings.parquet"))
    for name in ("forecast_models", "model_terms"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(os.path.join(tables, f"{name}.parquet"))
    got = getattr(streams, job)(spark, tables)
    expected = {"stream_ingest_readings": 1500, "stream_rain_accumulation": 1500}.get(job)
    assert got.count() == expected if expected else got.count() > 0


def test_a_late_reading_can_take_a_stations_last_result(spark):
    from gaugecast.streaming import jobs

    folder = new_shared_folder(spark, "revising")
    landing = os.path.join(folder, "landing")
    only_small = lambda history, share_max: history.groupBy("estacion").agg(F.count("*").alias("n")).where("n < 3")
    for days in (range(2), range(2, 4)):
        spark.createDataFrame(rows("A", days) + (rows("B", range(1)) if days[0] == 0 else []), READING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.reading_stream(spark, landing)
        jobs.run_to_end(jobs.start_revising(stream, *(os.path.join(folder, x) for x in ("store", "output", "checkpoint")), only_small))
    assert [tuple(r) for r in jobs.read_revised(spark, os.path.join(folder, "output")).collect()] == [("B", 1)]
