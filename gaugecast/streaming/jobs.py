"""Structured Streaming jobs over arriving readings.

All jobs keep their progress in a checkpoint folder and write with sinks that
make a replayed micro-batch harmless, so a stop at any point followed by a
restart loses and repeats nothing:

* ``start_ingest`` appends arriving rows with the file sink, whose commit log
  records every finished batch (exactly once).
* ``start_daily_totals`` appends per-batch partial aggregates per
  (station, day) with the file sink; the current totals are the merge of the
  partials, so late rows only add a partial and no state store grows.
* ``start_revising`` (used for rain sums and scores) stores each batch under
  its own batch id (overwritten on replay) and recomputes the stations the
  batch touched from the stored history; readers take each station's last rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugecast.functions.columns import finite_or_null
from gaugecast.operators.joins import stored_side
from gaugecast.session import checkpoint_path
from gaugecast.sources.tables import table_path

READING_SCHEMA = (
    "fecha timestamp_ntz, lluvia_mm double, temperatura_C double, impermeabilidad_pct double, "
    "caudal_m3s double, estacion string, ingested_at timestamp_ntz, lote bigint"
)


def reading_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Readings arriving as Parquet files in ``folder`` (optionally only names matching a pattern)."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ---------------------------------------------------------------------------
# Append-only ingestion
# ---------------------------------------------------------------------------


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving readings, unchanged, to a Parquet readings table."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


# ---------------------------------------------------------------------------
# Daily totals from mergeable partials
# ---------------------------------------------------------------------------


def daily_partials(stream: DataFrame) -> DataFrame:
    """Per micro-batch partial totals per (station, day) of cleaned, timed, named readings.

    The fraction rule of cleaning only touches the sealed-ground share, which
    these totals do not use, so each row is cleaned on its own.
    """
    rows = stream.where(F.col("fecha").isNotNull() & F.col("estacion").isNotNull()).select(
        "estacion",
        F.to_date("fecha").alias("day"),
        finite_or_null(F.when(F.col("lluvia_mm") < 0, F.lit(0.0)).otherwise(F.col("lluvia_mm"))).alias("rain"),
        F.when(~F.isnan("caudal_m3s"), F.col("caudal_m3s")).alias("flow"),
    )
    return rows


def start_daily_totals(stream: DataFrame, partials_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append one partial row per (station, day) per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = daily_partials(batch).groupBy("estacion", "day").agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("rain").alias("rain_mm"),
            F.max("flow").alias("max_flow"),
        )
        out = os.path.join(partials_dir, f"batch_id={batch_id}")
        part.write.mode("overwrite").parquet(out)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_daily_totals(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Merge all partials into the current totals."""
    parts = spark.read.parquet(partials_dir)
    return parts.groupBy("estacion", "day").agg(
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("max_flow").alias("max_flow"),
    )


# ---------------------------------------------------------------------------
# Revising jobs: per-station recomputation from stored history
# ---------------------------------------------------------------------------


def start_revising(
    stream: DataFrame,
    store_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    compute: Callable[[DataFrame, float | None], DataFrame],
) -> StreamingQuery:
    """Keep ``compute(history, share_max)`` current for every station a batch touches.

    Each batch is written to ``store_dir/batch_id=N`` (overwrite, so a
    replay rewrites the same rows), then ``compute`` runs over the whole
    stored history of the touched stations.  Its rows and the touched stations
    go to ``output_dir`` under the batch's number; ``read_revised`` takes each
    station's rows from the last batch that touched it, so a station that a late
    reading leaves without rows has none.  ``share_max`` is the table-wide largest
    sealed-ground share, which decides the fraction rule; when a batch moves it
    across 1, every station is recomputed.  ``compute`` must return ``estacion``.
    """
    spark = stream.sparkSession

    def share_max(df: DataFrame) -> float | None:
        row = df.agg(F.max(F.when(~F.isnan("impermeabilidad_pct"), F.col("impermeabilidad_pct"))).alias("m")).first()
        return None if row is None else row["m"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(store_dir, f"batch_id={batch_id}"))
        stored = spark.read.schema(READING_SCHEMA + ", batch_id long").parquet(store_dir)
        before = share_max(stored.where(F.col("batch_id") != batch_id))
        history = stored.drop("batch_id")
        after = share_max(history)
        flipped = (before is None or before <= 1) != (after is None or after <= 1)
        keyed = F.coalesce(F.col("estacion"), F.lit("nan"))
        touched = stored_side((history if flipped else batch).select(keyed.alias("_touched")).distinct())
        relevant = history if flipped else history.join(touched, keyed == touched["_touched"], "left_semi")
        result = compute(relevant, -1.0 if after is None else after)
        result.write.mode("overwrite").parquet(os.path.join(output_dir, "rows", f"batch_id={batch_id}"))
        touched.write.mode("overwrite").parquet(os.path.join(output_dir, "touched", f"batch_id={batch_id}"))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_revised(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current rows of every station."""
    touched = spark.read.parquet(os.path.join(output_dir, "touched"))
    last = touched.groupBy(F.col("_touched").alias("estacion")).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(os.path.join(output_dir, "rows"))
    return rows.join(last, ["estacion", "batch_id"], "left_semi").drop("batch_id")


# ---------------------------------------------------------------------------
# Whole runs over a table read as a stream
# ---------------------------------------------------------------------------


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    return checkpoint_path(spark, f"{name}-{uuid.uuid4().hex}")


def readings_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading table of a tables folder, one file or a folder of them, read as a stream."""
    table = table_path(tables_dir, "gauge_readings")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reading_stream(spark, table)
    return reading_stream(spark, tables_dir, os.path.basename(table))
