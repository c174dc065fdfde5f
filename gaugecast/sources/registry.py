"""Stored models as a series of published versions of one folder.

``registry/version=N`` holds ``models`` (a row for every model, as of that version), ``terms`` (only the terms that
the version added) and an empty file ``published``, which is written last.  Readers go by that file: they see a new
model with its registry row and all its terms, or nothing of it, also when a publisher stops half way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MODEL_SCHEMA = (
    "model_id long, scope string, estacion string, model_type string, horizon int, alpha double, "
    "trained_at timestamp_ntz, status string"
)
MODEL_TERM_SCHEMA = "model_id long, term string, estacion string, center double, scale double, coef double"
MODEL_COLUMNS = ["model_id", "scope", "estacion", "model_type", "horizon", "alpha", "trained_at", "status"]
TERM_COLUMNS = ["model_id", "term", "estacion", "center", "scale", "coef"]


def _opened(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, registry: str) -> dict[int, bool]:
    """Every version number with a folder, and whether it was published."""
    files, path = _opened(spark, registry)
    if not files.exists(path):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path)]
    numbers = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return {n: files.exists(_opened(spark, f"{registry}/version={n}/published")[1]) for n in numbers}


def read_registry(spark: SparkSession, registry: str) -> tuple[DataFrame, DataFrame]:
    """(models, terms) of the latest published version; both empty when there is none."""
    published = sorted(n for n, done in _versions(spark, registry).items() if done)
    if not published:
        return spark.createDataFrame([], MODEL_SCHEMA), spark.createDataFrame([], MODEL_TERM_SCHEMA)
    models = spark.read.schema(MODEL_SCHEMA).parquet(f"{registry}/version={published[-1]}/models")
    terms = spark.read.schema(MODEL_TERM_SCHEMA).parquet(*[f"{registry}/version={n}/terms" for n in published])
    return models, terms


def publish(spark: SparkSession, registry: str, models: DataFrame, new_terms: DataFrame) -> None:
    """Write the next version.  Of two publishers at the same time one fails and changes nothing."""
    folder = f"{registry}/version={max(_versions(spark, registry), default=0) + 1}"
    models.select(*MODEL_COLUMNS).write.parquet(f"{folder}/models")
    new_terms.select(*TERM_COLUMNS).write.parquet(f"{folder}/terms")
    files, marker = _opened(spark, f"{folder}/published")
    files.create(marker, False).close()


def publish_trained(spark: SparkSession, registry: str, trained: DataFrame, terms: DataFrame, horizon: int | None = None) -> None:
    """Publish newly trained models as the current ones of their scope, station and horizon.

    ``trained`` has a row per model (scope, estacion, model_type, alpha; estacion null for the pooled model) and
    ``terms`` names each term's model in ``model_station``.  All are for ``horizon``, or ``trained`` has a column
    horizon and ``terms`` a column model_horizon.  Ids go on from the largest in use, by horizon and station name.
    Active models that a new one replaces, of whatever type, are retired; all others stay as they are.
    """
    if horizon is not None:
        trained, terms = trained.withColumn("horizon", F.lit(horizon)), terms.withColumn("model_horizon", F.lit(horizon))
    models, stored_terms = read_registry(spark, registry)
    largest = models.select("model_id").union(stored_terms.select("model_id")).agg(F.max("model_id")).first()[0] or 0
    latest = models.agg(F.max("trained_at")).first()[0]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    trained_at = max(now, latest + dt.timedelta(microseconds=1)) if latest else now
    # A row per trained model, so the window over all of them spans stations, not readings.
    number = F.row_number().over(Window.orderBy("horizon", F.col("estacion").asc_nulls_first()))
    new = trained.select(
        (F.lit(largest) + number).cast("long").alias("model_id"), "scope", "estacion", "model_type",
        F.col("horizon").cast("int").alias("horizon"), "alpha",
        F.lit(trained_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("trained_at"), F.lit("active").alias("status"),
    )
    old, replacing = models.alias("old"), new.select("scope", "estacion", "horizon", F.lit(True).alias("replaced")).alias("new")
    same = (F.col("old.scope") == F.col("new.scope")) & F.col("old.estacion").eqNullSafe(F.col("new.estacion")) & (F.col("old.horizon") == F.col("new.horizon"))
    retired = F.col("replaced") & (F.col("old.status") == "active")
    kept = old.join(replacing, same, "left").select(
        *[F.col(f"old.{c}") for c in MODEL_COLUMNS if c != "status"],
        F.when(retired, "retired").otherwise(F.col("old.status")).alias("status"),
    )
    ids = new.select("model_id", F.col("estacion").alias("_station"), F.col("horizon").alias("_horizon"))
    new_terms = terms.join(ids, F.col("model_station").eqNullSafe(F.col("_station")) & (F.col("model_horizon") == F.col("_horizon")))
    publish(spark, registry, kept.unionByName(new), new_terms)
