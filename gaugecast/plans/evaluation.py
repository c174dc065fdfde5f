"""Scoring with stored models, holdout evaluation, the persistence baseline and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gaugecast.operators.materialize import materialize
from gaugecast.config import DEFAULT_HORIZON, FEATURES, HOLDOUT_DAYS, MAX_HORIZON, STATION_TERMS
from gaugecast.functions.columns import folder_label, station_key, three_decimals
from gaugecast.functions.columns import is_finite
from gaugecast.operators.features import FEATURE_FRAME_COLUMNS, build_features
from gaugecast.operators.joins import stored_side
from gaugecast.operators.lead_times import naive_errors
from gaugecast.operators.holdout import (
    holdout_cuts,
    metrics_by_station,
    persistence_forecast as persistence,
    regression_metrics,
    with_holdout_side,
)
from gaugecast.operators.scoring import (
    current_pooled_model,
    current_station_models,
    latest_active,
    score_with_models,
)
from gaugecast.operators.series import number_all
from gaugecast.sources.tables import read_models, read_readings, read_terms

POOLED_HORIZON = DEFAULT_HORIZON


# ---------------------------------------------------------------------------
# Registry
# ---------------------------------------------------------------------------


def latest_active_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model scoring must use per scope, station, type and horizon, with conflict counts."""
    models = read_models(spark, tables_dir)
    return latest_active(models, ["scope", "estacion", "model_type", "horizon"])


LATEST_ACTIVE_MODELS_SQL = """
WITH a AS (SELECT * FROM forecast_models WHERE status = 'active'),
pick AS (SELECT scope, estacion, model_type, horizon,
                arg_max(model_id, (trained_at, model_id)) AS model_id,
                arg_max(trained_at, (trained_at, model_id)) AS trained_at,
                arg_max(alpha, (trained_at, model_id)) AS alpha,
                count(*) AS n_active
         FROM a GROUP BY ALL),
v AS (SELECT scope, estacion, model_type, horizon, count(*) AS n_versions FROM forecast_models GROUP BY ALL)
SELECT p.scope, p.estacion, p.model_type, p.horizon, model_id, trained_at, alpha, n_active, n_versions
FROM pick p JOIN v ON p.scope = v.scope AND p.estacion IS NOT DISTINCT FROM v.estacion
  AND p.model_type = v.model_type AND p.horizon = v.horizon
"""


def model_term_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored model: missing required terms, incomplete stations and foreign terms."""
    models = read_models(spark, tables_dir)
    terms = read_terms(spark, tables_dir)
    required = ["intercept"] + FEATURES
    present = terms.where(F.col("estacion").isNull()).groupBy("model_id").agg(
        F.collect_set("term").alias("_shared")
    )
    per_station = (
        terms.where(F.col("estacion").isNotNull())
        .groupBy("model_id", "estacion")
        .agg(F.collect_set("term").alias("_st"))
        .withColumn(
            "_incomplete",
            F.size(F.array_except(F.array(*[F.lit(t) for t in STATION_TERMS]), F.col("_st"))) > 0,
        )
        .groupBy("model_id")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.sum(F.col("_incomplete").cast("long")).alias("incomplete_stations"),
        )
    )
    counts = terms.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_terms"))
    foreign = (
        terms.alias("t")
        .join(models.select("model_id", "scope", F.col("estacion").alias("_own")), "model_id")
        .where((F.col("scope") == "station") & F.col("t.estacion").isNotNull() & ~F.col("t.estacion").eqNullSafe(F.col("_own")))
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("foreign_terms"))
    )
    req = F.array(*[F.lit(t) for t in required])
    out = (
        models.select("model_id", "scope")
        .join(counts, "model_id", "left")
        .join(present, "model_id", "left")
        .join(per_station, "model_id", "left")
        .join(foreign, "model_id", "left")
        .select(
            "model_id",
            "scope",
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
            F.filter(req, lambda t: ~F.coalesce(F.array_contains(F.col("_shared"), t), F.lit(False))).alias("missing"),
            F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
            F.coalesce("incomplete_stations", F.lit(0)).cast("long").alias("incomplete_stations"),
            F.coalesce("foreign_terms", F.lit(0)).cast("long").alias("foreign_terms"),
        )
    )
    usable = (F.size("missing") == 0) & (F.col("incomplete_stations") == 0) & (F.col("foreign_terms") == 0)
    return out.withColumn("usable", usable)


def save_station_models(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Each station's current model with its folder label and label collisions."""
    models = read_models(spark, tables_dir)
    terms = read_terms(spark, tables_dir)
    current = current_station_models(models, horizon)
    n_terms = terms.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_terms"))
    labelled = current.withColumn("label", folder_label("estacion"))
    # One row per exported station, so the window spans stations, not readings.
    same_label = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labelled.join(n_terms, "model_id", "left").select(
        "estacion",
        "model_id",
        "label",
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        (same_label > 1).alias("collision"),
    )


SAVE_STATION_MODELS_SQL = """
WITH a AS (SELECT * FROM forecast_models WHERE scope = 'station' AND status = 'active' AND horizon = 3),
c AS (SELECT estacion, arg_max(model_id, (trained_at, model_id)) AS model_id FROM a GROUP BY estacion),
l AS (SELECT *, replace(replace(estacion, ' ', '_'), '/', '_') AS label FROM c),
n AS (SELECT model_id, count(*) AS n_terms FROM model_terms GROUP BY model_id)
SELECT l.estacion, l.model_id, l.label, coalesce(n.n_terms, 0) AS n_terms,
       count(*) OVER (PARTITION BY l.label) > 1 AS collision
FROM l LEFT JOIN n USING (model_id)
"""


# ---------------------------------------------------------------------------
# Bulk scoring
# ---------------------------------------------------------------------------


def pooled_model_row(spark: SparkSession, tables_dir: str, horizon: int = POOLED_HORIZON) -> DataFrame:
    return current_pooled_model(read_models(spark, tables_dir), horizon).select("model_id")


def score_pooled(spark: SparkSession, tables_dir: str, features: DataFrame, horizon: int = POOLED_HORIZON) -> DataFrame:
    return score_with_models(features, pooled_model_row(spark, tables_dir, horizon), read_terms(spark, tables_dir), [])


def score_readings_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete reading scored with the current pooled model."""
    feats = build_features(read_readings(spark, tables_dir), POOLED_HORIZON)
    return score_pooled(spark, tables_dir, feats).select("estacion", "pos", "fecha", "model_id", "pred")


def score_by_station(spark: SparkSession, tables_dir: str, readings: DataFrame, current: DataFrame, horizon: int) -> DataFrame:
    feats = build_features(readings, horizon, by="estacion")
    scored = score_with_models(feats, current, read_terms(spark, tables_dir), ["estacion"])
    return scored.select("estacion", "pos", "fecha", "model_id", "pred")


def score_readings_by_station(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Every complete reading scored with its own station's current model (null when none)."""
    current = current_station_models(read_models(spark, tables_dir), horizon)
    return score_by_station(spark, tables_dir, read_readings(spark, tables_dir), current, horizon)


def stations_without_model(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Stations with feature rows but no current station model (reported, not fatal)."""
    current = current_station_models(read_models(spark, tables_dir), horizon)
    # Features never cross stations, so those with a model, which hold most readings, can be left out before any are built.
    keyed = read_readings(spark, tables_dir).withColumn("estacion", station_key("estacion"))
    unserved = keyed.join(stored_side(current.select("estacion")), "estacion", "left_anti")
    scored = score_by_station(spark, tables_dir, unserved, current, horizon)
    return scored.where(F.col("model_id").isNull()).groupBy("estacion").agg(F.count(F.lit(1)).alias("n_rows"))


def forecast_next_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the flow one horizon beyond its latest complete reading."""
    feats = build_features(read_readings(spark, tables_dir), POOLED_HORIZON, require_target=False)
    last = feats.groupBy("estacion").agg(F.max(F.struct("pos", *[c for c in FEATURE_FRAME_COLUMNS if c not in ("estacion", "pos")])).alias("_r"))
    rows = last.select("estacion", "_r.*")
    return score_pooled(spark, tables_dir, rows).select("estacion", "pos", "fecha", "model_id", "pred")


# ---------------------------------------------------------------------------
# Holdout evaluation
# ---------------------------------------------------------------------------


def _split(readings: DataFrame, days: int) -> DataFrame:
    keyed = readings.withColumn("estacion", station_key("estacion"))
    return with_holdout_side(keyed, days)


def test_features(readings: DataFrame, horizon: int, days: int = HOLDOUT_DAYS, by: str | None = None) -> DataFrame:
    """Features built on each station's test rows alone (windows restart at the cut)."""
    test = _split(readings, days).where(F.col("side") == "test").drop("cut", "side")
    return build_features(test, horizon, by=by)


def train_features(readings: DataFrame, horizon: int, days: int = HOLDOUT_DAYS) -> DataFrame:
    train = _split(readings, days).where(F.col("side") == "train").drop("cut", "side")
    return build_features(train, horizon)


def evaluate_holdout_pooled(spark: SparkSession, tables_dir: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Pooled-model predictions on each station's final test window."""
    return evaluate_holdout(
        read_readings(spark, tables_dir), read_models(spark, tables_dir), read_terms(spark, tables_dir), days
    )


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall holdout n, r2 and rmse of the pooled model."""
    return regression_metrics(evaluate_holdout_pooled(spark, tables_dir))


def holdout_metrics_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station holdout n, r2 and rmse of the pooled model."""
    return metrics_by_station(evaluate_holdout_pooled(spark, tables_dir))


def holdout_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked by pooled holdout r2, best first, null last."""
    m = holdout_metrics_by_station(spark, tables_dir)
    # One row per station: the ranking window spans stations, not readings.
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("estacion"))
    return m.select(F.row_number().over(w).cast("int").alias("rank"), "estacion", "n", "r2", "rmse")


def holdout_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted holdout flow in long form, per station in time order."""
    ev = evaluate_holdout_pooled(spark, tables_dir)
    long = ev.select(
        "estacion",
        "pos",
        "fecha",
        F.explode(
            F.array(
                F.struct(F.lit("real").alias("series"), F.col("real").alias("value")),
                F.struct(F.lit("pred").alias("series"), F.col("pred").alias("value")),
            )
        ).alias("s"),
    )
    return long.select("estacion", "pos", "fecha", "s.series", "s.value")


def holdout_scatter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-versus-predicted pairs with the overall r2 and rmse attached."""
    ev = evaluate_holdout_pooled(spark, tables_dir)
    overall = regression_metrics(ev).select("r2", "rmse")
    return ev.crossJoin(F.broadcast(overall)).select(
        "estacion",
        "pos",
        "real",
        "pred",
        "r2",
        "rmse",
        three_decimals("r2").alias("r2_label"),
        three_decimals("rmse").alias("rmse_label"),
    )


def evaluate_holdout_warm_start(spark: SparkSession, tables_dir: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Pooled holdout scores with features built over the whole history."""
    readings = read_readings(spark, tables_dir)
    feats = build_features(readings, POOLED_HORIZON)
    cuts = stored_side(holdout_cuts(readings.withColumn("estacion", station_key("estacion")), days))
    kept = feats.join(cuts, "estacion").where(F.col("fecha") > F.col("cut")).drop("cut")
    scored = score_pooled(spark, tables_dir, kept)
    return scored.select("estacion", "pos", "fecha", F.col("y_target").alias("real"), "pred")


def evaluate_holdout_by_station(spark: SparkSession, tables_dir: str, days: int = HOLDOUT_DAYS, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Each station's own model on its final test window: n, r2 and rmse."""
    readings = read_readings(spark, tables_dir)
    feats = test_features(readings, horizon, days, by="estacion")
    current = current_station_models(read_models(spark, tables_dir), horizon)
    scored = score_with_models(feats, current, read_terms(spark, tables_dir), ["estacion"])
    models = scored.groupBy("estacion").agg(F.first("model_id", ignorenulls=True).alias("model_id"))
    metrics = metrics_by_station(scored.withColumnRenamed("y_target", "real").where(F.col("pred").isNotNull()))
    counts = scored.groupBy("estacion").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(models, "estacion")
        .join(metrics.drop("n"), "estacion", "left")
        .select("estacion", "model_id", "n", "r2", "rmse")
    )


def baseline_rows(readings: DataFrame, horizon: int = DEFAULT_HORIZON, days: int = HOLDOUT_DAYS) -> DataFrame:
    return persistence(materialize(test_features(readings, horizon, days)), horizon)


def persistence_forecast(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Naive forecast: the target of the feature row ``horizon`` rows earlier."""
    feats = materialize(build_features(read_readings(spark, tables_dir), horizon))
    return persistence(feats, horizon)


def baseline_holdout_metrics(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Overall accuracy of the persistence forecast over the holdout windows."""
    m = regression_metrics(baseline_rows(read_readings(spark, tables_dir), horizon))
    return m.select(F.lit(horizon).cast("int").alias("horizon"), "n", "r2", "rmse")


def baseline_holdout_by_station(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per-station accuracy of the persistence forecast over the holdout windows."""
    return metrics_by_station(baseline_rows(read_readings(spark, tables_dir), horizon))


def baseline_by_horizon(spark: SparkSession, tables_dir: str, max_horizon: int = MAX_HORIZON) -> DataFrame:
    """Persistence accuracy over all stations for every horizon 1..max_horizon that has forecasts."""
    horizons = list(range(1, max_horizon + 1))
    errors = naive_errors(read_readings(spark, tables_dir), horizons)
    return errors.where("n_naive > 0").select("horizon", F.col("n_naive").alias("n"), F.col("r2_naive").alias("r2"), F.col("rmse_naive").alias("rmse"))


def compare_models_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: holdout rmse of the pooled model, its own model and the baseline."""
    pooled = holdout_metrics_by_station(spark, tables_dir).select(
        "estacion", F.col("n").alias("n_pooled"), F.col("rmse").alias("rmse_pooled")
    )
    own = evaluate_holdout_by_station(spark, tables_dir).select("estacion", F.col("rmse").alias("rmse_station"))
    base = baseline_holdout_by_station(spark, tables_dir).select(
        "estacion", F.col("n").alias("n_baseline"), F.col("rmse").alias("rmse_baseline")
    )
    joined = pooled.join(own, "estacion", "full").join(base, "estacion", "full")
    candidates = F.array(
        F.struct(F.col("rmse_pooled").alias("r"), F.lit(0).alias("o"), F.lit("pooled").alias("name")),
        F.struct(F.col("rmse_station").alias("r"), F.lit(1).alias("o"), F.lit("station").alias("name")),
        F.struct(F.col("rmse_baseline").alias("r"), F.lit(2).alias("o"), F.lit("baseline").alias("name")),
    )
    present = F.filter(candidates, lambda c: c["r"].isNotNull())
    best = F.when(F.size(present) > 0, F.array_min(present)["name"])
    return joined.select("estacion", "n_pooled", "rmse_pooled", "rmse_station", "n_baseline", "rmse_baseline", best.alias("best"))


def flow_thresholds(readings: DataFrame, share: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per station, the smallest finite flow before the holdout window that ``share`` of such flows do not exceed."""
    train = _split(readings, days).where((F.col("side") == "train") & is_finite("caudal_m3s"))
    ranked = number_all(train.select("estacion", "caudal_m3s", "fecha", "ingested_at", "lote"), ["estacion", "caudal_m3s", "fecha", "ingested_at", "lote"], "_row")
    spans = ranked.groupBy("estacion").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    # The share is a decimal, so that 0.99 of 100 flows are exactly 99.
    chosen = spans.select("estacion", (F.col("_first") + F.ceil(F.lit(Decimal(share)) * F.col("_n")) - 1).cast("long").alias("_row"))
    return ranked.join(stored_side(chosen), ["estacion", "_row"]).select("estacion", F.col("caudal_m3s").alias("threshold"))


def evaluate_flood_warnings(spark: SparkSession, tables_dir: str, share: str = "0.99") -> DataFrame:
    """Per station: how often the pooled model's holdout forecasts warn of flows above the station's threshold."""
    forecasts = evaluate_holdout_pooled(spark, tables_dir)
    thresholds = stored_side(flow_thresholds(read_readings(spark, tables_dir), share))
    event, warning = F.col("real") > F.col("threshold"), F.col("pred") > F.col("threshold")
    counts = {"hits": event & warning, "misses": event & ~warning, "false_alarms": ~event & warning}
    per_station = forecasts.join(thresholds, "estacion", "left").groupBy("estacion").agg(
        F.first("threshold").alias("threshold"),
        F.count("*").alias("n"),
        # Without a threshold every condition is null, and so is its sum.
        *[F.sum(condition.cast("long")).alias(name) for name, condition in counts.items()],
    )
    return per_station.withColumns(
        {
            "hit_rate": F.try_divide("hits", F.col("hits") + F.col("misses")),
            "false_alarm_ratio": F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")),
        }
    )


# ---------------------------------------------------------------------------
# Holdout report files
# ---------------------------------------------------------------------------

#: Headed CSV that keeps spaces, quotes and backslashes of station names.
CSV_AS_IS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
PREDICTION_SCHEMA = "estacion string, pos bigint, fecha timestamp_ntz, real double, pred double"
STATION_METRIC_SCHEMA = "estacion string, n bigint, r2 double, rmse double"


def evaluate_holdout(
    readings: DataFrame,
    models: DataFrame,
    terms: DataFrame,
    days: int = HOLDOUT_DAYS,
    horizon: int = POOLED_HORIZON,
) -> DataFrame:
    """Pooled-model holdout predictions from any readings, model registry and terms."""
    feats = test_features(readings, horizon, days)
    model = current_pooled_model(models, horizon).select("model_id")
    scored = score_with_models(feats, model, terms, [])
    return scored.select("estacion", "pos", "fecha", F.col("y_target").alias("real"), "pred")


def write_holdout_report(
    predictions: DataFrame,
    baseline: DataFrame,
    out_dir: str,
    horizon: int = POOLED_HORIZON,
) -> None:
    """Write the holdout report files.

    predictions.csv: headed CSV of the predictions in station and position
    order; metrics.json: overall r2 and rmse; metrics_by_station.csv: per
    station in station order; baseline.json: persistence r2, rmse and horizon.
    """
    import os

    (
        predictions.orderBy("estacion", "pos")
        .write.mode("overwrite")
        .options(**CSV_AS_IS)
        .csv(os.path.join(out_dir, "predictions.csv"))
    )
    regression_metrics(predictions).select("n", "r2", "rmse").write.mode("overwrite").option(
        "ignoreNullFields", False
    ).json(os.path.join(out_dir, "metrics.json"))
    (
        metrics_by_station(predictions)
        .orderBy("estacion")
        .write.mode("overwrite")
        .options(**CSV_AS_IS)
        .csv(os.path.join(out_dir, "metrics_by_station.csv"))
    )
    regression_metrics(baseline).select(F.lit(horizon).alias("horizon"), "n", "r2", "rmse").write.mode(
        "overwrite"
    ).option("ignoreNullFields", False).json(os.path.join(out_dir, "baseline.json"))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).options(**CSV_AS_IS).csv(path)


def report_holdout(spark: SparkSession, tables_dir: str, out_dir: str, days: int = HOLDOUT_DAYS) -> None:
    """Evaluate the stored pooled model on the holdout windows and write the report files."""
    readings = read_readings(spark, tables_dir)
    preds = materialize(evaluate_holdout(readings, read_models(spark, tables_dir), read_terms(spark, tables_dir), days))
    write_holdout_report(preds, baseline_rows(readings, POOLED_HORIZON, days), out_dir)


def write_station_holdout_metrics(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Per-station metrics of each station's own model, as a headed CSV in station order."""
    (
        evaluate_holdout_by_station(spark, tables_dir)
        .orderBy("estacion")
        .write.mode("overwrite")
        .options(**CSV_AS_IS)
        .csv(out_path)
    )


def export_station_models(spark: SparkSession, tables_dir: str, out_dir: str, horizon: int = DEFAULT_HORIZON) -> None:
    """Write each station's current model under its own folder.

    Folders are Parquet partitions keyed by the exact station name, so two
    stations whose labels collide still land in separate folders; the label
    and collision flag travel in the metadata.
    """
    import os

    report = save_station_models(spark, tables_dir, horizon)
    terms = read_terms(spark, tables_dir).join(report.select("model_id", F.col("estacion").alias("station")), "model_id")
    terms.write.mode("overwrite").partitionBy("station").parquet(os.path.join(out_dir, "terms"))
    named = report.withColumn("station", F.col("estacion"))
    named.write.mode("overwrite").partitionBy("station").parquet(os.path.join(out_dir, "metadata"))


def load_station_models(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(metadata, terms) of exported station models; ``station`` names each term's model."""
    import os

    def stored(name: str) -> DataFrame:
        folder = os.path.join(out_dir, name)
        found = spark.read.parquet(folder).schema
        # Folder names are station names, also where they look like numbers.
        text = StructType([StructField(f.name, StringType()) if f.name == "station" else f for f in found])
        return spark.read.schema(text).parquet(folder)

    return stored("metadata"), stored("terms")
