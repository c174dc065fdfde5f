"""Model fitting and training jobs: scaling, fixed-penalty fits, penalty search and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast.config import CV_SPLITS, DEFAULT_HORIZON, FEATURES, HOLDOUT_DAYS, LASSO_ALPHAS, RIDGE_ALPHAS
from gaugecast.functions.columns import is_finite, station_key
from gaugecast.operators.features import build_features
from gaugecast.operators.holdout import block_of, block_starts, persistence_forecast, regression_metrics, with_blocks, with_holdout_side
from gaugecast.operators.materialize import materialize, new_shared_folder
from gaugecast.operators.moments import audit_targets
from gaugecast.operators.scoring import current_pooled_model, current_station_models, score_with_models
from gaugecast.operators.series import number_all
from gaugecast.operators.training import (
    SET,
    STATION_GRIDS,
    TIE,
    block_moments,
    cv_means,
    fit_pooled,
    mark_best,
    pooled_cv,
    pooled_fit,
    pooled_fold_scores,
    scale_stats,
    search_stations,
    train_station_models as station_search,
    with_set,
)
from gaugecast.plans.evaluation import test_features, train_features
from gaugecast.sources.registry import publish, publish_trained, read_registry
from gaugecast.sources.tables import read_models, read_readings, read_terms

METADATA_COLUMNS = [
    "model_type", "horizon", "best_alpha", "r2_cv_mean", "rmse_cv_mean", "n_samples", "n_stations", "n_features",
]


def feature_frame(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The feature frame, persisted: training reads it several times."""
    return materialize(build_features(read_readings(spark, tables_dir), horizon))


def standard_scale_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Center and scale of every design column (25 shared plus 4 per station)."""
    return scale_stats(spark, feature_frame(spark, tables_dir))


def fit_ridge_pooled(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Pooled ridge fit of log flow at a fixed penalty, as stored terms."""
    return fit_pooled(spark, feature_frame(spark, tables_dir), "ridge", alpha)


def fit_lasso_pooled(spark: SparkSession, tables_dir: str, alpha: float = 0.001) -> DataFrame:
    """Pooled lasso fit of log flow at a fixed penalty, as stored terms."""
    return fit_pooled(spark, feature_frame(spark, tables_dir), "lasso", alpha)


def cv_scores_pooled_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold expanding cross-validation of every pooled ridge penalty."""
    cv, _ = pooled_cv(spark, feature_frame(spark, tables_dir), "ridge", RIDGE_ALPHAS)
    return cv.select("alpha", "r2_cv_mean", "rmse_cv_mean", "best")


def cv_scores_pooled_lasso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold expanding cross-validation of every pooled lasso penalty."""
    cv, _ = pooled_cv(spark, feature_frame(spark, tables_dir), "lasso", LASSO_ALPHAS)
    return cv.select("alpha", "r2_cv_mean", "rmse_cv_mean", "best")


def train_pooled(
    spark: SparkSession,
    features: DataFrame,
    model_type: str = "ridge",
    horizon: int = DEFAULT_HORIZON,
    alphas: list[float] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Penalty search, then a refit on every feature row: (metadata, terms)."""
    cv, moments = pooled_cv(spark, features, model_type, alphas)
    best = cv.where("best").first()
    if best is None:
        raise ValueError("no penalty could be scored; too few feature rows")
    terms = pooled_fit(spark, moments, model_type, float(best["alpha"]))
    n_samples, n_stations = moments.agg(F.sum("n").cast("long"), F.countDistinct("estacion")).first()
    meta = spark.createDataFrame(
        [(model_type, horizon, float(best["alpha"]), best["r2_cv_mean"], best["rmse_cv_mean"], n_samples, n_stations, 25 + 4 * n_stations)],
        "model_type string, horizon int, best_alpha double, r2_cv_mean double, rmse_cv_mean double, "
        "n_samples long, n_stations long, n_features long",
    )
    return meta, terms


def train_pooled_model(
    spark: SparkSession, tables_dir: str, model_type: str = "ridge", horizon: int = DEFAULT_HORIZON, registry: str | None = None
) -> DataFrame:
    """Train the pooled ridge model, publish it, and report its metadata row.

    Without a ``registry``, a new one takes the model and is removed when the session ends.
    """
    meta, terms = train_pooled(spark, feature_frame(spark, tables_dir, horizon), model_type, horizon)
    publish_pooled(spark, registry or new_shared_folder(spark, "registry"), meta, terms)
    return meta.select(*METADATA_COLUMNS)


def train_pooled_lasso_model(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON, registry: str | None = None) -> DataFrame:
    """Train and publish the pooled lasso model (the retraining service's default) and report its metadata."""
    return train_pooled_model(spark, tables_dir, "lasso", horizon, registry)


def publish_pooled(spark: SparkSession, registry: str, meta: DataFrame, terms: DataFrame) -> None:
    """Make a trained pooled model the registry's current one for its horizon."""
    trained = meta.select(F.lit("pooled").alias("scope"), F.lit(None).cast("string").alias("estacion"), "model_type", F.col("best_alpha").alias("alpha"))
    registry_terms = terms.withColumn("model_station", F.lit(None).cast("string"))
    publish_trained(spark, registry, trained, registry_terms, meta.first()["horizon"])


def retrain_and_score_pooled(spark: SparkSession, tables_dir: str, model_type: str = "ridge", horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Retrain the pooled model on all readings, publish it, and score every complete reading with what was published.

    The registry starts from ``forecast_models`` and ``model_terms``, which stay as they are.
    """
    registry = new_shared_folder(spark, "registry")
    publish(spark, registry, read_models(spark, tables_dir), read_terms(spark, tables_dir))
    features = feature_frame(spark, tables_dir, horizon)
    publish_pooled(spark, registry, *train_pooled(spark, features, model_type, horizon))
    models, terms = read_registry(spark, registry)
    scored = score_with_models(features, current_pooled_model(models, horizon).select("model_id"), terms, [])
    return scored.select("estacion", "pos", "fecha", "model_id", "pred")


def station_names(readings: DataFrame) -> DataFrame:
    return readings.select(station_key("estacion").alias("estacion")).distinct()


def train_station_models(
    spark: SparkSession, tables_dir: str, model_type: str = "ridge", horizon: int = DEFAULT_HORIZON, registry: str | None = None
) -> DataFrame:
    """An independent model per station with its own penalty search, published in ``registry`` or a passing one."""
    readings = read_readings(spark, tables_dir)
    feats = materialize(build_features(readings, horizon, by="estacion"))
    summary, terms = station_search(feats, model_type=model_type, stations=station_names(readings))
    summary = materialize(summary)
    trained = summary.where("status = 'ok'").select(F.lit("station").alias("scope"), "estacion", F.lit(model_type).alias("model_type"), F.col("best_alpha").alias("alpha"))
    publish_trained(spark, registry or new_shared_folder(spark, "registry"), trained, terms, horizon)
    return summary


def choose_station_models(spark: SparkSession, readings: DataFrame, registry: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Train ridge and lasso for each station, publish the type with the lower error, and report both."""
    feats = materialize(build_features(readings, horizon, by="estacion"))
    sizes, best, terms = search_stations(feats, STATION_GRIDS, stations=station_names(readings))
    report = sizes
    for kind in STATION_GRIDS:
        scores = best.where(F.col("model_type") == kind)
        report = report.join(scores.select("estacion", F.col("alpha").alias(f"alpha_{kind}"), F.col("rmse_cv_mean").alias(f"rmse_{kind}")), "estacion", "left")
    chosen = F.when(F.col("rmse_lasso") < F.col("rmse_ridge"), "lasso").when(F.col("rmse_ridge").isNotNull(), "ridge")
    report = materialize(report.withColumn("model_type", chosen))
    alpha = F.when(F.col("model_type") == "lasso", F.col("alpha_lasso")).otherwise(F.col("alpha_ridge"))
    trained = report.where(F.col("model_type").isNotNull()).select(F.lit("station").alias("scope"), "estacion", "model_type", alpha.alias("alpha"))
    wanted = trained.select(F.col("estacion").alias("model_station"), "model_type")
    publish_trained(spark, registry, trained, terms.join(wanted, ["model_station", "model_type"]), horizon)
    return report


def choose_station_model_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the errors of its best ridge and lasso models, and which type was stored."""
    registry = new_shared_folder(spark, "registry")
    return choose_station_models(spark, read_readings(spark, tables_dir), registry).select(
        "estacion", "status", "n_samples", "alpha_ridge", "rmse_ridge", "alpha_lasso", "rmse_lasso", "model_type"
    )


def refit_stations(spark: SparkSession, readings: DataFrame, registry: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Refit each station's ridge model on all its feature rows, publish it, and forecast from its last complete reading."""
    complete = materialize(build_features(readings, horizon, by="estacion", require_target=False))
    summary, terms = station_search(complete.where(F.col("y_target").isNotNull()), stations=station_names(readings), refit=True)
    summary = materialize(summary)
    trained = summary.where(F.col("status") == "ok").select(
        F.lit("station").alias("scope"), "estacion", F.lit("ridge").alias("model_type"), F.col("best_alpha").alias("alpha")
    )
    publish_trained(spark, registry, trained, terms, horizon)
    models, stored = read_registry(spark, registry)
    # Stations that were not trained this time may still have an older model: it gives no forecast here.
    current = current_station_models(models, horizon).join(trained.select("estacion"), "estacion", "left_semi")
    last = complete.groupBy("estacion").agg(F.max(F.struct("pos", "fecha", *FEATURES)).alias("_last")).select("estacion", "_last.*")
    forecasts = score_with_models(last.join(trained.select("estacion"), "estacion", "left_semi"), current, stored, ["estacion"])
    return summary.join(forecasts.select("estacion", "pos", "fecha", "pred"), "estacion", "left")


def refit_stations_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: its refitted model's penalty and the flow expected after its last complete reading."""
    forecasts = refit_stations(spark, read_readings(spark, tables_dir), new_shared_folder(spark, "registry"))
    return forecasts.select("estacion", "status", "n_samples", "best_alpha", "pos", "fecha", "pred")


def backtest_pooled_over_time(spark: SparkSession, tables_dir: str, model_type: str = "ridge", horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Test the pooled model on five periods, each after all it was trained on, next to the persistence forecast."""
    features = feature_frame(spark, tables_dir, horizon)
    audit_targets(features)
    order = ["fecha", "estacion", "pos"]
    total = F.lit(features.count())
    # Only the order is sorted: where each block starts then tells the block of any row.
    numbered = number_all(features.select(*order), order, "_row").withColumn("block", F.when(total >= CV_SPLITS + 1, block_of(F.col("_row"), total)))
    starts = block_starts(with_set(numbered), order, [SET])
    in_blocks = lambda rows: with_blocks(with_set(rows), starts, order, [SET])
    blocks = in_blocks(features)
    moments = block_moments(blocks)
    alphas = RIDGE_ALPHAS if model_type == "ridge" else LASSO_ALPHAS
    scores = materialize(pooled_fold_scores(blocks, moments, model_type, alphas).drop(SET))
    best = mark_best(cv_means(scores, ["alpha"])).where("best").select("alpha")

    fold = (F.col("block") - 1).cast("int").alias("fold")
    per_station = blocks.where(F.col("block").isNotNull()).groupBy("estacion", "block").agg(
        F.count("*").alias("n"), F.min("fecha").alias("first"), F.max("fecha").alias("last")
    )
    # A row per station and block: a station is new to a fold when no earlier block holds it.
    earlier = F.min("block").over(Window.partitionBy("estacion"))
    periods = per_station.withColumn("_unseen", F.when(earlier == F.col("block"), F.col("n")).otherwise(0)).groupBy("block").agg(
        F.sum("n").alias("n_test"), F.min("first").alias("first_fecha"), F.max("last").alias("last_fecha"), F.sum("_unseen").alias("n_unseen")
    )
    n_train = F.sum("n_test").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    periods = periods.withColumn("n_train", n_train).where("block >= 1").withColumn("fold", fold)

    naive = in_blocks(persistence_forecast(features, horizon)).where("block >= 1").select(fold, "real", "pred")
    error = F.col("real") - F.col("pred")
    baseline = naive.groupBy("fold").agg(F.count("*").alias("n_baseline"), F.sqrt(F.avg(error * error)).alias("rmse_baseline"))
    return (
        periods.join(scores.join(F.broadcast(best), "alpha"), "fold")
        .join(baseline, "fold", "left")
        .select(
            "fold", "alpha", "n_train", "n_test", "first_fecha", "last_fecha", "n_unseen", "r2", "rmse",
            F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"), "rmse_baseline",
        )
    )


def holdout_fit_and_evaluate(spark: SparkSession, tables_dir: str, days: int = HOLDOUT_DAYS, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Fit the pooled ridge on data before each station's cut and score the holdout window."""
    readings = read_readings(spark, tables_dir)
    train = materialize(train_features(readings, horizon, days))
    cv, moments = pooled_cv(spark, train, "ridge", RIDGE_ALPHAS)
    best = cv.where("best").first()
    if best is None:
        raise ValueError("no penalty could be scored on the training side")
    alpha = float(best["alpha"])
    terms = pooled_fit(spark, moments, "ridge", alpha).withColumn("model_id", F.lit(0).cast("long"))
    test = test_features(readings, horizon, days)
    model = spark.createDataFrame([(0,)], "model_id long")
    scored = score_with_models(test, model, terms, [])
    m = regression_metrics(scored.withColumnRenamed("y_target", "real"))
    return m.select(F.lit(alpha).alias("alpha"), "n", "r2", "rmse")


def promote_better_models(spark: SparkSession, readings: DataFrame, registry: str, days: int = HOLDOUT_DAYS, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Retrain each station without its last ``days`` and publish the model only where it forecasts those days better.

    The registry's current model of a station stays unless the new one's error is lower; a station without one takes
    the new model.  ``status`` is 'no_test' without feature rows in the last days, 'too_short' or 'bad_target' for a
    station that cannot be trained or tested, else 'ok'.
    """
    sides = materialize(with_holdout_side(readings.withColumn("estacion", station_key("estacion")), days))
    train, test = (materialize(build_features(sides.where(F.col("side") == side).drop("cut", "side"), horizon, by="estacion")) for side in ("train", "test"))
    summary, terms = station_search(train, stations=station_names(readings), refit=True)
    fitted = materialize(summary.where("status = 'ok'").select("estacion", F.monotonically_increasing_id().alias("model_id")))
    new_terms = terms.join(fitted.select(F.col("estacion").alias("model_station"), "model_id"), "model_station")
    models, stored = read_registry(spark, registry)
    current = materialize(current_station_models(models, horizon))

    squares = lambda scored: scored.groupBy("estacion").agg(F.sqrt(F.avg((F.col("y_target") - F.col("pred")) ** 2)).alias("rmse"))
    new = squares(score_with_models(test, fitted, new_terms, ["estacion"])).withColumnRenamed("rmse", "rmse_new")
    old = squares(score_with_models(test, current, stored, ["estacion"])).withColumnRenamed("rmse", "rmse_old")
    bad = ~is_finite("y_target") | (F.col("y_target") <= -1)
    tested = test.groupBy("estacion").agg(F.count("*").alias("n"), F.max(bad).alias("bad_test"))
    report = summary.withColumnRenamed("status", "trained").join(tested, "estacion", "left").join(current, "estacion", "left").join(new, "estacion", "left").join(old, "estacion", "left")
    status = F.when(F.col("n").isNull(), "no_test").when(F.col("trained") == "too_short", "too_short").when((F.col("trained") == "bad_target") | F.col("bad_test"), "bad_target").otherwise("ok")
    report = report.withColumn("status", status)
    # Errors that are equal but for rounding do not replace a model.
    better = F.col("rmse_old").isNull() | (F.col("rmse_new") < F.col("rmse_old") * (1 - TIE))
    usable = F.col("status") == "ok"
    report = materialize(report.select(
        "estacion", "status", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "model_id",
        *[F.when(usable, F.col(c)).alias(c) for c in ("best_alpha", "rmse_new", "rmse_old")], F.coalesce(usable & better, F.lit(False)).alias("promoted"),
    ))
    trained = report.where("promoted").select(F.lit("station").alias("scope"), "estacion", F.lit("ridge").alias("model_type"), F.col("best_alpha").alias("alpha"))
    publish_trained(spark, registry, trained, terms, horizon)
    return report


def promote_station_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the holdout errors of its retrained and its stored model, and whether the new one was published."""
    registry = new_shared_folder(spark, "registry")
    publish(spark, registry, read_models(spark, tables_dir), read_terms(spark, tables_dir))
    return promote_better_models(spark, read_readings(spark, tables_dir), registry)
