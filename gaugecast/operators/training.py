"""Cross-validated training of pooled and per-station flow models.

Work split:

* Moments per (data set, station, block) come from one aggregation over the rows.
* Each fold of each pooled model, and each station's whole search, is a grouped
  map over moment rows, whose number depends on the stations, not on the readings.
* Held-out rows are scored in joins with the fitted coefficients.

Nothing that grows with stations or data sets passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.config import (
    CV_SPLITS,
    FEATURES,
    LASSO_ALPHAS,
    RIDGE_ALPHAS,
    STATION_FEATURES,
    STATION_RIDGE_ALPHAS,
)
from gaugecast.functions.columns import is_finite
from gaugecast.operators.holdout import block_starts, pooled_blocks, station_blocks, with_blocks
from gaugecast.operators.joins import stored_side
from gaugecast.operators.linear import Design, arrow_system, effective, intercept, lasso_arrow, ridge_arrow
from gaugecast.operators.materialize import materialize
from gaugecast.operators.moments import (
    Moments,
    audit_targets,
    moment_frame,
    station_moments,
)

TERM_SCHEMA = "term string, estacion string, center double, scale double, coef double"
STATION_GRIDS = {"ridge": STATION_RIDGE_ALPHAS, "lasso": LASSO_ALPHAS}
#: Mean errors that differ by less, relative to the lowest, count as equal.
TIE = 1e-9


# ---------------------------------------------------------------------------
# Fitting one design
# ---------------------------------------------------------------------------


def fit_path(per_station: dict[str, Moments], model_type: str, alphas: list[float]) -> tuple[Design, dict[float, np.ndarray]]:
    """Design columns and coefficients of the pooled model for every penalty."""
    if model_type == "ridge":
        return ridge_arrow(per_station, alphas)
    if model_type != "lasso":
        raise ValueError(f"unknown model type {model_type!r}; expected 'ridge' or 'lasso'")
    design, system = arrow_system(per_station)
    out: dict[float, np.ndarray] = {}
    start = None
    for a in sorted(alphas, reverse=True):
        out[a] = start = lasso_arrow(design, system, a, start)
    return design, out


def term_rows(design: Design, coef: np.ndarray) -> list[tuple]:
    """Stored form of a fit: one row per design column plus the intercept."""
    rows = [("intercept", None, None, None, intercept(design, coef))]
    for (term, station), c, s, b in zip(design.terms, design.center, design.scale, coef):
        rows.append((term, station, float(c), float(s), float(b)))
    return rows


def scoring_rows(design: Design, coef: np.ndarray) -> tuple[float, list[float], dict[str, list[float]]]:
    """Raw-scale coefficients: constant, 25 shared, and 4 per station (3 features, indicator)."""
    const, beta = effective(design, coef)
    nf = len(FEATURES)
    shared = [float(x) for x in beta[:nf]]
    per_station = {
        s: [float(x) for x in beta[nf + 4 * k : nf + 4 * k + 4]] for k, s in enumerate(design.stations)
    }
    return const, shared, per_station


# ---------------------------------------------------------------------------
# Scoring expressions
# ---------------------------------------------------------------------------


def linear_log_prediction(const: str = "const", shared: str = "beta", station: str = "sbeta") -> Column:
    """const + sum(beta_j * x_j) + own-station terms (zero when the station has none)."""
    total = F.col(const)
    for j, c in enumerate(FEATURES):
        total = total + F.col(shared)[j] * F.col(c)
    own = F.lit(0.0)
    for k, c in enumerate(STATION_FEATURES):
        own = own + F.col(station)[k] * F.col(c)
    own = own + F.col(station)[len(STATION_FEATURES)]
    return total + F.coalesce(own, F.lit(0.0))


def fold_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and fold: rmse and the cross-validation r2 rule.

    r2 is 1 - SSres/SStot; with constant test targets it is 1 for a perfect
    fit and 0 otherwise; it is null with fewer than 2 test rows.
    """
    err = F.col("real") - F.col("pred")
    agg = scored.groupBy(*keys, "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("ss_res"),
        (F.var_pop("real") * F.count(F.lit(1))).alias("ss_tot"),
        (F.max("real") == F.min("real")).alias("constant"),
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("constant") | (F.col("ss_tot") <= 0), F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("ss_res") / F.col("ss_tot"))
    )
    return agg.select(*keys, "fold", r2.alias("r2"), F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse"))


def cv_means(folds: DataFrame, keys: list[str], splits: int = CV_SPLITS) -> DataFrame:
    """Unweighted means over folds; null when any fold score is null or a fold is missing."""
    return folds.groupBy(*keys).agg(
        F.when((F.count("r2") == splits), F.avg("r2")).alias("r2_cv_mean"),
        F.when((F.count("rmse") == splits), F.avg("rmse")).alias("rmse_cv_mean"),
    )


def mark_best(cv: DataFrame, by: list[str] | None = None) -> DataFrame:
    """best is true for the lowest mean rmse; means within ``TIE`` of it tie, and the smallest alpha wins."""
    by = by or []
    scored = cv.where(F.col("rmse_cv_mean").isNotNull()).groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("alpha", "rmse_cv_mean"))).alias("_scores"),
        F.min("rmse_cv_mean").alias("_lowest"),
    )
    tied = F.filter("_scores", lambda s: s["rmse_cv_mean"] <= F.col("_lowest") * F.lit(1.0 + TIE))
    best = scored.select(*by, F.get(tied, F.lit(0))["alpha"].alias("_best"))
    joined = cv.join(best, by, "left") if by else cv.crossJoin(F.broadcast(best))
    return joined.withColumn("best", F.coalesce(F.col("alpha") == F.col("_best"), F.lit(False))).drop("_best")


# ---------------------------------------------------------------------------
# Pooled models, one for each data set
# ---------------------------------------------------------------------------

#: Names the data set that a feature row belongs to; absent where there is only one.
SET = "data_set"
FOLD_FIT_SCHEMA = f"{SET} string, fold int, estacion string, coefs array<array<double>>"


def with_set(features: DataFrame) -> DataFrame:
    return features if SET in features.columns else features.withColumn(SET, F.lit(""))


def block_moments(blocks: DataFrame) -> DataFrame:
    """Stored moments per (data set, station, block) of rows that carry a fold block."""
    return materialize(moment_frame(with_set(blocks).where(F.col("block").isNotNull()), [SET, "estacion", "block"]))


def fit_folds(model_type: str, alphas: list[float]):
    """Grouped map over one training set's moments: raw-scale coefficients, a list per penalty.

    The row without a station holds the constant and the 25 shared coefficients,
    a station's row its three interactions and its indicator.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        design, fits = fit_path(station_moments(pdf), model_type, alphas)
        rows = [scoring_rows(design, fits[a]) for a in alphas]
        data_set, fold = pdf[SET].iloc[0], pdf["fold"].iloc[0]
        out = [(data_set, fold, None, [[const, *shared] for const, shared, _ in rows])]
        out += [(data_set, fold, s, [own[s] for _, _, own in rows]) for s in design.stations]
        return pd.DataFrame(out, columns=[SET, "fold", "estacion", "coefs"])

    return fit


def fit_folds_of_sets(moments: DataFrame, model_type: str, alphas: list[float], splits: int = CV_SPLITS) -> DataFrame:
    """What ``fit_folds`` makes of every fold of every data set, each fitted in a task of its own."""
    training = moments.where(F.col("block") < splits).withColumn("fold", F.explode(F.sequence("block", F.lit(splits - 1))))
    return materialize(training.groupBy(SET, "fold").applyInPandas(fit_folds(model_type, alphas), FOLD_FIT_SCHEMA))


def pooled_fold_scores(blocks: DataFrame, moments: DataFrame, model_type: str, alphas: list[float], splits: int = CV_SPLITS) -> DataFrame:
    """(data_set, alpha, fold, r2, rmse): fold k trains on blocks 0..k of all stations and tests on block k+1."""
    fits = fit_folds_of_sets(moments, model_type, alphas, splits)
    test = with_set(blocks).where(F.col("block") >= 1).withColumn("fold", (F.col("block") - 1).cast("int"))
    alpha = F.get(F.array(*[F.lit(float(a)) for a in alphas]), F.col("place")).alias("alpha")
    shared = fits.where(F.col("estacion").isNull()).select(SET, "fold", F.posexplode("coefs").alias("place", "_c")).select(
        SET, "fold", "place", alpha, F.col("_c")[0].alias("const"), F.slice("_c", 2, len(FEATURES)).alias("beta")
    )
    # Where folds follow the stations, few stations are both trained on and tested in one.
    tested = moments.where(F.col("block") >= 1).select(SET, "estacion", (F.col("block") - 1).alias("fold"))
    own = fits.join(tested, [SET, "fold", "estacion"], "left_semi").withColumnRenamed("coefs", "own")
    # A row meets its station's terms of all penalties first, as it is repeated for each penalty from there on.
    scored = (
        test.join(stored_side(own), [SET, "fold", "estacion"], "left")
        .join(stored_side(shared), [SET, "fold"])
        .withColumn("sbeta", F.get("own", F.col("place")))
        .select(SET, "alpha", "fold", F.col("y_target").alias("real"), F.expm1(linear_log_prediction()).alias("pred"))
    )
    return fold_metrics(scored, [SET, "alpha"])


def search_sets(features: DataFrame, model_type: str, alphas: list[float], splits: int = CV_SPLITS) -> tuple[DataFrame, DataFrame]:
    """Cross-validation of every penalty for the pooled model of each data set.

    Returns (data_set, alpha, r2_cv_mean, rmse_cv_mean, best) and the moments, which
    the final fit reuses.  A data set with fewer than ``splits`` + 1 rows is in neither.
    """
    features = with_set(features)
    order = ["estacion", "pos"]
    starts = block_starts(pooled_blocks(features.select(SET, *order), splits, within=[SET]), order, [SET])
    blocks = with_blocks(features, starts, order, [SET])
    moments = block_moments(blocks)
    scores = pooled_fold_scores(blocks, moments, model_type, alphas, splits)
    return mark_best(materialize(cv_means(scores, [SET, "alpha"], splits)), [SET]), moments


def fit_sets(moments: DataFrame, model_type: str, alphas: DataFrame) -> DataFrame:
    """Terms of the pooled model of each data set in ``alphas`` (data_set, alpha), fitted on all its moments."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        alpha = float(pdf["alpha"].iloc[0])
        design, fits = fit_path(station_moments(pdf), model_type, [alpha])
        rows = pd.DataFrame(term_rows(design, fits[alpha]), columns=["term", "estacion", "center", "scale", "coef"])
        rows.insert(0, SET, pdf[SET].iloc[0])
        return rows

    return moments.join(stored_side(alphas.select(SET, "alpha")), SET).groupBy(SET).applyInPandas(fit, f"{SET} string, {TERM_SCHEMA}")


def pooled_cv(
    spark: SparkSession,
    features: DataFrame,
    model_type: str,
    alphas: list[float] | None = None,
    splits: int = CV_SPLITS,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validation scores of one pooled model for every penalty.

    Returns (alpha, r2_cv_mean, rmse_cv_mean, best) and the block moments,
    reused by the final refit.
    """
    alphas = alphas or (RIDGE_ALPHAS if model_type == "ridge" else LASSO_ALPHAS)
    audit_targets(features)
    cv, moments = search_sets(features, model_type, alphas, splits)
    all_alphas = spark.createDataFrame([(float(a),) for a in alphas], "alpha double")
    return all_alphas.join(F.broadcast(cv.drop(SET)), "alpha", "left").fillna(False, ["best"]).orderBy("alpha"), moments


def pooled_fit(spark: SparkSession, moments: DataFrame, model_type: str, alpha: float) -> DataFrame:
    """Terms of the pooled model fitted on every block at one penalty."""
    return materialize(fit_sets(moments, model_type, spark.createDataFrame([("", float(alpha))], f"{SET} string, alpha double")).drop(SET))


def fit_pooled(spark: SparkSession, features: DataFrame, model_type: str, alpha: float) -> DataFrame:
    """Fit the pooled model on all feature rows at a fixed penalty."""
    audit_targets(features)
    return pooled_fit(spark, block_moments(features.withColumn("block", F.lit(0))), model_type, alpha)


def scale_stats(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Center and scale of every design column over the feature rows."""
    terms = pooled_fit(spark, block_moments(features.withColumn("block", F.lit(0))), "ridge", 1.0)
    return terms.where(F.col("term") != "intercept").select("term", "estacion", "center", "scale")


# ---------------------------------------------------------------------------
# Per-station models
# ---------------------------------------------------------------------------


STATION_FIT_SCHEMA = (
    "estacion string, model_type string, fold int, alpha double, const double, beta array<double>, "
    "terms array<struct<term:string,estacion:string,center:double,scale:double,coef:double>>"
)


def station_search(grids: dict[str, list[float]], folds: int):
    """Grouped map over one station's block moments: a fit per model type, fold and penalty.

    Fold k is fitted on blocks 0..k; the last one also returns its stored terms.
    Station terms duplicate their base columns, so their raw-scale
    coefficients are folded into the 25 shared ones for scoring.
    """
    nf = len(FEATURES)
    idx = {c: i for i, c in enumerate(FEATURES)}

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        station = pdf["estacion"].iloc[0]
        rows = []
        for k in range(folds):
            per = station_moments(pdf[pdf["block"] <= k])
            if not per:
                continue
            for model_type, alphas in grids.items():
                design, fits = fit_path(per, model_type, alphas)
                for a, coef in fits.items():
                    const, beta = effective(design, coef)
                    merged = beta[:nf].copy()
                    for j, c in enumerate(STATION_FEATURES):
                        merged[idx[c]] += beta[nf + j]
                    const += beta[nf + 3]
                    terms = term_rows(design, coef) if k == folds - 1 else []
                    rows.append((station, model_type, k, float(a), float(const), [float(x) for x in merged], terms))
        return pd.DataFrame(rows, columns=["estacion", "model_type", "fold", "alpha", "const", "beta", "terms"])

    return search


def search_stations(
    features: DataFrame,
    grids: dict[str, list[float]],
    splits: int = CV_SPLITS,
    stations: DataFrame | None = None,
    refit: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Independent penalty search per station for every model type of ``grids``.

    Returns three frames:

    * per station (of ``stations``, a frame of names, or else of the feature rows) its status and ``n_samples``:
      'too_short' below ``splits`` + 1 feature rows, 'bad_target' when ln(1 + target) is undefined for one, else 'ok';
    * per 'ok' station and model type the best penalty with its mean scores;
    * the terms of those models, fitted on the last fold's training rows or, with ``refit``, on all feature rows.
    """
    blocks = materialize(station_blocks(features, splits))
    bad = ~is_finite("y_target") | (F.col("y_target") <= F.lit(-1.0))
    sizes = materialize(blocks.groupBy("estacion").agg(F.count(F.lit(1)).alias("n_samples"), F.max(bad).alias("_bad")))
    usable = blocks.where(F.col("block").isNotNull()).join(sizes.where("_bad").select("estacion"), "estacion", "left_anti")
    if stations is not None:
        sizes = stations.join(sizes, "estacion", "left").fillna(0, ["n_samples"])
    status = F.when(F.col("n_samples") < splits + 1, "too_short").when(F.col("_bad"), "bad_target").otherwise("ok")
    folds = splits + 1 if refit else splits
    frame = moment_frame(usable, ["estacion", "block"])
    fits = materialize(frame.groupBy("estacion").applyInPandas(station_search(grids, folds), STATION_FIT_SCHEMA))
    test = usable.where(F.col("block") >= 1).withColumn("fold", (F.col("block") - 1).cast("int"))
    key = ["estacion", "model_type", "alpha"]
    scored = test.join(stored_side(fits.drop("terms")), ["estacion", "fold"]).select(
        *key, "fold", F.col("y_target").alias("real"), F.expm1(_shared_prediction()).alias("pred")
    )
    cv = cv_means(fold_metrics(scored, key), key, splits)
    best = materialize(mark_best(cv, ["estacion", "model_type"]).where("best").drop("best"))
    terms = (
        fits.where(F.col("fold") == folds - 1)
        .join(best.select(*key), key)
        .select(F.col("estacion").alias("model_station"), "model_type", "alpha", F.explode("terms").alias("t"))
        .select("model_station", "model_type", "alpha", "t.*")
    )
    return sizes.select("estacion", status.alias("status"), F.col("n_samples").cast("long").alias("n_samples")), best, terms


def train_station_models(
    features: DataFrame,
    alphas: list[float] | None = None,
    splits: int = CV_SPLITS,
    model_type: str = "ridge",
    stations: DataFrame | None = None,
    refit: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``search_stations`` for one model type: a summary row per station, and the stored terms."""
    sizes, best, terms = search_stations(features, {model_type: alphas or STATION_GRIDS[model_type]}, splits, stations, refit)
    summary = sizes.join(best.drop("model_type"), "estacion", "left").select(
        "estacion", "status", F.col("alpha").alias("best_alpha"), "r2_cv_mean", "rmse_cv_mean", "n_samples"
    )
    return summary, terms


def _shared_prediction() -> Column:
    total = F.col("const")
    for j, c in enumerate(FEATURES):
        total = total + F.col("beta")[j] * F.col(c)
    return total
