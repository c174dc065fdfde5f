"""Model registry lookups and bulk scoring with stored model terms.

A stored model is a set of term rows (term, estacion, center, scale, coef).
Its log prediction for a feature row is the intercept plus, for every other
term, coef * (x - center) / scale, where a null center counts as 0 and a null
or zero scale as 1.  x is the row's feature for a shared term; for a station
term it is the row's rain, 4-reading rain sum or last flow (1 for the
indicator) on that station's rows and 0 elsewhere.

Because x is 0 off the term's station, every station term also shifts all
other rows by -coef * center / scale.  Scoring therefore folds each model
into a constant, 25 shared raw-scale coefficients and, per (model, station),
four own-station coefficients, and evaluates them as plain column
arithmetic after joins to these small tables; where each station has its own
model, one join to a row per station is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import FEATURES, STATION_TERMS
from gaugecast.operators.joins import stored_side
from gaugecast.operators.training import linear_log_prediction


def latest_active(models: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the active model with the latest trained_at (ties: larger model_id).

    Adds n_active (active models of the group) and n_versions (all models).
    """
    versions = models.groupBy(*group).agg(F.count(F.lit(1)).alias("n_versions"))
    active = models.where(F.col("status") == "active")
    pick = active.groupBy(*group).agg(
        F.max(F.struct("trained_at", "model_id", "alpha")).alias("_m"),
        F.count(F.lit(1)).alias("n_active"),
    )
    cond = [pick[c].eqNullSafe(versions[c]) for c in group]
    return (
        pick.join(versions, cond, "left")
        .select(
            *[pick[c] for c in group],
            F.col("_m.model_id").alias("model_id"),
            F.col("_m.trained_at").alias("trained_at"),
            F.col("_m.alpha").alias("alpha"),
            "n_active",
            "n_versions",
        )
    )


def current_pooled_model(models: DataFrame, horizon: int | None = None) -> DataFrame:
    """Active pooled models per horizon (or the one for ``horizon``): latest, ties to larger id."""
    pooled = models.where((F.col("scope") == "pooled") & (F.col("status") == "active"))
    if horizon is not None:
        pooled = pooled.where(F.col("horizon") == horizon)
    return pooled.groupBy("horizon").agg(F.max(F.struct("trained_at", "model_id")).alias("_m")).select(
        "horizon", F.col("_m.model_id").alias("model_id")
    )


def current_station_models(models: DataFrame, horizon: int) -> DataFrame:
    """Per station, its active station-scope model at ``horizon``: latest, ties to larger id."""
    st = models.where(
        (F.col("scope") == "station") & (F.col("status") == "active") & (F.col("horizon") == horizon)
    )
    return st.groupBy("estacion").agg(F.max(F.struct("trained_at", "model_id")).alias("_m")).select(
        "estacion", F.col("_m.model_id").alias("model_id")
    )


def _term_value_parts(terms: DataFrame) -> DataFrame:
    center = F.coalesce(F.col("center"), F.lit(0.0))
    scale = F.when(F.col("scale").isNull() | (F.col("scale") == 0), F.lit(1.0)).otherwise(F.col("scale"))
    return terms.withColumns({"_beta": F.col("coef") / scale, "_shift": -F.col("coef") * center / scale})


def folded_models(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per model: (model_id, const, beta[25]); per (model, station): (model_id, estacion, sbeta[4]).

    Only the terms of the wanted models should be passed in; both outputs
    are tiny compared with the rows they score.
    """
    t = _term_value_parts(terms)
    is_intercept = (F.col("term") == "intercept") & F.col("estacion").isNull()
    shared = F.col("estacion").isNull() & F.col("term").isin(FEATURES)
    station = F.col("estacion").isNotNull() & F.col("term").isin(STATION_TERMS)
    const = F.sum(
        F.when(is_intercept, F.col("coef"))
        .when(shared | station, F.col("_shift"))
        .otherwise(F.lit(0.0))
    )
    # Never null: scoring then needs no check for each coefficient, which keeps its generated code short enough to be compiled.
    betas = [F.coalesce(F.sum(F.when(shared & (F.col("term") == c), F.col("_beta"))), F.lit(0.0)) for c in FEATURES]
    per_model = t.groupBy("model_id").agg(const.alias("const"), F.array(*betas).alias("beta"))
    sbetas = [F.sum(F.when(F.col("term") == c, F.col("_beta")).otherwise(F.lit(0.0))) for c in STATION_TERMS]
    per_station = t.where(station).groupBy("model_id", "estacion").agg(F.array(*sbetas).alias("sbeta"))
    return per_model, per_station


def score_with_models(
    features: DataFrame,
    model_of_row: DataFrame,
    terms: DataFrame,
    on: list[str],
) -> DataFrame:
    """Adds ``model_id`` and ``pred`` (expm1 of the log prediction) to feature rows.

    ``model_of_row`` maps the ``on`` columns to a model_id (one row per key);
    rows with no model get null model_id and pred.  Terms are restricted to
    the chosen models before folding.
    """
    wanted = model_of_row.select("model_id").distinct()
    chosen_terms = terms.join(wanted, "model_id", "left_semi")
    per_model, per_station = folded_models(chosen_terms)
    # The feature rows meet side tables only, each complete before that: no model key
    # that most rows share, or lack, deals them to one task.
    if "estacion" in on:
        chosen = model_of_row.join(per_model, "model_id", "left")
        scored = features.join(stored_side(chosen.join(per_station, ["model_id", "estacion"], "left")), on, "left")
    else:
        # A model for all stations: there are few, and their shared coefficients come last, so that no shuffle carries them.
        with_model = features.join(F.broadcast(model_of_row), on, "left") if on else features.crossJoin(F.broadcast(model_of_row))
        scored = with_model.join(stored_side(per_station), ["model_id", "estacion"], "left").join(F.broadcast(per_model), "model_id", "left")
    pred = F.when(F.col("model_id").isNotNull(), F.expm1(linear_log_prediction()))
    return scored.withColumn("pred", pred).drop("const", "beta", "sbeta")
