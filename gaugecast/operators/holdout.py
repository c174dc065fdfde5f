"""Holdout split, cross-validation folds, the persistence baseline and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.config import CV_SPLITS, HOLDOUT_DAYS
from gaugecast.operators.joins import stored_side
from gaugecast.operators.series import chunk_window, group_offsets, number_within, with_halo


# ---------------------------------------------------------------------------
# Holdout split
# ---------------------------------------------------------------------------


def holdout_cuts(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per station, cut = latest time minus ``days``; null for a station without times."""
    return df.groupBy("estacion").agg(
        (F.max("fecha") - F.make_dt_interval(F.lit(days))).alias("cut")
    )


def with_holdout_side(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Adds ``cut`` and ``side``: 'train' (time <= cut), 'test' (after), null (no time).

    The cut is a per-station maximum, computed as a small aggregate and
    joined back rather than as a window over the whole station.
    """
    cuts = holdout_cuts(df, days)
    side = F.when(F.col("fecha").isNull(), F.lit(None)).when(
        F.col("fecha") <= F.col("cut"), F.lit("train")
    ).otherwise(F.lit("test"))
    return df.join(stored_side(cuts), "estacion", "left").withColumn("side", side)


def holdout_summary(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    from gaugecast.operators.quality import count_if

    return (
        with_holdout_side(df, days)
        .groupBy("estacion")
        .agg(
            F.first("cut").alias("cut"),
            count_if(F.col("side") == "train").alias("n_train"),
            count_if(F.col("side") == "test").alias("n_test"),
            count_if(F.col("side").isNull()).alias("n_untimed"),
        )
    )


# ---------------------------------------------------------------------------
# Expanding folds
# ---------------------------------------------------------------------------


def block_of(index: Column, n: Column, splits: int = CV_SPLITS) -> Column:
    """Expanding-window block of a 1-based row index among ``n`` rows.

    With ``t = n div (splits+1)``, block 0 is the first ``n - splits*t`` rows
    and blocks 1..splits hold ``t`` rows each.  Fold k trains on blocks 0..k
    and tests on block k+1.
    """
    t = F.floor(n / F.lit(splits + 1))
    first = n - F.lit(splits) * t
    return F.when(index <= first, F.lit(0)).otherwise(
        F.floor((index - first - F.lit(1)) / t) + F.lit(1)
    ).cast("int")


def number_feature_rows(features: DataFrame) -> DataFrame:
    """Adds ``fpos`` (1-based rank of a feature row in its station) and ``n_station``."""
    numbered = number_within(features, "pos", "fpos")
    sizes = numbered.groupBy("estacion").agg(F.max("fpos").alias("n_station"))
    return numbered.join(stored_side(sizes), "estacion")


def station_blocks(features: DataFrame, splits: int = CV_SPLITS) -> DataFrame:
    """Per-station folds: adds ``fpos``, ``n_station`` and ``block`` (null below splits+1 rows)."""
    numbered = number_feature_rows(features)
    ok = F.col("n_station") >= F.lit(splits + 1)
    return numbered.withColumn("block", F.when(ok, block_of(F.col("fpos"), F.col("n_station"), splits)))


def pooled_blocks(features: DataFrame, splits: int = CV_SPLITS, within: list[str] | None = None) -> DataFrame:
    """Pooled folds over rows ordered by station (code-point order), then position.

    Adds ``gpos`` (1-based index over all stations), ``n_total`` and ``block``,
    on their own for each value of the ``within`` columns.  The index is the
    station's offset plus its own row rank, so no window spans all rows.
    """
    group = [*(within or []), "estacion"]
    numbered = number_within(features, "pos", "fpos", group=group)
    offsets = stored_side(group_offsets(numbered, within=within).withColumnRenamed("_all_rows", "n_total").drop("_group_rows"))
    out = numbered.join(offsets, group).withColumn("gpos", F.col("_group_offset") + F.col("fpos")).drop("_group_offset")
    ok = F.col("n_total") >= F.lit(splits + 1)
    return out.withColumn("block", F.when(ok, block_of(F.col("gpos"), F.col("n_total"), splits)))


def block_starts(blocks: DataFrame, order: list[str], within: list[str]) -> DataFrame:
    """Per value of ``within``, the ``order`` columns of the first row of every block: a few rows tell the block of any row."""
    first = blocks.where(F.col("block").isNotNull()).groupBy(*within, "block").agg(F.min(F.struct(*order)).alias("_first"))
    return stored_side(first.groupBy(*within).agg(F.sort_array(F.collect_list("_first")).alias("_starts")))


def with_blocks(rows: DataFrame, starts: DataFrame, order: list[str], within: list[str]) -> DataFrame:
    """Adds ``block`` by place in the order that ``starts`` were taken from; null where there are no folds."""
    place = F.struct(*order)
    block = F.when(F.col("_starts").isNotNull(), F.size(F.filter("_starts", lambda s: s <= place)) - 1)
    return rows.join(starts, within, "left").withColumn("block", block).drop("_starts")


def station_fold_layout(features: DataFrame, splits: int = CV_SPLITS) -> DataFrame:
    """Per station and fold: train and test sizes and the positions bounding the test rows."""
    blocks = station_blocks(features, splits).where(F.col("block").isNotNull())
    per_block = blocks.groupBy("estacion", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.first("n_station").alias("n")
    )
    test = per_block.where(F.col("block") >= 1)
    t = F.floor(F.col("n") / F.lit(splits + 1))
    fold = F.col("block") - F.lit(1)
    return test.select(
        "estacion",
        fold.cast("int").alias("fold"),
        (F.col("n") - (F.lit(splits) - fold) * t).cast("long").alias("train_rows"),
        F.col("rows").cast("long").alias("test_rows"),
        F.col("first_pos").alias("test_first_pos"),
        F.col("last_pos").alias("test_last_pos"),
    )


def pooled_fold_layout(features: DataFrame, splits: int = CV_SPLITS) -> DataFrame:
    """Per fold and station: that station's rows on the train and test side of the fold."""
    blocks = pooled_blocks(features, splits).where(F.col("block").isNotNull())
    per_block = blocks.groupBy("estacion", "block").agg(F.count(F.lit(1)).alias("rows"))
    folds = F.explode(F.sequence(F.lit(0), F.lit(splits - 1)))
    per_fold = per_block.withColumn("fold", folds).where(F.col("block") <= F.col("fold") + 1)
    return (
        per_fold.groupBy("fold", "estacion")
        .agg(
            F.sum(F.when(F.col("block") <= F.col("fold"), F.col("rows")).otherwise(0)).cast("long").alias("train_rows"),
            F.sum(F.when(F.col("block") == F.col("fold") + 1, F.col("rows")).otherwise(0)).cast("long").alias("test_rows"),
        )
        .where((F.col("train_rows") > 0) | (F.col("test_rows") > 0))
        .select(F.col("fold").cast("int").alias("fold"), "estacion", "train_rows", "test_rows")
    )


# ---------------------------------------------------------------------------
# Persistence baseline
# ---------------------------------------------------------------------------


def persistence_forecast(features: DataFrame, horizon: int) -> DataFrame:
    """Predict each feature row's target by the target ``horizon`` feature rows earlier.

    Feature rows are re-numbered per station after the filter and shifted
    through the same chunk-and-halo windows as the features themselves.
    """
    rows = features.select("estacion", "pos", "fecha", "y_target").withColumn("horizon", F.lit(horizon))
    return persistence_by_horizon(rows, horizon).drop("horizon")


def persistence_by_horizon(rows: DataFrame, max_shift: int) -> DataFrame:
    """Persistence forecast for rows carrying their own ``horizon`` (the shift).

    ``rows`` holds (estacion, horizon, pos, fecha, y_target) for the feature
    rows of each horizon; every horizon is numbered and shifted separately
    in the same pass.
    """
    group = ["estacion", "horizon"]
    numbered = number_within(rows, "pos", "fpos", group=group)
    halo = with_halo(numbered, before=max_shift, after=0, index_col="fpos", group=group)
    w = chunk_window("fpos", group)
    shifted = F.lit(None).cast("double")
    for h in range(max_shift, 0, -1):
        shifted = F.when(F.col("horizon") == h, F.lag("y_target", h).over(w)).otherwise(shifted)
    return (
        halo.withColumn("pred", shifted)
        .where(F.col("_home") & F.col("pred").isNotNull())
        .select("estacion", "horizon", "pos", "fecha", F.col("y_target").alias("real"), "pred")
    )


# ---------------------------------------------------------------------------
# Accuracy metrics
# ---------------------------------------------------------------------------


def metric_aggs(real: str = "real", pred: str = "pred") -> list[Column]:
    err = F.col(real) - F.col(pred)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(F.col(real)) * F.count(F.lit(1))).alias("_ss_tot"),
        F.max(F.col(real)).alias("_max_real"),
        F.min(F.col(real)).alias("_min_real"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    """rmse = sqrt(SSres / n); r2 = 1 - SSres / SStot, null when the actual values are constant."""
    constant = F.col("_max_real") == F.col("_min_real")
    r2 = F.when(~constant & (F.col("_ss_tot") > 0), F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot"))
    return (
        df.withColumn("rmse", F.sqrt(F.col("_ss_res") / F.col("n")))
        .withColumn("r2", r2)
        .drop("_ss_res", "_ss_tot", "_max_real", "_min_real")
    )


def regression_metrics(df: DataFrame, real: str = "real", pred: str = "pred") -> DataFrame:
    """One row: n, r2 and rmse of predictions against actual values."""
    return finish_metrics(df.agg(*metric_aggs(real, pred))).select("n", "r2", "rmse")


def metrics_by_station(df: DataFrame, real: str = "real", pred: str = "pred") -> DataFrame:
    """Per station: n, r2 against its own mean, and rmse."""
    return finish_metrics(df.groupBy("estacion").agg(*metric_aggs(real, pred))).select("estacion", "n", "r2", "rmse")
