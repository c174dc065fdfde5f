"""Window features of each reading and the model feature frame.

All features are computed over the whole series before any row is dropped:
rain sums and means over the last 4, 8 and 20 readings, temperature means,
the span-8 exponential average of rain, lagged flow and rain, cyclic month
and hour terms, two products with the sealed-ground share, and the target,
the flow ``horizon`` readings ahead.  Windows count rows, not time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.config import (
    DEFAULT_HORIZON,
    EWMA_SPAN,
    FEATURES,
    LAG_FEATURES,
    READING_COLUMNS,
    SERIES_BUCKET_ROWS,
    SERIES_CHUNK_ROWS,
)
from gaugecast.functions.columns import finite_or_null, is_finite
from gaugecast.operators.clean import clean_readings
from gaugecast.operators.ewma import add_ewma, running_average
from gaugecast.operators.materialize import materialize
from gaugecast.operators.series import STATION, chunk_window, number_series, series_order, with_halo
from gaugecast.sources.tables import require_columns

RAIN_SUM_SIZES = [4, 8, 20]
MEAN_SIZES = [4, 8]
FLOW_LAGS = [1, 2, 4, 8]
RAIN_LAGS = [1, 2, 4]


def numbered_readings(
    readings: DataFrame,
    by: str | None = None,
    bucket_rows: int = SERIES_BUCKET_ROWS,
    known_max: float | None = None,
) -> DataFrame:
    """Clean readings (fraction rule over the table, or per ``by``) and number each series."""
    require_columns(readings, READING_COLUMNS)
    return number_series(clean_readings(readings, by=by, known_max=known_max), bucket_rows=bucket_rows)


def seasonal_columns(ts: str = "fecha") -> dict[str, Column]:
    """Cyclic month and hour terms of a wall-clock time (minutes ignored)."""
    month = F.month(ts).cast("double")
    hour = F.hour(ts).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "month_sin": F.sin(F.lit(two_pi) * month / F.lit(12.0)),
        "month_cos": F.cos(F.lit(two_pi) * month / F.lit(12.0)),
        "hour_sin": F.sin(F.lit(two_pi) * hour / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(two_pi) * hour / F.lit(24.0)),
    }


def halo_sizes(horizon: int) -> tuple[int, int]:
    """Rows a window looks back and ahead."""
    back = max(max(RAIN_SUM_SIZES) - 1, max(FLOW_LAGS), max(RAIN_LAGS), horizon)
    return back, horizon


def window_columns(horizon: int, w: Window, extra_horizons: list[int] | None = None) -> dict[str, Column]:
    """Row-count window features over ``w``, which holds a series, or a chunk of one, in order.

    ``extra_horizons`` adds ``flows_before`` and ``flows_after``: the flows 1, 2, ... rows
    away, up to the longest listed horizon, NaN where a flow is not known.
    """
    rain = finite_or_null("lluvia_mm")
    temp = finite_or_null("temperatura_C")
    cols: dict[str, Column] = {}
    for n in RAIN_SUM_SIZES:
        cols[f"api_{n}"] = F.sum(rain).over(w.rowsBetween(1 - n, 0))
    for n in MEAN_SIZES:
        cols[f"rain_ma_{n}"] = F.avg(rain).over(w.rowsBetween(1 - n, 0))
    for n in MEAN_SIZES:
        cols[f"temp_ma_{n}"] = F.avg(temp).over(w.rowsBetween(1 - n, 0))
    for k in FLOW_LAGS:
        cols[f"lag_q_{k}"] = F.lag("caudal_m3s", k).over(w)
    cols["lag_q_h"] = F.lag("caudal_m3s", horizon).over(w)
    for k in RAIN_LAGS:
        cols[f"lag_rain_{k}"] = F.lag("lluvia_mm", k).over(w)
    cols["y_target"] = F.lead("caudal_m3s", horizon).over(w)
    if extra_horizons:
        # One frame to each side instead of one for each horizon and side.
        flows, far = F.collect_list(F.coalesce("caudal_m3s", F.lit(float("nan")))), max(extra_horizons)
        cols["flows_before"] = F.reverse(flows.over(w.rowsBetween(-far, -1)))
        cols["flows_after"] = flows.over(w.rowsBetween(1, far))
    return cols


def row_columns(extra_horizons: list[int] | None = None) -> dict[str, Column]:
    """Features that follow from a row's own columns and its window features."""
    cols = {
        "rain_x_imp": F.col("lluvia_mm") * F.col("impermeabilidad_pct"),
        "api4_x_imp": F.col("api_4") * F.col("impermeabilidad_pct"),
        **seasonal_columns(),
    }
    if extra_horizons:
        for c in ("flows_before", "flows_after"):
            cols[c] = F.concat(c, F.array_repeat(F.lit(float("nan")), F.lit(max(extra_horizons)) - F.size(c)))
    return cols


def all_row_features(
    numbered: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    chunk_rows: int = SERIES_CHUNK_ROWS,
    with_ewma: bool = True,
    extra_horizons: list[int] | None = None,
) -> DataFrame:
    """Every feature and the target on every numbered reading (nothing dropped), whatever the length of its series."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    back, ahead = halo_sizes(max([horizon, *(extra_horizons or [])]))
    chunked = with_halo(numbered, back, ahead, chunk_rows=chunk_rows)
    feats = chunked.withColumns(window_columns(horizon, chunk_window(), extra_horizons)).where(F.col("_home"))
    feats = feats.withColumns(row_columns(extra_horizons))
    if with_ewma:
        feats = feats.withColumn("_rain_finite", finite_or_null("lluvia_mm"))
        feats = add_ewma(feats, "_rain_finite", "rain_ema_8", EWMA_SPAN, chunk_rows)
        feats = feats.drop("_rain_finite")
    return feats.drop("_chunk", "_home", "_station_rows")


def whole_series_features(
    cleaned: DataFrame, horizon: int = DEFAULT_HORIZON, with_ewma: bool = True, extra_horizons: list[int] | None = None
) -> DataFrame:
    """``pos`` and what ``all_row_features`` adds, for series that a task can hold: each is moved and sorted once."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    w = Window.partitionBy(STATION).orderBy(*series_order())
    feats = cleaned.withColumns({"pos": F.row_number().over(w).cast("long"), **window_columns(horizon, w, extra_horizons)})
    if with_ewma:
        # The windows leave the rows in this order, so nothing is sorted again.
        ordered = feats.sortWithinPartitions(STATION, *series_order())
        unknown, none = F.lit(None).cast("double"), F.lit(0).cast("long")
        feats = ordered.withColumn("rain_ema_8", running_average(EWMA_SPAN)(F.col("pos") == 1, finite_or_null("lluvia_mm"), unknown, none))
    return feats.withColumns(row_columns(extra_horizons))


def reading_features(
    readings: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    by: str | None = None,
    known_max: float | None = None,
    with_ewma: bool = True,
    extra_horizons: list[int] | None = None,
    chunk_rows: int = SERIES_CHUNK_ROWS,
    bucket_rows: int = SERIES_BUCKET_ROWS,
) -> DataFrame:
    """Clean readings, number each series, and add every feature and the target to every reading.

    Series of up to ``chunk_rows`` rows, nearly all, are taken whole.  The few longer ones
    are stored, numbered in buckets and cut into chunks.
    """
    require_columns(readings, READING_COLUMNS)
    cleaned = clean_readings(readings, by=by, known_max=known_max)
    lengths = materialize(cleaned.groupBy(STATION).agg(F.count(F.lit(1)).alias("_rows")))
    long = F.broadcast(lengths.where(F.col("_rows") > chunk_rows).select(STATION))
    feats = whole_series_features(cleaned.join(long, STATION, "left_anti"), horizon, with_ewma, extra_horizons)
    if long.isEmpty():
        return feats
    numbered = number_series(materialize(cleaned.join(long, STATION, "left_semi")), bucket_rows=bucket_rows)
    return feats.unionByName(all_row_features(numbered, horizon, chunk_rows, with_ewma, extra_horizons))


def complete_features(require_target: bool = True) -> Column:
    """Row filter: all 25 features non-null and finite, and a known target."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & is_finite(c)
    if require_target:
        cond = cond & F.col("y_target").isNotNull()
    return cond


FEATURE_FRAME_COLUMNS = ["estacion", "pos", "fecha", "y_target"] + FEATURES


def build_features(
    readings: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    by: str | None = None,
    require_target: bool = True,
    chunk_rows: int = SERIES_CHUNK_ROWS,
    bucket_rows: int = SERIES_BUCKET_ROWS,
    known_max: float | None = None,
) -> DataFrame:
    """The feature frame: one row per usable reading with its 25 features and target.

    ``by="estacion"`` applies the fraction rule per station, as models of a
    single station do.  ``require_target=False`` keeps rows whose target is
    not yet observed, for forecasting beyond the last reading.
    """
    feats = reading_features(readings, horizon, by=by, known_max=known_max, chunk_rows=chunk_rows, bucket_rows=bucket_rows)
    return feats.where(complete_features(require_target)).select(*FEATURE_FRAME_COLUMNS)


def drop_reason() -> Column:
    """Why a reading is not a feature row: target, lag, other, or null when kept."""
    lag_missing = F.lit(False)
    for c in LAG_FEATURES:
        lag_missing = lag_missing | F.col(c).isNull()
    return (
        F.when(F.col("y_target").isNull(), F.lit("no_target"))
        .when(lag_missing, F.lit("no_lag"))
        .when(~complete_features(require_target=False), F.lit("other"))
    )
