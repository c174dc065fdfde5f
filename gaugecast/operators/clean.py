"""Cleaning of raw readings.

NaN becomes null in every measure, rain is floored at zero, and the
sealed-ground share is brought to percent and clipped to 0..100.  A table
that reports that share as a fraction (its largest value is at most 1) is
multiplied by 100 as a whole; with ``by="estacion"`` the test is made per
station instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import MEASURES
from gaugecast.functions.columns import clip, nan_to_null, station_key
from gaugecast.operators.joins import stored_side

IMPERV = "impermeabilidad_pct"


def null_out_nan(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def fraction_max(df: DataFrame, by: str | None = None) -> DataFrame:
    """Largest non-null share, over the table or per value of ``by``."""
    value = nan_to_null(IMPERV)
    if by is None:
        return df.agg(F.max(value).alias("_imperv_max"))
    return df.groupBy(station_key(by).alias(by)).agg(F.max(value).alias("_imperv_max"))


def rescale_imperviousness(df: DataFrame, by: str | None = None, known_max: float | None = None) -> DataFrame:
    """Multiply the share by 100 where its largest value is at most 1, then clip.

    Adds the boolean column ``_rescaled``.  The maximum is a one-row (or
    one-row-per-station) aggregate joined back: a single extra scan of one
    column, partially aggregated before any shuffle.
    """
    value = nan_to_null(IMPERV)
    if known_max is not None:
        joined = df.withColumn("_imperv_max", F.lit(float(known_max)))
    elif by is None:
        top = fraction_max(df)
        joined = df.crossJoin(F.broadcast(top))
    else:
        top = stored_side(fraction_max(df, by).withColumnRenamed(by, "_by_key"))
        joined = df.join(top, station_key(by) == F.col("_by_key"), "left").drop("_by_key")
    rescaled = F.coalesce(F.col("_imperv_max") <= F.lit(1.0), F.lit(False))
    return (
        joined.withColumn("_rescaled", rescaled)
        .withColumn(
            IMPERV,
            clip(F.when(F.col("_rescaled"), value * F.lit(100.0)).otherwise(value), 0.0, 100.0),
        )
        .drop("_imperv_max")
    )


def clean_readings(
    df: DataFrame, by: str | None = None, keep_flag: bool = False, known_max: float | None = None
) -> DataFrame:
    """Standardize readings: NaN to null, rain floored at 0, share rescaled and clipped.

    Positive infinite rain is kept (window features skip it, the finiteness
    filter drops it); negative infinite rain becomes 0.  A null station name
    becomes 'nan'.  All other columns pass through.
    """
    out = df.withColumns(
        {
            "lluvia_mm": clip(nan_to_null("lluvia_mm"), lo=0.0),
            "temperatura_C": nan_to_null("temperatura_C"),
            "caudal_m3s": nan_to_null("caudal_m3s"),
        }
    )
    out = rescale_imperviousness(out, by=by, known_max=known_max)
    out = out.withColumn("estacion", station_key("estacion"))
    return out if keep_flag else out.drop("_rescaled")
