"""Profiles of the raw reading table: coverage, repeats, lateness and value quality.

Each profile is one aggregation with map-side partial aggregation, so a
station holding a large share of the rows adds work to many tasks, never to
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import MEASURES
from gaugecast.functions.columns import (
    NEG_INF,
    POS_INF,
    hours_between,
    is_finite,
    null_safe_measures_key,
    slug,
    station_key,
)
from gaugecast.operators.series import chunk_window, number_series, with_halo


def count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def measure_profile(readings: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Nulls, NaN, infinities and out-of-range counts per measure column.

    One pass computes every count for every column, then the single result
    row is turned into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        fin = is_finite(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__n_rows"),
            count_if(x.isNull()).alias(f"{c}__n_null"),
            count_if(F.isnan(x)).alias(f"{c}__n_nan"),
            count_if(x == F.lit(POS_INF)).alias(f"{c}__n_pos_inf"),
            count_if(x == F.lit(NEG_INF)).alias(f"{c}__n_neg_inf"),
            count_if(fin & (x < 0)).alias(f"{c}__n_negative"),
            count_if(fin & (x > 100)).alias(f"{c}__n_above_100"),
            count_if(fin & (x >= 0) & (x <= 1)).alias(f"{c}__n_fraction"),
            F.min(F.when(fin, x)).alias(f"{c}__min_value"),
            F.max(F.when(fin, x)).alias(f"{c}__max_value"),
        ]
    wide = readings.agg(*aggs)
    stats = ["n_rows", "n_null", "n_nan", "n_pos_inf", "n_neg_inf", "n_negative", "n_above_100", "n_fraction", "min_value", "max_value"]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
            for c in columns
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def distinct_times_with_previous(readings: DataFrame) -> DataFrame:
    """Distinct (station, time) pairs with the station's previous distinct time.

    The times are numbered with the bounded-task series numbering and the
    previous one is read through a one-row halo, so a dense station is
    spread over many tasks.
    """
    times = (
        readings.where(F.col("fecha").isNotNull())
        .select(station_key("estacion").alias("estacion"), "fecha")
        .distinct()
        .withColumns({"ingested_at": F.col("fecha"), "lote": F.lit(None).cast("long")})
        .withColumns({m: F.lit(None).cast("double") for m in MEASURES})
    )
    numbered = number_series(times)
    halo = with_halo(numbered, before=1, after=0)
    return (
        halo.withColumn("prev_fecha", F.lag("fecha", 1).over(chunk_window()))
        .where(F.col("_home"))
        .select("estacion", "fecha", "prev_fecha")
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    """Row counts, time span, distinct and repeated times, and the longest gap per station."""
    keyed = readings.withColumn("estacion", station_key("estacion"))
    counts = keyed.groupBy("estacion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("fecha").isNull()).alias("n_untimed"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )
    gaps = (
        distinct_times_with_previous(readings)
        .groupBy("estacion")
        .agg(
            F.count(F.lit(1)).alias("n_times"),
            F.max(hours_between("prev_fecha", "fecha")).alias("max_gap_hours"),
        )
    )
    return (
        counts.join(gaps, "estacion", "left")
        .withColumn("n_times", F.coalesce(F.col("n_times"), F.lit(0)).cast("long"))
        .select(
            "estacion",
            "n_rows",
            "n_untimed",
            "n_times",
            (F.col("n_rows") - F.col("n_untimed") - F.col("n_times")).alias("n_repeated"),
            "first_fecha",
            "last_fecha",
            "max_gap_hours",
        )
    )


def duplicate_station_times(readings: DataFrame) -> DataFrame:
    """(station, time) pairs reported more than once, with their distinct versions."""
    return (
        readings.where(F.col("estacion").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("estacion", "fecha")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(null_safe_measures_key()).alias("n_versions"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("n_rows") > 1)
    )


def exact_duplicates(readings: DataFrame) -> DataFrame:
    """Distinct rows over all columns with the number of copies of each."""
    return readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_versions(readings: DataFrame) -> DataFrame:
    """Latest version of each (station, time): greatest arrival, then batch.

    Rows with a null station or time are not keyed and are left out (see
    ``unkeyed_rows``).  The reduction is a max over a struct led by
    (ingested_at, lote), so the result is the same in any merge order.
    """
    cols = readings.columns
    others = [c for c in cols if c not in ("estacion", "fecha", "ingested_at", "lote")]
    latest = F.max(F.struct("ingested_at", "lote", *others)).alias("_v")
    return (
        readings.where(F.col("estacion").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("estacion", "fecha")
        .agg(latest)
        .select(*[F.col(c) if c in ("estacion", "fecha") else F.col(f"_v.{c}") for c in cols])
    )


def unkeyed_rows(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("estacion").isNull() | F.col("fecha").isNull())


def late_readings(readings: DataFrame) -> DataFrame:
    """Arrival delay per station: late (over 24 hours) and early rows, and the largest delay."""
    delay = hours_between("fecha", "ingested_at")
    return readings.groupBy("estacion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("fecha").isNull()).alias("n_untimed"),
        count_if(delay > 24.0).alias("n_late"),
        count_if(delay < 0.0).alias("n_early"),
        F.max(delay).alias("max_delay_hours"),
    )


def station_slugs(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("estacion").isNotNull())
        .select("estacion")
        .distinct()
        .withColumn("slug", slug("estacion"))
    )


def slug_collisions(readings: DataFrame) -> DataFrame:
    """Slugs shared by several distinct names; each group is the names of one slug."""
    return (
        station_slugs(readings)
        .groupBy("slug")
        .agg(F.array_sort(F.collect_list("estacion")).alias("names"))
        .withColumn("n_names", F.size("names"))
        .where(F.col("n_names") > 1)
    )


def flow_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate flow quantiles per station from a mergeable sketch.

    The rank error is at most n / accuracy, far inside 1% of n.
    """
    flow = F.col("caudal_m3s")
    q = F.percentile_approx(flow, [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("estacion").isNotNull() & is_finite("caudal_m3s"))
        .groupBy("estacion")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("estacion", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
