"""Jobs over the raw reading table: cleaning, numbering, profiles and repeats.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder of Parquet tables and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the tables registered as
views under their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.config import HOLDOUT_DAYS
from gaugecast.operators import quality
from gaugecast.operators.clean import clean_readings as clean
from gaugecast.operators.clean import rescale_imperviousness
from gaugecast.operators.features import numbered_readings
from gaugecast.operators.holdout import holdout_summary
from gaugecast.operators.series import group_offsets
from gaugecast.sources.tables import read_readings

READING_OUT = ["fecha", "lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s", "estacion", "ingested_at", "lote"]

# Cleaned readings: NaN to null, rain floored at 0, share rescaled when the
# table-wide maximum is at most 1, then clipped to 0..100; null station 'nan'.
CLEANED_READINGS_CTE = """
cleaned_base AS (
  SELECT fecha,
         CASE WHEN isnan(lluvia_mm) THEN NULL WHEN lluvia_mm < 0 THEN 0.0 ELSE lluvia_mm END AS lluvia_mm,
         CASE WHEN isnan(temperatura_C) THEN NULL ELSE temperatura_C END AS temperatura_C,
         CASE WHEN isnan(impermeabilidad_pct) THEN NULL ELSE impermeabilidad_pct END AS imp_raw,
         CASE WHEN isnan(caudal_m3s) THEN NULL ELSE caudal_m3s END AS caudal_m3s,
         coalesce(estacion, 'nan') AS estacion, ingested_at, lote
  FROM gauge_readings
),
cleaned_max AS (SELECT max(imp_raw) AS m FROM cleaned_base),
cleaned AS (
  SELECT fecha, lluvia_mm, temperatura_C,
         CASE WHEN v < 0 THEN 0.0 WHEN v > 100 THEN 100.0 ELSE v END AS impermeabilidad_pct,
         caudal_m3s, estacion, ingested_at, lote
  FROM (SELECT b.*, CASE WHEN m.m <= 1 THEN b.imp_raw * 100 ELSE b.imp_raw END AS v
        FROM cleaned_base b CROSS JOIN cleaned_max m)
)"""

SERIES_ORDER_SQL = (
    "fecha ASC NULLS LAST, ingested_at ASC NULLS LAST, lote ASC NULLS LAST, lluvia_mm ASC NULLS LAST, "
    "temperatura_C ASC NULLS LAST, impermeabilidad_pct ASC NULLS LAST, caudal_m3s ASC NULLS LAST"
)

NUMBERED_READINGS_CTE = CLEANED_READINGS_CTE + f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY estacion ORDER BY {SERIES_ORDER_SQL}) AS pos
  FROM cleaned
)"""


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized readings, one per table row (copies and corrections kept)."""
    return clean(read_readings(spark, tables_dir)).select(*READING_OUT)


CLEAN_READINGS_SQL = f"WITH {CLEANED_READINGS_CTE} SELECT {', '.join(READING_OUT)} FROM cleaned"


def rescale_imperviousness_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sealed-ground share in percent, with the fraction test made per station."""
    raw = read_readings(spark, tables_dir)
    out = rescale_imperviousness(raw, by="estacion").withColumn("estacion", F.coalesce("estacion", F.lit("nan")))
    return out.select(
        "estacion", "fecha", "ingested_at", "lote", "impermeabilidad_pct", F.col("_rescaled").alias("rescaled")
    )


RESCALE_IMPERVIOUSNESS_BY_STATION_SQL = """
WITH b AS (
  SELECT coalesce(estacion, 'nan') AS estacion, fecha, ingested_at, lote,
         CASE WHEN isnan(impermeabilidad_pct) THEN NULL ELSE impermeabilidad_pct END AS v
  FROM gauge_readings),
m AS (SELECT estacion, max(v) AS mx FROM b GROUP BY estacion),
r AS (SELECT b.*, coalesce(m.mx <= 1, false) AS rescaled FROM b JOIN m USING (estacion))
SELECT estacion, fecha, ingested_at, lote,
       CASE WHEN w < 0 THEN 0.0 WHEN w > 100 THEN 100.0 ELSE w END AS impermeabilidad_pct, rescaled
FROM (SELECT *, CASE WHEN rescaled THEN v * 100 ELSE v END AS w FROM r)
"""


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, untimed rows, distinct and repeated times, span and longest gap."""
    return quality.station_coverage(read_readings(spark, tables_dir))


STATION_COVERAGE_SQL = """
WITH r AS (SELECT coalesce(estacion, 'nan') AS estacion, fecha FROM gauge_readings),
c AS (SELECT estacion, count(*) AS n_rows, count(*) FILTER (WHERE fecha IS NULL) AS n_untimed,
             count(DISTINCT fecha) AS n_times, min(fecha) AS first_fecha, max(fecha) AS last_fecha
      FROM r GROUP BY estacion),
t AS (SELECT DISTINCT estacion, fecha FROM r WHERE fecha IS NOT NULL),
g AS (SELECT estacion, max(epoch_us(fecha) - epoch_us(prev)) / 3600000000.0 AS max_gap_hours
      FROM (SELECT estacion, fecha, lag(fecha) OVER (PARTITION BY estacion ORDER BY fecha) AS prev FROM t)
      GROUP BY estacion)
SELECT c.estacion, n_rows, n_untimed, n_times, n_rows - n_untimed - n_times AS n_repeated,
       first_fecha, last_fecha, g.max_gap_hours
FROM c LEFT JOIN g USING (estacion)
"""


def station_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column-safe token of every distinct station name."""
    return quality.station_slugs(read_readings(spark, tables_dir))


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs shared by several distinct station names."""
    return quality.slug_collisions(read_readings(spark, tables_dir))


def duplicate_station_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, time) pairs reported more than once, with how many distinct versions."""
    return quality.duplicate_station_times(read_readings(spark, tables_dir))


DUPLICATE_STATION_TIMES_SQL = """
SELECT estacion, fecha, count(*) AS n_rows,
       count(DISTINCT (lluvia_mm, temperatura_C, impermeabilidad_pct, caudal_m3s)) AS n_versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM gauge_readings
WHERE estacion IS NOT NULL AND fecha IS NOT NULL
GROUP BY estacion, fecha
HAVING count(*) > 1
"""


def order_series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series position of each reading, and its position over all series in station order."""
    numbered = numbered_readings(read_readings(spark, tables_dir))
    offsets = group_offsets(numbered).select("estacion", "_group_offset")
    return numbered.join(offsets, "estacion").select(
        "estacion",
        "pos",
        (F.col("_group_offset") + F.col("pos")).alias("global_pos"),
        "fecha",
        "ingested_at",
        "lote",
    )


ORDER_SERIES_POSITIONS_SQL = f"""
WITH {NUMBERED_READINGS_CTE}
SELECT estacion, pos,
       pos + count(*) OVER (ORDER BY estacion RANGE UNBOUNDED PRECEDING)
           - count(*) OVER (PARTITION BY estacion) AS global_pos,
       fecha, ingested_at, lote
FROM numbered
"""


def holdout_split(spark: SparkSession, tables_dir: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per station: the holdout cut and the train, test and untimed row counts."""
    cleaned = clean(read_readings(spark, tables_dir))
    return holdout_summary(cleaned, days).select("estacion", "cut", "n_train", "n_test", "n_untimed")


HOLDOUT_SPLIT_SQL = """
WITH r AS (SELECT coalesce(estacion, 'nan') AS estacion, fecha FROM gauge_readings),
c AS (SELECT estacion, max(fecha) - INTERVAL 30 DAY AS cut FROM r GROUP BY estacion)
SELECT estacion, c.cut,
       count(*) FILTER (WHERE r.fecha <= c.cut) AS n_train,
       count(*) FILTER (WHERE r.fecha > c.cut) AS n_test,
       count(*) FILTER (WHERE r.fecha IS NULL) AS n_untimed
FROM r JOIN c USING (estacion)
GROUP BY estacion, c.cut
"""


def reading_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, infinities and out-of-range values of each measure column."""
    return quality.measure_profile(read_readings(spark, tables_dir))


def _profile_sql(col: str) -> str:
    fin = f"(isfinite({col}))"
    return f"""
SELECT '{col}' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE {col} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan({col})) AS n_nan,
       count(*) FILTER (WHERE {col} = 'infinity'::double) AS n_pos_inf,
       count(*) FILTER (WHERE {col} = '-infinity'::double) AS n_neg_inf,
       count(*) FILTER (WHERE {fin} AND {col} < 0) AS n_negative,
       count(*) FILTER (WHERE {fin} AND {col} > 100) AS n_above_100,
       count(*) FILTER (WHERE {fin} AND {col} >= 0 AND {col} <= 1) AS n_fraction,
       min({col}) FILTER (WHERE {fin}) AS min_value,
       max({col}) FILTER (WHERE {fin}) AS max_value
FROM gauge_readings"""


READING_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(c) for c in ["lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s"]
)


def late_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: how late readings arrive after their own time."""
    return quality.late_readings(read_readings(spark, tables_dir))


LATE_READING_SUMMARY_SQL = """
SELECT estacion, count(*) AS n_rows,
       count(*) FILTER (WHERE fecha IS NULL) AS n_untimed,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(fecha)) / 3600000000.0 > 24) AS n_late,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fecha) < 0) AS n_early,
       max((epoch_us(ingested_at) - epoch_us(fecha)) / 3600000000.0) AS max_delay_hours
FROM gauge_readings GROUP BY estacion
"""


def drop_exact_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reading rows with their number of copies."""
    return quality.exact_duplicates(read_readings(spark, tables_dir).select(*READING_OUT))


DROP_EXACT_DUPLICATE_READINGS_SQL = f"""
SELECT {', '.join(READING_OUT)}, count(*) AS copies
FROM gauge_readings GROUP BY ALL
"""


def upsert_reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: the latest version of each (station, time)."""
    return quality.latest_versions(read_readings(spark, tables_dir).select(*READING_OUT))


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th flow percentiles per station."""
    return quality.flow_quantiles(read_readings(spark, tables_dir))


def merge_corrections(spark: SparkSession, batch: DataFrame, table_dir: str, quarantine_dir: str) -> str:
    """Merge a batch of readings into the current table; return the new version's folder.

    The table is a series of versions ``table_dir/version=N``.  Each merge
    reads the latest version, adds the batch, keeps the latest version of
    every (station, time) and writes version N+1, so a failed merge leaves the
    previous version intact.  A current table that cannot be read is an error.  Rows without station or time go to the
    quarantine folder instead.  The reduction ignores arrival order, so
    merging the same batch again gives the same table.
    """
    import os

    from pyspark.errors import AnalysisException

    rows = batch.select(*READING_OUT)
    unkeyed = quality.unkeyed_rows(rows)
    # Named by content, so that the same batch lands in the same folder again.
    size, digest = unkeyed.agg(F.count("*"), F.sum(F.xxhash64(*READING_OUT).cast("decimal(38,0)"))).first()
    if size:
        unkeyed.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={size}_{digest}"))
    try:
        versions = spark.read.parquet(table_dir).select("version").distinct().collect()
        latest = max(r["version"] for r in versions)
        current = spark.read.parquet(os.path.join(table_dir, f"version={latest}")).select(*READING_OUT)
        merged = quality.latest_versions(current.unionByName(rows))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = 0
        merged = quality.latest_versions(rows)
    out = os.path.join(table_dir, f"version={latest + 1}")
    merged.write.mode("overwrite").parquet(out)
    return out
