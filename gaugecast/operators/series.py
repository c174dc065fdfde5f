"""Series numbering and chunked windows.

Every window feature counts rows along a station's series, so every row needs
its position ``pos``.  A plain ``row_number`` over ``partitionBy(station)``
would send a whole station to one task, and one station may hold a large
share of all rows.  Instead:

1. Rows are cut into buckets by calendar year and, where a station has more than
   ``bucket_rows`` rows in a year, by equal stretches of that year.  A row with a
   wrong time far away opens a bucket of its own and changes no other.
2. Bucket sizes are counted (partial aggregation, tiny output) and turned
   into running offsets per station.
3. ``pos`` = bucket offset + ``row_number`` inside the bucket.  The window is
   partitioned by (station, bucket), so no task holds more than a bucket.

Windowed features then run on fixed-size chunks of ``pos`` with a halo of
neighbouring rows copied in (``with_halo``), which again bounds every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.config import MEASURES, SERIES_BUCKET_ROWS, SERIES_CHUNK_ROWS
from gaugecast.functions.columns import micros_since_epoch
from gaugecast.operators.joins import stored_side
from gaugecast.operators.materialize import materialize

STATION = "estacion"
YEAR_MICROS = 366 * 24 * 3600 * 1_000_000


def series_order(prefix: str = "") -> list[Column]:
    """Series order: time (null last), arrival, batch, then the measures."""
    cols = ["fecha", "ingested_at", "lote"] + MEASURES
    return [F.col(prefix + c).asc_nulls_last() for c in cols]


def _bucketed(df: DataFrame, bucket_rows: int) -> DataFrame:
    """Adds ``_untimed`` and ``_bucket`` so that (untimed, bucket) ascends with series order.

    Timed rows are bucketed by ``fecha``; untimed rows, which sort after all
    timed rows, by ``ingested_at``, their next sort key.
    """
    untimed = F.col("fecha").isNull()
    t = micros_since_epoch(F.coalesce(F.col("fecha"), F.col("ingested_at")))
    year = F.date_trunc("YEAR", F.coalesce(F.col("fecha"), F.col("ingested_at"))).cast("timestamp_ntz")
    framed = df.withColumns({"_untimed": untimed, "_year": micros_since_epoch(year), "_t": t})
    years = framed.groupBy(STATION, "_untimed", "_year").agg(F.count(F.lit(1)).alias("_n"))
    # Only years with more rows than a bucket holds are cut further.
    width = F.ceil(F.lit(float(YEAR_MICROS * bucket_rows)) / F.col("_n")).cast("long")
    dense = stored_side(years.where(F.col("_n") > bucket_rows).select(STATION, "_untimed", "_year", width.alias("_width")))
    out = framed.join(dense, [STATION, "_untimed", "_year"], "left")
    stretch = F.coalesce(F.floor((F.col("_t") - F.col("_year")) / F.col("_width")), F.lit(0))
    # Widths are whole microseconds, so a year plus its stretches ends before the next.
    return out.withColumn("_bucket", (F.col("_year") + stretch).cast("long")).drop("_t", "_year", "_width")


def number_series(
    df: DataFrame,
    order: list[Column] | None = None,
    bucket_rows: int = SERIES_BUCKET_ROWS,
) -> DataFrame:
    """Adds ``pos``: 1-based position of each row in its station's series.

    Also adds ``_station_rows``, the length of the row's series.
    """
    order = order or series_order()
    b = _bucketed(df, bucket_rows)
    counts = b.groupBy(STATION, "_untimed", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(STATION).orderBy("_untimed", "_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stored_side(
        counts.select(
            STATION, "_untimed", "_bucket",
            F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_offset"),
            F.sum("_cnt").over(Window.partitionBy(STATION)).alias("_station_rows"),
        )
    )
    joined = b.join(offsets, [STATION, "_untimed", "_bucket"], "left")
    # The series' length is the same for all rows of a bucket.  As a key it lets a filter on it act before rows are sorted.
    inside = Window.partitionBy(STATION, "_untimed", "_bucket", "_station_rows").orderBy(*order)
    return joined.withColumn("pos", F.col("_offset") + F.row_number().over(inside)).drop(
        "_untimed", "_bucket", "_offset"
    )


def _cols(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def number_within(
    df: DataFrame,
    index_col: str,
    out_col: str,
    group: str | list[str] = STATION,
    bucket_rows: int = SERIES_BUCKET_ROWS,
) -> DataFrame:
    """Dense 1-based rank of a unique, ascending ``index_col`` inside each group.

    Used to number the rows left after a filter (for example feature rows
    among all readings) with the same bounded-task layout as ``number_series``.
    """
    keys = _cols(group)
    framed = df.withColumn("_bucket", F.floor(F.col(index_col) / F.lit(bucket_rows)).cast("long"))
    counts = framed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.sum("_cnt").over(running).alias("_offset"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(index_col)
    # Most groups fit one bucket, which nothing precedes: only those of longer groups are stored.
    return (
        framed.join(stored_side(offsets.where(F.col("_offset").isNotNull())), [*keys, "_bucket"], "left")
        .withColumn(out_col, F.coalesce("_offset", F.lit(0)) + F.row_number().over(inside))
        .drop("_bucket", "_offset")
    )


def number_all(df: DataFrame, order: list[str], out_col: str) -> DataFrame:
    """Dense 1-based rank of every row of the whole table by ``order``, which should tell nearly all rows apart.

    Rows are dealt to tasks by ranges of the order columns, counted inside each range and stored; the sizes of the
    earlier ranges, a row per task, are then added.
    """
    # The id numbers rows inside a partition in its lower 33 bits.
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    counted = materialize(dealt.withColumns({"_range": F.spark_partition_id(), "_inside": inside}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("_range").agg(F.max("_inside").alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return counted.join(F.broadcast(offsets), "_range").withColumn(out_col, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before")


def group_offsets(df: DataFrame, group: str = STATION, within: list[str] | None = None) -> DataFrame:
    """Per group: its row count, the rows of all groups before it, and the rows of all groups.

    Groups are ordered by the group key (code-point order for strings), on
    their own for each value of the ``within`` columns.  The output has one row
    per group, so the running sum over it is small.
    """
    within = within or []
    counts = df.groupBy(*within, group).agg(F.count(F.lit(1)).alias("_group_rows"))
    every = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = F.sum("_group_rows").over(every.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumns({"_group_offset": F.coalesce(before, F.lit(0)), "_all_rows": F.sum("_group_rows").over(every)})


def with_halo(
    df: DataFrame,
    before: int,
    after: int,
    index_col: str = "pos",
    group: str | list[str] = STATION,
    chunk_rows: int = SERIES_CHUNK_ROWS,
) -> DataFrame:
    """Cut each group into chunks of ``chunk_rows`` positions plus halo copies.

    A row is placed in its own chunk (``_home`` true) and copied into the next
    chunk when it lies within ``before`` rows of the chunk end, and into the
    previous chunk when it lies within ``after`` rows of the chunk start.
    Windows over ``Window.partitionBy(group, "_chunk").orderBy(index_col)``
    with frames no wider than the halo then see every neighbour they need;
    keep only ``_home`` rows afterwards.
    """
    if before > chunk_rows or after > chunk_rows:
        raise ValueError("halo wider than a chunk")
    offset = F.col(index_col) - F.lit(1)
    chunk = F.floor(offset / F.lit(chunk_rows)).cast("long")
    within = offset - chunk * F.lit(chunk_rows)
    targets = F.array(
        F.struct(chunk.alias("_chunk"), F.lit(True).alias("_home")),
        F.when(within >= F.lit(chunk_rows - before), F.struct((chunk + 1).alias("_chunk"), F.lit(False).alias("_home"))),
        F.when((within < F.lit(after)) & (chunk > 0), F.struct((chunk - 1).alias("_chunk"), F.lit(False).alias("_home"))),
    )
    return (
        df.withColumn("_target", F.explode(F.array_compact(targets)))
        .select("*", "_target._chunk", "_target._home")
        .drop("_target")
    )


def chunk_window(index_col: str = "pos", group: str | list[str] = STATION) -> Window:
    return Window.partitionBy(*_cols(group), "_chunk").orderBy(index_col)
