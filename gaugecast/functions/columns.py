"""Column expressions used across jobs.  All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugecast.config import MEASURES

POS_INF = float("inf")
NEG_INF = float("-inf")

# Any maximal run of characters that is not a Unicode letter, a Unicode digit
# or '_' becomes one '_' in a station slug.
SLUG_SEPARATORS = r"[^\p{L}\p{N}_]+"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; everything else, infinities included, passes."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = col_or_name(c)
    # NaN counts as larger than infinity.
    return c.isNotNull() & (F.abs(c) < F.lit(POS_INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else null (windows skip nulls)."""
    c = col_or_name(c)
    return F.when(is_finite(c), c)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to [lo, hi]; null stays null (greatest/least would not)."""
    c = col_or_name(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return out


def station_key(c: Column | str = "estacion") -> Column:
    """Station of a row after cleaning: a null name becomes the text 'nan'."""
    return F.coalesce(col_or_name(c).cast("string"), F.lit("nan"))


def slug(c: Column | str = "estacion") -> Column:
    """Column-safe token of a station name.

    Lower-case, trim outer white space, turn runs of characters other than
    letters, digits and '_' into one '_', strip outer '_', and fall back to
    'est' when nothing is left.  Accented letters survive.
    """
    s = F.regexp_replace(F.trim(F.lower(col_or_name(c))), SLUG_SEPARATORS, "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("est")).otherwise(s)


def folder_label(c: Column | str = "estacion") -> Column:
    """Folder label of a station: spaces and '/' become '_', nothing else."""
    return F.translate(col_or_name(c), " /", "__")


def null_safe_measures_key(prefix: str = "") -> Column:
    """One struct of the four measures in which null equals null and NaN equals NaN.

    Spark's grouping already treats NaN as equal to NaN and null as equal to
    null, so the struct can be grouped or counted distinct directly.
    """
    return F.struct(*[F.col(prefix + m).alias(m) for m in MEASURES])


def micros_since_epoch(c: Column | str) -> Column:
    """Microseconds of a wall-clock (timestamp_ntz) value since 1970-01-01."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_or_name(c).cast("timestamp_ntz"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end, both wall-clock timestamps."""
    return (micros_since_epoch(end) - micros_since_epoch(start)) / F.lit(3_600_000_000.0)


def three_decimals(c: Column | str) -> Column:
    """A value written with exactly three decimals, or 'null'."""
    c = col_or_name(c)
    return F.coalesce(F.format_string("%.3f", c), F.lit("null"))
