"""Exponentially weighted average along a series, with pandas' missing-value rule.

The average is recursive, so no bounded window frame gives it exactly.  A
series is cut into chunks of positions (the same chunks the other window
features use) and solved in three steps, each bounded by one chunk or by the
number of chunks of a station:

1. Per chunk, a summary of how the chunk maps an incoming state to its
   outgoing state (Arrow batches into pandas, one chunk per group).
2. Per station, a sequential pass over the chunk summaries gives the state
   entering every chunk (one small row per chunk).
3. Per chunk, the average is recomputed from the entering state: the first
   observation is averaged with it, the rest follow with
   ``pandas.Series.ewm(adjust=False)``.

The state is the last average ``e`` and the count ``g`` of missing values
since the last observation: an observation ``x`` after ``g`` missing values
moves the average to ``(d*e + a*x) / (d + a)`` with ``d = (1-a)**(g+1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SUMMARY_SCHEMA = (
    "estacion string, _chunk long, n_rows long, has_obs boolean, g_first long, "
    "x_first double, p double, q double, g_trail long"
)
SEED_SCHEMA = "estacion string, _chunk long, e_in double, g_in long"


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def _ewm(values: np.ndarray, span: int) -> np.ndarray:
    return (
        pd.Series(values, dtype="float64")
        .ewm(alpha=_alpha(span), adjust=False, ignore_na=False)
        .mean()
        .to_numpy()
    )


def chunk_summary(span: int, value_col: str):
    """Grouped-map function: one summary row per (station, chunk)."""

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = pdf[value_col].to_numpy(dtype="float64")
        observed = ~np.isnan(x)
        n = len(x)
        row = {
            "estacion": pdf["estacion"].iloc[0],
            "_chunk": int(pdf["_chunk"].iloc[0]),
            "n_rows": n,
            "has_obs": bool(observed.any()),
            "g_first": n,
            "x_first": np.nan,
            "p": np.nan,
            "q": np.nan,
            "g_trail": n,
        }
        if observed.any():
            first = int(np.argmax(observed))
            last = n - 1 - int(np.argmax(observed[::-1]))
            tail = x[first:].copy()
            tail[0] = 0.0
            q = _ewm(tail, span)[-1]
            tail[0] = 1.0
            p = _ewm(tail, span)[-1] - q
            row.update(g_first=first, x_first=float(x[first]), p=float(p), q=float(q), g_trail=n - 1 - last)
        return pd.DataFrame([row])

    return summarize


def chunk_seeds(span: int):
    """Grouped-map function over one station's chunk summaries: entering states."""
    a = _alpha(span)

    def seeds(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        e, g = np.nan, 0
        out_e, out_g = [], []
        for has_obs, n_rows, g_first, x_first, p, q, g_trail in zip(
            pdf["has_obs"], pdf["n_rows"], pdf["g_first"], pdf["x_first"], pdf["p"], pdf["q"], pdf["g_trail"]
        ):
            if not has_obs:
                g += int(n_rows)
            else:
                if np.isnan(e):
                    e_first = x_first
                else:
                    d = (1.0 - a) ** (g + int(g_first) + 1)
                    e_first = e if e == x_first else (d * e + a * x_first) / (d + a)
                e, g = p * e_first + q, int(g_trail)
            # The state after this chunk is the state entering the next one.
            out_e.append(e)
            out_g.append(g)
        return pd.DataFrame(
            {"estacion": pdf["estacion"].to_numpy(), "_chunk": pdf["_chunk"].to_numpy() + 1, "e_in": out_e, "g_in": out_g}
        )

    return seeds


def _seeded(values: np.ndarray, e_in: float, g_in: int, span: int) -> np.ndarray:
    """The average over ``values`` entering with state (e_in, g_in)."""
    observed = np.flatnonzero(~np.isnan(values))
    if np.isnan(e_in) or not len(observed):
        return _ewm(values, span) if np.isnan(e_in) else np.full(len(values), e_in)
    first, a = observed[0], _alpha(span)
    weight = (1.0 - a) ** (int(g_in) + first + 1)
    x = values[first]
    seeded = values[first:].copy()
    seeded[0] = e_in if e_in == x else (weight * e_in + a * x) / (weight + a)
    return np.concatenate([np.full(first, e_in), _ewm(seeded, span)])


def running_average(span: int):
    """Column function over rows in series order, chunk after chunk: the average at each row.

    Takes whether the row starts a chunk, its value, and the state entering its
    chunk.  The state is carried along a task's rows, so results need their order.
    """

    @F.pandas_udf("double")
    def average(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        e, g = np.nan, 0
        for starts, values, e_in, g_in in batches:
            x = values.to_numpy(dtype="float64")
            out = np.empty(len(x))
            starting = starts.to_numpy(dtype=bool)
            cuts = np.flatnonzero(np.append(True, starting[1:]))[: len(x)]
            for lo, hi in zip(cuts, [*cuts[1:], len(x)]):
                if starting[lo]:
                    e, g = e_in.iat[lo], int(g_in.iat[lo])
                out[lo:hi] = _seeded(x[lo:hi], e, g, span)
                observed = np.flatnonzero(~np.isnan(x[lo:hi]))
                e, g = (out[hi - 1], int(hi - lo - 1 - observed[-1])) if len(observed) else (e, g + int(hi - lo))
            yield pd.Series(out)

    # Spark then leaves it where it stands, above the sort and below later filters.
    return average.asNondeterministic()


def add_ewma(
    chunked: DataFrame,
    value_col: str,
    out_col: str,
    span: int,
    chunk_rows: int,
) -> DataFrame:
    """Adds ``out_col`` to home rows carrying ``estacion``, ``pos``, ``_chunk`` and ``_station_rows``.

    ``chunked`` must be hash-partitioned by (estacion, _chunk), as the chunk
    windows leave it.  Only chunks followed by another chunk of the same
    series are summarized; the seed join matches that partitioning, so only
    the small seed table moves.  Python is sent four columns of each row.
    """
    not_last = F.col("_chunk") < F.floor((F.col("_station_rows") - F.lit(1)) / F.lit(chunk_rows))
    # Most series fit one chunk: their rows are left out by length, before any of this numbers them.
    several = F.col("_station_rows") > F.lit(chunk_rows)
    summaries = (
        chunked.where(several & not_last)
        .select("estacion", "_chunk", "pos", value_col)
        .groupBy("estacion", "_chunk")
        .applyInPandas(chunk_summary(span, value_col), SUMMARY_SCHEMA)
    )
    seeds = summaries.groupBy("estacion").applyInPandas(chunk_seeds(span), SEED_SCHEMA)
    ordered = chunked.join(seeds, ["estacion", "_chunk"], "left").sortWithinPartitions("estacion", "_chunk", "pos")
    starts = (F.col("pos") - 1) % chunk_rows == 0
    average = running_average(span)(starts, F.col(value_col), F.col("e_in"), F.coalesce("g_in", F.lit(0).cast("long")))
    return ordered.withColumn(out_col, average).drop("e_in", "g_in")
