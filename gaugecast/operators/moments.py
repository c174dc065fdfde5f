"""Distributed sufficient statistics for linear flow models.

A model of log flow on the 25 shared features plus, per station, three
interaction terms and an indicator is fully determined by the per-station
count, means and centred cross-products of the 25 features and the target:
interactions and indicators are shared columns masked by station.  Executors
compute these moments per (station, block) in one aggregation over the
feature rows; training sets are then unions of blocks, merged exactly with
the parallel-variance update.  No wide design frame is ever built and the
solver sees a matrix whose size depends on the stations, not on the rows.

Cross-products are taken around the mean of the rows at hand and merged with
their means, so no sum of squares is taken far from the data's centre and a
column that is constant within a group stays recognizable as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gaugecast.config import FEATURES
from gaugecast.functions.columns import is_finite

TARGET = "_t"
VARIABLES = FEATURES + [TARGET]
D = len(VARIABLES)
IU = np.triu_indices(D)
#: Groups whose moments a task holds at once, about 6 KB each.
HELD_GROUPS = 4096
MOMENT_FIELDS = [StructField("n", DoubleType()), StructField("mean", ArrayType(DoubleType())), StructField("m2", ArrayType(DoubleType()))]


def log_target(df: DataFrame) -> DataFrame:
    """Adds the model target ln(1 + y_target)."""
    return df.withColumn(TARGET, F.log1p(F.col("y_target")))


def audit_targets(features: DataFrame) -> None:
    """Fail when a target is not finite or at most -1, or a feature is not finite."""
    bad_target = ~is_finite("y_target") | (F.col("y_target") <= F.lit(-1.0))
    bad_feature = F.lit(False)
    for c in FEATURES:
        bad_feature = bad_feature | ~is_finite(c)
    row = features.agg(
        F.sum(F.when(bad_target, 1).otherwise(0)).alias("bad_target"),
        F.sum(F.when(bad_feature, 1).otherwise(0)).alias("bad_feature"),
    ).first()
    if row is not None and (row["bad_target"] or 0) > 0:
        raise ValueError(f"{row['bad_target']} targets are not finite or are <= -1; log1p is undefined")
    if row is not None and (row["bad_feature"] or 0) > 0:
        raise ValueError(f"{row['bad_feature']} feature rows hold non-finite values")


@dataclass
class Moments:
    """Count, mean vector and centred cross-product matrix of the model variables."""

    n: float
    mean: np.ndarray
    m2: np.ndarray

    @staticmethod
    def empty() -> "Moments":
        return Moments(0.0, np.zeros(D), np.zeros((D, D)))

    def merge(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m2)


def merged_moments(group_cols: list[str], summarize: Callable[[pd.DataFrame], Iterator[tuple[tuple, Moments]]], held: int = HELD_GROUPS):
    """Per partition: what ``summarize`` makes of each batch, merged by group while at most ``held`` groups are in memory.

    Groups that the rows reach last stay longest.  Where rows come sorted by group, there is one row a group.
    """

    def frame(found: list[tuple[tuple, Moments]]) -> pd.DataFrame:
        return pd.DataFrame([(*key, m.n, m.mean, m.m2[IU]) for key, m in found], columns=[*group_cols, "n", "mean", "m2"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, Moments] = {}
        for pdf in batches:
            for key, own in summarize(pdf):
                before = found.pop(key, None)
                found[key] = own if before is None else before.merge(own)
                if len(found) > held:
                    out = list(found)[: len(found) - held // 2]
                    yield frame([(k, found.pop(k)) for k in out])
        if found:
            yield frame(list(found.items()))

    return run


def merged_by_group(rows: DataFrame, groups: StructType | str, summarize: Callable[[pd.DataFrame], Iterator[tuple[tuple, Moments]]]) -> DataFrame:
    """A moment frame of the moments that ``summarize`` makes of each batch; ``groups`` is the schema of their keys."""
    keys = StructType.fromDDL(groups) if isinstance(groups, str) else groups
    group_cols = keys.fieldNames()
    schema = StructType([*keys, *MOMENT_FIELDS])

    def of_moments(pdf: pd.DataFrame) -> Iterator[tuple[tuple, Moments]]:
        return zip(pdf[group_cols].itertuples(index=False, name=None), row_moments(pdf))

    partial = rows.mapInPandas(merged_moments(group_cols, summarize), schema)
    sorted_groups = partial.repartition(*group_cols).sortWithinPartitions(*group_cols)
    return sorted_groups.mapInPandas(merged_moments(group_cols, of_moments), schema)


def moment_frame(features: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: the count ``n``, the ``mean`` of the features and the target, and their centred cross-products ``m2``.

    ``features`` must carry the group columns, the 25 features and
    ``y_target``.  Each task takes its rows of a group as one matrix product a
    batch, centred on their own mean; a row per group and task is then shuffled
    and merged exactly.
    """

    def of_rows(pdf: pd.DataFrame) -> Iterator[tuple[tuple, Moments]]:
        if pdf.empty:
            return
        group = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
        order = np.argsort(group, kind="stable")
        x = pdf[VARIABLES].to_numpy(dtype="float64")[order]
        first = np.flatnonzero(np.append(True, np.diff(group[order]) > 0))
        keys = pdf[group_cols].iloc[order[first]].itertuples(index=False, name=None)
        for key, a, b in zip(keys, first, [*first[1:], len(x)]):
            mean = x[a:b].mean(0)
            rest = x[a:b] - mean
            yield key, Moments(float(b - a), mean, rest.T @ rest)

    rows = log_target(features).select(*group_cols, *VARIABLES)
    return merged_by_group(rows, rows.select(*group_cols).schema, of_rows)


def row_moments(pdf: pd.DataFrame) -> Iterator[Moments]:
    """The moments in each row of a moment frame."""
    for n, mean, half in zip(pdf["n"], pdf["mean"], pdf["m2"]):
        m2 = np.zeros((D, D))
        m2[IU] = half
        yield Moments(n, np.asarray(mean, float), m2 + np.triu(m2, 1).T)


def station_moments(pdf: pd.DataFrame) -> dict[str, Moments]:
    """Per station, the merge of its rows of a moment frame."""
    out: dict[str, Moments] = {}
    for station, own in zip(pdf["estacion"], row_moments(pdf)):
        out[station] = out[station].merge(own) if station in out else own
    return out
