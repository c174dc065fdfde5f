"""Approximate nearest neighbours over balanced posting lists.

List centres are fitted on a bounded sample, halved again and again at the
median so that every list gets an equal share.  Any vector's nearest centres are
found by walking an in-memory graph that links each centre to its neighbours.
All vectors are indexed: one that lies near a boundary is written to several
lists.  A query walks the same graph and reads every list whose centre is not much
farther than its nearest.  How much farther is learned from the sample, whose true
neighbours are known, so recall does not depend on how many lists there are or how
clustered the vectors are.  The distances to the vectors in the lists are exact.

A list that many rows fall into is cut into parts of a fixed size, each searched
by a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.operators.materialize import materialize


@dataclass
class Centres:
    """List centres and the graph that is walked to find the nearest of them."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` centres near each row of ``x``, nearest first, and their distances (inf where there are fewer).

        All rows walk at once: each keeps its ``width`` best centres and expands
        the nearest one not yet expanded, until all of them are.
        """
        n, width = len(x), min(width, len(self.points))
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(self.points)), bool)
        best, far, expanded = np.zeros((n, 0), np.int64), np.zeros((n, 0)), np.zeros((n, 0), bool)
        new = np.broadcast_to(self.entries, (n, len(self.entries)))
        while True:
            distance = np.sqrt(((self.points[new] - x[:, None]) ** 2).sum(2))
            distance[seen[rows, new]] = np.inf
            seen[rows, new] = True
            best, far, expanded = np.hstack([best, new]), np.hstack([far, distance]), np.hstack([expanded, np.isinf(distance)])
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            best, far, expanded = best[rows, order], far[rows, order], expanded[rows, order]
            if expanded.all():
                return best, far
            at = np.argmin(np.where(expanded, np.inf, far), axis=1)[:, None]
            expanded[rows, at] = True
            new = self.links[best[rows, at][:, 0]]

    def within(self, x: np.ndarray, reach: float, least: int) -> list[np.ndarray]:
        """For each row of ``x``, the centres at most ``reach`` times as far as its nearest, and ``least`` near ones in any case.

        From those found by ``nearest`` the walk spreads to all neighbours of
        centres within reach, until none is new.
        """
        lists = []
        for point, near, far in zip(x, *self.nearest(x, least)):
            near, far = near[np.isfinite(far)], far[np.isfinite(far)]
            seen = np.zeros(len(self.points), bool)
            seen[near] = True
            found, edge = [near], near[far <= reach * far[0]]
            while len(edge):
                new = np.unique(self.links[edge])
                new = new[~seen[new]]
                seen[new] = True
                edge = new[np.sqrt(((self.points[new] - point) ** 2).sum(1)) <= reach * far[0]]
                found.append(edge)
            lists.append(np.concatenate(found))
        return lists


def fit_centres(sample: np.ndarray, lists: int, degree: int = 32, seed: int = 7) -> Centres:
    """Centres of about ``lists`` equal parts of the sample, and the graph over them."""
    rng = np.random.default_rng(seed)
    parts = [np.unique(sample, axis=0)]
    while len(parts) < lists and max(map(len, parts)) > 1:
        parts = [half for part in parts for half in (halved(part, rng) if len(part) > 1 else [part])]
    points = np.stack([p.mean(0) for p in parts])
    squares = (points**2).sum(1)
    near = min(degree, len(points))
    links = np.empty((len(points), near + 4), np.int64)
    for at in range(0, len(points), 1024):
        block = points[at : at + 1024]
        links[at : at + 1024, :near] = np.argsort(squares - 2 * block @ points.T, axis=1)[:, :near]
    links[:, near:] = rng.integers(0, len(points), (len(points), 4))
    return Centres(points, links, rng.permutation(len(points))[: int(np.ceil(np.sqrt(len(points))))])


def learned_reach(centres: Centres, sample: np.ndarray, k: int, copies: int, boundary: float, recall: float, trials: int = 256) -> float:
    """How many times as far as its nearest centre a query must look to meet ``recall`` of its ``k`` nearest in the sample."""
    k = min(k, len(sample) - 1)
    if k < 1:
        return 1.0
    needed = []
    squares = (sample**2).sum(1)
    for at in range(min(trials, len(sample))):
        distance = squares - 2 * sample @ sample[at]
        distance[at] = np.inf
        lists, far = centres.nearest(sample[np.argpartition(distance, k - 1)[:k]], copies)
        away = np.sqrt(((centres.points[lists] - sample[at]) ** 2).sum(2))
        away[~np.isfinite(far) | (far > boundary * far[:, :1])] = np.inf
        nearest = np.sqrt(((centres.points - sample[at]) ** 2).sum(1).min())
        # A query that is itself a centre has no ratio; its ``probes`` nearest lists must do.
        needed += [away.min(1) / nearest] if nearest > 0 else []
    return max(1.0, float(np.quantile(np.concatenate(needed), recall))) if needed else 1.0


def halved(part: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Two equal halves: a few steps of two-means, then a cut at the median of the distances' difference."""
    a, b = part[rng.choice(len(part), 2, replace=False)]
    for _ in range(6):
        side = part @ (b - a)
        order = np.argsort(side, kind="stable")
        left, right = part[order[: len(part) // 2]], part[order[len(part) // 2 :]]
        a, b = left.mean(0), right.mean(0)
    return [left, right]


def assign(centres: Centres, width: int, reach: float, rows_at_once: int = 1024) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds to each vector the lists whose centres are at most ``reach`` times as far as its nearest."""

    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows_at_once):
                part = frame.iloc[at : at + rows_at_once]
                best, far = centres.nearest(np.stack(part["vector"].to_numpy()), width)
                near = np.isfinite(far) & (far <= reach * far[:, :1])
                yield part.assign(lists=[b[n] for b, n in zip(best, near)])

    return lists


def select_lists(centres: Centres, reach: float, least: int, rows_at_once: int = 1024) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds to each query the lists that it reads."""

    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows_at_once):
                part = frame.iloc[at : at + rows_at_once]
                yield part.assign(lists=centres.within(np.stack(part["vector"].to_numpy()), reach, least))

    return lists


def search_list(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, x = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
            for own_id, vector in zip(queries["id"], queries["vector"]):
                distance = np.sqrt(((x - vector) ** 2).sum(1))
                distance[ids == own_id] = np.inf
                best = np.lexsort((ids, distance))[:k]
                best = best[np.isfinite(distance[best])]
                found.append(pd.DataFrame({"query_id": own_id, "id": ids[best], "distance": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "distance": []})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    list_rows: int | None = None,
    max_lists: int = 2048,
    sample_rows: int = 65536,
    copies: int = 4,
    boundary: float = 1.1,
    recall: float = 0.97,
    probes: int = 32,
    part_rows: int = 4096,
) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by Euclidean distance: ``query_id, rank, id, distance``.

    Both frames hold ``id`` (a number, once per frame) and ``vector`` (array of
    double; a shorter one counts as ending in zeros).  A row with the query's own
    id is no candidate.  Ties go to smaller ids.  With few vectors there is one list and the result is
    exact; without vectors or queries it is empty.

    ``list_rows`` is the aimed size of a list, by default the square root of the number
    of vectors, so that lists grow in number and length alike, up to ``max_lists`` lists; centres
    are fitted on at most ``sample_rows`` vectors.  A vector is in up to ``copies``
    lists within ``boundary`` times its nearest centre's distance; a query reads
    ``probes`` lists at least, and as many more as ``recall`` takes on the sample.
    """
    id_type = dict(vectors.dtypes)["id"]
    size, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    longest = F.lit(max(width or 0, query_width or 0, 1))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), longest - F.size("vector")))
    vectors, queries = vectors.select("id", padded.alias("vector")), queries.select("id", padded.alias("vector"))
    sample = vectors.orderBy(F.xxhash64("id")).select("vector").limit(sample_rows).toPandas()["vector"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, distance double")
    sample = np.stack(sample.to_numpy())
    centres = fit_centres(sample, min(max_lists, -(-size // (list_rows or isqrt(size)))))
    reach = learned_reach(centres, sample, k, copies, boundary, recall)
    schema = f"id {id_type}, vector array<double>, lists array<long>"
    posted = materialize(vectors.mapInPandas(assign(centres, copies, boundary), schema)).select("id", "vector", F.explode("lists").alias("list"))
    asked = queries.mapInPandas(select_lists(centres, reach, probes), schema).select("id", "vector", F.explode("lists").alias("list"))
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    posted = posted.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    asked = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
    keys = ["list", "part"]
    found = (
        posted.select("id", "vector", *keys).groupBy(*keys)
        .cogroup(asked.select("id", "vector", *keys).groupBy(*keys))
        .applyInPandas(search_list(k), f"query_id {id_type}, id {id_type}, distance double")
    )
    found = found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
