"""Exact top-k search by inner product with block-at-a-time pruning.

The vectors are dealt over shards.  Within a shard they are put in an order
that keeps similar vectors together and cut into blocks, each with the largest
and smallest value of every term (component).  A query's summed term maxima
bound the score of any vector of a block.  Blocks are visited by falling bound
and scored through their forward index (the block's rows), until the next bound
is below the query's k-th best score.  The shards' best are merged.

Every query starts with a score that it is sure to reach, its k-th best over a
small sample of the vectors, so that no shard begins by scoring hopeless blocks.

Shards and query batches have fixed sizes, so a task's memory does not depend
on the number of vectors or queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
BLOCKS_PER_STEP = 8


def similar_together(x: np.ndarray, rows: int = BLOCK_ROWS) -> np.ndarray:
    """A row order whose runs of ``rows`` are alike: halves split at the median of the widest component."""
    done, todo = [], [np.arange(len(x))]
    while todo:
        part = todo.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        widest = np.ptp(x[part], axis=0).argmax()
        half = -(-len(part) // (2 * rows)) * rows
        part = part[np.argsort(x[part, widest], kind="stable")]
        todo += [part[half:], part[:half]]
    return np.concatenate(done) if done else np.arange(0)


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def pruned_top_k(
    query: np.ndarray, own_id, ids: np.ndarray, x: np.ndarray, bounds: np.ndarray, k: int, reached: float = -np.inf
) -> tuple[np.ndarray, np.ndarray, int]:
    """The query's k best rows of ``x`` (blocks of BLOCK_ROWS, bounded by ``bounds``) but its own: ids, scores and how many blocks were scored.

    Rows that score below ``reached`` may be left out.
    """
    top_ids, top_scores, scored = ids[:0], np.empty(0, np.int64), 0
    order = np.argsort(-bounds, kind="stable")
    for at in range(0, len(order), BLOCKS_PER_STEP):
        lowest = max(reached, top_scores[-1]) if len(top_ids) == k else reached
        step = order[at : at + BLOCKS_PER_STEP]
        step = step[bounds[step] >= lowest]
        if not len(step):
            break
        scored += len(step)
        rows = (step[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
        rows = rows[rows < len(ids)]
        rows = rows[ids[rows] != own_id]
        top_ids, top_scores = np.concatenate([top_ids, ids[rows]]), np.concatenate([top_scores, x[rows] @ query])
        best = best_first(top_scores, top_ids, k)
        top_ids, top_scores = top_ids[best], top_scores[best]
    return top_ids, top_scores, scored


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def block_bounds(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each query, the summed term maxima of every block of ``x``."""
    starts = np.arange(0, len(x), BLOCK_ROWS)
    return np.maximum(q, 0) @ np.maximum.reduceat(x, starts).T + np.minimum(q, 0) @ np.minimum.reduceat(x, starts).T


def reached_scores(sample_ids: np.ndarray, sample: np.ndarray, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds to each query its k-th best score over the sample, null where that has fewer candidates."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            reached = []
            for own_id, query in zip(frame["id"], matrix(frame["vector"], sample.shape[1])):
                scores = (sample @ query)[sample_ids != own_id]
                reached.append(int(np.partition(scores, -k)[-k]) if len(scores) >= k else None)
            yield frame.assign(reached=pd.array(reached, "Int64"))

    return add


def shard_search(k: int, width: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, x, q = rows["id"].to_numpy(), matrix(rows["vector"], width), matrix(queries["vector"], width)
            order = similar_together(x)
            ids, x = ids[order], x[order]
            reached = [-np.inf if pd.isna(r) else int(r) for r in queries["reached"]]
            for query, own_id, bound, least in zip(q, queries["id"], block_bounds(x, q), reached):
                best, scores, _ = pruned_top_k(query, own_id, ids, x, bound, k, least)
                found.append(pd.DataFrame({"query_id": own_id, "id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    return search


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 8192, query_rows: int = 4096, sample_rows: int = 2048) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, id, score``.

    Both frames hold ``id`` (a number, once per frame) and ``vector`` (array of
    long).  A row with the query's own id is no candidate.  Ties go to smaller
    ids; a query with fewer candidates gets them all, one without any gets no
    row.  A shorter vector counts as ending in zeros.  Scores are exact while
    they fit a long.  ``sample_rows`` vectors give the scores to start from.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, batches = -(-max(size[0], 1) // shard_rows), -(-max(n_queries, 1) // query_rows)
    width = max(size[1] or 0, query_width or 0, 1)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        return df.select(*df.columns, own_part, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    id_type = dict(vectors.dtypes)["id"]
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    vectors = vectors.select("id", "vector")
    # As a long, so that large scores keep their last digits.
    start = reached_scores(sample["id"].to_numpy(), matrix(sample["vector"], width), k)
    queries = queries.select("id", "vector").mapInPandas(start, f"id {dict(queries.dtypes)['id']}, vector array<long>, reached long")
    keys = ["shard", "batch"]
    found = (
        dealt(vectors, "shard", shards, "batch", batches).groupBy(*keys)
        .cogroup(dealt(queries, "batch", batches, "shard", shards).groupBy(*keys))
        .applyInPandas(shard_search(k, width), f"query_id {id_type}, id {id_type}, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
