"""Stretches of text that repeat themselves over and over, found exactly, and their removal.

A run is a stretch of consecutive words with a smallest period, extended as far as
the period goes.  Its first two periods start suffixes with a long common prefix.
The suffixes of all documents in a batch are ordered, and neighbours in that order
are united in classes, as in Kruskal's algorithm, from the longest common prefix to
the shortest.  Each class keeps its positions in text order: two positions that
become neighbours there, no further apart than their common prefix is long, repeat
each other and seed a run.  Neighbours always lie a smallest period apart, as a
smaller period would have put a position between them before.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.token_ids import small_batches

RUNS = "array<struct<start:int,length:int,period:int>>"


def stretch_classes(codes: np.ndarray) -> list[np.ndarray]:
    """Classes of stretches of 1, 2, 4, ... codes by where they start: equal for equal stretches, else in their order.

    Doubling goes on until all stretches differ.  Each array has one more entry, for the end.
    """
    n = len(codes)
    _, first, counts = np.unique(codes, return_inverse=True, return_counts=True)
    starts = np.cumsum(counts) - counts + 1
    levels = [np.append(starts[first], 0).astype(np.int32)]
    open_places = np.flatnonzero(counts[first] > 1)
    width = 1
    while open_places.size:
        old = levels[-1]
        beyond = old[np.minimum(open_places + width, n)]
        key = old[open_places].astype(np.int64) * (n + 1) + beyond
        order = np.argsort(key, kind="stable")
        key, places = key[order], open_places[order]
        at = np.arange(len(key))
        new_class = np.append(True, key[1:] != key[:-1])
        new_group = np.append(True, old[places[1:]] != old[places[:-1]])
        class_start, group_start = (np.maximum.accumulate(np.where(new, at, 0)) for new in (new_class, new_group))
        classes = old.copy()
        classes[places] += (class_start - group_start).astype(np.int32)
        levels.append(classes)
        alone = new_class & np.append(new_class[1:], True)
        open_places, width = places[~alone], 2 * width
    return levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes agree from places ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for power in reversed(range(len(levels))):
        length += (levels[power][a + length] == levels[power][b + length]).astype(np.int64) << power
    return length


def neighbour_pairs(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, prefix)`` of places that become neighbours in a class, at most ``prefix`` apart.

    ``order`` holds places by the suffixes that start there, ``shared`` the common
    prefixes of neighbours in it; those below ``least`` unite nothing.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(order)))
    members: list[list[int]] = [[place] for place in order.tolist()]

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge, prefix in zip(edges.tolist(), shared[edges].tolist()):
        large, small = root(edge), root(edge + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        kept, added = members[large], members[small]
        members[small] = []
        last = len(added) - 1
        for number, place in enumerate(added):
            at = bisect(kept, place)
            # Another added place may lie between this one and its neighbour among those kept.
            if at and place - kept[at - 1] <= prefix and (not number or added[number - 1] < kept[at - 1]):
                yield kept[at - 1], place - kept[at - 1], prefix
            if at < len(kept) and kept[at] - place <= prefix and (number == last or added[number + 1] > kept[at]):
                yield place, kept[at] - place, prefix
        if len(added) == 1:
            kept.insert(at, added[0])
        else:
            kept += added
            kept.sort()


def find_runs(codes: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """``start, length, period`` of all runs in rows, by start, then period."""
    # No run has a shorter common prefix between its first two periods.
    least = min(max(min_length - period, (min_periods - 1) * period) for period in range(1, min_length + 1))
    none = np.empty((0, 3), np.int64)
    if not len(codes):
        return none
    levels = stretch_classes(codes)
    level = min(least.bit_length() - 1, len(levels) - 1)
    counts = np.bincount(levels[level])
    places = np.flatnonzero(counts[levels[level][:-1]] > 1)
    if len(places) < 2:
        return none
    order = places[np.argsort(levels[-1][places], kind="stable")]
    pairs = np.array(list(neighbour_pairs(order, common_prefixes(levels, order[:-1], order[1:]), least)), np.int64).reshape(-1, 3)
    start, period, length = pairs[:, 0], pairs[:, 1], pairs[:, 1] + pairs[:, 2]
    # The words before the two periods tell whether the run begins earlier.
    begins = (start == 0) | (codes[start - 1] != codes[start + period - 1])
    runs = np.column_stack([start, length, period])[begins & (length >= np.maximum(min_length, min_periods * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (doc_id, text), texts whole.

    Words are what ASCII white space separates, numbered from 0.  ``runs`` are the
    stretches of at least ``min_length`` words and ``min_periods`` (2 or more)
    periods, by start, then period.  ``collapsed`` holds, joined by single spaces,
    the words that no run contains after its first period.  A null text, or one
    without words, has no runs and collapses to an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            # A text without words becomes a single empty one, which changes neither result.
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["text"]))
            flat, ends = words.flatten(), words.value_lengths().to_numpy(zero_copy_only=False).cumsum()
            document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            coded = flat.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False) + document * len(coded.dictionary)
            runs = find_runs(codes, min_length, min_periods)

            owner = document[runs[:, 0]]
            begin = np.concatenate([[0], ends])
            values = [pa.array(column.astype(np.int32)) for column in (runs[:, 0] - begin[owner], runs[:, 1], runs[:, 2])]
            offsets = np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32)
            dropped = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(codes) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(codes) + 1)
            kept = dropped.cumsum()[:-1] == 0
            kept_ends = np.concatenate([[0], kept.cumsum()])[begin].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, ["start", "length", "period"])),
                "collapsed": pc.binary_join(pa.ListArray.from_arrays(kept_ends, flat.filter(pa.array(kept))), " "),
            })

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(search, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")
