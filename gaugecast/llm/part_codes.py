"""Vectors compressed to short codes: each of their parts becomes the nearest entry of a codebook.

The codebooks come from Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts.  Vectors are dealt with in blocks, with a
cover tree for each part: every node holds the points around its centre, its children
those around centres of half the radius.  Points lie in tree order beside their
cumulative sums, so that a node is a stretch whose sum is one subtraction.  By the
triangle inequality a node whose centre is close enough to one entry goes to it
whole; the search descends only where the nearest entry is in doubt, and compares
single points in the leaves.

All numbers are integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from gaugecast.llm.token_ids import gathered
from gaugecast.operators.materialize import materialize

#: Vectors in one tree, and points in a node that is not divided further.
BLOCK_ROWS = 4096
LEAF_POINTS = 8
#: Squares of differences between components up to this size add up without overflow.
LARGEST = 1 << 26


@dataclass
class CoverTree:
    """``order`` holds the points' rows in tree order, ``sums`` the sum of the points before each place.

    A node is ``first, last, first child, last child, squared radius``; its centre is its first point.
    """

    order: np.ndarray
    sums: np.ndarray
    nodes: np.ndarray

    def to_bytes(self) -> list[bytes]:
        return [self.order.tobytes(), self.sums.tobytes(), self.nodes.tobytes()]

    @staticmethod
    def from_bytes(order: bytes, sums: bytes, nodes: bytes) -> CoverTree:
        rows = np.frombuffer(order, np.int64)
        return CoverTree(rows, np.frombuffer(sums, np.int64).reshape(len(rows) + 1, -1), np.frombuffer(nodes, np.int64).reshape(-1, 5))

    @property
    def points(self) -> np.ndarray:
        return np.diff(self.sums, axis=0)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def build_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of integer points (rows), at least one."""
    order = np.arange(len(points))
    reach = squares(points, points[:1]).max()
    nodes = [np.array([[0, len(points), 0, 0, reach]])]
    radius, known = np.sqrt(reach) / 2, 0
    while True:
        level = nodes[-1]
        size = level[:, 1] - level[:, 0]
        open_nodes = np.flatnonzero((size > LEAF_POINTS) & (level[:, 4] > 0))
        if not len(open_nodes):
            break
        # Every open node takes its first free point as a centre and gives it all free points near it, over and over.
        first, size = level[open_nodes, 0], size[open_nodes]
        places = gathered(np.arange(len(points)), first, size)
        node, child = np.repeat(open_nodes, size), np.empty(len(places), np.int64)
        free, number = np.arange(len(places)), 0
        while len(free):
            begins = np.flatnonzero(np.append(True, node[free[1:]] != node[free[:-1]]))
            centre = np.repeat(free[begins], np.diff(np.append(begins, len(free))))
            near = squares(points[order[places[free]]], points[order[places[centre]]]) <= radius**2
            child[free[near]] = number
            free, number = free[~near], number + 1
        # A centre stays in front of the points it took.
        key = node * number + child
        sort = np.argsort(key, kind="stable")
        order[places], key = order[places[sort]], key[sort]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        stops = np.append(begins[1:], len(key))
        ordered = points[order[places]]
        reach = np.maximum.reduceat(squares(ordered, ordered[np.repeat(begins, stops - begins)]), begins)
        known += len(level)
        level[open_nodes, 2] = known + np.searchsorted(key[begins] // number, open_nodes)
        level[open_nodes, 3] = known + np.searchsorted(key[begins] // number, open_nodes, "right")
        none = np.zeros(len(begins), np.int64)
        nodes.append(np.column_stack([places[begins], places[begins] + stops - begins, none, none, reach]))
        radius /= 2
    return CoverTree(order, np.concatenate([np.zeros((1, points.shape[1]), np.int64), points[order].cumsum(0)]), np.concatenate(nodes))


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, last, entry`` of stretches that cover all points: the nearest entry, the first of equals."""
    points, found = tree.points, []
    nodes = tree.nodes[:1]
    while len(nodes):
        distance = squares(points[nodes[:, 0], None], entries)
        entry, radius = distance.argmin(1), np.sqrt(nodes[:, 4])
        nearest, second = np.sqrt(np.partition(distance, 1, axis=1)[:, :2]).T if len(entries) > 1 else (radius, np.inf)
        # The margin is far above the rounding of the roots.
        whole = (nodes[:, 4] == 0) | (nearest + 2 * radius < second * (1 - 1e-9) - 1e-6)
        found.append((nodes[whole, 0], nodes[whole, 1], entry[whole]))
        unclear = nodes[~whole]
        leaves, unclear = unclear[unclear[:, 3] == 0], unclear[unclear[:, 3] > 0]
        places = gathered(np.arange(len(points)), leaves[:, 0], leaves[:, 1] - leaves[:, 0])
        found.append((places, places + 1, squares(points[places, None], entries).argmin(1)))
        nodes = tree.nodes[gathered(np.arange(len(tree.nodes)), unclear[:, 2], unclear[:, 3] - unclear[:, 2])]
    return tuple(np.concatenate(column) for column in zip(*found))


def grow_trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of rows: ``rows`` (all columns but the vector) and the ``trees`` of their vectors' parts."""
    others = [c for c in vectors.columns if c != "vector"]
    row_type = vectors.select(*others).schema

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                points = block["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(block), parts, width)
                trees = [piece for part in range(parts) for piece in build_tree(points[:, part]).to_bytes()]
                rows = pa.StructArray.from_arrays([block[c] for c in others], others)
                one = pa.array([0, len(block)], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(one, rows), pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    return vectors.mapInArrow(grow, StructType([StructField("rows", ArrayType(row_type)), StructField("trees", ArrayType(BinaryType()))]))


def stored_trees(batch: pa.RecordBatch) -> Iterator[list[CoverTree]]:
    for pieces in batch["trees"]:
        pieces = pieces.as_py()
        yield [CoverTree.from_bytes(*pieces[at : at + 3]) for at in range(0, len(pieces), 3)]


def moved_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round; an entry without parts stays."""
    parts, size, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for trees in stored_trees(batch):
                for part, tree in enumerate(trees):
                    first, last, entry = nearest_entries(tree, books[part])
                    np.add.at(sums[part], entry, np.column_stack([tree.sums[last] - tree.sums[first], last - first]))
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    totals = np.zeros((parts, size, width + 1), np.int64)
    # As many rows as the codebooks have numbers.
    for place, value in blocks.select("trees").mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals.flat[place] = value
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of ``vector``, and the codebooks (part, entry, component).

    ``vectors`` has ``id``, ``vector`` (array of long, no nulls) and any other
    columns, among them none named code or error.  Each vector is cut into ``parts``
    equal parts; a shorter one, or one that cannot be cut evenly, counts as ending
    in zeros.  Codebooks start as the parts of the ``entries`` smallest ids, of
    fewer if there are fewer vectors, at most 256.  ``code`` holds two hex digits a
    part, ``error`` the sum of squared distances.  Repeated rows and ids are kept.
    Without vectors both results are empty.  A component beyond ``LARGEST`` in size is an error.
    """
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, -x))))
    longest, largest = vectors.agg(F.max(F.size("vector")), largest).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"a component of size {largest} is too large to compare exactly")
    width = -(-max(longest or 0, 1) // parts)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), parts * width - F.size("vector")))
    vectors = vectors.withColumn("vector", padded)
    start = [r["vector"] for r in vectors.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    others = vectors.drop("vector").schema
    schema = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), books
    blocks = materialize(grow_trees(vectors, parts, width))
    for _ in range(rounds):
        books = moved_entries(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], stored_trees(batch)):
                codes, errors = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(trees):
                    first, last, entry = nearest_entries(tree, books[part])
                    entry = np.repeat(entry, last - first)[np.argsort(gathered(np.arange(len(rows)), first, last - first))]
                    codes[tree.order, part] = entry
                    errors[tree.order] += squares(tree.points, books[part][entry])
                digits = codes.tobytes().hex()
                codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(codes, pa.string()), pa.array(errors)], schema.names)

    return blocks.mapInArrow(encode, schema), books
