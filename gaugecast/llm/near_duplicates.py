"""Near-duplicate documents by word shingles: SuperMinHash, banding, exact check, grouping.

Every shingle carries a permutation of the signature's slots and offers each slot
its rank there plus a random fraction; a slot keeps the smallest offer.  Offers
are made rank by rank and stop once no later rank can win.  Documents whose
signatures agree in a band are candidates.

Groups, not pairs, are passed around.  Documents with equal shingle sets are one
class from the start.  Within a bucket, the classes whose signatures are alike
are linked by a spanning forest; the forests' components are compared again on
full shingle sets.  Both comparisons run over blocks of a fixed size, every block
with every other of its group, so a huge group is spread over many tasks, and
each task returns at most one link a member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.components import connected_components
from gaugecast.operators.materialize import materialize

#: 30 bands of 5 slots miss a pair of similarity 0.8 once in 150,000 times.
BANDS, BAND_SLOTS = 30, 5
#: A prime, so that any step walks through all slots.
SLOTS = 151
#: A pair of similarity 0.8 is six standard errors above this agreement of signatures.
LIKELY_AGREEMENT = 0.6
#: Members compared in one task: a megabyte of signatures, or as many shingle sets as fit easily.
SIGNATURE_BLOCK, SET_BLOCK = 8192, 512
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased.

    A text with fewer words is one shingle, one without words has none.  PySpark
    gives all workers of an application one hash seed, so hashes agree among them.
    """
    parts = text.encode().translate(LOWER).split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, parts), np.int64, len(parts)).view(np.uint64)
    run = min(words, len(parts))
    shingles = np.full(len(parts) - run + 1, run, np.uint64)
    for at in range(run):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(shingles)]
    return np.unique(mixed(shingles))


def signature(shingles: np.ndarray) -> bytes:
    """The SuperMinHash slots, a byte each, of a non-empty set."""
    slots = np.full(SLOTS, np.iinfo(np.uint64).max)
    first, step = shingles % np.uint64(SLOTS), np.uint64(1) + (shingles >> np.uint64(32)) % np.uint64(SLOTS - 1)
    ranks_at_once = min(SLOTS, -(-8 * SLOTS // len(shingles)))
    for start in range(0, SLOTS, ranks_at_once):
        rank = np.arange(start, min(start + ranks_at_once, SLOTS), dtype=np.uint64)[:, None]
        offers = rank << np.uint64(56) | mixed(shingles + rank * np.uint64(0xD1342543DE82EF95)) >> np.uint64(8)
        np.minimum.at(slots, ((first + rank * step) % np.uint64(SLOTS)).ravel(), offers.ravel())
        if slots.max() >> np.uint64(56) <= rank[-1, 0]:
            break
    return slots.astype(np.uint8).tobytes()


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature``; the last two are null without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or "", words)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """``id, data``: the shingle set of each document as bytes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", words).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["id", "data"])

    return docs.mapInArrow(shingle, "id long, data binary")


def forest(members: int, close: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each member the first member of its connected part; ``close`` tells which of the rest a member is linked to."""
    root, rest = np.arange(members), np.arange(members)
    while len(rest):
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            near = close(waiting.pop(), rest)
            root[rest[near]] = first
            waiting += rest[near].tolist()
            rest = rest[~near]
    return root


def alike_signatures(data: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    slots = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), SLOTS)
    return lambda i, rest: (slots[rest] == slots[i]).sum(1) >= LIKELY_AGREEMENT * SLOTS


def alike_sets(percent: int) -> Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]:
    def compare(data: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(d) // 8 for d in data])
        _, codes = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        starts, marked = np.cumsum(sizes) - sizes, np.zeros(codes.max() + 1, bool)

        def close(i: int, rest: np.ndarray) -> np.ndarray:
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[rest]
            marked[own] = False
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        return close

    return compare


def linked_members(groups: DataFrame, data: DataFrame, compare: Callable, block: int) -> DataFrame:
    """Links ``a, b`` that join the members of each group (``group, id``) that ``compare`` finds alike on their ``data`` (``id, data``).

    A group is cut into blocks of about ``block`` members, and every two blocks meet in a task.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                ids = members.values.field("id").to_numpy()
                root = forest(len(ids), compare(members.values.field("data").to_pylist()))
                linked = root != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size"))
    blocks = blocks.where("size > 1").drop("size")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    tiles = groups.join(blocks, "group").select("group", "id", F.explode(meets).alias("tile"))
    # Near-duplicates meet in many buckets: the same members are compared once.
    cells = tiles.groupBy("group", "tile").agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) > 1").select("ids").distinct()
    members = cells.select(F.xxhash64("ids").alias("cell"), F.explode("ids").alias("id")).join(data, "id")
    return members.groupBy("cell").agg(F.collect_list(F.struct("id", "data")).alias("members")).select("members").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` (80 or more) hundredths of their union.  ``component_id`` is the
    smallest doc_id that a document reaches over links, and ``kept`` marks it.
    Texts that are null or without words are linked with nothing.  Rows that share
    a doc_id are one document; those without one are linked, but name no group.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(sketched(docs, words))
    classes = sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    classes = materialize(classes.select("digest", F.col("first.doc_id").alias("id"), F.col("first.signature").alias("data")))

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.col("data").substr(i * BAND_SLOTS + 1, F.lit(BAND_SLOTS))))
    buckets = classes.select("id", F.explode(band).alias("group"))
    likely = connected_components(linked_members(buckets, classes.select("id", "data"), alike_signatures, SIGNATURE_BLOCK))
    likely = materialize(likely.withColumnRenamed("component", "group"))
    # Only texts with a likely partner are read in full again.
    candidates = docs.join(likely.select(F.col("id").alias("doc_id")).hint("shuffle_hash"), "doc_id", "left_semi")
    groups = connected_components(linked_members(likely, shingled(candidates, words), alike_sets(percent), SET_BLOCK))

    component = F.coalesce("component", "id").alias("component_id")
    classes = materialize(classes.join(groups, "id", "left").select("digest", component))
    found = sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
