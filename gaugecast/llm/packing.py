"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then placed largest
first into the fullest sequence that has room.  A local search goes on with the
underfull sequences: it moves a piece, swaps one for one, or two for one, whenever
that raises the sum of squared fills, so that emptier sequences drain into fuller
ones until some are empty and drop out.

Only the pieces' lengths are packed, in pools of a fixed number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugecast.llm.token_ids import small_batches, tokenizer_encoder
from gaugecast.operators.materialize import materialize

PATIENCE = 20


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and an end id, cut to ``capacity``.

    ``tokenizer`` is a byte-level tokenizer's JSON definition.  Only longer
    documents are cut, so that all pieces but the first are full.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer, words_keep_space=True)
        end = np.array([end_id], np.uint32)
        for batch in small_batches(batches, "text"):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text_ids in enumerate(encoder(batch["text"])):
                whole = np.concatenate([text_ids, end])
                stops = range(len(whole) % capacity or capacity, len(whole) + 1, capacity)
                for number, stop in enumerate(stops):
                    at = max(0, stop - capacity) if number else 0
                    rows.append(row), piece.append(number), start.append(at), length.append(stop - at), ids.append(whole[at:stop].tobytes())
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Lengths, largest first, each into the fullest bin that has room; bins by their lengths."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0
    for n in sorted(lengths, reverse=True):
        fits = rooms >> n
        room = n + (fits & -fits).bit_length() - 1 if fits else capacity
        items = by_room[room].pop() if fits else []
        if fits and not by_room[room]:
            rooms ^= 1 << room
        items.append(n)
        by_room[room - n].append(items)
        rooms |= 1 << room - n
    return [items for bins in by_room.values() for items in bins]


def totals(items: list[int]) -> dict[int, tuple[int, ...]]:
    """What no, one or two of the lengths add up to, and which they are."""
    counts = Counter(items)
    pairs = {x + y: (x, y) for x, y in combinations_with_replacement(counts, 2) if x != y or counts[x] > 1}
    return pairs | {x: (x,) for x in counts} | {0: ()}


def drain(bins: list[list[int]], capacity: int, least: int) -> list[list[int]]:
    """One pass of the local search, emptiest bins first.

    A bin gives one or two lengths to another that has room for them after giving
    back less: nothing, one or two lengths.  It does so only if that raises the
    sum of squared fills.
    """
    fills = [sum(b) for b in bins]
    room_for, holder = np.full(capacity + 1, -1), np.zeros(capacity + 1, np.int64)
    for number in sorted(range(len(bins)), key=fills.__getitem__, reverse=True):
        for total in totals(bins[number]) if fills[number] < capacity else ():
            room_for[total], holder[total] = capacity - fills[number], number
    sizes, left, changed = np.arange(capacity + 1), len(bins), set()
    for source in sorted(range(len(bins)), key=fills.__getitem__):
        if left <= least or fills[source] == capacity:
            break
        for given, gives in [] if source in changed else sorted(totals(bins[source]).items(), reverse=True):
            for total in np.flatnonzero(room_for[:given] >= given - sizes[:given]).tolist():
                other = int(holder[total])
                if other in changed:
                    room_for[total] = -1
                elif other != source and fills[other] + given - total > fills[source]:
                    back = totals(bins[other])[total]
                    for items, out, into in ((bins[source], gives, back), (bins[other], back, gives)):
                        for x in out:
                            items.remove(x)
                        items += into
                    fills[source] += total - given
                    fills[other] += given - total
                    changed |= {source, other}
                    break
            if source in changed:
                break
        left -= not bins[source]
    return [b for b in bins if b]


def drained(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """The bins after passes of the local search: until their number is the least
    possible, nothing changes, or ``PATIENCE`` passes in a row have emptied none."""
    least, waited = -(-sum(map(sum, bins)) // capacity), 0
    while len(bins) > least and waited < PATIENCE:
        before = len(bins), sum(sum(b) ** 2 for b in bins)
        bins = drain(bins, capacity, least)
        waited = waited + 1 if len(bins) == before[0] else 0
        if (len(bins), sum(sum(b) ** 2 for b in bins)) == before:
            break
    return bins


def pack_pool(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].tolist()
        waiting: dict[int, list[int]] = defaultdict(list)
        for row, n in enumerate(lengths):
            waiting[n].append(row)
        sequence, offset = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        for number, items in enumerate(drained(best_fit(lengths, capacity), capacity)):
            at = 0
            for n in items:
                row = waiting[n].pop()
                sequence[row], offset[row] = number, at
                at += n
        return pieces.assign(sequence_id=pieces["pool"].to_numpy(np.int64) << 32 | sequence, offset=offset).drop(columns="pool")

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, pool_pieces: int = 250_000) -> DataFrame:
    """``pieces`` (``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``, gapless from 0.

    Columns are carried along, so pass only what identifies a piece.  The frame is
    stored once, as its size sets the number of pools.  No pieces give no sequences.
    """
    pieces = materialize(pieces)
    pools = -(-max(pieces.count(), 1) // pool_pieces)
    pool = F.pmod(F.xxhash64(*pieces.columns), F.lit(pools)).cast("int").alias("pool")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.select("*", pool).groupBy("pool").applyInPandas(pack_pool(capacity), schema)
