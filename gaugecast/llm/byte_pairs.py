"""Byte-level BPE by tree reduction, and decoding, for vocabularies given as ranks of byte strings.

Encodings form a monoid.  A string's halves are encoded on their own, down to
a few bytes, and joined: the tokens on either side of the seam are encoded again
in a window that grows until the tokens outside it cannot change.  That is proven
by pairs.  Merges are taken by rank, then from the left, so those within a pair of
tokens come in the same order whatever surrounds it; hence a row of tokens encodes
its own text if, and only if, every two neighbours do.  Inside the halves and the
window that holds already, which leaves the window's two edges to look at.

The split pattern's matches never merge with each other: there, joining is
concatenation.  Words are encoded once and remembered within a limit of bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.token_ids import WHITE, WordEncoder, gathered, small_batches, spaced_words, worker_store

#: Above any rank.
NEVER = 1 << 40
#: Pairs of tokens, and encodings of leaves, that a Python worker remembers.
MEMO_PAIRS = 100_000
#: Strings up to this length are the tree's leaves.
LEAF = 6
#: Windows up to this length are searched for the best pair, longer ones keep an agenda.
SCANNED = 48
#: Ids decoded at once; longer documents are decoded in halves.
LEAF_IDS = 8192
#: White space with what follows it: no match of a split pattern reaches over the start of such a stretch.
STRETCHES = regex.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks in a file of lines with a base64 byte string and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class ByteVocabulary:
    """Encodes and decodes byte strings; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = {rank: token for token, rank in ranks.items()}
        self.holding: dict[int, bool] = {}
        self.leaves: dict[bytes, list[int]] = {}
        table = [self.texts.get(i, b"") for i in range(max(self.texts, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in table], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    def merged(self, text: bytes) -> list[int]:
        """The ids of a window, merging its best-ranked pair, the leftmost of equals, until none has a rank."""
        if len(text) > SCANNED:
            return self.merged_by_agenda(text)
        rank, cuts = self.ranks.get, list(range(len(text) + 1))
        found = [rank(text[at : at + 2], NEVER) for at in range(len(text) - 1)]
        while found and (best := min(found)) < NEVER:
            at = found.index(best)
            del found[at], cuts[at + 1]
            if at < len(found):
                found[at] = rank(text[cuts[at] : cuts[at + 2]], NEVER)
            if at:
                found[at - 1] = rank(text[cuts[at - 1] : cuts[at + 1]], NEVER)
        return [self.ranks[text[a:b]] for a, b in zip(cuts, cuts[1:])]

    def merged_by_agenda(self, text: bytes) -> list[int]:
        """The same for a window of any length, in time that grows little faster than the window."""
        rank, size = self.ranks.get, len(text)
        ends = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, size - 1))
        agenda = [found << 32 | at for at in range(size - 1) if (found := rank(text[at : at + 2], NEVER)) < NEVER]
        heapify(agenda)
        while agenda:
            candidate = heappop(agenda)
            left = candidate & 0xFFFFFFFF
            middle = ends[left]
            if not middle or middle >= size or rank(text[left : ends[middle]]) != candidate >> 32:
                continue
            end = ends[left] = ends[middle]
            ends[middle] = 0
            if end < size:
                before[end] = left
                if (found := rank(text[left : ends[end]], NEVER)) < NEVER:
                    heappush(agenda, found << 32 | left)
            first = before[left]
            if first >= 0 and (found := rank(text[first:end], NEVER)) < NEVER:
                heappush(agenda, found << 32 | first)
        return [self.ranks[text[at:end]] for at, end in enumerate(ends) if end]

    def holds(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what their text is encoded to."""
        pair = left << 32 | right
        if pair not in self.holding:
            if len(self.holding) >= MEMO_PAIRS:
                self.holding.clear()
            self.holding[pair] = self.merged(self.texts[left] + self.texts[right]) == [left, right]
        return self.holding[pair]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two encoded strings in a row."""
        if self.holds(left[-1], right[0]):
            return left + right
        back = ahead = 1
        while True:
            window = self.merged(b"".join(map(self.texts.__getitem__, left[-back:] + right[:ahead])))
            left_holds = back >= len(left) or self.holds(left[-back - 1], window[0])
            right_holds = ahead >= len(right) or self.holds(window[-1], right[ahead])
            if left_holds and right_holds:
                return left[:-back] + window + right[ahead:]
            back, ahead = back if left_holds else 2 * back, ahead if right_holds else 2 * ahead

    def encode(self, text: bytes) -> list[int]:
        """The ids of a byte string that is not empty, from those of its halves."""
        if len(text) > LEAF:
            half = len(text) // 2
            return self.joined(self.encode(text[:half]), self.encode(text[half:]))
        if text not in self.leaves:
            if len(self.leaves) >= MEMO_PAIRS:
                self.leaves.clear()
            self.leaves[text] = self.merged(text)
        return self.leaves[text]

    def encode_match(self, text: bytes) -> list[int]:
        """The ids of one match of the split pattern; one that is itself a token stays whole."""
        return [self.ranks[text]] if text in self.ranks else self.encode(text)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids: those of the first half, then those of the second."""
        if len(ids) > LEAF_IDS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return gathered(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def byte_encoder(ranks: bytes, pattern: str) -> tuple[ByteVocabulary, WordEncoder]:
    """The vocabulary of a rank file's content and an encoder of texts, one of each in a Python worker."""
    store = worker_store(f"bytes-{hash(ranks)}-{pattern}")
    if "vocabulary" not in store:
        store["vocabulary"] = vocabulary = ByteVocabulary(read_ranks(ranks))
        matches = regex.compile(pattern).findall

        def encode_words(words: list[str]) -> list[bytes]:
            return [array("I", [i for match in matches(word) for i in vocabulary.encode_match(match.encode())]).tobytes() for word in words]

        store["encoder"] = WordEncoder(lambda texts: spaced_words(texts, STRETCHES), encode_words)
    return store["vocabulary"], store["encoder"]


def encode_bytes(docs: DataFrame, ranks: bytes, pattern: str, check: bool = False) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (doc_id, text), texts whole.

    ``ranks`` is the content of a rank file.  ``pattern`` cuts texts into the
    matches that are encoded separately; it must not have a match that goes on from
    other characters into white space.  Strings of special tokens are ordinary text.
    A null or empty text has no ids; repeated rows are each encoded.
    With ``check``, a binary column ``decoded`` holds what the ids decode to.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = byte_encoder(ranks, pattern)
        for batch in small_batches(batches, "text"):
            ids = encoder(batch["text"])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32))
            columns = {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends, flat)}
            if check:
                columns["decoded"] = pa.array([vocabulary.decode(own) for own in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + ", decoded binary" * check)


def decode_bytes(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, decoded`` for each row of ``encoded`` (doc_id, ids); null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = byte_encoder(ranks, "")
        for batch in batches:
            column = batch["ids"]
            flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [vocabulary.decode(flat[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, decoded binary")
