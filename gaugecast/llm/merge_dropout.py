"""Subword encoding with seeded merge-dropout, and decoding, for merge-type vocabularies.

A word's symbols are merged in the order of an agenda: the best-ranked pair
first.  With dropout, each candidate merge that comes up is skipped at the dropout
rate, drawn anew for every word of every document from a hash of the seed, the
document and the word's place in it.  So a seed gives one segmentation, another
seed a different one, and all of them decode to the same text.

What is drawn is how many candidates pass before the next one is skipped.  Words are
merged side by side, a row each in a matrix of symbols: the distinct words of a
batch once without dropout, then those occurrences that a skipped candidate changes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gaugecast.llm.near_duplicates import mixed
from gaugecast.llm.token_ids import gathered, small_batches, spaced_words, worker_store

SPACE = "▁"
#: In place of a part that was merged away, or a character that must not merge; no piece has it.
GONE = "\0"
#: Longer words are merged one by one.
LONG_WORD = 48
#: Bytes of text worked on at once.
BATCH_BYTES = 1 << 20
#: Words merged side by side, and skipped candidates drawn for each; hardly any word has more.
ROWS = 8192
DRAWS = 8
#: Above the number of any candidate, and any rank.
NEVER = 1 << 31
#: An unknown character's symbol is its code point above this number, which no id reaches.
UNKNOWN = 1 << 24
#: Above any rank and id in one number.
NO_MERGE = 1 << 62
ODD_WORDS = re.compile(" *[^ ]+| +")


class Vocabulary:
    """Pieces of a SentencePiece merge-type model with byte fallback, by text and by id."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        normal = [i for i in every if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.ids = {processor.id_to_piece(i): i for i in normal}
        self.rank = {processor.id_to_piece(i): int(-processor.get_score(i)) + 1 for i in normal}
        self.byte_ids = {int(processor.id_to_piece(i)[3:5], 16): i for i in every if processor.is_byte(i)}
        texts = [b""] * len(every)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            texts[i] = bytes([byte])
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        # The pieces that a pair of neighbours merges to, as rank and id in one number, by the pair's key.
        pairs = {
            self.ids[a] << 32 | self.ids[b]: self.rank[piece] << 32 | i
            for piece, i in self.ids.items() for cut in range(1, len(piece)) if (a := piece[:cut]) in self.ids and (b := piece[cut:]) in self.ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merges = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.symbols = np.arange(UNKNOWN, UNKNOWN + 0x110000, dtype=np.int32)
        self.byte_symbols = np.array([self.byte_ids.get(b, 0) for b in range(256)], np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[[ord(" "), ord(SPACE)]] = self.symbols[ord(SPACE)], UNKNOWN + ord(SPACE)

    def with_bytes(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words with ``sizes`` symbols each, and those sizes, once unknown characters are the ids of their bytes."""
        unknown = symbols >= UNKNOWN
        if not unknown.any():
            return symbols, sizes
        points = symbols[unknown] - UNKNOWN
        repeats = np.ones(len(symbols), np.int64)
        repeats[unknown] += (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        out = np.repeat(symbols, repeats)
        text = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(unknown, repeats)] = self.byte_symbols[np.frombuffer(text, np.uint8)]
        return out, np.bincount(np.repeat(np.arange(len(sizes)), sizes), repeats, len(sizes)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def passed(keys: np.ndarray, number: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates pass before the next is skipped, for the ``number``-th draw of each key."""
    if not dropout:
        return np.full(np.broadcast(keys, number).shape, NEVER)
    bits = mixed(keys + np.asarray(number, np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(11)
    with np.errstate(divide="ignore"):
        return np.minimum(np.log((bits + 0.5) / 2**53) / np.log1p(-dropout), NEVER).astype(np.int64)


def merge_rows(symbols: np.ndarray, skips: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merges words, a row each, in place; -1 fills up rows.

    ``skips`` holds the numbers of each row's candidates to skip, rising from 0.
    Returns how many candidates came up, and how many of them were skipped.
    """

    def looked_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        return np.where((vocabulary.pairs[place] == key) & (right >= 0), vocabulary.merges[place], NO_MERGE)

    width = symbols.shape[1]
    number, skipped = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
    if width < 2:
        return number, skipped
    merges = looked_up(symbols[:, :-1], symbols[:, 1:])
    rows, columns = np.arange(len(symbols)), np.arange(width - 1)
    while True:
        best = merges[rows].argmin(1)
        open_rows = merges[rows, best] < NO_MERGE
        rows, best = rows[open_rows], best[open_rows]
        if not len(rows):
            return number, skipped
        skip = number[rows] == skips[rows, np.minimum(skipped[rows], skips.shape[1] - 1)]
        number[rows] += 1
        merges[rows[skip], best[skip]] = NO_MERGE
        skipped[rows[skip]] += 1
        own, at = rows[~skip], best[~skip]
        symbols[own, at] = merges[own, at] & 0xFFFFFFFF
        # What lies right of the merged pair moves one place to the left.
        moved = columns + (columns > at[:, None])
        symbols[own, :-1] = symbols[own[:, None], moved]
        symbols[own, -1] = -1
        merges[own, :-1] = merges[own[:, None], np.minimum(columns + (columns >= at[:, None]), width - 2)[:, :-1]]
        merges[own, -1] = NO_MERGE
        has_right = at < width - 1
        merges[own[has_right], at[has_right]] = looked_up(symbols[own, at], symbols[own, np.minimum(at + 1, width - 1)])[has_right]
        own, at = own[at > 0], at[at > 0]
        merges[own, at - 1] = looked_up(symbols[own, at - 1], symbols[own, at])


def merged_by_agenda(parts: list[str], rank: Callable[..., int], skips: Iterator[int]) -> tuple[list[str], int]:
    """What is left of a word's parts after its merges, in time that grows little faster than the word, and how many candidates came up."""
    size, number, skip = len(parts), 0, next(skips)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # A candidate merge is its rank and, below that, the place of its left part.
    agenda = [r << 32 | i for i in range(size - 1) if (r := rank(parts[i] + parts[i + 1]))]
    heapify(agenda)
    while agenda:
        candidate = heappop(agenda)
        left = candidate & 0xFFFFFFFF
        right = after[left]
        if right >= size or rank(merged := parts[left] + parts[right]) != candidate >> 32:
            continue
        number += 1
        if number > skip:
            skip = next(skips)
            continue
        parts[left], parts[right] = merged, GONE
        after[left] = beyond = after[right]
        if beyond < size:
            before[beyond] = left
            if r := rank(merged + parts[beyond]):
                heappush(agenda, r << 32 | left)
        first = before[left]
        if first >= 0 and (r := rank(parts[first] + merged)):
            heappush(agenda, r << 32 | first)
    left, at = [], 0
    while at < size:
        left.append(parts[at])
        at = after[at]
    return left, number


def segment(word: str, vocabulary: Vocabulary, skipped: Iterable[int] = ()) -> tuple[bytes, int]:
    """The ids of a word whose spaces are written as spaces, and how many candidate merges came up.

    ``skipped`` are the numbers of the candidates to skip, rising from 0.  The
    ids are unsigned 32-bit numbers.
    A character outside the vocabulary, and a literal U+2581, becomes its bytes.
    """
    parts = list(word.replace(SPACE, GONE).replace(" ", SPACE))
    parts, candidates = merged_by_agenda(parts, vocabulary.rank.get, chain(skipped, repeat(NEVER)))
    ids = [vocabulary.ids.get(p) for p in parts]
    if None in ids:
        starts = accumulate(map(len, parts), initial=0)
        ids = [i for known, at in zip(ids, starts) for i in ([vocabulary.byte_ids[b] for b in word[at].encode()] if known is None else [known])]
    return array("I", ids).tobytes(), candidates


def shared_vocabulary(model: bytes) -> Vocabulary:
    """The model's vocabulary, one in a Python worker."""
    store = worker_store(f"pieces-{hash(model)}")
    if "vocabulary" not in store:
        store["vocabulary"] = Vocabulary(model)
    return store["vocabulary"]


@dataclass
class Words:
    """Words as rows of characters: their symbols end to end, where each one starts, and its length."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def merged(self, chosen: np.ndarray, skips: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the chosen words end to end, their numbers of ids, and what ``merge_rows`` returns, in the order given."""
        order = np.argsort(self.lengths[chosen], kind="stable")
        ids, sizes = [], np.zeros(len(chosen), np.int64)
        number, skipped = np.zeros(len(chosen), np.int64), np.zeros(len(chosen), np.int64)
        for at in range(0, len(order), ROWS):
            rows = order[at : at + ROWS]
            length = self.lengths[chosen[rows]]
            columns = np.arange(length[-1])
            inside = columns < length[:, None]
            part = np.where(inside, self.symbols[np.where(inside, self.starts[chosen[rows], None] + columns, 0)], -1)
            number[rows], skipped[rows] = merge_rows(part, skips[rows], vocabulary)
            sizes[rows] = (part >= 0).sum(1)
            ids.append(part[part >= 0])
        flat, ends = np.concatenate([np.empty(0, np.int64), *ids]), sizes[order].cumsum()
        starts = np.empty(len(chosen), np.int64)
        starts[order] = ends - sizes[order]
        return *vocabulary.with_bytes(gathered(flat, starts, sizes), sizes), number, skipped


def encode_texts(texts: pa.Array, keys: np.ndarray, model: bytes, dropout: float) -> list[np.ndarray]:
    """The ids of each text, its draws made from its key (unsigned 64-bit)."""
    vocabulary = shared_vocabulary(model)
    cut, position = spaced_words(texts, ODD_WORDS)
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
    coded = cut.flatten().dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False)
    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = mixed(np.repeat(keys[np.argsort(position)], counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    distinct = coded.dictionary
    lengths = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = vocabulary.symbols[np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)].astype(np.int64)
    words = Words(symbols, np.cumsum(lengths) - lengths, lengths)

    # First every distinct word without dropout, then the occurrences that lose a candidate.
    chosen = np.flatnonzero(lengths <= LONG_WORD)
    plain, sizes, number, _ = words.merged(chosen, np.full((len(chosen), 1), -1), vocabulary)
    candidates, result = np.zeros(len(lengths), np.int64), np.full(len(lengths), -1)
    candidates[chosen], result[chosen] = number, np.arange(len(chosen))
    case = result[word]
    hit = np.flatnonzero(passed(keys, 0, dropout) < candidates[word])
    skips = (passed(keys[hit, None], np.arange(DRAWS), dropout) + 1).cumsum(1) - 1
    changed, changed_sizes, _, skipped = words.merged(word[hit], skips, vocabulary)
    case[hit] = len(sizes) + np.arange(len(hit))
    case[hit[skipped == DRAWS]] = -1

    # The rest one by one: long words, and those with more skipped candidates than were drawn.
    single, alone = np.flatnonzero(case < 0), []
    for at in single.tolist():
        text = distinct[int(word[at])].as_py()
        # Fewer than three candidates a character come up.
        draws = passed(keys[at], np.arange(3 * len(text)), dropout)
        alone.append(np.frombuffer(segment(text, vocabulary, (np.cumsum(draws + 1) - 1).tolist())[0], np.uint32))
    case[single] = len(sizes) + len(hit) + np.arange(len(single))
    sizes = np.concatenate([sizes, changed_sizes, np.array([len(a) for a in alone], np.int64)])
    flat = np.concatenate([plain, changed, *alone]).astype(np.uint32)
    ids = gathered(flat, (np.cumsum(sizes) - sizes)[case], sizes[case])
    ends = np.concatenate([[0], np.cumsum(sizes[case])])[np.concatenate([[0], np.cumsum(counts)])]
    parts = [ids[a:b] for a, b in zip(ends, ends[1:])]
    return [parts[p] for p in position]


def encode_with_dropout(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, check: bool = False) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (doc_id, text), texts whole.

    With ``check``, a column ``restored`` tells whether the ids decode to the text.

    ``model`` is the content of a SentencePiece model file.  Every word is cut by
    draws of its own, which depend on the seed, the document's id and text, and the
    word's place.  A null text is encoded like an empty one, without ids; repeated
    rows are encoded alike.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(model)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids = encode_texts(batch["text"], batch["key"].to_numpy().view(np.uint64), model, dropout)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32))
            columns = {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends, flat)}
            if check:
                columns["restored"] = pa.array([vocabulary.decode(i) == t.encode() for i, t in zip(ids, batch["text"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    # Such models write a space before the first word; decoding takes it away.
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("").alias("text")
    rows = docs.select("doc_id", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), text)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + ", restored boolean" * check
    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, decoded from its ``ids``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(model)
        for batch in batches:
            column = batch["ids"]
            flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [vocabulary.decode(flat[a:b]).decode().removeprefix(" ") if ok else None for a, b, ok in zip(ends, ends[1:], column.is_valid().to_pylist())]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))
