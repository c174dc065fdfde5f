"""Token ids of many texts, with each distinct word encoded once per Python worker.

Byte-pair merges never cross the words a tokenizer first cuts a text into, so a
text's ids are its words' ids in a row.  Words repeat far more often than texts:
batches are cut into words and dictionary-encoded in Arrow, only words the worker
has not met go through the tokenizer, and the ids are gathered with NumPy.
"""

from __future__ import annotations

import json
import re
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that the words remembered by one encoder in a Python worker take, at most.
MEMO_BYTES = 128 << 20
#: About what a remembered word takes beside its own characters and ids.
ENTRY_BYTES = 240
#: Characters or bytes of text worked on at once; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20
#: The characters with Unicode's White_Space property.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def worker_store(name: str) -> dict:
    """A dict that lives as long as the Python worker, across its tasks."""
    module = sys.modules.setdefault("gaugecast_worker_store", types.ModuleType("gaugecast_worker_store"))
    return module.__dict__.setdefault(name, {})


class Memo:
    """The ids of words within a limit of bytes; words not met lately make room for new ones.

    Words are in two halves.  Whatever is asked for is in, or moves to, the new
    half; when that is full it becomes the old one, and the former old one is dropped.
    """

    def __init__(self, limit: int = MEMO_BYTES):
        self.half, self.used = limit // 2, 0
        self.ids: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def recall(self, words: list[str], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The ids of distinct words, those not remembered encoded by ``encode``."""
        if self.used > self.half:
            self.ids, self.old, self.used = {}, self.ids, 0
        missing = [w for w in words if w not in self.ids]
        self.add([w for w in missing if w in self.old], [self.old[w] for w in missing if w in self.old])
        new = [w for w in missing if w not in self.old]
        self.add(new, encode(new))
        return [self.ids[w] for w in words]

    def add(self, words: list[str], ids: list[bytes]) -> None:
        self.ids.update(zip(words, ids))
        self.used += ENTRY_BYTES * len(words) + 2 * sum(map(len, words)) + sum(map(len, ids))


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that a column of texts has about ``limit`` bytes, or one row, in each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def joined(ids: list[bytes], codes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The ids of texts with ``counts`` words each, a word's ids being those that its code numbers."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = gathered(np.frombuffer(b"".join(ids), np.uint32), (np.cumsum(lengths) - lengths)[codes], lengths[codes])
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])[np.concatenate([[0], np.cumsum(counts)])]
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def spaced_words(texts: pa.Array, odd_words: re.Pattern) -> tuple[pa.Array, np.ndarray]:
    """Each text cut before its spaces (a list of words), and the texts' positions in the result.

    Texts in which a space meets other white space, or with a zero character,
    are cut by ``odd_words`` instead.
    """
    odd = pc.match_substring_regex(texts, f"[{WHITE}] | [{WHITE}]|\\x00").to_numpy(zero_copy_only=False)
    plain = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~odd)), " ", "\x00 "), "\x00")
    cut = pa.array([odd_words.findall(t) for t in texts.filter(pa.array(odd)).to_pylist()], plain.type)
    return pa.concat_arrays([plain, cut]), np.argsort(np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)]))


class WordEncoder:
    """Encodes texts word by word; ``encode_words`` gives the ids of new words as bytes of unsigned 32-bit numbers."""

    def __init__(self, cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]], encode_words: Callable[[list[str]], list[bytes]]):
        self.memo, self.cut, self.encode_words = Memo(), cut, encode_words

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; texts must not be null."""
        if not len(texts):
            return []
        words, position = self.cut(texts)
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ids = self.memo.recall(distinct, self.encode_words)
        parts = joined(ids, coded.indices.to_numpy(zero_copy_only=False), counts)
        return [parts[p] for p in position]


def tokenizer_encoder(definition: str, words_keep_space: bool) -> Callable[[pa.Array], list[np.ndarray]]:
    """An encoder for the tokenizers library from a tokenizer's JSON definition.

    ``words_keep_space``: whether a word's space belongs to its tokens (byte-level
    vocabularies) or is dropped (word-end vocabularies).  The library takes strings of
    special tokens out before it cuts a text into words: such a text is encoded whole.
    """
    from tokenizers import Tokenizer

    store = worker_store(f"tokenizer-{hash(definition)}-{words_keep_space}")
    if "encoder" in store:
        return store["encoder"]
    tokenizer = Tokenizer.from_str(definition)

    def encode_words(words: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            coded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32).tobytes()
            ends = 4 * np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(part) + 1))
            out += [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return out

    byte_level = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

    def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if words_keep_space:
            return spaced_words(texts, byte_level)
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "), np.arange(len(texts))

    by_words = WordEncoder(cut, encode_words)
    special = "|".join(re.escape(token["content"]) for token in json.loads(definition).get("added_tokens", []))

    def encode(texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, special).to_numpy(zero_copy_only=False) if special else np.zeros(len(texts), bool)
        plain = iter(by_words(texts.filter(pa.array(~whole))))
        marked = iter(texts.filter(pa.array(whole)).to_pylist())
        return [np.array(tokenizer.encode(next(marked), add_special_tokens=False).ids, np.uint32) if w else next(plain) for w in whole]

    store["encoder"] = encode
    return encode
