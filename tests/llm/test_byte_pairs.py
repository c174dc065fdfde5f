"""Byte-level BPE by tree reduction against the tiktoken library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import tiktoken

from gaugecast.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "The quick brown fox, it's 12345 metres!", "  two  spaces\n\n\tand tabs \n x ", "zero\0byte and\x1cseparator\x85 end x", "日本語 テキスト 😀 ñandú é",
    "<|endoftext|> is text", "word " * 3000, "x" * 20_000, "ab" * 9_999 + "a", "=" * 5001, "Trailing space ", "\nnew lines\n", "ΑΣ ΣΑΣ İstanbul", "don't we'll I'M",
]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(frame, ranks, library):
    texts = [*TEXTS, None, TEXTS[2]]
    docs = frame([(i, t, "extra", "extra") for i, t in enumerate(texts)] + [(None, "no id", "", "")], "doc_id long, text string, ids string, decoded string")
    encoded = byte_pairs.encode_bytes(docs, ranks, PATTERN, check=True)
    decoded = {r["doc_id"]: r["decoded"] for r in byte_pairs.decode_bytes(encoded, ranks).collect()}
    rows = encoded.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert row["decoded"] == decoded[row["doc_id"]] == text.encode()
    assert byte_pairs.encode_bytes(docs.limit(0), ranks, PATTERN).count() == 0


def test_halves_join_to_the_ids_of_the_whole(ranks, library):
    vocabulary, dice = byte_pairs.ByteVocabulary(byte_pairs.read_ranks(ranks)), random.Random(2)
    for alphabet in ("ab", "the", "aeinrst", "0123", "あいé", "=-"):
        for _ in range(300):
            text = "".join(dice.choice(alphabet) for _ in range(dice.randint(1, 70))).encode()
            assert vocabulary.encode(text) == vocabulary.merged(text) == vocabulary.merged_by_agenda(text)
            assert vocabulary.encode_match(text) == library.encode_ordinary(text.decode())


def test_a_small_vocabulary_where_merges_ripple_far():
    """Ranks made up for the test: a seam changes every token after it."""
    ranks = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"aaaa": 257, b"ab": 258, b"ba": 259, b"aab": 260}
    vocabulary, dice = byte_pairs.ByteVocabulary(ranks), random.Random(3)
    for n in range(1, 90):
        text = bytes(dice.choice(b"aaaab") for _ in range(n))
        assert vocabulary.encode(text) == vocabulary.merged(text) == vocabulary.merged_by_agenda(text)
        assert vocabulary.encode(b"a" * n) == vocabulary.merged(b"a" * n)
