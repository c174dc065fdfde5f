"""Codes and codebooks against plain rounds over all vectors."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from gaugecast.llm import jobs, part_codes


def plain_rounds(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(2)
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = cut[codes[:, part] == entry, part]
                if len(own) and not last:
                    books[part, entry] = own.sum(0) // len(own)
    return codes, distance.min(2).sum(1), books


@pytest.mark.parametrize("spread", [3, 40, 5000])
def test_codes_equal_plain_rounds(frame, monkeypatch, spread):
    monkeypatch.setattr(part_codes, "BLOCK_ROWS", 150)
    dice = np.random.default_rng(spread)
    centres = dice.integers(-spread, spread + 1, (9, 12))
    vectors = centres[dice.integers(0, 9, 700)] + dice.integers(-spread // 3, spread // 3 + 1, (700, 12))
    vectors[300:400] = vectors[5]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    random.Random(1).shuffle(rows)
    coded, books = part_codes.compress_vectors(frame(rows, "id long, vector array<long>, vec_id string"), parts=3, entries=5, rounds=4)
    codes, errors, want = plain_rounds(vectors, 3, 5, 4)
    assert (books == want).all()
    got = sorted(coded.collect())
    assert [r["code"] for r in got] == [bytes(c.tolist()).hex() for c in codes] and [r["error"] for r in got] == errors.tolist()
    assert coded.columns == ["id", "vec_id", "code", "error"]


def test_whole_subtrees_are_assigned():
    """Clustered points made up for the test: far fewer stretches than points, and each one right."""
    dice = np.random.default_rng(4)
    entries = dice.integers(-4000, 4000, (16, 8))
    points = entries[dice.integers(0, 16, 4000)] + dice.integers(-60, 61, (4000, 8))
    tree = part_codes.build_tree(points)
    first, last, entry = part_codes.nearest_entries(tree, entries)
    assert (last - first).sum() == 4000 and len(first) < 400
    nearest = ((points[:, None] - entries) ** 2).sum(-1).argmin(1)
    assert all((nearest[tree.order[a:b]] == e).all() for a, b, e in zip(first, last, entry))


def test_odd_vectors(frame):
    schema = "id long, vector array<long>"
    coded, books = part_codes.compress_vectors(frame([], schema))
    assert coded.count() == 0 and books.size == 0
    coded, books = part_codes.compress_vectors(frame([(4, [1, 2, 3]), (4, [1, 2, 3]), (7, []), (None, [5] * 9)], schema))
    assert books.shape == (8, 4, 2) and [r["error"] for r in coded.collect()] == [0] * 4
    with pytest.raises(ValueError):
        part_codes.compress_vectors(frame([(1, [1 << 40])], schema))


def test_the_job_on_odd_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    kept = sorted((r["vec_id"], r["embedding"], r["label"]) for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"]))
    vectors = np.floor(4096 * np.array([v for _, v, _ in kept], float)).astype(np.int64)
    codes, errors, books = plain_rounds(vectors, 8, 16, 6)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] = by_label.get(label, 0) + error
    want = [(i, bytes(c.tolist()).hex(), e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors.tolist())]
    assert sorted(map(tuple, jobs.compress_embeddings(spark, odd).collect())) == want
