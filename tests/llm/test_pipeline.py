"""Stages of the corpus pipeline on documents made up for the tests, with null and repeated ids."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

DOCS = "doc_id long, text string, n_chars long"


def test_near_duplicates_are_removed_by_row(spark, frame):
    copied, own, shared, unnamed = (" ".join(f"{w}{i}" for i in range(12)) for w in ("copied", "own", "shared", "unnamed"))
    texts = [(2, copied), (1, copied), (2, own), (3, shared), (3, shared), (None, unnamed), (None, unnamed), (None, copied), (None, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, frame([(i, t, 0) for i, t in texts], DOCS), "")
    assert kept.columns == ["doc_id", "text", "n_chars"]
    want = [(1, copied), (2, own), (3, shared), (None, unnamed), (None, None), (4, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_every_piece_is_packed_once(spark, frame):
    texts = [(None, "no id"), (None, "none here either, but longer"), (5, "one"), (5, "another text"), (5, "one"), (6, "long " * 5000), (6, "tall " * 5000)]
    packed = corpus_pipeline.pack_sequences(spark, frame([(i, t, 0) for i, t in texts], DOCS), "").toPandas()
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts]
    assert packed["length"].sum() == sum(want) and (packed["piece"] == 0).sum() == len(texts)
    assert all(len(np.frombuffer(ids, "<u4")) == n for ids, n in zip(packed["ids"], packed["length"]))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= corpus_pipeline.SEQUENCE_TOKENS
