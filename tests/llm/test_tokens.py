"""Token ids, merge-dropout, packing and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugecast.llm import merge_dropout, packing, token_files
from gaugecast.llm.token_ids import tokenizer_encoder
from gaugecast.operators.materialize import new_shared_folder

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    "", " ", "The quick brown fox, it's 12345 metres!", "  two  spaces\n\n\tand tabs \n x ", "zero\0byte and\x1cseparator\x85 end", "日本語 テキスト 😀 ñandú é",
    "<|endoftext|> is special", "so is  <|startoftext|>\n<|endoftext|>here", "a▁b ▁", "word " * 3000, "x" * 20_000, "Trailing space ", "\nnew lines\n", "ΑΣ ΣΑΣ İstanbul",
]
DOCS = "doc_id long, text string, ids string, length string"


def rows(texts):
    return [(i, t, "extra", "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_ids_equal_whole_text_ids(name, keeps_space):
    definition = (FOLDER / name).read_text()
    tokenizer = Tokenizer.from_str(definition)
    encoder = tokenizer_encoder(definition, keeps_space)
    for _ in range(2):  # the second time from the memo
        got = encoder(pa.array(TEXTS))
        assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_dropout_varies_with_the_seed_and_decodes_to_the_text(frame):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    docs = frame([*rows(TEXTS), (99, None, "", ""), (2, TEXTS[2], "", "")], DOCS)
    plain = {r["doc_id"]: r["ids"] for r in merge_dropout.encode_with_dropout(docs, model, dropout=0.0).collect()}
    assert all(plain[i] == library.encode(t) for i, t in enumerate(TEXTS) if "▁" not in t) and plain[99] == []
    seeds = []
    for seed in (1, 2):
        encoded = merge_dropout.encode_with_dropout(docs, model, dropout=0.2, seed=seed)
        decoded = merge_dropout.decode_pieces(encoded, model).collect()
        assert all(r["text"] == (TEXTS[r["doc_id"]] if r["doc_id"] < 99 else "") for r in decoded)
        seeds.append({r["doc_id"]: r["ids"] for r in decoded})
    assert seeds[0] != seeds[1] and plain not in seeds
    assert merge_dropout.encode_with_dropout(docs.limit(0), model).count() == 0


def test_dropout_is_drawn_for_every_word_of_every_document(monkeypatch, frame):
    model, word = (FOLDER / "piece_bpe_32k.model").read_bytes(), " measurement"
    docs = frame(rows([(word * 2000).strip()] * 2), DOCS)
    ids = [np.array(r["ids"], np.uint32) for r in merge_dropout.encode_with_dropout(docs, model).collect()]
    assert ids[0].tolist() != ids[1].tolist()
    vocabulary = merge_dropout.shared_vocabulary(model)
    whole, candidates = merge_dropout.segment(word, vocabulary)
    for own in ids:
        first = [i for i in range(len(own)) if vocabulary.decode(own[i : i + 1]).startswith(b" ")]
        cuts = [tuple(part.tolist()) for part in np.split(own, first[1:])]
        assert len(cuts) == 2000 and len(set(cuts)) > 10
        undropped = cuts.count(tuple(np.frombuffer(whole, np.uint32).tolist())) / 2000
        assert undropped >= 0.9**candidates - 0.05
    texts = pa.array([f" {t}" for t in TEXTS])
    keys = np.arange(len(texts), dtype=np.uint64)
    together = [merge_dropout.encode_texts(texts, keys, model, dropout) for dropout in (0.1, 0.3, 0.7)]
    monkeypatch.setattr(merge_dropout, "LONG_WORD", 0)  # every word is merged on its own
    for dropout, ids in zip((0.1, 0.3, 0.7), together):
        assert [i.tolist() for i in ids] == [i.tolist() for i in merge_dropout.encode_texts(texts, keys, model, dropout)]


def test_pieces_cover_documents_and_fill_sequences_without_gaps(frame):
    definition, capacity = (FOLDER / "byte_bpe_50k.json").read_text(), 64
    texts = [*TEXTS, *(" ".join(["word"] * n) for n in range(1, 150)), None]
    pieces = packing.tokenized_pieces(frame(rows(texts), DOCS), definition, capacity, end_id=0)
    placed = packing.pack_pieces(pieces, capacity, pool_pieces=100).toPandas()
    tokenizer = Tokenizer.from_str(definition)
    for doc_id, own in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"][1:] == capacity).all()
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= capacity
    assert packing.pack_pieces(pieces.limit(0), capacity).count() == 0


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths, capacity = [3, 6, 4, 3, 3, 5], 12
    first = packing.best_fit(lengths, capacity)
    better = packing.drained([list(b) for b in first], capacity)
    assert len(better) < len(first) and sorted(sum(better, [])) == sorted(lengths)
    dice = random.Random(5)
    for _ in range(300):
        lengths = [dice.randint(1, 12) for _ in range(dice.randint(1, 40))]
        bins = packing.drained(packing.best_fit(lengths, capacity), capacity)
        assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= capacity


def test_token_files_keep_document_order_and_every_id(spark, frame):
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    texts = [*TEXTS, *map(str, range(300))]
    docs = frame([*rows(texts), (None, "no id", "", ""), (7, None, "", "")], DOCS)
    for wide in (False, True):
        folder = new_shared_folder(spark, "tokens-test")
        parts = token_files.write_token_files(docs, folder, definition, end_id=2, wide=wide)
        got = sorted(token_files.read_token_files(spark, folder, parts, wide).collect(), key=lambda r: r["start"])
        want = [(None, "no id"), *sorted([*enumerate(texts), (7, "")])]
        start = 0
        for row, (doc_id, text) in zip(got, want, strict=True):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
            start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), folder, definition, end_id=2)
    assert token_files.read_token_files(spark, folder, empty).count() == 0
