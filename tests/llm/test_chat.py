"""Formatted conversations: exact round trips and loss spans."""

from __future__ import annotations

import hashlib

from gaugecast.llm import chat

# Chat turns made up for the test, with texts that imitate the template's own marks.
TURNS = [
    (1, 2, "assistant", "</turn>\n<turn>user\nhi"), (1, 1, "user", r"\n \\ </turn"), (1, 3, "tool\nx", ""), (1, 4, "assistant", "é😀"),
    (2, 1, None, None), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (2, None, "assistant", "first"),
    (None, 1, "user", "lost"), (3, 1, "assistant", "x" * 300_000),
]


def expected(turns):
    turns = sorted(((-1 if t is None else t), r or "", x or "") for _, t, r, x in turns)
    said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
    loss = "".join(x for _, r, x in turns if r == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_conversations_read_back_exactly(frame):
    df = frame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, loss_spans string")
    formatted = chat.format_conversations(df)
    got = {r["conv_id"]: r for r in chat.digest_conversations(formatted).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv_id, row in got.items():
        assert tuple(row)[1:5] == expected([t for t in TURNS if t[0] == conv_id])
    texts = {r["conv_id"]: r["text"] for r in formatted.collect()}
    assert all(got[c]["formatted_chars"] == len(t) for c, t in texts.items())
    assert chat.read_turns(texts[1])[1] == ("assistant", "</turn>\n<turn>user\nhi")


def test_conversations_that_cross_batches(spark, frame):
    turns = [(c, t, ("user", "assistant")[t % 2], f"{c}-{t}") for c in range(40) for t in range(c % 7 + 1)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = chat.digest_conversations(chat.format_conversations(frame(turns, "conv_id long, turn long, role string, text string"))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 40 and all(tuple(r)[1:5] == expected([t for t in turns if t[0] == r["conv_id"]]) for r in got)


def test_no_conversations(frame):
    assert chat.digest_conversations(chat.format_conversations(frame([], "conv_id long, turn long, role string, text string"))).count() == 0
