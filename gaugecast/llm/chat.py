"""Conversations formatted as training text with a loss mask, and read back.

A turn is written as ``<turn>role``, a line break, its text and ``</turn>`` with a
line break.  Backslashes and turn marks inside roles and texts are escaped with a
backslash, so no text can open or close a turn, and reading back restores it.

Texts are assembled by columns: the lengths of all segments of a batch give the
place of each in one buffer, and every column's bytes are copied there at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
TURN = re.compile("<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
CHAT_TYPES = "text string, loss_spans array<struct<start:long,end:long>>"


def escaped(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    return pc.replace_substring(pc.replace_substring(texts, "<turn>", "<\\turn>"), "</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def assembled(segments: list[pa.Array], rows_until: np.ndarray) -> pa.Array:
    """Texts made of the segments of each row in turn; text i ends before row ``rows_until[i]``."""
    rows = len(segments[0])
    data, starts, lengths = [], np.empty((rows, len(segments)), np.int64), np.empty((rows, len(segments)), np.int64)
    for column, segment in enumerate(segments):
        segment = segment.cast(pa.large_string())
        offsets = np.frombuffer(segment.buffers()[1], np.int64)[segment.offset : segment.offset + rows + 1]
        data.append(np.frombuffer(segment.buffers()[2] or b"", np.uint8))
        starts[:, column], lengths[:, column] = offsets[:-1], np.diff(offsets)
    ends = np.cumsum(lengths.ravel())
    places = (ends - lengths.ravel()).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for column, source in enumerate(data):
        n = lengths[:, column]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        buffer[np.repeat(places[:, column], n) + within] = source[np.repeat(starts[:, column], n) + within]
    text_ends = np.concatenate([[0], ends])[np.concatenate([[0], rows_until]) * len(segments)]
    return pa.LargeStringArray.from_buffers(len(rows_until), pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(buffer))


def format_turns(turns: pa.RecordBatch, rows_until: np.ndarray) -> pa.RecordBatch:
    """Whole conversations (conv_id, role, text by turn) as one row each."""
    n = turns.num_rows
    roles, texts = pc.replace_substring(escaped(turns["role"]), "\n", "\\n"), escaped(turns["text"])
    formatted = assembled([pa.repeat(OPEN, n), roles, pa.repeat("\n", n), texts, pa.repeat(CLOSE, n)], rows_until)
    role_size, text_size = (pc.utf8_length(c).to_numpy().astype(np.int64) for c in (roles, texts))
    turn_ends = np.cumsum(len(OPEN) + role_size + 1 + text_size + len(CLOSE))
    first = np.concatenate([[0], rows_until[:-1]])
    text_base = np.repeat(np.concatenate([[0], turn_ends])[first], rows_until - first)
    stop = turn_ends - len(CLOSE) - text_base
    trained = pc.equal(turns["role"], "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((stop - text_size)[trained]), pa.array(stop[trained])], ["start", "end"])
    span_ends = np.concatenate([[0], np.cumsum(trained)])[np.concatenate([[0], rows_until])]
    loss = pa.ListArray.from_arrays(pa.array(span_ends.astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([turns["conv_id"].take(pa.array(first)), formatted.cast(pa.string()), loss], ["conv_id", "text", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, loss_spans`` from ``turns`` (conv_id, turn, role, text): a row per conversation.

    ``loss_spans`` are the code points of the assistant's texts, end exclusive.
    Turns are put in order of turn, then role and text; repeated ones are kept.
    A null role or text is empty.  Turns without a conv_id make one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            if kept and batch["conv_id"][0].as_py() != last:
                cuts = np.concatenate([[0], cuts])
            last = batch["conv_id"][-1].as_py()
            if not len(cuts):
                kept.append(batch)
                continue
            before = sum(b.num_rows for b in kept)
            whole = pa.Table.from_batches([*kept, batch.slice(0, cuts[-1])]).combine_chunks().to_batches()[0]
            yield format_turns(whole, before + cuts)
            kept = [batch.slice(cuts[-1])]
        if kept:
            whole = pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
            yield format_turns(whole, np.array([whole.num_rows]))

    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, {CHAT_TYPES}")


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(content)) for role, content in TURN.findall(text)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What reading the formatted text back gives: turns and the text under the loss mask, counted and hashed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns, loss = read_turns(text), "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(run, schema)
