"""Token ids as flat binary files, written in document order and memory-mapped to read.

Each part of the data set is three files: ``.ids`` (the ids of its documents in a
row, unsigned 16- or 32-bit), ``.offsets`` (where each document starts and the
last one ends, 64-bit, counted within the part) and ``.docs`` (64-bit document
ids).  A part's base, the number of ids in all parts before it, is a prefix sum
over the parts' sizes, so no part waits for another while writing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.shared_files import mapped_array, new_files
from gaugecast.llm.token_ids import small_batches, tokenizer_encoder

#: Stands for a missing document id in ``.docs``.
NO_ID = -(2**63)
DOCS_AT_ONCE = 2048


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, wide: bool = False) -> list[tuple[str, int, int]]:
    """Write the ids of ``docs`` (doc_id long, text) in ascending order of doc_id, an end id after each document.

    ``tokenizer`` is a word-end tokenizer's JSON definition; ``wide`` takes 32 bits
    an id, for vocabularies above 65,536; an id that does not fit is an error.  Returns each part's name, base and
    number of ids, in order: one entry a file.  A null or empty text is the end id
    alone; documents without an id come first; those that share one are ordered by text.
    """
    dtype = np.dtype("<u4" if wide else "<u2")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = small_batches(batches, "text")
        batch = next(batches, None)
        if batch is None:
            return
        encoder, end = tokenizer_encoder(tokenizer, words_keep_space=False), np.array([end_id], dtype)
        number, written = TaskContext.get().partitionId(), 0
        name = f"part-{number:06d}"
        with new_files(folder, f"{name}.ids", f"{name}.offsets", f"{name}.docs") as (ids, offsets, doc_ids):
            offsets.write(np.zeros(1, "<i8").tobytes())
            while batch is not None:
                coded = encoder(batch["text"])
                if max(end_id, max((int(own.max(initial=0)) for own in coded), default=0)) > np.iinfo(dtype).max:
                    raise ValueError(f"an id does not fit into {8 * dtype.itemsize} bits; write the files with wide=True")
                ids.write(b"".join(part for text_ids in coded for part in (text_ids.astype(dtype).tobytes(), end.tobytes())))
                ends = written + np.cumsum([len(text_ids) + 1 for text_ids in coded])
                offsets.write(ends.astype("<i8").tobytes())
                doc_ids.write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                written, batch = int(ends[-1]), next(batches, None)
        yield pa.RecordBatch.from_pydict({"number": [number], "name": [name], "ids": [written]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(tuple(r) for r in ordered.mapInArrow(write, "number long, name string, ids long").collect())
    bases = accumulate((ids for _, _, ids in parts), initial=0)
    return [(name, base, ids) for (_, name, ids), base in zip(parts, bases)]


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[str, int, int]], wide: bool = False) -> DataFrame:
    """``doc_id, start, ids`` of every document: ``start`` counts the ids before it in the whole data set,
    ``ids`` holds little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, base in ((n, b) for batch in batches for n, b in zip(batch["name"].to_pylist(), batch["base"].to_pylist())):
            ids = mapped_array(folder, f"{name}.ids", "<u4" if wide else "<u2")
            offsets, doc_ids = mapped_array(folder, f"{name}.offsets", "<i8"), mapped_array(folder, f"{name}.docs", "<i8")
            for at in range(0, len(doc_ids), DOCS_AT_ONCE):
                ends = np.asarray(offsets[at : at + DOCS_AT_ONCE + 1])
                own = np.asarray(doc_ids[at : at + DOCS_AT_ONCE])
                values = [np.asarray(ids[a:b]).astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(own, mask=own == NO_ID), pa.array(base + ends[:-1]), pa.array(values, pa.binary())], ["doc_id", "start", "ids"])

    names = spark.createDataFrame([(name, base) for name, base, _ in parts], "name string, base long").repartition(max(len(parts), 1))
    return names.mapInArrow(read, "doc_id long, start long, ids binary")
