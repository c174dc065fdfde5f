"""From raw documents to packed training sequences, in stages that can be rerun one by one.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written as Parquet
and read again as the next one's ``docs``, so a lost executor or a stopped job
repeats a stage at most.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm import disclosure, near_duplicates, packing, quality
from gaugecast.operators.materialize import materialize
from gaugecast.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def with_document(docs: DataFrame) -> DataFrame:
    """``doc_id, text, document``: all columns as one, so that none can clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``docs``, keeps."""
    return quality.score_quality(with_document(docs), quality.fit_quality(docs)).where("quality_kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id; ids may be null or repeated."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")))
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    kept = materialize(members.groupBy("component_id").agg(first).select("first.row"))
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("document.*")


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked and revealing terms generalised or removed; ``n_chars`` follows the text."""
    found = disclosure.find_personal_data(with_document(docs))
    found = found.select("document", disclosure.sanitised(F.col("text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, and each one's place in a training sequence."""
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    # The texts are read once; the ids are what the packed sequences are made of.
    # A doc_id may be null or repeated, so each stored piece has a key of its own.
    pieces = packing.tokenized_pieces(docs, tokenizer, SEQUENCE_TOKENS, end_id=0)
    pieces = materialize(pieces.withColumn("key", F.monotonically_increasing_id()))
    places = packing.pack_pieces(pieces.select("key", "length"), SEQUENCE_TOKENS).drop("length")
    return pieces.join(places.hint("shuffle_hash"), "key").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("keep_good_documents", keep_good_documents),
    ("keep_one_of_near_duplicates", keep_one_of_near_duplicates),
    ("sanitise_personal_data", sanitise_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
