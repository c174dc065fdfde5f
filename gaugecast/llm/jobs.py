"""The corpus jobs, each ``(spark, tables_dir) -> DataFrame`` over one whole table.

They read ``documents`` (doc_id, text), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) or ``conversations`` (conv_id, turn, role, text).
Jobs that tokenize take a folder of tokenizer files, by default the one that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm import byte_pairs, chat, disclosure, merge_dropout, near_duplicates, packing, part_codes, periodic_runs, posting_lists, quality, token_files, top_k, warc
from gaugecast.llm.vectors import usable_vectors
from gaugecast.operators.materialize import materialize, new_shared_folder
from gaugecast.sources.tables import read_table

NEIGHBOURS = 10
SEQUENCE_TOKENS = 2048
#: Copies of each label's sum, so that a frequent label's rows are joined in as many tasks.
LABEL_COPIES = 16
#: How the byte-level vocabulary's makers cut texts: contractions, letters, digits, other signs, white space.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def search_embeddings_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hundredth vector's ten highest inner products over components in 1/1024ths: ``query_id, rank, vec_id, score``."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = materialize(vectors.select("id", F.transform("vector", lambda x: F.floor(1024 * x)).alias("vector")))
    found = top_k.top_k_inner_product(vectors, vectors.where("id % 100 = 0"), NEIGHBOURS)
    return found.withColumnRenamed("id", "vec_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages as read back from the web archives they were written to."""
    folder = new_shared_folder(spark, "warc")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder).collect()
    records = warc.read_archives(spark, folder, [a.archive for a in archives])
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hundredth vector's ten nearest by Euclidean distance, zero vectors aside: ``query_id, rank, vec_id, score``."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = materialize(vectors.where(F.exists("vector", lambda x: x != 0)))
    found = posting_lists.nearest_neighbours(vectors, vectors.where("id % 100 = 0"), NEIGHBOURS)
    return found.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of eight parts, from components in 1/4096ths: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``label_error`` adds up the errors of all vectors with the same label, those without one together.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    components = F.transform("embedding", lambda x: F.floor(4096 * x.cast("double")))
    coded, books = part_codes.compress_vectors(vectors.select(F.col("vec_id").alias("id"), "label", components.alias("vector")))
    coded = materialize(coded)
    # One label may be on many of the rows: they are spread over several copies of its sum.
    copy = F.pmod(F.xxhash64("id"), F.lit(LABEL_COPIES)).cast("int")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = materialize(sums).select(F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))).alias("copy"))
    coded = coded.withColumn("part", copy).join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("part") == F.col("copy")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def encode_documents_with_dropout(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids under merge-dropout, and whether they decode to its text: ``doc_id, ids, restored, n_tokens``."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    docs = read_table(spark, tables_dir, "documents")
    return merge_dropout.encode_with_dropout(docs, model, check=True).withColumn("n_tokens", F.size("ids"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text()
    pieces = packing.tokenized_pieces(read_table(spark, tables_dir, "documents"), tokenizer, SEQUENCE_TOKENS, end_id=0)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids as read back from the binary token files: ``doc_id, start, n_tokens, ids_crc32``."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text()
    folder = new_shared_folder(spark, "tokens")
    parts = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    docs = token_files.read_token_files(spark, folder, parts)
    return docs.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_document_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level ids and of what they decode to: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir).read_bytes()
    encoded = byte_pairs.encode_bytes(read_table(spark, tables_dir, "documents"), ranks, BYTE_PATTERN, check=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def digest_periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document's runs counted and hashed, its longest run, and the hash of its text without repeats.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``;
    of equally long runs, the one that starts first and has the smallest period.
    """
    found = periodic_runs.without_repeats(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = found.withColumn("longest", longest)
    length, period = -F.col("longest.shortness").cast("long"), F.col("longest.period").cast("long")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").cast("long").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def digest_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives, one row each."""
    return chat.digest_conversations(chat.format_conversations(conversations))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group, on two-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by a classifier learned from the corpus: ``doc_id, quality_score, quality_kept``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).drop("text")


def spans_of_kind(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind, given by its number."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def find_personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data and revealing terms, counted, hashed and listed."""
    found = disclosure.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [spans_of_kind("base", number).alias(f"n_{kind}") for number, kind in enumerate(disclosure.PATTERNS)]
    base = F.sha2(disclosure.described(F.col("base")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, disclosure.described(F.col("spans")).alias("spans"))
