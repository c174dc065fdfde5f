"""A quality classifier learned without hand labels.

Simple rules each call a document good or bad, or abstain.  They overlap and err,
so their accuracies are estimated by expectation-maximisation from how often
they agree over the whole corpus; this gives every pattern of votes a probability
of being good.  With these as labels, a linear scorer is trained on hashed word
shapes, and scores texts by what the rules have in common with everything else
that tells them apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from gaugecast.operators.materialize import materialize

BUCKETS = 4096
#: Letters of either case, digits, and everything else as itself.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)
LETTER_OR_DIGIT = re.compile(rb"[aA0]")
SYMBOL_TAIL = re.compile(rb"[aA0].*[^aA0]{2}$")
#: Measures of a text (symbols are what is no letter, digit, white space, full stop or comma) for which a rule votes good up to the first value and bad from the second.
RULES = {"symbols": (0.04, 0.08), "tails": (0.05, 0.2), "capitals": (0.1, 0.3), "repeats": (0.1, 0.3), "sameness": (0.7, 0.85), "bare": (0.05, 0.2)}
GOOD, BAD, ABSTAINS = "g", "b", "-"


def measured(text: str) -> tuple[Counter, dict[str, float]]:
    """How often each word shape occurs, and the measures that the rules judge."""
    shaped = text.encode().translate(SHAPES)
    words, shapes = text.split(), Counter(shaped.split())
    count, size = max(len(words), 1), max(len(b"".join(shaped.split())), 1)
    again = sum(map(eq, words, words[1:]))
    symbols = shaped.translate(None, b"aA0., \t\n\r\x0b\x0c")
    measures = {
        "symbols": len(symbols) / size,
        "tails": sum(n for s, n in shapes.items() if SYMBOL_TAIL.search(s)) / count,
        "capitals": sum(n for s, n in shapes.items() if b"AA" in s and b"a" not in s) / count,
        "repeats": again / count,
        "sameness": 1 - len(set(words)) / count,
        "bare": sum(n for s, n in shapes.items() if not LETTER_OR_DIGIT.search(s)) / count,
    }
    shapes[b"again"] = again
    return shapes, measures


def votes(text: str, measures: dict[str, float]) -> str:
    """A letter for each rule; all abstain on a text without words."""
    if not text.strip():
        return ABSTAINS * len(RULES)
    return "".join(GOOD if measures[r] <= good else BAD if measures[r] >= bad else ABSTAINS for r, (good, bad) in RULES.items())


def features(shapes: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets of the shapes, runs shortened, and their shares of the words."""
    count = max(sum(shapes.values()) - shapes[b"again"], 1)
    shares: Counter = Counter()
    for shape, n in shapes.items():
        shares[crc32(RUN.sub(rb"\1", shape)) % BUCKETS] += n / count
    return np.fromiter(shares, np.int64, len(shares)), np.fromiter(shares.values(), np.float64, len(shares))


def chance_good(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document with a pattern of votes is good, by expectation-maximisation.

    Each rule has a distribution of votes for good documents and one for bad ones.
    They start from rules that seldom call a good document bad but see only some
    of the ways to be bad, and never quite leave this, so a corpus of good
    documents alone isn't split in two.
    """
    cast = np.array([[[v == c for c in (GOOD, BAD, ABSTAINS)] for v in p] for p in patterns], float)
    counts = np.array(list(patterns.values()), float)
    prior = np.array([[0.93, 0.02, 0.05], [0.55, 0.4, 0.05]])
    share, spoken = 0.8, np.repeat(prior[:, None], len(RULES), axis=1)
    for _ in range(rounds):
        log_odds = np.log(share / (1 - share)) + (cast * np.log(spoken[0] / spoken[1])).sum((1, 2))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        weight = np.stack([counts * good, counts * (1 - good)])
        share = (weight[0].sum() + 8) / (counts.sum() + 10)
        seen = np.einsum("cp,prv->crv", weight, cast) + (10 + 0.01 * counts.sum()) * prior[:, None]
        spoken = seen / seen.sum(2, keepdims=True)
    return dict(zip(patterns, good.tolist()))


@dataclass
class Scorer:
    """A logistic scorer over hashed word shapes."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        buckets, shares = features(measured(text)[0])
        return float(1 / (1 + np.exp(-self.bias - self.weights[buckets] @ shares)))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, steps: int = 400, rate: float = 0.5) -> Scorer:
    """Logistic regression on soft labels by accelerated gradient steps scaled for each weight."""
    row = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    bucket, share = (np.concatenate(x) for x in zip(*rows))
    parameters, speed, scale = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        margin = parameters[-1] + np.bincount(row, parameters[bucket] * share, len(rows))
        error = 1 / (1 + np.exp(-margin)) - targets
        slope = np.append(np.bincount(bucket, error[row] * share, BUCKETS), error.sum()) / len(rows) + 1e-5 * parameters
        speed, scale = 0.9 * speed + 0.1 * slope, 0.999 * scale + 0.001 * slope**2
        parameters -= rate * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8) / np.sqrt(step)
    return Scorer(parameters[:-1], float(parameters[-1]))


def fit_quality(docs: DataFrame, sample_rows: int = 20_000) -> Scorer | None:
    """The scorer for ``docs`` (doc_id, text).

    Votes are counted over all documents; the scorer is trained on about
    ``sample_rows`` of them, drawn by a hash of text and id.  None for no documents.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, drawn in zip(batch["text"], batch["drawn"].to_pylist()):
                shapes, measures = measured(text.as_py())
                buckets, shares = features(shapes) if drawn else (None, None)
                rows.append({"votes": votes(text.as_py(), measures), "buckets": buckets, "shares": shares})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("votes", pa.string()), ("buckets", pa.list_(pa.int64())), ("shares", pa.list_(pa.float64()))]))

    every = -(-max(docs.count(), 1) // sample_rows)
    drawn = ((F.lit(every) == 1) | (F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)).alias("drawn")
    voted = materialize(docs.select(F.coalesce("text", F.lit("")).alias("text"), drawn).mapInArrow(vote, "votes string, buckets array<long>, shares array<double>"))
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    if not patterns:
        return None
    good = chance_good(patterns)
    sample = voted.where("buckets IS NOT NULL").toPandas()
    return fit_scorer(list(zip(sample["buckets"], sample["shares"])), sample["votes"].map(good).to_numpy())


def score_quality(docs: DataFrame, scorer: Scorer | None, keep_from: float = 0.5) -> DataFrame:
    """``docs`` (text and columns of other names) with ``quality_score`` from 0 to 1 and ``quality_kept``.

    A null text is judged like an empty one; texts without words score by the
    scorer's bias.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([scorer.score(text.as_py() or "") for text in batch["text"]], float)
            columns = [*batch.columns, pa.array(scores), pa.array(scores >= keep_from)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "quality_score", "quality_kept"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType()), StructField("quality_kept", BooleanType())]))
