"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random
import re

import pytest

from gaugecast.llm import jobs, periodic_runs

DOCS = "doc_id long, text string, runs string, collapsed string"


def brute_runs(words: list[str], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    # A stretch whose smallest period is another's is not a run of its own.
    return sorted((s, length, p) for (s, length), p in found.items() if not any(q < p and p % q == 0 and t <= s and s + length <= t + m for (t, m), q in found.items()))


def brute_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + length for s, length, p in runs))


def repetitive(dice: random.Random) -> str:
    words = []
    while len(words) < dice.choice([3, 40, 120]):
        phrase = [dice.choice("abc") for _ in range(dice.randint(1, 7))]
        words += phrase * dice.randint(1, 9) + phrase[: dice.randrange(4)]
    return dice.choice([" ", "\n", "\t "]).join(words)


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (4, 2), (9, 3)])
def test_runs_equal_brute_force(frame, min_length, min_periods):
    dice = random.Random(min_length)
    texts = [None, "", " \n", "one", "a " * 5, " a a a a a a", "x y " * 3000, "\x1cé é é é é é é"] + [repetitive(dice) for _ in range(150)]
    docs = frame([(i, t, "", "") for i, t in enumerate(texts)] + [(5, texts[5], "", ""), (None, "b b b b b b b", "", "")], DOCS)
    rows = periodic_runs.without_repeats(docs, min_length, min_periods).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[row["doc_id"]] if row["doc_id"] is not None else "b b b b b b b") or "")
        if len(words) < 1000:
            runs = brute_runs(words, min_length, min_periods)
            assert [tuple(r) for r in row["runs"]] == runs
            assert row["collapsed"] == brute_collapsed(words, runs)
        else:
            assert [tuple(r) for r in row["runs"]] == [(0, 6000, 2)] and row["collapsed"] == "x y"


def test_the_digest_names_the_longest_run(frame):
    got = jobs.digest_periodic_runs(frame([(1, "a a a a a a b c b c b c b c b", "", ""), (2, "no repeats", "", "")], DOCS)).collect()
    rows = {r["doc_id"]: tuple(r)[1:6] for r in got}
    assert rows == {1: (2, 6, 9, 2, 4500), 2: (0, None, None, None, None)}
    assert jobs.digest_periodic_runs(frame([], DOCS)).count() == 0
