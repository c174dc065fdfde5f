"""Near-duplicates, personal data and quality on documents made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gaugecast.llm import disclosure, near_duplicates, quality
from gaugecast.llm.components import connected_components

DOCS = "doc_id long, text string, id string, spans string"


def shingles(text: str, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def brute_groups(texts: dict, n: int) -> dict:
    sets, group = {i: shingles(t, n) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def varied(dice: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[dice.randrange(len(words))] = f"new{dice.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(frame, monkeypatch, n):
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 16)  # several blocks a group
    dice = random.Random(n)
    texts = {}
    for _ in range(12):
        words = [f"w{dice.randrange(5000)}" for _ in range(dice.choice([9, 60, 300]))]
        for changes in range(dice.randrange(1, 9)):
            texts[len(texts) * 3 + 1] = varied(dice, words, changes)
    hot = [f"h{dice.randrange(900)}" for _ in range(120)]
    for _ in range(60):
        texts[len(texts) * 3 + 1] = varied(dice, hot, dice.randrange(14 // n))
    odd = ["", None, " \n", "one", "One", "one two", "ONE\ttwo", "É é", "é é", "one two"]
    texts |= {1000 + i: t for i, t in enumerate(odd)} | {2000: texts[1], 0: texts[4]}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame([(i, t, "", "") for i, t in texts.items()], DOCS), words=n).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == brute_groups(texts, n)
    assert all(r["n_shingles"] == len(shingles(texts[i], n)) and r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_no_documents_and_repeated_rows(frame):
    assert near_duplicates.near_duplicates(frame([], DOCS)).count() == 0
    got = near_duplicates.near_duplicates(frame([(4, "a b c", "", ""), (4, "a b c", "", ""), (None, "a b c", "", "")], DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 4), (4, 4), (4, 4)]


def test_components_of_long_chains(frame):
    links = [(i, i + 1) for i in range(10, 60)] + [(90, 80), (80, 85), (7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(frame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {80: 80, 85: 80, 90: 80}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isascii() and c.isdigit()]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def brute_spans(text: str | None) -> list[tuple]:
    kinds = list(PATTERNS)
    return sorted((m.start(), kinds.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_personal_data_equals_the_plain_patterns(frame):
    # Personal data made up for the test.
    dice = random.Random(3)
    texts = [None, "", "a@b.co_x@y.com a@b.co.@z.com x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112", "😀 +1 (582) 555-6684 é a@b.de\x01c@d.ef", "9" * 30_000, "a" * 60_000 + "@", "1.1.1.1 " * 500]
    texts += ["".join(dice.choice("ab@..1234 -+()é\n") for _ in range(400)) for _ in range(60)]
    got = disclosure.find_personal_data(frame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [tuple(s) for s in row["base"]] == brute_spans(texts[row["doc_id"]])


def test_terms_that_give_an_entity_away_are_removed(frame):
    # A person made up for the test, named next to the same address in many documents.
    dice = random.Random(4)
    filler = lambda: " ".join(dice.choice(["the", "river", "was", "high", "again", "today"]) for _ in range(6))
    texts = [f"{filler()} Zelmira writes from zel@mail.example {filler()}" for _ in range(8)] + [f"{filler()} from {filler()}" for _ in range(60)]
    found = disclosure.find_personal_data(frame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean"] for r in found.select("doc_id", disclosure.sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert all("Zelmira" not in clean[i] and "zel@" not in clean[i] and "[email]" in clean[i] and "from" in clean[i] for i in range(8))
    assert all(clean[i] == texts[i] for i in range(8, 68))
    assert disclosure.find_personal_data(found.select("doc_id", "text").limit(0)).count() == 0


def test_revealing_terms_are_found_anywhere_in_a_document(frame):
    # People and addresses made up for the test: one named in headings, one at the very start, one at the very end.
    dice = random.Random(6)
    filler = lambda n: " ".join(dice.choice(["the", "river", "was", "high", "again", "today"]) for _ in range(n))
    texts = [f"Quorvane {filler(40)} quo@mail.example {filler(20)}" for _ in range(6)]
    texts += [f"Zelmira zel@mail.example {filler(20)}" for _ in range(6)] + [f"{filler(20)} bri@mail.example Brinolt" for _ in range(6)]
    texts += [filler(20) for _ in range(60)]
    found = disclosure.find_personal_data(frame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean"] for r in found.select("doc_id", disclosure.sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert not any(name in text for text in clean.values() for name in ("Quorvane", "Zelmira", "Brinolt"))
    assert all(clean[i].split() == re.sub(r"\S+@\S+", "[email]", re.sub("Quorvane|Zelmira|Brinolt", "", t)).split() for i, t in enumerate(texts))


def test_quality_learned_without_labels_agrees_with_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = quality.score_quality(docs, quality.fit_quality(docs, sample_rows=3000))
    right = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("quality_kept") == (F.col("quality") == 1)).cast("double")).alias("right"))
    assert all(r["right"] > 0.95 for r in right.collect())


def test_quality_of_odd_documents(frame):
    docs = frame([(1, None, "", ""), (2, "", "", ""), (2, "", "", ""), (None, "Fine words, as usual. " * 9, "", "")], DOCS)
    scored = quality.score_quality(docs, quality.fit_quality(docs)).collect()
    assert len(scored) == 4 and all(0 <= r["quality_score"] <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0))).count() == 0
