"""Jobs over whole tables against plain statements of their results."""

from __future__ import annotations

from hashlib import sha256

from gaugecast.llm import jobs

from test_documents import PATTERNS, brute_spans


def test_personal_data_is_counted_by_kind(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    kinds = list(PATTERNS)
    rows = jobs.find_personal_data_in_documents(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    found = 0
    for row in rows:
        spans = brute_spans(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == n for _, k, _ in spans) for n in range(4)]
        assert row["base_sha256"] == sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        found += bool(spans)
    assert found > 10
