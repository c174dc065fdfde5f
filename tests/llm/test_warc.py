"""Web archives: what is written is read back, and damage is noticed."""

from __future__ import annotations

import base64
import hashlib
import io

import pytest

from gaugecast.llm import warc
from gaugecast.operators.materialize import new_shared_folder


def written_and_read(spark, pages, min_bytes=0):
    folder = new_shared_folder(spark, "warc-test")
    archives = [a.archive for a in warc.write_archives(pages, folder, min_bytes).collect()]
    return {r["page_id"]: r for r in warc.read_archives(spark, folder, archives).collect()}


def test_round_trip_with_revisits(spark, frame):
    long = "<p>é\r\n\r\n</p>" * 400_000
    rows = [(5, "http://a/5", "same"), (3, "http://a/3", "same"), (9, None, None), (4, "http://a\r\nX: y", ""), (7, "u", long), (8, "u", "a\r\n\r\nb")]
    got = written_and_read(spark, frame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string"))
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 4), 4: ("response", None), 7: ("response", None), 8: ("response", None)}
    for page_id, _, html in rows:
        assert got[page_id]["payload_bytes"] == len((html or "").encode())
        assert got[page_id]["payload_digest"] == digest(html or "")
    assert bytes(got[7]["payload"]).decode() == long and bytes(got[8]["payload"]) == b"a\r\n\r\nb" and got[5]["payload"] is None


def test_small_payloads_are_stored_each_time_and_no_pages_give_no_archive(spark, frame):
    pages = frame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r["record_type"] for r in written_and_read(spark, pages, min_bytes=3).values()} == {"response"}
    assert written_and_read(spark, pages.limit(0)) == {}


def test_damaged_records_are_refused():
    # Deliberately corrupted records, made up for the test.
    member = next(warc.inflated_members(io.BytesIO(warc.write_record(1, "u", b"payload", None))))
    assert warc.read_record(member)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest|Digest"):
        warc.read_record(member.replace(b"payload\r\n\r\n", b"paXload\r\n\r\n"))
    with pytest.raises(ValueError, match="length"):
        warc.read_record(member[:-6] + b"\r\n\r\n")
    with pytest.raises(ValueError, match="within a record"):
        list(warc.inflated_members(io.BytesIO(warc.write_record(1, "u", b"payload", None)[:-9])))
