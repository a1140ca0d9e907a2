"""Archived pages against a plain loop, and records through WARC files and back. All pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import pytest

from martline.llm import warc

SCHEMA = "page_id long, url string, html string, address string"


@pytest.fixture(scope="module")
def pages(spark):
    texts = ["<p>one</p>", None, "", "<p>one</p>", "ü\r\n\r\nWARC/1.1\r\n\r\n", "x" * 100_000, "<p>one</p>", "x" * 100_000, "<i>alone</i>\n"]
    rows = [(i, None if i == 2 else f"https://a.example/{i}\r\nX: y" if i == 4 else f"https://a.example/{i}", t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "https://a.example/", "nowhere", None)], SCHEMA).cache()


def described(records) -> list[tuple]:
    named = records.select(warc.page_number("WARC-Record-ID"), "payload", warc.header("WARC-Type"), warc.page_number("WARC-Refers-To"), warc.header("WARC-Payload-Digest"))
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in named.collect()), key=str)


def test_records_come_back_whole(pages):
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    want = []
    for page_id, payload in rows:
        last = max((p for p, other in rows if other == payload and p is not None), default=None)
        kind = ("response", None) if page_id == last else ("revisit", last)
        want.append((page_id, payload, *kind, "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()))
    kept = warc.archive(pages)
    assert described(warc.restored(kept)) == sorted(want, key=str)
    assert kept.payloads.count() == len({p for _, p in rows})


def test_records_pass_through_files(spark, pages, tmp_path):
    records = warc.restored(warc.archive(pages))
    warc.write_files(records, str(tmp_path / "files"))
    back = warc.read_files(spark, str(tmp_path / "files"))
    assert sorted(r.headers for r in back.collect()) == sorted(r.headers for r in records.collect())
    full = [(p, payload if kind == "response" else b"", kind, of, digest) for p, payload, kind, of, digest in described(records)]
    assert described(back) == sorted(full, key=str)


def test_a_damaged_payload_is_noticed_and_no_pages_are_no_records(spark, pages):
    kept = warc.archive(pages)
    damaged = warc.Archive(kept.records, kept.payloads.selectExpr("address", "CAST('other' AS BINARY) AS payload"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.restored(damaged).collect()
    assert warc.restored(warc.archive(pages.limit(0))).count() == 0
