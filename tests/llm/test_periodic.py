"""Periodic runs against a search over all periods and starts. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from hashlib import sha256

from martline.llm import periodic


def all_runs(words: list) -> list[tuple[int, int, int]]:
    n, longest = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                longest.setdefault((start, end), period)
            start = max(end - period, start) + 1
    return sorted((s, e - s, p) for (s, e), p in longest.items())


def test_runs_against_all_periods():
    rng = random.Random(3)
    for turn in range(6_000):
        words: list[bytes] = []
        while len(words) < rng.randint(0, 150):
            if words and rng.random() < 0.6:
                piece = words[(at := rng.randrange(len(words))) : at + rng.randint(1, 30)]
                words += piece * rng.randint(1, 6)
            else:
                words += rng.choices([b"a", b"b", b"c"][: rng.randint(1, 3)], k=rng.randint(1, 6))
        words = words[:400]
        assert periodic.runs(words) == all_runs(words), (turn, words)


def test_long_repetitions_stay_cheap():
    line = [b"w%d" % i for i in range(20)]
    noise = random.Random(1)
    begun = time.process_time()
    assert periodic.runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert periodic.runs([b"a", b"a", b"b"] * 60_000) == [(0, 180_000, 3)]
    assert periodic.runs([w for i in range(8_000) for w in [*line, b"x%d" % noise.randrange(10**9)]]) == []
    assert time.process_time() - begun < 60


def test_every_row_gets_a_result(spark):
    chant = "la  la\tla\n" * 5 + "end"
    rows = [(1, chant, "x"), (1, chant, "x"), (2, None, "x"), (3, "", None), (None, "a b ü", None), (4, "p q r s t u " * 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 15, 1)] and got[1].collapsed == "la end"
    assert got[2].runs == got[3].runs == [] and got[2].collapsed == "" and got[None].collapsed == "a b ü"
    table = periodic.run_digests(docs)
    assert table.count() == 6 and periodic.run_digests(docs.limit(0)).count() == 0
    row = table.where("doc_id = 4").first()
    assert tuple(row)[1:6] == (1, 0, 18, 6, 3000)
    assert row.runs_sha256 == sha256(b"0,18,6\n").hexdigest() and row.collapsed_sha256 == sha256(b"p q r s t u").hexdigest()
