"""Find stretches of a text that repeat with a period, and keep one period of each.

The words of a document are read once, from first to last. A *diagonal* is a distance at which
words equal earlier ones: it opens where a word and those before it have occurred before, its match grows
with every further equal word, and when it ends, it is a run if it repeats the stretch at least once and
is long enough. Nothing is looked up again later.

Few diagonals need to be open at a time, and no run is lost by that. A run of period q matches q words in a row,
so a diagonal of q words opens only after a match in proportion to q. And while the last words
have a short period themselves, the farther ones among their occurrences either belong to that shorter run
or match on beyond its end, where they are found. So texts that are one long repetition take no
more than n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The least words in a run.
SHORTEST = 12

Run = tuple[int, int, int]


def _numbered(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair of numbers, the same for equal pairs, and the last earlier place of the same pair (or -1)."""
    pairs = first * (int(second.max(initial=0)) + 1) + second
    order = pairs.argsort(kind="stable")
    ordered = pairs[order]
    same = ordered[1:] == ordered[:-1]
    numbers, before = np.zeros(len(pairs), np.int64), np.full(len(pairs), -1, np.int64)
    numbers[order[1:]] = np.cumsum(~same)
    before[order[1:][same]] = order[:-1][same]
    return numbers, before


def _may_repeat(words: np.ndarray) -> bool:
    """False if no match of half the shortest run's words occurs twice: so it is for most texts."""
    size = SHORTEST // 2
    mixed = words[size - 1 :] + 1
    for back in range(1, size):
        mixed = mixed * 0x2545F4914F6CDD1D + words[size - 1 - back : len(words) - back]  # wraps around
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def openings(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and the distances at which a diagonal may open there.

    A match of ``size`` words opens distances below twice that. Sizes double from half of the shortest run on,
    until no match is left.
    """
    size = SHORTEST // 2
    # Numbers of the last three words, then of the last six.
    pairs, _ = _numbered(words[1:], words[:-1])
    last, _ = _numbered(pairs[1:], words[:-2])
    numbers, before = _numbered(last[3:], last[:-3])
    nearest = 1
    while True:
        here = np.flatnonzero(before >= 0)
        if not len(here):
            return
        # Words with a period of up to half their number are left to the diagonal of that period.
        there = before[here]
        calm = (here - there > size // 2) | (nearest == 1)
        here, there = here[calm], there[calm]
        while len(here):
            distance = here - there
            near = distance < 2 * size
            here, there, distance = here[near], there[near], distance[near]
            wanted = distance >= nearest
            yield here[wanted] + size - 1, distance[wanted]
            there = before[there]
            here, there = here[there >= 0], there[there >= 0]
        if len(numbers) <= size:
            return
        numbers, before = _numbered(numbers[size:], numbers[:-size])
        size *= 2
        nearest = size


def runs(words: list[bytes]) -> list[Run]:
    """(start, length, period) of every run, by start and then period.

    A run is a stretch of at least ``SHORTEST`` words and two periods that no neighbouring word extends, with its
    smallest period.
    """
    n = len(words)
    if n < SHORTEST:
        return []
    known: dict[bytes, int] = {}
    numbers = list(map(known.setdefault, words, range(n)))  # each word by its first place
    table = np.array(numbers, np.int64)
    if len(known) == n or not _may_repeat(table):
        return []
    found = list(openings(table))
    if not sum(len(places) for places, _ in found):
        return []
    places, distances = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(places, kind="stable")
    waiting = zip(places[order].tolist(), distances[order].tolist(), strict=True)
    place, distance = next(waiting)
    periods: dict[tuple[int, int], int] = {}
    diagonals: dict[int, int] = {}  # distance: where its match began
    at = place
    while diagonals or place < n:
        if not diagonals:
            at = place
        ended = [d for d in diagonals if at == n or numbers[at] != numbers[at - d]]
        for d in ended:
            start = diagonals.pop(d) - d
            if at - start >= max(SHORTEST, 2 * d):
                # A multiple of the period covers the same stretch: the smallest one counts.
                periods[start, at] = min(d, periods.get((start, at), d))
        while place == at and place < n:
            if distance not in diagonals:
                begin = at
                while begin > distance and numbers[begin - 1] == numbers[begin - 1 - distance]:
                    begin -= 1
                diagonals[distance] = begin
            place, distance = next(waiting, (n, 0))
        at += 1
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def collapsed(words: list[bytes], found: list[Run]) -> bytes:
    """The words joined by single spaces, without those that any run repeats after its first period."""
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` (start, length and period, in words) and ``collapsed``, the text without repeats.

    Words are what stands between ASCII spaces, tabs and line breaks. A null or empty text has no runs and an empty
    ``collapsed``. Only ``doc_id`` is kept of the other columns; repeated rows stay. A text is held by one task, which takes
    about 200 bytes for each of its words.
    """
    schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                found = runs(words)
                all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(collapsed(words, found).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(all_runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(read, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs(documents)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    first = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    best = found.withColumn("best", F.array_max(first)).withColumn("lines", F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.expr("1000 * best.length DIV -best.p").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
