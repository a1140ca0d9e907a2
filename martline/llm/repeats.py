"""Remove long byte strings that occur more than once in a corpus.

Every document is marked at anchors: places whose 48-byte hash is the least in some
window of the wanted length. Equal windows have equal anchors, so all copies of
a repeated string meet under one anchor hash. There, an enhanced suffix array is built
over the text that follows each anchor; scanning its common prefixes with a stack walks the
tree of prefix intervals. Within an interval, members are kept in the order of the
text to their left: neighbours that part at once bound a maximal repeat, and others
show how far it extends. So each occurrence gets its longest repeat, whichever other occurrence
it shares it with.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import written
from martline.operators.relational import bounded_broadcast, fits

#: Long enough that unrelated texts seldom share one.
ANCHOR = 48
#: Places, or documents with repeats, that are sent to every executor (at most about 30 MB); more join by shuffle.
MAX_BROADCAST_PLACES = 5_000_000
MAX_BROADCAST_DOCS = 300_000

#: Bytes of a text that are hashed at once, however long it is.
PIECE = 1 << 17

_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse
_BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(0x2545F4914F6CDD1D)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, keep: np.ufunc, pad: int) -> np.ndarray:
    """The least or greatest value of every run of ``width`` values, from two scans over blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, pad, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    ahead = keep.accumulate(table, axis=1).ravel()
    behind = keep.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return keep(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and context hashes of the anchors of a text; none if it is shorter than ``length``."""
    parts = []
    for begin in range(0, max(1, len(text)), PIECE):
        # Windows and contexts reach no further than ``length`` to either side of a place.
        low = max(0, begin - length)
        at, hashes, contexts = _anchors(text[low : begin + PIECE + length], length)
        own = slice(*np.searchsorted(at + low, [begin, begin + PIECE]))
        parts.append((at[own] + low, hashes[own], contexts[own]))
    at, hashes, contexts = (np.concatenate(column) for column in zip(*parts, strict=True))
    return at, hashes, contexts


def _anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = len(text)
    if size < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    up, down = _powers(1 << max(16, size.bit_length() + 1))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * up[:size], out=sums[1:])
    hashes = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: size - ANCHOR + 1])
    width, top = length - ANCHOR + 1, (1 << 64) - 1
    least = _sliding(hashes, width, np.minimum, top)
    # A place is an anchor if it has the least hash of any window around it.
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == hashes)
    start, stop = np.maximum(at - (length - ANCHOR), 0), np.minimum(at + length, size)
    context = _mix((sums[stop] - sums[start]) * down[start] + ((at - start) * 1024 + stop - at).astype(np.uint64))
    return at, hashes[at], context


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differs.bit_length() + 7) // 8


def longest_repeats(contexts: list[tuple[bytes, bytes, bool]], length: int) -> list[tuple[int, int]]:
    """How far repeats of at least ``length`` bytes reach to the left and right of one anchor.

    Each context has the text before the anchor backwards, the text from
    the anchor on, and whether it occurs more than once as it is. (0, 0): no repeat.
    """
    reach = [[len(a), len(b)] if more and len(a) + len(b) >= length else [0, 0] for a, b, more in contexts]
    order = sorted(range(len(contexts)), key=lambda i: contexts[i][1])
    intervals: list[list[tuple[bytes, int]]] = []
    depths: list[int] = []

    def join() -> None:
        """Merge the two intervals on top of the stack into their parent."""
        depth, small, large = depths.pop(), intervals.pop(), intervals.pop()
        if len(small) > len(large):
            small, large = large, small
        for entry in small:
            at = bisect_left(large, entry)
            for left, other in large[max(0, at - 1) : at + 1]:
                shared = _common(entry[0], left)
                if shared + depth >= length:
                    for i in (entry[1], other):
                        reach[i] = [max(reach[i][0], shared), max(reach[i][1], depth)]
            large.insert(at, entry)
        intervals.append(large)

    for k, i in enumerate(order):
        if k:
            depth = _common(contexts[order[k - 1]][1], contexts[i][1])
            while depths and depths[-1] >= depth:
                join()
            depths.append(depth)
        intervals.append([(contexts[i][0], i)])
    while depths:
        join()
    return [(a, b) for a, b in reach]


def _key() -> Column:
    """Identifies a document row; rows with the same doc_id and text are alike in all that follows."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _marks(documents: DataFrame, length: int) -> DataFrame:
    """One row for each anchor: document key, place, hash, context hash, and bytes of context on both sides.

    Anchors in a row with equal hashes and contexts, as in a long run of one character, are one
    row from ``at`` to ``until``. They are so close that their repeats overlap.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "at", "until", "anchor", "context", "before", "after"]
        for batch in batches:
            parts, size = [], 0
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                at, hashes, contexts = anchors(data, length)
                if len(at):
                    changes = 1 + np.flatnonzero((hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1]))
                    first, until = np.append(0, changes), at[np.append(changes, len(at)) - 1]
                    at, hashes, contexts = at[first], hashes[first], contexts[first]
                    before, after = np.minimum(at, length - ANCHOR), np.minimum(len(data) - at, length)
                    parts.append((np.full(len(at), key), at, until, hashes.astype(np.int64), contexts.astype(np.int64), before, after))
                    size += len(at)
                if size > 200_000:
                    yield _batch(names, parts)
                    parts, size = [], 0
            if parts:
                yield _batch(names, parts)

    rows = documents.select(_key().alias("key"), "text")
    return rows.mapInArrow(mark, "key bigint, at int, until int, anchor bigint, context bigint, before int, after int")


def _batch(names: list[str], parts: list[tuple]) -> pa.RecordBatch:
    small = {"at", "until", "before", "after"}
    columns = [np.concatenate([p[i] for p in parts]) for i in range(len(names))]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n in small else pa.int64()) for n, c in zip(names, columns, strict=True)], names)


def _with_text(wanted: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """(anchor, context, many, left, right): the text on both sides of each wanted anchor (key, at, many)."""
    places = wanted.groupBy("key").agg(F.collect_list(F.col("at") * 2 + F.col("many").cast("int")).alias("places"))
    places = F.broadcast(places) if fits(wanted, MAX_BROADCAST_PLACES) else places
    texts = documents.select(_key().alias("key"), "text").join(places, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "context", "many", "left", "right"]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
        for batch in batches:
            rows = []
            for places, text in zip(batch["places"], batch["text"], strict=True):
                data = text.as_buffer().to_pybytes()
                own = {at: (h, c) for at, h, c in zip(*(x.tolist() for x in anchors(data, length)), strict=True)}
                for place in places.as_py():
                    at, many = divmod(place, 2)
                    h, context = (v - (1 << 64) if v >> 63 else v for v in own[at])
                    rows.append((h, context, bool(many), data[max(0, at - length + ANCHOR) : at][::-1], data[at : at + length]))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return texts.mapInArrow(cut, "anchor bigint, context bigint, many boolean, left binary, right binary")


def _compared(contexts: DataFrame, length: int) -> DataFrame:
    """(anchor, context, before, after) of every context with a repeat, one anchor at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "context", "before", "after"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        anchor, group, found = None, {}, []

        def close() -> None:
            repeats = longest_repeats(list(group.values()), length)
            found.extend((anchor, context, a, b) for context, (a, b) in zip(group, repeats, strict=True) if a + b)

        for batch in batches:
            for own, context, many, left, right in zip(*(batch[n].to_pylist() for n in ("anchor", "context", "many", "left", "right")), strict=True):
                if own != anchor:
                    close()
                    anchor, group = own, {}
                group[context] = (left, right, many)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
                found = []
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(compare, "anchor bigint, context bigint, before int, after int")


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """(key, spans): for each document with repeats, the byte ranges they cover as start, stop, start, stop, ..."""
    marks = written(_marks(documents, length), "anchors")
    # One occurrence stands for all with the same surroundings.
    kinds = marks.groupBy("anchor", "context").agg(
        F.sum(F.when(F.col("until") > F.col("at"), 2).otherwise(1)).alias("n"), *[F.first(c).alias(c) for c in ("key", "at", "before", "after")]
    )
    kinds = written(kinds, "anchor-contexts")
    # Where every context occurs twice, all is repeated as far as it reaches, and nothing needs comparing.
    varied = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.min("n").alias("least")).where("total > 1")
    kinds = kinds.join(varied.select("anchor", "least"), "anchor")
    alone = kinds.where((F.col("least") > 1) & (F.col("before") + F.col("after") >= length)).select("anchor", "context", "before", "after")
    wanted = written(kinds.where("least = 1").select("key", "at", (F.col("n") > 1).alias("many")), "anchor-places")
    reach = written(alone.union(_compared(_with_text(wanted, documents, length), length)), "repeat-reach")
    spans = marks.select("key", "at", "until", "anchor", "context").join(reach, ["anchor", "context"])
    span = F.shiftleft((F.col("at") - F.col("before")).cast("long"), 32) + F.col("until") + F.col("after")
    merged = F.arrow_udf(lambda lists: pa.array([_merged(spans.as_py()) for spans in lists], pa.list_(pa.int32())), "array<int>")
    return written(spans.groupBy("key").agg(merged(F.collect_set(span)).alias("spans")), "repeat-spans")


def _merged(spans: list[int]) -> list[int]:
    """start, stop, start, stop, ... of the separate runs that the spans (start << 32 | stop) cover."""
    out: list[int] = []
    for span in sorted(spans):
        start, stop = span >> 32, span & 0xFFFFFFFF
        if out and start <= out[-1]:
            out[-1] = max(out[-1], stop)
        else:
            out += [start, stop]
    return out


def _cut(text: bytes, runs: list[int]) -> bytes:
    """The bytes outside all runs."""
    edges = [0, *runs, len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """One row per document row: doc_id, n_bytes, the remaining bytes, and how many runs were removed.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere
    else. Texts are UTF-8, null is empty, and no string crosses documents. Copies
    are judged on the input, so all of them go.
    """
    spans = bounded_broadcast(repeated_spans(documents, length), MAX_BROADCAST_DOCS)
    rows = documents.select("doc_id", _key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).join(spans, "key", "left")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_cut(t.as_buffer().to_pybytes(), s.as_py() or []) for t, s in zip(texts, spans, strict=True)], pa.binary())

    left = F.arrow_udf(cut, "binary").asNondeterministic()("text", "spans").alias("bytes")
    runs = F.coalesce(F.size("spans") / 2, F.lit(0)).cast("long")
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), left, F.greatest(runs, F.lit(0)).alias("n_spans"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of 400 bytes that occur elsewhere are gone."""
    kept = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("bytes")).cast("long").alias("n_removed"), "n_spans", F.sha2("bytes", 256).alias("kept_sha256")
    )
