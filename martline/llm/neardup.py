"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct word shingles. One hash a shingle picks a
bucket, and the least value in each bucket is stored as a register of two bytes:
the count of leading zeros and ten mantissa bits. Empty buckets borrow from full
ones. Documents that share a band of registers are candidates. Each is first tied to its likeliest
partner, if a Jaccard estimate from the registers, corrected for chance collisions, and
then the full shingle sets allow it. That joins nearly all copies of a text. What still shares a band with another group is compared
with that whole group, on full sets and in blocks of bounded size, without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.components import components
from martline.llm.shared import bounded_batches, written
from martline.operators.relational import bounded_broadcast

#: With 32 bands of 6 registers, a pair at 0.85 similarity shares no band once in four million.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Shingles on either side of a block of comparisons: 8 MB.
BLOCK = 1_000_000
#: Chance that two unrelated registers agree: equal zeros (about a third) and equal mantissas.
CHANCE = 0.34 / 1024
#: Ids that are sent to every executor; more of them join by shuffle.
MAX_BROADCAST_IDS = 2_000_000
#: Bytes of text hashed together.
GROUP_BYTES = 500_000
#: Bytes whose running sums are in memory at once, however long a text is.
PIECE = 1 << 16

_SKETCH = "struct<n_shingles: bigint, total: bigint, mixed: bigint, registers: binary, bands: array<bigint>>"
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD = (_FOLD + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
_FOLD ^= _FOLD >> np.uint64(29)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for places within a piece."""
    return _progression(_BASE, PIECE), _progression(pow(_BASE, -1, 1 << 64), PIECE)


def _progression(factor: int, size: int) -> np.ndarray:
    values = np.full(size, factor, np.uint64)
    values[0] = 1
    return np.cumprod(values)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each word, from running sums that are kept for one piece of ``data`` at a time."""
    up, down = _powers()
    pieces = len(data) // PIECE + 1
    step = pow(_BASE, PIECE, 1 << 64)
    further, back = _progression(step, pieces), _progression(pow(step, -1, 1 << 64), pieces)
    edges = np.stack([starts, ends], 1).ravel()
    bounds = np.searchsorted(edges, np.arange(pieces + 1) * PIECE)
    sums, before = np.empty(len(edges), np.uint64), np.zeros(1, np.uint64)
    for k in range(pieces):
        part = _FOLD[data[k * PIECE : (k + 1) * PIECE]]
        running = np.concatenate([before, before + np.cumsum(part * up[: len(part)]) * further[k]])
        here = slice(bounds[k], bounds[k + 1])
        sums[here] = running[edges[here] - k * PIECE]
        before = running[-1:]
    return (sums[1::2] - sums[::2]) * down[starts % PIECE] * back[starts // PIECE]


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The distinct shingles of each UTF-8 text as sorted 64-bit hashes.

    A-Z count as a-z, and words end at white space. A text with fewer words than a shingle is one
    shingle; one without words has none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    stops = np.cumsum([len(t) + 1 for t in texts])
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = _mix(_word_hashes(data, starts, ends) + (ends - starts).astype(np.uint64))
    last = np.searchsorted(starts, stops)
    if len(hashes) >= words:
        rows = len(hashes) - words + 1
        joined = np.zeros(rows, np.uint64)
        for k in range(words):
            joined = _mix(joined + hashes[k : k + rows] * np.uint64(2 * k + 1))
    out, begin = [], 0
    for end in last.tolist():
        if end - begin >= words:
            out.append(np.unique(joined[begin : end - words + 1]))
        elif end > begin:
            one = np.full(1, end - begin, np.uint64)
            for h in hashes[begin:end]:
                one = _mix(one ^ h)
            out.append(one)
        else:
            out.append(np.empty(0, np.uint64))
        begin = end
    return out


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set: leading zeros and mantissa of the least value by bucket."""
    sizes = [len(s) for s in sets]
    values = np.concatenate(sets)
    cells = np.repeat(np.arange(len(sets)), sizes) * REGISTERS + (values % np.uint64(REGISTERS)).astype(np.int64)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(len(sets) * REGISTERS, empty)
    np.minimum.at(least, cells, _mix(values ^ np.uint64(0x5851F42D4C957F2D)))
    least = least.reshape(-1, REGISTERS)
    full = least != empty
    source = least.copy()
    bucket = np.arange(REGISTERS, dtype=np.uint64)
    for attempt in range(1, 24):
        rows, columns = np.nonzero(source == empty)
        if not len(rows):
            break
        donor = (_mix(bucket * np.uint64(64) + np.uint64(attempt)) % np.uint64(REGISTERS)).astype(np.int64)
        source[rows, columns] = least[rows, donor[columns]]
    rows, columns = np.nonzero(source == empty)
    if len(rows):  # few shingles: the next full bucket
        following = np.where(np.concatenate([full, full], 1), np.arange(2 * REGISTERS), 2 * REGISTERS)
        following = np.minimum.accumulate(following[:, ::-1], 1)[:, ::-1]
        source[rows, columns] = least[rows, following[rows, columns] % REGISTERS]
    mantissa, exponent = np.frexp(source.astype(np.float64) + 1)
    return ((64 - np.minimum(exponent, 64)).clip(0, 63) * 1024 + ((mantissa - 0.5) * 2048).astype(np.int64).clip(0, 1023)).astype("<u2")


def _grouped(texts: pa.Array) -> Iterator[list[bytes]]:
    """UTF-8 texts in groups of a bounded size, one group at a time; null is empty."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def sketch_text(text: Column, words: int) -> Column:
    """Struct column: set size, two checksums of the set, its registers, and the hash of each band."""

    def sketch(texts: pa.Array) -> pa.Array:
        counts, totals, mixes, registers, bands = [], [], [], [], []
        for group in _grouped(texts):
            sets = shingle_sets(group, words)
            full = [s for s in sets if len(s)]
            table = registers_of(full) if full else np.empty((0, REGISTERS), "<u2")
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for k in range(ROWS):
                keys = _mix(keys * np.uint64(31) + table[:, k::ROWS].astype(np.uint64))
            row = 0
            for s in sets:
                counts.append(len(s))
                totals.append(int(s.sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                mixes.append(int(_mix(s ^ np.uint64(77)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                registers.append(table[row].tobytes() if len(s) else b"")
                bands.append(keys[row].astype(np.int64) if len(s) else [])
                row += bool(len(s))
        columns = [pa.array(counts, pa.int64()), pa.array(totals, pa.int64()), pa.array(mixes, pa.int64()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "total", "mixed", "registers", "bands"])

    return F.arrow_udf(sketch, _SKETCH).asNondeterministic()(text)


def shingles_of(text: Column, words: int) -> Column:
    """Array column with the hash of each distinct shingle."""

    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(np.int64) for group in _grouped(texts) for s in shingle_sets(group, words)], pa.list_(pa.int64()))

    return F.arrow_udf(shingles, "array<bigint>").asNondeterministic()(text)


def estimate(left: Column, right: Column) -> Column:
    """Jaccard similarity from two register columns, corrected for chance collisions."""

    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(-1, REGISTERS) for c in (a, b))
        return pa.array(np.maximum(0.0, ((x == y).mean(1) - CHANCE) / (1 - CHANCE)) if len(a) else [], pa.float64())

    return F.arrow_udf(similarity, "double").asNondeterministic()(left, right)


def _likeliest(rows: DataFrame) -> DataFrame:
    """(u, v): each document with the hub that it shares most buckets with.

    A bucket's hub is its first document in an order that all buckets have in common, so
    the members of a large group mostly have the same few hubs.
    """
    place = F.struct(F.xxhash64("u").alias("place"), F.col("u").alias("v"))
    hubs = rows.groupBy("key").agg(F.min(place).alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub.v")
    ties = rows.join(hubs, "key").where("u != v").groupBy("u", "v").agg(F.count("*").alias("shared"))
    return ties.groupBy("u").agg(F.max_by("v", F.struct("shared", "v")).alias("v"))


def _unsettled(rows: DataFrame) -> DataFrame:
    """(group, u, component, n): what shares a bucket with a document of another component.

    A bucket belongs to its largest component, and all buckets of a component make one group.
    """
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    sizes = sizes.agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("components"))
    mixed = sizes.where("components > 1").select("key", F.col("most.component").alias("group"))
    return rows.join(mixed, "key").select("group", "u", "component", "n").distinct()


def _blocked(members: DataFrame) -> DataFrame:
    """``members`` of groups dealt to blocks of comparisons (group, x, y): ``outer`` documents against all.

    Outer documents are those outside the component that names the group. Both they and all members are
    spread over as many parts as their shingles need, and each pair of parts is one block.
    """
    outer = F.col("component") != F.col("group")
    parts = lambda n: F.greatest(F.ceil(n / BLOCK), F.lit(1)).cast("int")
    sizes = members.groupBy("group").agg(parts(F.sum(F.when(outer, F.col("n")))).alias("nx"), parts(F.sum("n")).alias("ny"))
    dealt = members.join(sizes, "group").withColumn("hash", F.xxhash64("u"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inner = dealt.select("group", every("nx").alias("x"), F.pmod("hash", "ny").cast("int").alias("y"), F.lit(False).alias("outer"), "u", "component")
    outside = dealt.where(outer)
    return inner.union(outside.select("group", F.pmod("hash", "nx").cast("int"), every("ny"), F.lit(True), "u", "component"))


Member = tuple[int, int, np.ndarray]


def block_links(outer: list[Member], every: list[Member], percent: int) -> list[tuple[int, int]]:
    """Links between documents of different components, from (document, component, shingles) on both sides.

    Each outer document is compared with all others. Of the links between two components, one is returned.
    """
    lengths = np.array([len(shingles) for _, _, shingles in every])
    known, places = np.unique(np.concatenate([shingles for _, _, shingles in every]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    component = np.array([c for _, c, _ in every] + [c for _, c, _ in outer])
    found = []
    for own, (u, _, shingles) in enumerate(outer, len(every)):
        here = np.zeros(len(known), np.int32)
        at = np.searchsorted(known, shingles).clip(0, len(known) - 1)
        here[at[known[at] == shingles]] = 1
        common = np.add.reduceat(here[places], starts)
        for k in np.flatnonzero(100 * common >= percent * (lengths + len(shingles) - common)).tolist():
            if component[k] != component[own]:
                found.append((u, every[k][0]))
                component[component == component[k]] = component[own]
    return found


def _compared(members: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(u, v): links that join the components of each group of ``members``."""
    members = written(members, "unsettled-groups")
    ids = bounded_broadcast(members.select(F.col("u").alias("doc_id")).distinct(), MAX_BROADCAST_IDS)
    sets = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = sets.select(F.col("doc_id").alias("u"), shingles_of(F.col("text"), words).alias("s"))
    block = ["group", "x", "y"]
    rows = _blocked(members).join(sets, "u").repartition(*block).sortWithinPartitions(*block)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            pairs = block_links(sides[True], sides[False], percent) if sides[True] and sides[False] else []
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["u", "v"])

        present, sides = None, {True: [], False: []}
        for batch in batches:
            names = zip(*(batch[c].to_pylist() for c in (*block, "outer", "u", "component")), strict=True)
            for (group, x, y, outer, u, component), shingles in zip(names, batch["s"], strict=True):
                if (group, x, y) != present:
                    yield result()
                    present, sides = (group, x, y), {True: [], False: []}
                sides[outer].append((u, component, shingles.values.to_numpy()))
        yield result()

    return rows.select(*block, "outer", "u", "component", "s").mapInArrow(links, "u bigint, v bigint")


def _confirmed(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (u, v) whose full shingle sets are similar enough."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    sized = pairs.join(side("u"), "u").join(side("v"), "v").where(100 * F.least("n_u", "n_v") >= percent * F.greatest("n_u", "n_v"))
    # Four standard errors below the limit; small sets fill few buckets.
    least = percent / 100 - 4 * F.sqrt(percent / 100 * (1 - percent / 100) / F.least("n_u", "n_v", F.lit(REGISTERS)))
    likely = written(sized.withColumn("similar", estimate(F.col("r_u"), F.col("r_v"))).where(F.col("similar") >= least).select("u", "v"), "likely-pairs")
    ids = bounded_broadcast(likely.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), MAX_BROADCAST_IDS)
    sets = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("doc_id", shingles_of(F.col("text"), words).alias("s"))
    sets = written(sets, "shingle-sets")
    full = lambda name: sets.select(F.col("doc_id").alias(name), F.col("s").alias(f"s_{name}"))
    both = likely.join(full("u"), "u").join(full("v"), "v").withColumn("common", F.size(F.array_intersect("s_u", "s_v")))
    union = F.size("s_u") + F.size("s_v") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("u", "v")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document row: doc_id, n_shingles and component_id, the least doc_id reachable over links.

    Documents are linked whose shingle sets have at least ``percent`` of their union in common. A
    null or blank text has no shingle and no link. Rows that share a doc_id are one node.
    """
    sketch = documents.select("doc_id", sketch_text(F.col("text"), words).alias("s")).select("doc_id", "s.*")
    sketches = written(sketch, "sketches")
    same = ["n_shingles", "total", "mixed"]
    # Equal sets are linked by their checksums, and only the first of them goes on.
    first = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    chosen = sketches.join(first.select(*same, F.col("first").alias("doc_id")), [*same, "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    chosen = written(chosen, "distinct-sketches")
    keys = F.explode(F.transform("bands", lambda key, band: F.xxhash64(band, key))).alias("key")
    rows = chosen.select(F.col("doc_id").alias("u"), F.col("n_shingles").alias("n"), keys)
    links = written(_confirmed(_likeliest(rows), chosen, documents, words, percent), "first-links")
    groups = components(links)
    known = chosen.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = known.select(F.col("doc_id").alias("u"), "component", F.col("n_shingles").alias("n"), keys)
    more = written(_compared(_unsettled(rows), documents, words, percent), "further-links")
    groups = components(links.union(more))
    placed = first.join(groups, first["first"] == groups["node"], "left").select(*same, F.coalesce("component", "first").alias("group_id"))
    rows = sketches.select("doc_id", *same).join(placed, same, "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of three words and 85 % similarity."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each near-duplicate group, on shingles of five words and 80 % similarity.

    Rows without a doc_id all stay, as nothing tells them from the one to keep.
    """
    bounded_batches(spark)
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    others = bounded_broadcast(written(others, "copies"), MAX_BROADCAST_IDS)
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
