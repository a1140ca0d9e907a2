"""A Merkle manifest of a dataset: prove that every document is still the one that was recorded.

Each document is a leaf. The leaves of a source, in the order of ``doc_id``, are hashed in
runs of three until one node is left, the source's subroot. The subroots, in the order of their
sources, are hashed the same way into the root.

No task holds a whole tree. It is cut into aligned subtrees of ``WIDTH`` leaves, and the
roots of these blocks are the leaves of the next tier. The nodes of a block are stored in van Emde Boas
order: the tree is split at half its height, the upper part comes first, and
each lower part follows whole, split again in the same way. Where a node lies is a matter of arithmetic, so
blocks hold digests and no pointers, and a path from leaf to root stays within few stretches of memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.shared import written
from martline.operators.relational import bounded_broadcast

RUN = 3
#: Levels hashed within one block, and its leaves.
HEIGHT = 6
WIDTH = RUN**HEIGHT
#: Stretches of sorted leaves (one per task and source) that are sent to every executor; more join by shuffle.
MAX_BROADCAST_STRETCHES = 500_000

_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 32


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its value, or ``-`` for null."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def nodes_in(levels: int) -> int:
    """The nodes of a full tree with so many levels."""
    return (RUN**levels - 1) // (RUN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of one depth (the root has 0) lie in a block with ``levels`` levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        tree, index = np.divmod(index, RUN**depth)
        at += nodes_in(upper) + tree * nodes_in(levels)
    return at


def levels_for(leaves: int, whole: int) -> int:
    """The levels of a block with ``leaves`` leaves: all of them where the tree goes on above it."""
    if whole > WIDTH:
        return HEIGHT + 1
    levels = 1
    while RUN ** (levels - 1) < leaves:
        levels += 1
    return levels


def _hashed(parts: list[bytes]) -> bytes:
    return sha256("".join(p.hex() for p in parts).encode()).digest()


def block_tree(leaves: list[bytes], levels: int) -> bytes:
    """All nodes over ``leaves``, hashed in runs of three, at their addresses."""
    tree = np.zeros((nodes_in(levels), _DIGEST), np.uint8)
    nodes = leaves
    for depth in range(levels - 1, -1, -1):
        tree[address(levels, depth, np.arange(len(nodes)))] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, _DIGEST)
        nodes = [_hashed(nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)]
    return tree.tobytes()


def block_paths(tree: bytes, leaves: int, levels: int, places: bytes, siblings: bytes) -> list[tuple[bytes, bytes]]:
    """The way from each leaf of a block to the root of everything, given the way from the block's own root.

    It has two parts: for each level the node's place in its run and the number of its
    siblings, packed into a byte, and the digests of all siblings from left to right.
    """
    paths = [(places, siblings)]
    for depth in range(1, levels):
        count = -(-leaves // RUN ** (levels - 1 - depth))
        starts = (address(levels, depth, np.arange(count)) * _DIGEST).tolist()
        below = []
        for i in range(count):
            first = i - i % RUN
            others = [starts[k] for k in range(first, min(first + RUN, count)) if k != i]
            above = paths[i // RUN]
            below.append((bytes([i % RUN * RUN + len(others)]) + above[0], b"".join(tree[o : o + _DIGEST] for o in others) + above[1]))
        paths = below
    return paths


def folded(leaf: bytes, places: bytes, siblings: bytes) -> bytes:
    """The root that follows from a leaf and its way up."""
    at = 0
    for packed in places:
        place, others = divmod(packed, RUN)
        run = [siblings[at + k * _DIGEST : at + (k + 1) * _DIGEST] for k in range(others)]
        run.insert(place, leaf)
        leaf = _hashed(run)
        at += others * _DIGEST
    return leaf


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (branch, key, digest) with each leaf's rank in its branch and the branch's size.

    A large branch is sorted by many tasks. One count for each task and branch then tells how
    many leaves lie before each stretch.
    """
    order = ["branch", "key", "digest"]
    laid_out = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(laid_out.withColumn("seq", F.monotonically_increasing_id()), "manifest-sorted")
    task = F.shiftright("seq", 33).alias("task")
    stretches = rows.groupBy("branch", task).agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("branch")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select("branch", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    joined = rows.withColumn("task", task).join(bounded_broadcast(stretches, MAX_BROADCAST_STRETCHES), ["branch", "task"])
    return joined.select("branch", "key", "digest", (F.col("seq") + F.col("shift")).alias("rank"), "total")


def _block_of(rank: str) -> Column:
    return F.floor(F.col(rank) / WIDTH).cast("long").alias("block")


def _blocks(ranked: DataFrame) -> DataFrame:
    """The aligned subtrees over ``ranked``, one row each."""
    key_type = ranked.schema["key"].dataType.simpleString()

    def build(group: tuple, leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("rank")
        total = leaves["total"][0].as_py()
        tree = block_tree(leaves["digest"].to_pylist(), levels_for(len(leaves), total))
        keys = pa.ListArray.from_arrays(pa.array([0, len(leaves)], pa.int32()), leaves["key"].combine_chunks())
        return pa.table({"branch": [group[0].as_py()], "block": [group[1].as_py()], "total": [total], "keys": keys, "tree": [tree]})

    rows = ranked.select("branch", _block_of("rank"), "rank", "total", "key", "digest")
    return rows.groupBy("branch", "block").applyInArrow(build, f"branch string, block long, total long, keys array<{key_type}>, tree binary")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves, then blocks over the roots of those, until every branch is one block."""
    tiers = []
    while True:
        tiers.append(written(_blocks(leaves), "manifest-blocks"))
        unfinished = tiers[-1].where(F.col("total") > WIDTH)
        if unfinished.isEmpty():
            return tiers
        total = F.ceil(F.col("total") / WIDTH).cast("long").alias("total")
        leaves = unfinished.select("branch", F.col("block").alias("key"), _root().alias("digest"), F.col("block").alias("rank"), total)


def _root() -> Column:
    return F.substring("tree", 1, _DIGEST)


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """(branch, digest): the last node of every branch."""
    tops = [t.where(F.col("total") <= WIDTH).select("branch", _root().alias("digest")) for t in tiers]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """Each leaf of ``blocks`` (with their own way up) and its way up."""
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def walk(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["keys"])
                levels = levels_for(size, row["total"])
                paths = block_paths(row["tree"], size, levels, row["places"], row["siblings"])
                leaves = address(levels, levels - 1, np.arange(size)) * _DIGEST
                yield pa.RecordBatch.from_pydict(
                    {
                        "branch": [row["branch"]] * size,
                        "key": pa.array(row["keys"], batch.schema.field("keys").type.value_type),
                        "digest": [row["tree"][a : a + _DIGEST] for a in leaves.tolist()],
                        "subroot": pa.array([row["subroot"]] * size, pa.binary()),
                        "places": [p for p, _ in paths],
                        "siblings": [s for _, s in paths],
                    }
                )

    return blocks.mapInArrow(walk, f"branch string, key {key_type}, digest binary, subroot binary, places binary, siblings binary")


def _with_paths(tiers: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The first tier's blocks, each with the way from its root to the root of everything.

    ``ends`` holds that way for the last node of every branch.
    """
    above = None
    for tier in reversed(tiers):
        blocks = tier.where(F.col("total") <= WIDTH).join(ends, "branch")
        if above is not None:
            inner = above.select("branch", F.col("key").alias("block"), "subroot", "places", "siblings")
            blocks = blocks.unionByName(tier.where(F.col("total") > WIDTH).join(inner, ["branch", "block"]))
        above = _leaf_paths(blocks) if tier is not tiers[0] else None
    return blocks


@dataclass(frozen=True)
class Manifest:
    """The recorded leaves (branch, key, digest, rank), the blocks over them, and those over the subroots."""

    leaves: DataFrame
    documents: list[DataFrame]
    sources: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset in hexadecimal; None for an empty one."""
        found = _tops(self.sources).first()
        return found["digest"].hex() if found else None


def _branch() -> Column:
    # Sorts as the sources do, byte by byte, with null before the empty string.
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def build(documents: DataFrame) -> Manifest:
    """Record every row of ``documents`` (doc_id, source, lang, n_chars, text); other columns are left out.

    Any field may be null. Rows that share a source and doc_id are ordered by their digest, and those without a
    doc_id come first. All tables lie below ``spark.checkpoint.dir``.
    """
    leaves = documents.select(_branch().alias("branch"), F.col("doc_id").alias("key"), leaf_digest(*_FIELDS).alias("digest"))
    ranked = written(_ranked(written(leaves, "manifest-leaves")), "manifest-ranked")
    tiers = _tiers(ranked)
    subroots = _tops(tiers).select(F.lit("").alias("branch"), F.col("branch").alias("key"), "digest")
    return Manifest(ranked, tiers, _tiers(_ranked(subroots)))


def _present(leaves: DataFrame, documents: DataFrame) -> DataFrame:
    """``leaves`` with the digest ``now`` of the document that has the same doc_id in ``documents``."""
    current = documents.select(F.col("doc_id").alias("id"), leaf_digest(*_FIELDS).alias("now"))
    same = current.distinct().withColumnRenamed("now", "same")
    found = leaves.join(same, F.col("key").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left").drop("id")
    other = current.groupBy("id").agg(F.min("now").alias("now"))
    return found.join(other, F.col("key").eqNullSafe(F.col("id")), "left").withColumn("now", F.coalesce("same", "now"))


def verify(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check ``documents`` against a manifest: one row for each recorded document.

    ``folded_root`` is computed from the document as it is now and the recorded siblings on its way up;
    ``verified`` tells if it equals ``root``. ``proof_sha256`` is the digest of those siblings. A document that is
    gone has no folded root and isn't verified. Where several rows share a doc_id, a recorded
    document is verified if any of them equals it. An empty manifest gives no rows.
    """
    ends = _tops(manifest.sources).select("branch", F.col("digest").alias("subroot"), F.lit(b"").alias("places"), F.lit(b"").alias("siblings"))
    sources = _leaf_paths(_with_paths(manifest.sources, ends))
    # From here on, a branch is a source, and its last node the subroot.
    ends = sources.select(F.col("key").alias("branch"), F.col("digest").alias("subroot"), "places", "siblings")
    blocks = _with_paths(manifest.documents, ends).drop("keys")
    root = manifest.root()

    def check(block: pa.Table, rows: pa.Table) -> pa.Table:
        own = block.to_pylist()[0]
        rows = rows.sort_by("rank")
        levels = levels_for(len(rows), own["total"])
        columns: dict[str, list] = {name: [] for name in ("leaf", "proof_sha256", "folded_root")}
        paths = block_paths(own["tree"], len(rows), levels, own["places"], own["siblings"])
        for leaf, now, (places, siblings) in zip(rows["digest"].to_pylist(), rows["now"].to_pylist(), paths, strict=True):
            columns["leaf"].append(leaf.hex())
            columns["proof_sha256"].append(sha256(siblings.hex().encode()).hexdigest())
            columns["folded_root"].append(None if now is None else folded(now, places, siblings).hex())
        subroots = pa.array([own["subroot"].hex()] * len(rows))
        return pa.table({"doc_id": rows["key"], "subroot": subroots} | {k: pa.array(v, pa.string()) for k, v in columns.items()})

    rows = _present(manifest.leaves, documents).select("branch", _block_of("rank"), "rank", "key", "digest", "now")
    key_type = manifest.leaves.schema["key"].dataType.simpleString()
    checked = blocks.groupBy("branch", "block").cogroup(rows.groupBy("branch", "block")).applyInArrow(
        check, f"doc_id {key_type}, subroot string, leaf string, proof_sha256 string, folded_root string"
    )
    verified = F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False)).alias("verified")
    return checked.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root", verified)
