"""The Merkle manifest against a plain tree held in memory. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from martline.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = [row[k] for k in (0, 3, 2, 4, 1)]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its place and siblings on every level."""
    paths, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, members in enumerate(under):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            for k in members:
                paths[k].append((i % 3, run[: i % 3] + run[i % 3 + 1 :]))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], paths


def expected(rows: list[tuple], now: dict) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, upper = plain_tree([t[0] for t in trees])
    found = set()
    for group, (subroot, paths), above in zip(groups, trees, upper, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = leaf(now[row[0]]) if row[0] in now else None
            for place, others in path + above:
                node = node and digest(*others[:place], node, *others[place:])
            proof = digest(*(d for _, others in path + above for d in others))
            found.add((row[0], leaf(row), subroot, root, proof, node, node == root))
    return found


def test_nodes_fill_a_block_in_van_emde_boas_order():
    for levels in range(1, manifest.HEIGHT + 2):
        places = np.concatenate([manifest.address(levels, d, np.arange(3**d)) for d in range(levels)])
        assert sorted(places) == list(range(manifest.nodes_in(levels)))
    # Four levels are two upper ones and nine lower trees, each in one piece.
    assert manifest.address(4, 2, np.arange(9)).tolist() == list(range(4, 40, 4))
    assert manifest.address(4, 3, np.arange(3)).tolist() == [5, 6, 7]


@pytest.mark.parametrize("large", [0, 1, 729, 730, 3_000])
def test_manifest_against_a_plain_tree(spark, large):
    rng = random.Random(large)
    texts = ["", None, "ä\nb", "x" * 30_000, "same", "same"]
    rows = [(i, rng.choice(texts), rng.choice(["en", None]), f"s{i % 5}" if i % 6 else None, i, "clash") for i in range(40)]
    rows += [(100 + i, f"line\n{i}", None, "", None, "clash") for i in range(large)]
    rng.shuffle(rows)
    now = {r[0]: (r[0], r[1] and r[1].replace("\n", ""), *r[2:]) if r[0] % 2 else r for r in rows if r[0] != 7}
    built = manifest.build(spark.createDataFrame(rows, SCHEMA))
    got = manifest.verify(built, spark.createDataFrame(list(now.values()), SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(rows, now)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a", None, None, 1, ""), (None, "b", None, None, 1, ""), (3, "c", None, "s", 1, ""), (3, "c", None, "s", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.verified for r in manifest.verify(manifest.build(docs), docs).collect()] == [True] * 4
    changed = spark.createDataFrame([rows[0], rows[2]], SCHEMA)
    assert sorted(r.verified for r in manifest.verify(manifest.build(docs), changed).collect()) == [False, True, True, True]
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.build(empty).root() is None and manifest.verify(manifest.build(empty), docs).count() == 0
