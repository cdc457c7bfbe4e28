"""Merkle manifests against a plain-Python tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import manifest

def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of ``nodes`` and, for each of them, the digests before and after its path on every level."""
    paths: list[list[tuple[list[str], list[str]]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for k, path in enumerate(paths):
            run, place = runs[at[k] // 8], at[k] % 8
            path.append((run[:place], run[place + 1:]))
            at[k] //= 8
        nodes = [_hash(*run) for run in runs]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> set[tuple]:
    groups: dict = {}
    for i, part, text, found in rows:
        leaf = _hash(_field(i), _field(text))
        groups.setdefault(part, []).append((i is not None, i, leaf, leaf if found is None else _hash(_field(i), _field(found))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in names}
    root, upper = _tree([trees[g][0] for g in names])
    out = set()
    for name, above in zip(names, upper):
        for (_, i, _, folded), below in zip(sorted(groups[name]), trees[name][1]):
            for before, after in below + above:
                folded = _hash(*before, folded, *after)
            beside = _hash(*[x for before, after in below + above for x in before + after])
            out.add((i, trees[name][0], root, beside, folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 8, "é": 1}, {None: 9, "": 65, "a": 1, "b": 130}, {f"g{k}": 1 + k % 3 for k in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(100 * g + k if k or g else None, part, None if k == 3 else f"text {k} é", "altered" if k % 5 == 2 else None)
            for g, (part, size) in enumerate(sizes.items()) for k in range(size)]
    table = spark.createDataFrame(rows, "id long, part string, text string, other string").select(
        "id", "part", *[F.lit(1).alias(c) for c in ("up", "at", "n", "tree", "row", "kids")], manifest.row_digest(F.col("id"), F.col("text")).alias("digest"),
        manifest.row_digest(F.col("id"), F.coalesce("other", "text")).alias("found"))
    found = manifest.prove(manifest.build(table, "part", "id"), "found", "id").collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == _expected(rows)


def test_repeated_rows_and_no_rows(spark):
    row = spark.createDataFrame([(1, "a", "x")], "id int, part string, text string").withColumn("digest", manifest.row_digest(F.col("text")))
    twice = manifest.build(row.unionByName(row), "part", "id")
    assert [r.verified for r in manifest.prove(twice, "digest", "id").collect()] == [True, True]
    nothing = manifest.build(row.limit(0), "part", "id")
    assert nothing.root is None and manifest.prove(nothing, "digest", "id").count() == 0
