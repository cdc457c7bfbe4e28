"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<int>"


def _expected(rows: list[tuple], anchors: int) -> set[tuple]:
    rows = [r for r in rows if None not in r]
    width = max(len(v) for _, _, v in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    points = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    out = set()
    for a in np.flatnonzero(ids % anchors == 0):
        score = points @ points[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {tuple(map(int, (ids[a], ids[p], k + 1, ids[j], score[p], score[j]))) for k, j in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_equal_to_all_comparisons(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 8))
    rows = [(k, int(pick.integers(0, 4)), [int(x) for x in np.floor(40 * (centres[k % 12] + spread * pick.normal(size=8)))]) for k in range(900)]
    # odd rows: nulls, zeros, many copies, an opposite vector, a shorter and a longer one
    rows += [(900, None, [1] * 8), (907, 1, None), (910, 1, [0] * 8), (920, 2, [-x for x in rows[0][2]]), (930, 3, [50, 60]), (940, 0, [30] * 11)]
    rows += [(1000 + k, k % 2, rows[10][2]) for k in range(60)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert set(map(tuple, found)) == _expected(rows, 10) and len(found) == len(set(found))


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([(0, 1, [1, 2])], SCHEMA)
    assert hard_negatives.mine(rows, F.lit(True)).count() == 0
    assert hard_negatives.mine(rows.limit(0), F.lit(True)).count() == 0
