"""Hard negatives for contrastive training: near vectors of another label.

Anchors with similar directions form clusters.  For a cluster, candidates are sorted
once by the highest inner product that any of its members can have with them: the
angle to the cluster's centre, less the cluster's spread, bounds the angle to every
member.  Each member walks that shared list and stops as soon as what is left can't
enter its results, so results are exact without comparing everything.

Anchors go to the tasks in blocks of bounded size, and candidates stay where they
are.  A first walk over a part of the candidates gives each anchor a score that its
results reach at least, so the tasks of the full walk return little more than the
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

#: Anchors that are sent to the tasks at a time.
ANCHORS = 8192
#: Candidates that are sorted together.
BLOCK = 8192
#: One candidate in so many takes part in the first walk.
SAMPLE = 16


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones are filled with zeros, longer ones cut where the others end."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1), 1e-300)[:, None]


def _clusters(points: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Directions of the clusters' centres and each point's cluster, by spherical k-means from a fixed start."""
    units = _unit(points)
    centres = units[np.random.default_rng(1).permutation(len(units))[:2 * isqrt(len(units)) + 1]]
    for _ in range(rounds):
        own = np.argmax(units @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = np.where(np.linalg.norm(sums, axis=1)[:, None] > 0, _unit(sums), centres)
    return centres, np.argmax(units @ centres.T, 1)


@dataclass
class Search:
    """What each anchor looks for: ``k`` candidates of its own label or of others, for each of its score ranges."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.points, axis=1)
        self.centres, self.own = _clusters(self.points)
        near = np.clip((_unit(self.points) * self.centres[self.own]).sum(1), -1, 1)
        self.spread = np.zeros(len(self.centres))
        np.maximum.at(self.spread, self.own, np.arccos(near))
        self.members = [np.flatnonzero(self.own == c) for c in range(len(self.centres))]


class Walk:
    """Best candidates so far of every anchor and range, over all blocks of a task."""

    def __init__(self, search: Search | SimpleNamespace):
        self.search = search
        slots = search.low.size
        self.score = np.full((slots, search.k), -np.inf)
        self.id = np.full((slots, search.k), np.iinfo(np.int64).max)
        self.least = search.low.astype(float).ravel()

    def block(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        s, ranges = self.search, self.search.low.shape[1]
        lengths = np.linalg.norm(points, axis=1)
        angles = np.arccos(np.clip(_unit(points) @ s.centres.T, -1, 1))
        for c, active in enumerate(s.members):
            if not len(active):
                continue
            bound = lengths * np.cos(np.maximum(angles[:, c] - s.spread[c], 0))
            # room for rounding: a bound must never be too low
            bound += 1e-7 * lengths
            order = np.argsort(-bound)
            at, step = 0, 64
            while at < len(order):
                slots = active[:, None] * ranges + np.arange(ranges)
                reach = s.lengths[active] * bound[order[at]]
                active = active[(np.maximum(reach, reach * (1 + 1e-9))[:, None] + 1e-6 >= self.least[slots]).any(1)]
                if not len(active):
                    break
                strip = order[at:at + step]
                scores = s.points[active] @ points[strip].T
                fits = ((s.labels[active][:, None] == labels[strip]) == s.same) & (s.ids[active][:, None] != ids[strip])
                found = []
                for r in range(ranges):
                    slot = active * ranges + r
                    row, column = np.nonzero(fits & (scores <= s.high[active, r][:, None]) & (scores >= self.least[slot][:, None]))
                    found.append((slot[row], scores[row, column], ids[strip[column]]))
                self._add(*map(np.concatenate, zip(*found)))
                at, step = at + step, min(step * 2, 2048)

    def _add(self, slot: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        if not len(slot):
            return
        k, touched = self.search.k, np.unique(slot)
        slot = np.concatenate([np.repeat(touched, k), slot])
        score = np.concatenate([self.score[touched].ravel(), score])
        found = np.concatenate([self.id[touched].ravel(), found])
        order = np.lexsort((found, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = order[rank < k]
        self.score[touched], self.id[touched] = score[best].reshape(-1, k), found[best].reshape(-1, k)
        self.least[touched] = np.maximum(self.least[touched], self.score[touched, -1])

    def result(self) -> pa.RecordBatch:
        slot, place = np.nonzero(np.isfinite(self.score))
        ranges = self.search.low.shape[1]
        columns = (self.search.ids[slot // ranges], (slot % ranges).astype(np.int32), self.id[slot, place], self.score[slot, place].astype(np.int64))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "range", "vec_id", "score"])


def _best(candidates: DataFrame, search: Search) -> DataFrame:
    """``anchor_id, range, vec_id, score, rank`` of the best candidates, ties by smaller ``vec_id``."""
    # plain arrays, because executors may not have this package
    shared = candidates.sparkSession.sparkContext.broadcast(vars(search))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk(SimpleNamespace(**shared.value))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                walk.block(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width))
        yield walk.result()

    width = search.points.shape[1]
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id"))
    found = candidates.mapInArrow(run, "anchor_id long, range int, vec_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= search.k)


def _find(candidates: DataFrame, search: Search) -> DataFrame:
    """``_best`` of all candidates, started from what a part of them reaches."""
    sample = _best(candidates.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLE)) == 0), search).where(F.col("rank") == search.k).toArrow()
    if sample.num_rows:
        order = np.argsort(search.ids)
        row = order[np.searchsorted(search.ids[order], sample.column("anchor_id").to_numpy())]
        reached = search.low.copy()
        reached[row, sample.column("range").to_numpy()] = sample.column("score").to_numpy()
        search.low = np.maximum(search.low, reached)
    return _best(candidates, search)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` that are anchors.

    ``vectors`` has ``vec_id`` and ``label`` (integers) and ``vector`` (whole
    numbers); scores are inner products, the missing end of a shorter vector counting
    as zeros.  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the result has the best rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.  Ties go to the smaller ``vec_id``.
    Rows with a null take no part; ``vec_id`` must be unique.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    # walking takes far longer than reading, so the rows are dealt to all cores whatever their size
    rows = stored(rows.repartition(2 * spark.sparkContext.defaultParallelism, "vec_id"), "candidates")
    anchors = rows.where(is_anchor)
    parts = max(1, -(-anchors.count() // ANCHORS))
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in range(parts):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
        lists = block.column("vector").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        points = _matrix(lists, int(lists.value_lengths().to_numpy(zero_copy_only=False).max()))
        every = np.full((len(ids), 1), -np.inf)
        near = stored(_find(rows, Search(ids, labels, points, every, -every, True, positives)).select(
            "anchor_id", (F.col("rank") - 1).alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        table = near.toArrow()
        order = np.argsort(ids)
        row = order[np.searchsorted(ids[order], table.column("anchor_id").to_numpy())]
        score = table.column("positive_score").to_numpy()
        # a range that no score lies in stands for positives that an anchor doesn't have
        least, most = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = (row, table.column("range").to_numpy())
        least[place], most[place] = -(-low * score // 100), high * score // 100
        least[least > most] = np.inf
        far = _find(rows, Search(ids, labels, points, least, most, False, negatives))
        found = found.unionByName(stored(far.join(near, ["anchor_id", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return found
