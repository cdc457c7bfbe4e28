"""Near-duplicate embeddings by product quantisation with an exact rerank.

Vectors are scaled to length one.  A coarse k-means gives inverted lists; what is
left of a vector after subtracting its list's centre is coded in subspaces by
the nearest entry of a small codebook.  A query visits every list that can hold
a vector within the wanted distance, reads approximate distances from lookup
tables, and computes exact cosines for what remains.  Both filters keep
everything inside the threshold: lists are skipped only when the plane between
two centres is too far away, and codes only when their own coding error can't
explain the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components, local_roots
from sensorlake.llm.storage import stored
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

#: Vectors of one list that meet in one task on either side.
BLOCK = 1500


def _means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of Lloyd's k-means from a fixed start."""
    centres = points[np.random.default_rng(1).permutation(len(points))[:k]]
    for _ in range(rounds):
        near = _nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.stack([np.bincount(near, points[:, d], len(centres)) for d in range(points.shape[1])], 1)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)


@dataclass
class Index:
    """Coarse centres, their distances and, per subspace, the codebook of residuals."""

    centres: np.ndarray
    gaps: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, lists: int, subspaces: int, codes: int = 256) -> Index:
        centres = _means(points, lists)
        rest = points - centres[_nearest(points, centres)]
        square = (centres**2).sum(1)
        gaps = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 0)) + 1e-7
        return cls(centres, gaps, [_means(part, codes) for part in np.array_split(rest, min(subspaces, points.shape[1]), axis=1)])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        cell = _nearest(points, self.centres)
        parts = np.array_split(points - self.centres[cell], len(self.books), axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.books)], 1)
        error = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(parts, self.books, codes.T))
        return cell, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, points: np.ndarray, cell: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach`` of each point."""
        square = ((self.centres**2).sum(1) - 2 * points @ self.centres.T) + (points**2).sum(1)[:, None]
        return square - square[np.arange(len(points)), cell][:, None] <= 2 * reach * self.gaps[cell] + 1e-9

    def distances(self, points: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from points to coded vectors of one list, from lookup tables."""
        total = np.zeros((len(points), len(codes)), np.float32)
        for part, book, code in zip(np.array_split(points - self.centres[cell], len(self.books), axis=1), self.books, codes.T):
            table = ((part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T).astype(np.float32)
            total += table[:, code]
        return total


def _unit(column: pa.Array, width: int) -> np.ndarray:
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return points / np.sqrt((points**2).sum(1))[:, None]


def embedding_links(vectors: DataFrame, threshold: float = 0.98, lists: int | None = None, subspaces: int = 8,
                    sample: int = 20_000) -> DataFrame:
    """Links and component of every vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id, embedding, label``.  Only vectors with equal labels
    and equal lengths are compared.  Null labels, null or zero vectors and vectors
    with null or non-finite components link with nothing.  Repeated rows count
    once.  Equal vectors are compared as one.  Each length has its own index,
    fitted on at most ``sample`` vectors, chosen by the hash of their content; all
    vectors are indexed and searched.  The number of ``lists`` grows with the square
    root of the number of vectors unless given.
    """
    rows = vectors.select("vec_id", "embedding", "label").distinct()
    usable = rows.where(F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0))
    nodes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                   .withColumn("width", F.size("embedding")), "distinct-vectors")
    indexes = {}
    for width, count in nodes.groupBy("width").count().collect():
        some = nodes.where(F.col("width") == width).select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toArrow()
        indexes[width] = Index.fit(_unit(some.column("embedding").combine_chunks(), width), lists or max(64, isqrt(count) // 4), subspaces)
    if not indexes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, width in ((whole.filter(pc.equal(whole.column("width"), w)), w) for whole in batches for w in whole.column("width").unique().to_pylist()):
            index = indexes[width]
            points = _unit(batch.column("embedding"), width)
            cell, codes, error = index.encode(points)
            # of two linked vectors the one in the lower list visits the other, so each pair meets once
            visits = index.probes(points, cell, reach) & (np.arange(len(index.centres)) >= cell[:, None])
            ends = np.concatenate([[0], np.cumsum(visits.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(visits)[1].astype(np.int32)))],
                names=[*batch.schema.names, "cell", "codes", "error", "probes"])

    kinds = dict(nodes.dtypes)
    coded = stored(nodes.mapInArrow(encode, ", ".join(f"{c} {kinds[c]}" for c in nodes.columns)
                                    + ", cell int, codes binary, error double, probes array<int>"), "coded-vectors")
    queries = coded.select("label", "width", "node", "copies", "embedding", F.col("cell").alias("own"), F.explode("probes").alias("cell")).withColumn(
        "home", F.col("own") == F.col("cell")).drop("own")
    group = ["label", "width", "cell"]
    sizes = coded.groupBy(group).agg(F.count("*").alias("held")).join(queries.groupBy(group).agg(F.count("*").alias("asked")), group).select(
        *group, F.ceil(F.col("held") / BLOCK).cast("int").alias("_held"), F.ceil(F.col("asked") / BLOCK).cast("int").alias("_asked"))
    sizes = stored(sizes, "list-sizes")

    def dealt(side: DataFrame, own: str, others: str, asks: bool) -> DataFrame:
        """Rows of one side with their own block, repeated for each block of the other side."""
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        return side.join(sizes, group).select(
            *group, mine.alias(own[1:]), other.alias(others[1:]), F.lit(asks).alias("asks"), "home", "node", "copies", "embedding", "codes", "error")

    none = {"codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("double")}
    both = dealt(coded.drop("probes").withColumn("home", F.lit(True)), "_held", "_asked", False).unionByName(dealt(queries.withColumns(none), "_asked", "_held", True))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        width, cell = key[1].as_py(), key[2].as_py()
        index = indexes[width]
        asks, home = group.column("asks").to_numpy(), group.column("home").to_numpy()
        points = _unit(group.column("embedding").combine_chunks(), width)
        ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        held, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(held) or not len(asked):
            return pa.table({"node": ids[:0], "links": np.zeros(0, np.int64), "root": ids[:0]})
        codes = np.frombuffer(b"".join(group.column("codes").take(pa.array(held)).to_pylist()), np.uint8).reshape(len(held), -1)
        bound = (reach + group.column("error").to_numpy()[held]) ** 2 + 1e-4
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(asked), 256):
            part = asked[at:at + 256]
            close = index.distances(points[part], cell, codes) <= bound
            some = np.flatnonzero(close.any(0))
            # one matrix product settles most candidates; the exact sum decides those at the threshold
            close = close[:, some] & (points[part] @ points[held[some]].T >= threshold - 1e-9)
            q, m = np.nonzero(close)
            q, m = part[q], held[some[m]]
            near = (~home[q] | (ids[q] < ids[m])) & (np.einsum("ij,ij->i", points[q], points[m]) >= threshold)
            a.append(q[near])
            b.append(m[near])
        a, b = np.concatenate(a), np.concatenate(b)
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        used = np.unique(np.concatenate([a, b]))
        root = local_roots(a, b, ids)
        return pa.table({"node": ids[used], "links": links[used], "root": root[used]})

    found = stored(both.groupBy(*group, "held", "asked").applyInArrow(compare, f"node {kinds['node']}, links long, root {kinds['node']}"), "links-by-block")
    parts = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(totals, "node", "left").join(parts, "node", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
