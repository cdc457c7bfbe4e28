"""Toxicity scores from a sparse linear model over hashed word patterns.

Features are the presence of single words, word pairs and pairs with one word
skipped, hashed into ``2**BITS`` places, with ASCII letters folded to lower
case.  Weights come from follow-the-regularised-leader (FTRL-proximal) logistic
regression: every coordinate has its own learning rate and an L1 threshold keeps
most weights at zero, so the model is a short list that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from sensorlake.llm.words import Words, mix, slices
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

BITS = 20


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hashed place of each word, pair and skip pair."""
    h, doc = words.hashes, words.doc
    docs, keys = [doc], [h]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        keys.append(mix(h[:-gap][same] * np.uint64(factor) + h[gap:][same]))
    return np.concatenate(docs), (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl(rows: list[np.ndarray], marks: np.ndarray, alpha: float, beta: float, l1: float, l2: float,
         epochs: int) -> np.ndarray:
    """Weights of FTRL-proximal logistic regression; place ``2**BITS`` is the intercept."""
    z = np.zeros((1 << BITS) + 1)
    n = np.zeros_like(z)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - marks[i]
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
    return weights(np.arange(len(z)))


def train(docs: DataFrame, marks: DataFrame, max_rows: int = 16_000, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 15.0, l2: float = 0.0, epochs: int = 8) -> dict[int, float]:
    """Fit the model on labelled documents.

    ``docs`` has ``doc_id, text``, ``marks`` has ``doc_id, toxic`` (0 or 1).
    At most ``max_rows`` labelled ids, chosen by the hash of the id, are used;
    this bounds both the broadcast of the ids and the one task that runs the
    sequential updates.  Ids and marks that are null are left out; an id marked
    both ways counts as toxic.  Returns the weights that aren't zero by place.
    Without any labelled document the model is empty.
    """
    chosen = (marks.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                doc, place = features(Words(batch.column("text"), fold_case=True))
                pairs = np.unique(doc << BITS | place)
                cuts = np.searchsorted(pairs >> BITS, np.arange(batch.num_rows + 1))
                packed = (pairs & (1 << BITS) - 1).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()),
                     pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "toxic", "places"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by("doc_id")
        bias = np.array([1 << BITS], "<i4")
        places = [np.append(np.frombuffer(x.as_buffer(), "<i4"), bias) for x in table.column("places")]
        w = ftrl(places, table.column("toxic").to_numpy(), alpha, beta, l1, l2, epochs)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(w[at])], names=["place", "weight"])

    kind = dict(docs.dtypes)["doc_id"]
    found = rows.mapInArrow(extract, f"doc_id {kind}, toxic int, places binary").repartition(1).mapInArrow(fit, "place int, weight double")
    return {r.place: r.weight for r in found.collect()}


def score(docs: DataFrame, model: dict[int, float], threshold: float = 0.7) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Null, empty and blank texts get the score of a text without features.
    Columns of ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    places = np.fromiter(model, np.int64, len(model))
    values = np.fromiter(model.values(), np.float64, len(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[places] = values
        for whole in batches:
            for batch in slices(whole):
                doc, place = features(Words(batch.column("text"), fold_case=True))
                used = table[place] != 0
                pairs = np.unique(doc[used] << BITS | place[used])
                total = table[-1] + np.bincount(pairs >> BITS, table[pairs & (1 << BITS) - 1], batch.num_rows)
                p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))
