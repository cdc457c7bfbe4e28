"""Near-duplicate documents by weighted MinHash over bags of five-word runs.

Signatures follow BagMinHash: every run of words owns Poisson processes over
dyadic intervals of weight; their points fall into signature slots, and a slot
keeps the earliest point whose weight lies below the run's count in the text.
Two texts agree in a slot with the probability of their weighted Jaccard
similarity.  Points later than a text's last slot are never drawn.  Bands of
slots propose pairs; the exact overlap of both bags decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components, local_roots
from sensorlake.llm.storage import stored
from sensorlake.llm.words import Words, mix, slices, windows
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

RUN = 5
BANDS, ROWS = 20, 5
#: Buckets with more texts than this are compared in blocks of texts.
SMALL, BLOCK = 40, 1000


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text: text number, fingerprint, count.  Texts of one to four words are one run."""
    at, key = windows(words, RUN)
    doc = words.doc[at]
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < RUN))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(RUN - 1):
            there = lengths[short] > k
            whole[there] = mix(whole[there] + words.hashes[words.first[short[there]] + k])
        doc, key = np.concatenate([doc, short]), np.concatenate([key, whole])
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    at = np.flatnonzero(new)
    return doc[at], key[at], np.diff(np.append(at, len(key)))


def signatures(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """Earliest times per text and slot; a text without runs keeps infinity everywhere."""
    times = np.full(texts * slots, np.inf)
    level, low, high = 0, 0, 1
    layers = []
    while len(key):
        layers.append((doc, mix(key + np.uint64(level)), weight, np.full(len(key), low), np.full(len(key), high)))
        level, low, high = level + 1, high, high * 2
        more = weight > low
        doc, key, weight = doc[more], key[more], weight[more]
    if not layers:
        return times.reshape(texts, slots)
    doc, state, weight, low, high = (np.concatenate(x) for x in zip(*layers))
    now = np.zeros(len(doc))
    while len(doc):
        state = mix(state)
        now = now - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (high - low)
        place = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        counts = low + (place >> np.uint64(32)) * 2.0**-32 * (high - low) < weight
        np.minimum.at(times, doc[counts] * slots + slot[counts].astype(np.int64), now[counts])
        going = now < times.reshape(texts, slots).max(1)[doc]
        doc, state, weight, low, high, now = (x[going] for x in (doc, state, weight, low, high, now))
    return times.reshape(texts, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            texts = batch.column("text")
            found = signatures(*bags(Words(texts)), batch.num_rows)
            values = found.view(np.uint64).reshape(batch.num_rows, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                band = mix(band + values[:, :, k])
            empty = np.isinf(found[:, 0])
            ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, BANDS))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([md5((t.as_py() or "").encode()).digest() for t in texts], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(band[~empty].view(np.int64).ravel()))],
                names=["doc_id", "content", "bands"])


def _bag_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag as a set of 32-bit numbers: the second copy of a run is an item of its own."""
    for whole in batches:
        for batch in slices(whole):
            doc, key, weight = bags(Words(batch.column("text")))
            copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            items = (mix(np.repeat(key, weight) + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ends = np.searchsorted(np.repeat(doc, weight), np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(items))],
                                             names=["node", "items"])


def _verified(pairs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose bags overlap by ``threshold`` or more."""
    a = items.select(F.col("node").alias("a"), F.col("items").alias("_a"))
    b = items.select(F.col("node").alias("b"), F.col("items").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(a, "a").join(b, "b").where(
        (F.least(F.size("_a"), F.size("_b")) >= threshold * F.greatest(F.size("_a"), F.size("_b")))
        & (both >= threshold * (F.size("_a") + F.size("_b") - both))).select("a", "b")


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of common items of every bag of ``a`` with every bag of ``b``."""
    total = np.zeros((len(a), len(b)), np.float32)
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    for at in range(0, len(common), 4096):
        some = common[at:at + 4096]
        sides = []
        for bags_ in (a, b):
            items, row = np.concatenate(bags_), np.repeat(np.arange(len(bags_)), [len(x) for x in bags_])
            place = np.minimum(np.searchsorted(some, items), len(some) - 1)
            there = some[place] == items
            matrix = np.zeros((len(bags_), len(some)), np.float32)
            matrix[row[there], place[there]] = 1
            sides.append(matrix)
        total += sides[0] @ sides[1].T
    return total


def _verified_in_blocks(placed: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Links between the classes of large buckets.

    A bucket is cut into blocks of about ``BLOCK`` texts, every two blocks meet in
    one task, and what leaves it is which classes they join: one row for each class at most.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = placed.join(items, "node").withColumn("_own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "_with", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "band", F.least("_own", "_with").alias("_low"), F.greatest("_own", "_with").alias("_high"), "_own", "node", "part", "items")

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        own, node, part = (group.column(c).to_numpy() for c in ("_own", "node", "part"))
        bag = [x.values.to_numpy() for x in group.column("items")]
        size = np.array([len(x) for x in bag])
        low, high = np.flatnonzero(own == key[1].as_py()), np.flatnonzero(own == key[2].as_py())
        if not len(low) or not len(high):
            return pa.table({"a": node[:0], "b": node[:0]})
        both = _overlaps([bag[i] for i in low], [bag[i] for i in high])
        a, b = np.nonzero(both >= threshold * (size[low][:, None] + size[high][None] - both))
        parts, place = np.unique(part, return_inverse=True)
        root = local_roots(place[low[a]], place[high[b]], parts)
        return pa.table({"a": parts[root != parts], "b": root[root != parts]})

    return dealt.groupBy("band", "_low", "_high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every row of ``docs``: texts reachable over links of similarity ``threshold`` or more.

    Returns ``doc_id, content`` (MD5 of the text), ``class_id`` (smallest
    ``doc_id`` of the class), ``class_size`` (its rows) and ``kept`` (true for
    the ids and contents that stand for their class).  Rows with equal texts
    share a class; null counts as empty, and texts without words only match
    equal texts.  Only distinct texts are compared.  In every band each text is
    first compared with one of its bucket; texts of a bucket that still lie in
    different classes are then all compared, so no proposed link is lost while
    groups of copies cost no more than their size.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = stored(docs.select("doc_id", "text").mapInArrow(_sign, f"doc_id {kind}, content binary, bands array<long>"), "signatures")
    texts = stored(rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    members = texts.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = stored(members.join(buckets.select("band", "first"), "band"), "band-members")
    first = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    near = members.select("node").distinct()
    chosen = texts.join(near, "node").select("node", F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    bodies = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("content")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")))
    items = stored(bodies.select("node", "text").mapInArrow(_bag_items, "node long, items array<int>").dropDuplicates(["node"]), "bags")
    links = stored(_verified(first, items, threshold), "near-links")
    parts = stored(components(links), "near-classes")

    placed = members.join(parts, "node", "left").select("band", "node", F.coalesce("component", "node").alias("part"))
    sizes = placed.groupBy("band", "part").count()
    mixed = sizes.groupBy("band").agg(F.count("*").alias("parts"), F.sum("count").alias("members")).where("parts > 1")
    placed = stored(placed.join(mixed.select("band", "members"), "band"), "mixed-buckets")
    one, other = (placed.where(F.col("members") <= SMALL).select("band", F.col("node").alias(c), F.col("part").alias(f"_{c}")) for c in "ab")
    rest = one.join(other, "band").where("_a <> _b and a < b").select("a", "b").distinct().join(
        first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    more = stored(_verified(rest, items, threshold).unionByName(
        _verified_in_blocks(placed.where(F.col("members") > SMALL), items, threshold)), "near-links")
    if not more.isEmpty():
        parts = stored(components(links.unionByName(more)), "near-classes")

    named = texts.join(parts, "node", "left").select("content", "doc_id", "copies", F.coalesce("component", "node").alias("part"))
    classes = named.groupBy("part").agg(F.min("doc_id").alias("class_id"), F.min_by("content", F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("head"),
                                        F.sum("copies").alias("class_size"))
    named = named.join(classes, "part").select(F.col("content").alias("_content"), "class_id", "class_size", "head")
    return rows.select("doc_id", "content").join(named, F.col("content") == F.col("_content")).select(
        "doc_id", "content", "class_id", "class_size",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("content") == F.col("head"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of near-duplicates, with all columns of ``docs``."""
    kept = near_duplicate_classes(docs, threshold).where("kept").select(F.col("doc_id").alias("_id"), F.col("content").alias("_kept")).distinct()
    addressed = docs.withColumn("_content", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    return (addressed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_kept")))
            .drop("_id", "_kept").dropDuplicates(["doc_id", "_content"]).drop("_content"))
