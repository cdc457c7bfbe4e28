"""Removal of passages that repeat across documents, found by recompression.

Recompression rewrites a text as ever longer symbols: runs of one symbol get a
name, then pairs whose left and right symbol fall on opposite sides of a hashed
partition do.  Names derive from content alone, so equal passages receive equal
symbols in all documents, except near their edges, where a symbol may depend on
words outside.  Each symbol therefore carries the span of words that determined
it: a window of words that holds the whole span produces the symbol wherever it
occurs.  Every window is represented by the longest such symbol, the smallest name
deciding between equals.  Windows can only be equal if their symbols are, so just
those under symbols that several documents share are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.llm.words import Words, mix, slices, windows
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

ROUNDS = ("runs", "pairs", "pairs", "pairs", "pairs", "pairs")
_FAR = 1 << 40


class Symbols:
    """Symbols of a batch of texts: name, text, words, and the words that determined them."""

    def __init__(self, words: Words, longest: int):
        at = np.arange(len(words))
        self.longest = longest
        self.name, self.doc = words.hashes, words.doc
        self.size, self.left, self.right = np.ones(len(at), np.int64), at, at + 1

    def _take(self, starts: np.ndarray, name: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        ends = np.append(starts[1:], len(self.name)) - 1
        self.size = np.add.reduceat(self.size, starts)
        self.left, self.right = left[starts], right[ends]
        self.name, self.doc = name[starts], self.doc[starts]

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right one has to read to see the symbols next to each one."""
        same = self.doc[1:] == self.doc[:-1]
        return (np.concatenate([[-_FAR], np.where(same, self.left[:-1], -_FAR)]),
                np.concatenate([np.where(same, self.right[1:], _FAR), [_FAR]]))

    def runs(self) -> None:
        """Name runs of one symbol by the symbol and their length."""
        same = (self.name[1:] == self.name[:-1]) & (self.doc[1:] == self.doc[:-1])
        starts = np.flatnonzero(np.append(True, ~same))
        times = np.diff(np.append(starts, len(self.name)))
        left, right = self._neighbours()
        name = self.name.copy()
        many = times > 1
        name[starts[many]] = mix(name[starts[many]] + times[many].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        self._take(starts, name, left, right)

    def pairs(self, turn: int) -> None:
        """Name neighbours whose hashed sides are left and right, unless they grow too long."""
        n = len(self.name)
        onward = (mix(self.name ^ np.uint64(turn * 0x9FB21C651E98DF25 % (1 << 64))) >> np.uint64(63)).astype(bool)
        full = self.size >= self.longest
        joins = np.zeros(n, bool)
        joins[:-1] = (onward[:-1] & ~onward[1:] & (self.doc[1:] == self.doc[:-1]) & (self.size[:-1] + self.size[1:] <= self.longest))
        second = np.append(False, joins[:-1])
        left, right = self._neighbours()
        left = np.where(joins | second | onward | full, self.left, left)
        right = np.where(joins | second | ~onward | full, self.right, right)
        name = self.name.copy()
        at = np.flatnonzero(joins)
        name[at] = mix(name[at] * np.uint64(0x9E3779B97F4A7C15) + name[at + 1])
        self._take(np.flatnonzero(~second), name, left, right)


def anchors(words: Words, length: int, longest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and representing symbol of every window of ``length`` words."""
    at, key = windows(words, length)
    if not len(at):
        return at, key, key
    symbols = Symbols(words, longest)
    for turn, step in enumerate(ROUNDS):
        symbols.runs() if step == "runs" else symbols.pairs(turn)
    sure = symbols.right - symbols.left <= length
    shortness = (longest - np.minimum(symbols.size[sure], longest)).astype(np.uint64)
    left, right, least = symbols.left[sure], symbols.right[sure], shortness << np.uint64(56) | symbols.name[sure] >> np.uint64(8)
    first = np.searchsorted(left, at, "left")
    count = np.searchsorted(right, at + length, "right") - first
    found = key.copy()
    power = 0
    while len(least):
        here = (count >= 1 << power) & (count < 2 << power)
        found[here] = np.minimum(least[first[here]], least[first[here] + count[here] - (1 << power)])
        if not (count >= 2 << power).any():
            break
        reach = 1 << power
        least = np.minimum(least, np.append(least[reach:], np.full(min(reach, len(least)), 2**64 - 1, np.uint64)))
        power += 1
    return at, key, found


def _covered(at: np.ndarray, words: int, length: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``at``."""
    edge = np.zeros(words + length + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    return np.cumsum(edge)[:words] > 0


def _spans(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """What every document repeats from documents with a smaller id.

    A window is ``length`` consecutive words of one text.  A word is repeated if a
    window around it also occurs in a document with a smaller ``doc_id``.  Returns
    ``doc_id, n_words``, ``repeats`` (spans of repeated words: ``start``, ``end``
    exclusive, counted in words), ``n_removed`` and ``kept_sha256`` (SHA-256 of
    the other words, joined by one space).  Null texts have no words.  Rows
    without an id repeat nothing and give nothing to others; rows with equal ids
    don't count as smaller than each other.

    Documents with the words of an earlier one are settled by a checksum, so
    large groups of copies cost one comparison each.  Windows are compared by
    64-bit fingerprints.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column("text"))
                at, _, symbol = anchors(words, length)
                order = np.lexsort((symbol, words.doc[at]))
                doc, symbol = words.doc[at][order], symbol[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (symbol[1:] != symbol[:-1])
                ends = np.searchsorted(doc[new], np.arange(batch.num_rows + 1)).astype(np.int32)
                raw = words.data.tobytes()
                content = [sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(words.offsets, words.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(words.first).astype(np.int64)), pa.array(content),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(symbol[new].view(np.int64)))],
                    names=["doc_id", "n_words", "content", "symbols"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(summarise, f"doc_id {kind}, n_words long, content string, symbols array<long>"), "passages")
    first = stored(rows.where((F.col("n_words") >= length) & F.col("doc_id").isNotNull()).groupBy("content")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("symbols").alias("symbols")), "distinct-contents")
    named = first.select("doc_id", F.explode("symbols").alias("symbol"))
    shared = named.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("symbol")
    suspects = named.join(shared, "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column("text"))
                at, key, symbol = anchors(words, length)
                found = []
                for d, own in enumerate(batch.column("symbols")):
                    a, b = np.searchsorted(at, words.first[d:d + 2])
                    own = own.values.to_numpy().view(np.uint64)
                    found.append(np.unique(key[a:b][np.isin(symbol[a:b], own)]).view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                    names=["doc_id", "text", "windows"])

    compared = stored(docs.select("doc_id", "text").join(suspects, "doc_id").mapInArrow(
        fingerprint, f"doc_id {kind}, text string, windows array<long>"), "suspect-passages")
    seen = compared.select("doc_id", F.explode("windows").alias("window"))
    earliest = seen.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    repeated = seen.join(earliest.select("window", "least"), "window").where("doc_id > least").groupBy("doc_id").agg(
        F.collect_set("window").alias("windows"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column("text"))
                at, key = windows(words, length)
                spans, removed, before, after = [], [], [], []
                raw = words.data.tobytes()
                for d, own in enumerate(batch.column("windows")):
                    a, b = np.searchsorted(at, words.first[d:d + 2])
                    again = at[a:b][np.isin(key[a:b], own.values.to_numpy().view(np.uint64))] - words.first[d]
                    gone = _covered(again, words.first[d + 1] - words.first[d], length)
                    texts = raw[words.offsets[d]:words.offsets[d + 1]].split()
                    spans.append(_spans(gone))
                    removed.append(int(gone.sum()))
                    before.append(sha256(b" ".join(texts)).hexdigest())
                    after.append(sha256(b" ".join([w for w, g in zip(texts, gone) if not g])).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(before), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                     pa.array(removed, pa.int64()), pa.array(after)], names=["_id", "_content", "_spans", "_removed", "_kept"])

    judged = compared.select("doc_id", "text").join(repeated, "doc_id").mapInArrow(
        judge, f"_id {kind}, _content string, _spans array<struct<start:long,end:long>>, _removed long, _kept string").distinct()
    judged = stored(judged, "judged-passages")
    copies = rows.join(first.select("content", F.col("doc_id").alias("_first")), "content", "left")
    whole = F.col("doc_id") > F.col("_first")
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return copies.join(judged, (F.col("doc_id") == F.col("_id")) & (F.col("content") == F.col("_content")), "left").select(
        "doc_id", "n_words", F.when(whole, everything).otherwise(F.coalesce("_spans", none)).alias("repeats"),
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(sha256(b"").hexdigest())).otherwise(F.coalesce("_kept", "content")).alias("kept_sha256"))
