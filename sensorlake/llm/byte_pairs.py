"""Byte-level BPE: texts to token ids and back, on padded matrices of NumPy.

A text is cut by the vocabulary's split pattern; each distinct piece of a batch is
encoded once.  Pieces of similar length form the rows of a matrix of ids.  In every
round each row merges its leftmost pair of lowest rank, so all rows lose one column
at a time, and rows without a pair left are done.  Ranks of pairs come from a hash
table in arrays.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sensorlake.llm.words import slices
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

#: Cuts texts into contractions, words, numbers, other signs and white space, as the vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank of pairs that no token joins.
NONE = np.int32(2**31 - 1)
#: Pieces of more bytes are merged one by one from a heap; a matrix of them would take time by the square.
LONG = 4096


class PairTable:
    """Token that a pair of tokens makes, by open addressing; a token's id is its rank."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: k for k, t in enumerate(tokens)}
        pairs = [(ids[t[:at]] << 32 | ids[t[at:]], k) for k, t in enumerate(tokens) for at in range(1, len(t))
                 if t[:at] in ids and t[at:] in ids]
        keys, made = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1)
        self.made = np.full(1 << self.bits, NONE)
        at = self._slot(keys)
        while len(keys):
            # of those that want one free slot, the last one written gets it
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.made[at[placed]] = made[placed]
            keys, made, at = keys[~placed], made[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` for pairs that make no token and where ``right`` is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        found = self.keys[at]
        made = np.where(found == keys, self.made[at], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (right >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            made[open_[hit]] = self.made[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return made


class Vocabulary:
    """Tokens in order of rank, from a file with one base64 token and its rank a line."""

    def __init__(self, lines: bytes, split: str = SPLIT):
        ranked = sorted((int(rank), b64decode(token)) for token, rank in map(bytes.split, lines.splitlines()))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError("ranks must count from 0 without gaps")
        self.tokens = [token for _, token in ranked]
        self.ids = {token: k for k, token in enumerate(self.tokens)}
        self.pairs = PairTable(self.tokens)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(split)
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in self.tokens])
        self.sizes = np.diff(self.ends, prepend=0)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each has."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        data = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        counts = sizes.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # lengths from a power of two up to the next share a matrix
        bucket = np.where(sizes > LONG, -1, np.frexp(sizes - 1.0)[1])
        for b in np.unique(bucket):
            rows = np.flatnonzero(bucket == b)
            if b < 0:
                for r in rows:
                    ids = self._merge_long(data[starts[r]:starts[r] + sizes[r]])
                    counts[r] = len(ids)
                    found.append((starts[r] + np.arange(len(ids)), ids))
                continue
            width = int(sizes[rows].max())
            step = max(1, (1 << 21) // width)
            for part in (rows[k:k + step] for k in range(0, len(rows), step)):
                place = np.arange(width)
                inside = place < sizes[part][:, None]
                matrix = np.full(inside.shape, -1, np.int32)
                at = starts[part][:, None] + place
                matrix[inside] = data[at[inside]]
                for r, ids in self._merge(matrix):
                    kept = ids >= 0
                    counts[part[r]] = kept.sum(1)
                    found.append((at[r, :ids.shape[1]][kept], ids[kept]))
        # a piece's ids lie where its first bytes were
        out = np.full(len(data), -1, np.int32)
        for at, ids in found:
            out[at] = ids
        return out[out >= 0], counts

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows that are done, with their ids: each round joins every row's leftmost pair of lowest rank."""
        rows = np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while ids.shape[1] > 1:
            best = ranks.argmin(1)
            made = ranks[np.arange(len(ids)), best]
            done = made == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, best, made = (x[~done] for x in (rows, ids, ranks, best, made))
                if not len(rows):
                    return
            line = np.arange(len(ids))
            ids[line, best] = made
            keep = np.ones(ids.shape, bool)
            keep[line, best + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), -1)
            if not ranks.shape[1]:
                break
            # only the pairs on either side of the new token have other ranks now
            after = np.flatnonzero(best < ranks.shape[1])
            ranks[after, best[after]] = self.pairs(made[after], ids[after, best[after] + 1])
            before = np.flatnonzero(best > 0)
            ranks[before, best[before] - 1] = self.pairs(ids[before, best[before] - 1], made[before])
        yield rows, ids

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one very long piece, its pairs in a heap by rank and place."""
        size = len(ids)
        token = ids.tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        first = self.pairs(ids[:-1], ids[1:])
        queue = [(int(first[k]), int(k), token[k], token[k + 1]) for k in np.flatnonzero(first != NONE)]
        heapq.heapify(queue)

        def offer(left: int, right: int) -> None:
            joined = self.ids.get(self.tokens[token[left]] + self.tokens[token[right]])
            if joined is not None:
                heapq.heappush(queue, (joined, left, token[left], token[right]))

        while queue:
            made, left, a, b = heapq.heappop(queue)
            right = after[left]
            if right >= size or token[left] != a or token[right] != b:
                continue
            token[left], token[right] = made, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return np.array([t for t in token if t >= 0], np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin."""
        found = [self.split.findall(t) for t in texts]
        pieces = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ids, counts = self.encode_pieces(pieces.dictionary.cast(pa.binary()).to_pylist())
        which = pieces.indices.to_numpy()
        sizes = counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.cumsum(counts) - counts
        bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        return ids[np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], sizes)], ends[bounds]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens in order, and where each token's bytes begin."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[np.arange(ends[-1]) + np.repeat(self.ends[ids] - ends[1:], sizes)], ends


_loaded: dict[str, object] = {}


def _shared(df: DataFrame, path: str):
    """The vocabulary at ``path`` (any path that Spark reads), built once in each Python worker."""
    lines = df.sparkSession.sparkContext.broadcast(bytes(df.sparkSession.read.format("binaryFile").load(path).first().content))

    def load() -> Vocabulary:
        if lines.value is not _loaded.get("lines"):
            _loaded.update(lines=lines.value, vocabulary=Vocabulary(lines.value))
        return _loaded["vocabulary"]

    return load


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by its token ids (``array<int>``) under the vocabulary file ``path``.

    No text has special tokens.  Null texts have no ids; bytes that aren't UTF-8 are
    read as replacement characters.
    """
    load = _shared(docs, path)
    keep = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                texts = [str(t or b"", "utf-8", "replace") for t in batch.column(text).cast(pa.binary()).to_pylist()]
                found, at = load().encode(texts)
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.ListArray.from_arrays(at.astype(np.int32), found)], names=[*keep, ids])

    types = dict(docs.dtypes)
    return docs.select(*keep, text).mapInArrow(run, ", ".join([*[f"`{c}` {types[c]}" for c in keep], f"`{ids}` array<int>"]))


def decode(docs: DataFrame, path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add the bytes that the column ``ids`` stands for; a null list has none."""
    load = _shared(docs, path)
    keep = [c for c in docs.columns if c != data]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            # a token has a few bytes; the parts stay far from the 2 GB that one column can hold
            sizes = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes // (1 << 22))) + 1):
                if not len(rows):
                    continue
                part = batch.slice(rows[0], len(rows))
                lists = part.column(ids)
                found, at = load().decode(lists.flatten().to_numpy())
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(at[ends].astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], texts], names=[*keep, data])

    types = dict(docs.dtypes)
    return docs.select(*keep).mapInArrow(run, ", ".join([*[f"`{c}` {types[c]}" for c in keep], f"`{data}` binary"]))
