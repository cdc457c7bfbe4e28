"""Perplexity of texts under a class-based bigram model (Brown et al.).

The probability of a word given the one before it is the probability of its class
after the other's class times the word's share of its class.  Exchange clustering
finds the classes: the most frequent words move between classes while that raises
the likelihood of their bigrams, then every other word that stands next to one of
them joins the class that fits its neighbours best.  Unseen words and words without
such neighbours belong to classes by shape (length and last character), so every
word of any text has a class.

Each seen word lends a part of its count to the class of its shape.  That part is
what unseen words of the shape can expect, in their own and in their neighbours'
probabilities.

ASCII letters are folded to lower case.  A text ends with one end token.  All
counts cover all training documents; only tables of bounded size go to every
task, and the counts and classes of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.llm.words import Words, slices
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

SHAPES = 16
#: Parts of a word's count that can be lent to its shape, so that sums stay whole numbers.
PARTS = 256
#: Entries that a task counts before it passes them on; bytes of text, and of codes, that it handles at a time.
BUFFER, TEXT, CODES = 1_200_000, 1 << 20, 1 << 20
_LENGTHS = np.array([3, 5, 7, 9, 11, 14, 19])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and first token of each text; the last four bits of a fingerprint are the word's shape."""
    words = Words(texts, fold_case=True)
    last = words.data[words.ends - 1] if len(words) else np.zeros(0, np.uint8)
    letter = ((last | 32) - 97 < 26) | (last >= 128)
    shape = np.searchsorted(_LENGTHS, words.ends - words.starts, "right") * 2 + letter
    return (words.hashes & ~np.uint64(SHAPES - 1) | shape.astype(np.uint64)).view(np.int64), words.first


@dataclass
class Lookup:
    """Position of fingerprints in a bounded list of words."""

    keys: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.keys)
        self.sorted = self.keys[self.order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, -1 where it isn't listed."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.keys) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in kept]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in kept]), len(keys)).astype(np.int64)

    for whole in batches:
        for batch in slices(whole, limit=TEXT):
            kept.append(np.unique(tokens(batch.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in kept) > BUFFER:
                kept = [merged()]
                if len(kept[0][0]) > BUFFER // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, kept.pop())), names=["word", "n"])
    if kept:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), names=["word", "n"])


def _tally(texts: DataFrame, entries: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """How often each pair of ``entries`` comes up: ``word, place, n``, added up within tasks only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, place, n = map(np.concatenate, zip(*kept))
            _, some, at = np.unique(word + place * 0x1E3779B97F4A7C15, return_index=True, return_inverse=True)
            return word[some], place[some], np.bincount(at, n, len(some)).astype(np.int64)

        def batch_of(word: np.ndarray, place: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(place.astype(np.int32)), pa.array(n)], names=["word", "place", "n"])

        for whole in batches:
            for batch in slices(whole, limit=TEXT):
                word, place = entries(*tokens(batch.column("text")))
                kept.append((word, place, np.ones(len(word), np.int64)))
                if sum(len(k[0]) for k in kept) > BUFFER:
                    kept = [merged()]
                    if len(kept[0][0]) > BUFFER // 2:
                        yield batch_of(*kept.pop())
        if kept:
            yield batch_of(*merged())

    return texts.mapInArrow(run, "word long, place int, n long")


def _follows(first: np.ndarray, size: int) -> np.ndarray:
    """True for tokens that come after another one in the same text."""
    follows = np.ones(size + 1, bool)
    follows[first] = False
    return follows[:size]


def exchange(left: np.ndarray, right: np.ndarray, n: np.ndarray, size: int, classes: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Class of each of ``size`` words and the bigram counts of the classes.

    Word ``left[i]`` stands before ``right[i]`` ``n[i]`` times; words come by falling frequency.
    """
    own = np.arange(size) % classes
    table = np.bincount(own[left] * classes + own[right], n, classes**2).reshape(classes, classes).astype(float)
    same = np.bincount(left[left == right], n[left == right], size).astype(float)
    sides = []
    for word, other in ((left, right), (right, left)):
        order = np.argsort(word, kind="stable")
        sides.append((np.searchsorted(word[order], np.arange(size + 1)), other[order], n[order]))

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(rounds):
        moved = 0
        for w in range(size):
            c, twice = own[w], same[w]
            after, before = (np.bincount(own[other[at[w]:at[w + 1]]], times[at[w]:at[w + 1]], classes).astype(float) for at, other, times in sides)
            after[c] -= twice
            before[c] -= twice
            table[c] -= after
            table[:, c] -= before
            table[c, c] -= twice
            rows = f(table + after) - f(table)
            columns = f(table + before[:, None]) - f(table)
            here = np.diag(table)
            gain = (rows.sum(1) - np.diag(rows) + columns.sum(0) - np.diag(columns) + f(here + after + before + twice) - f(here))
            for side, more in ((table.sum(1), after.sum() + twice), (table.sum(0), before.sum() + twice)):
                gain -= f(side + more) - f(side)
            best = int(np.argmax(gain))
            if gain[best] <= gain[c] + 1e-9:
                best = c
            moved += best != c
            own[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
        if not moved:
            break
    return own, table


@dataclass
class ClassModel:
    """Tables of the model; ``counts`` holds the words that aren't in ``common``, with their classes."""

    counts: DataFrame
    total: int
    distinct: int
    common: np.ndarray
    common_n: np.ndarray
    common_kind: np.ndarray
    discount: np.ndarray
    transitions: np.ndarray
    sizes: np.ndarray
    unseen: np.ndarray


def train(texts: DataFrame, classes: int | None = None, clustered: int | None = None, common: int = 1_000_000) -> ClassModel:
    """Learn the model from the column ``text``.

    ``clustered`` words take part in the exchange; all others join by their
    neighbours.  Both numbers grow with the vocabulary unless given.  The counts
    and classes of up to ``common`` words go to every task.
    """
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    documents = texts.count()
    shape = F.col("word").bitwiseAND(SHAPES - 1).cast("int")
    kinds, once, total = np.zeros(SHAPES), np.zeros(SHAPES), 0
    for row in counts.groupBy(shape.alias("shape")).agg(
            F.count("*").alias("kinds"), F.sum("n").alias("total"), F.count(F.when(F.col("n") == 1, 1)).alias("once")).collect():
        kinds[row.shape], once[row.shape] = row.kinds, row.once
        total += row.total
    distinct = int(kinds.sum())
    discount = np.clip(once / np.maximum(kinds, 1), 0.1, 0.9)
    clustered = min(clustered or max(1_000, int(7 * distinct**0.4)), distinct)
    classes = classes or max(48, isqrt(clustered) * 3 // 2)

    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()

    def least(size: int, whole: bool) -> int:
        """Lowest level of the most frequent words: at most ``size`` of them, or at least if ``whole``."""
        held, last = 0, 10**9
        for row in levels:
            held += row["count"]
            if held > size and not whole:
                break
            last = row.level
            if held >= size:
                break
        return last

    top = counts.where(level >= least(clustered, True)).orderBy(F.desc("n"), "word").limit(clustered).toArrow()
    counts = stored(_classed(texts, counts, top.column("word").to_numpy(), classes), "word-classes")
    bound = least(common, False)
    table = counts.where(level >= bound).toArrow()
    model = ClassModel(counts.where(level < bound), total + documents, distinct + (documents > 0), *(table.column(c).to_numpy() for c in ("word", "n", "kind")),
                       discount, *[np.zeros(0)] * 3)

    end = classes + SHAPES
    width = end + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros(width**2, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "_codes", CODES)):
            text = Kinds(batch, discount, classes)
            shapes = np.where(text.shape >= 0, classes + text.shape, end)
            sides = ((text.kind, PARTS - text.lent, PARTS), (shapes, text.lent, 0))
            for left, much, begin in sides:
                for right, more, _ in sides:
                    moves += np.bincount(_steps(left, right, text.first, end), _before(much, text.first, begin) * more, width**2).astype(np.int64)
        at = np.flatnonzero(moves)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(moves[at])], names=["place", "n"])

    found = _spelled(texts, model).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    moves = np.zeros(width**2)
    moves[found.column("place").to_numpy()] = found.column("n").to_numpy() / PARTS**2
    moves = moves.reshape(width, width)
    model.sizes = sizes = moves.sum(0)
    overall = (sizes + 0.5) / (sizes.sum() + 0.5 * width)
    model.transitions = np.log10((moves + 5 * overall) / (moves.sum(1)[:, None] + 5))
    # half an occurrence more leaves a share for unseen words in every shape
    lent = np.full(SHAPES, 0.5)
    sizes[classes:end] += 0.5
    for row in counts.where(F.col("n") <= 2 * PARTS).groupBy(shape.alias("shape"), "n").count().collect():
        lent[row.shape] += _lent(np.array([row.n]), discount[row.shape])[0] * row.n * row["count"] / PARTS
    model.unseen = np.log10(lent / sizes[classes:end])
    return model


def _lent(n: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Parts of each occurrence that a word seen ``n`` times lends to its shape."""
    return np.rint(PARTS * discount / np.maximum(n, 1)).astype(np.int64)


def _classed(texts: DataFrame, counts: DataFrame, words: np.ndarray, classes: int) -> DataFrame:
    """``counts`` with the class of each word; ``words`` take part in the exchange."""
    find = Lookup(words)

    def pairs(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = find(keys)
        both = np.flatnonzero(_follows(first, len(keys))[1:] & (at[1:] >= 0) & (at[:-1] >= 0))
        return at[both], at[both + 1]

    found = _tally(texts, pairs).groupBy("word", "place").agg(F.sum("n").alias("n")).orderBy("word", "place").toArrow()
    own, table = exchange(*(found.column(c).to_numpy() for c in ("word", "place", "n")), len(words), classes)
    table = table + 0.1
    fits = np.log(table / table.sum(1)[:, None] / (table.sum(0) / table.sum()))
    fits = np.concatenate([fits, fits.T])

    def neighbours(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = find(keys)
        follows = _follows(first, len(keys))[1:]
        after = np.flatnonzero(follows & (at[:-1] >= 0) & (at[1:] < 0))
        before = np.flatnonzero(follows & (at[1:] >= 0) & (at[:-1] < 0))
        return np.concatenate([keys[after + 1], keys[before]]), np.concatenate([own[at[after]], classes + own[at[before + 1]]])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = np.zeros(0, np.int64), np.zeros((0, classes * 2))
        for batch in batches:
            word, at = np.unique(np.concatenate([last, batch.column("word").to_numpy()]), return_inverse=True)
            near = np.bincount(at[len(last):] * 2 * classes + batch.column("place").to_numpy(), batch.column("n").to_numpy(),
                               len(word) * 2 * classes).reshape(len(word), -1)
            near[at[:len(last)]] += held
            # the last word may go on in the next batch
            last, held = word[-1:], near[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(word[:-1]), pa.array(np.argmax(near[:-1] @ fits, 1).astype(np.int32))], names=["word", "kind"])
        yield pa.RecordBatch.from_arrays([pa.array(last), pa.array(np.argmax(held @ fits, 1).astype(np.int32))], names=["word", "kind"])

    placed = _tally(texts, neighbours).repartition("word").sortWithinPartitions("word").mapInArrow(fit, "word long, kind int")
    exchanged = texts.sparkSession.createDataFrame(pa.table({"word": words, "kind": own.astype(np.int32)}))
    return counts.join(placed.unionByName(exchanged), "word", "left").select(
        "word", "n", F.coalesce("kind", F.col("word").bitwiseAND(SHAPES - 1).cast("int") + classes).alias("kind"))


def _before(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Value of the token before each one, ``end`` at the start of a text."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[first[:-1]] = end
    return before


def _steps(left: np.ndarray, right: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Cell of each transition, the end token standing before and after every text."""
    return _before(left, first, end) * (end + 1) + right


def _spelled(docs: DataFrame, model: ClassModel, *keep: str) -> DataFrame:
    """``keep`` columns and the classes and counts of every text's words.

    ``_codes`` has two numbers for each word: its class, and its lent part and
    shape.  The class is -1 for words that aren't common; ``_seen`` lists those in
    order.  ``_known``, ``_base`` and ``_own`` are sums over the common words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.common, model.common_n, model.common_kind))
    discount = model.discount

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, kind = shared.value
        find = Lookup(words)
        lent = _lent(n, discount[words & (SHAPES - 1)])
        base, own = np.log10(n + 1.0), np.log10(n * (1 - lent / PARTS))
        # one more entry for words that aren't listed
        kind, base, own = (np.append(x, y) for x, y in ((kind, -1), (base, 0), (own, 0)))
        parts = np.append(lent * SHAPES + (words & (SHAPES - 1)), 0)
        for whole in batches:
            for batch in slices(whole, limit=TEXT):
                keys, first = tokens(batch.column("text"))
                at = find(keys)
                rows = batch.num_rows
                doc = np.repeat(np.arange(rows), np.diff(first))
                rare = at < 0
                codes = np.stack([kind[at], parts[at]], 1).astype("<i2").tobytes()
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=rows))]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in keep], pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(codes)]),
                     pa.array(np.bincount(doc[~rare], minlength=rows)), pa.array(np.bincount(doc, base[at], rows), pa.float64()),
                     pa.array(np.bincount(doc, own[at], rows), pa.float64()), pa.ListArray.from_arrays(ends, pa.array(keys[rare]))],
                    names=[*keep, "_codes", "_known", "_base", "_own", "_rare"])

    types = dict(docs.dtypes)
    fields = "".join(f"{c} {types[c]}, " for c in keep) + "_codes binary, _known long, _base double, _own double, _rare array<long>"
    found = stored(docs.select(*keep, "text").mapInArrow(run, fields).withColumn("_row", F.monotonically_increasing_id()), "text-classes")
    rare = found.select("_row", F.posexplode("_rare").alias("at", "word")).join(model.counts, "word", "left").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("at", "word", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("kind", F.lit(-1)).alias("kind")))).alias("_seen"))
    plain = found.where(F.size("_rare") == 0).withColumn("_seen", F.lit(None).cast(rare.schema["_seen"].dataType))
    return plain.drop("_rare", "_row").unionByName(found.where(F.size("_rare") > 0).drop("_rare").join(rare, "_row").drop("_row"))


class Kinds:
    """Classes, shapes and lent parts of all tokens of a batch of texts, each text closed by the end token (shape -1).

    ``first`` are the positions of the texts; ``rare`` are the positions of words
    that aren't common, ``n`` their counts (0 for unseen ones).
    """

    def __init__(self, batch: pa.RecordBatch, discount: np.ndarray, classes: int):
        codes = batch.column("_codes")
        offsets = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1]
        raw = codes.buffers()[2]
        data = np.frombuffer(raw, "<i2", (offsets[-1] - offsets[0]) // 2, offsets[0]) if raw and offsets[-1] > offsets[0] else np.zeros(0, np.int16)
        kind, parts = data.reshape(-1, 2).T.astype(np.int64)
        lent, shape = parts // SHAPES, parts % SHAPES
        seen = batch.column("_seen").flatten()
        rare = np.flatnonzero(kind < 0)
        word, self.n, kinds = (seen.field(c).to_numpy() for c in ("word", "n", "kind"))
        shape[rare] = word & (SHAPES - 1)
        kind[rare] = np.where(kinds >= 0, kinds, classes + shape[rare])
        lent[rare] = np.where(self.n > 0, _lent(self.n, discount[shape[rare]]), 0)
        stops = (offsets[1:] - offsets[0]) // 4
        self.kind, self.lent, self.shape = np.insert(kind, stops, classes + SHAPES), np.insert(lent, stops, 0), np.insert(shape, stops, -1)
        self.first = np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])
        self.rare = rare + np.searchsorted(stops, rare, "right")


def score(docs: DataFrame, model: ClassModel, *keep: str) -> DataFrame:
    """``keep`` columns, token counts and log10 probabilities of every row's whole text.

    ``n_tokens`` includes the end token, ``n_known`` counts tokens seen in
    training, ``unigram_score`` is the add-one unigram model's value and ``score``
    the class model's.  In both, all unseen words (of one shape) are one event.
    Null texts count as empty.
    """
    classes = model.transitions.shape[0] - SHAPES - 1
    end = classes + SHAPES
    discount, unseen = model.discount, model.unseen
    # the end token is the only one of its class
    sizes = np.log10(np.maximum(model.sizes, 1e-9))
    sizes[end] = 0
    moves = (model.transitions - sizes).ravel()
    ends, known_end = float(np.log10(model.sizes[end] + 1)), int(model.sizes[end] > 0)
    every = float(np.log10(model.total + model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_codes", CODES)):
            text = Kinds(batch, discount, classes)
            rows = batch.num_rows
            size = np.diff(text.first)
            doc = np.repeat(np.arange(rows), size)[text.rare]
            new = text.n == 0
            own = np.where(new, unseen[text.shape[text.rare]], np.log10(np.maximum(text.n, 1) * (1 - text.lent[text.rare] / PARTS)))
            own += np.where(new, sizes[text.kind[text.rare]], 0)
            known = batch.column("_known").to_numpy() + np.bincount(doc[~new], minlength=rows) + known_end
            base = batch.column("_base").to_numpy() + np.bincount(doc, np.log10(text.n + 1.0), rows) + ends - size * every
            value = np.add.reduceat(moves[_steps(text.kind, text.kind, text.first, end)], text.first[:-1]) if rows else np.zeros(0)
            value = value + batch.column("_own").to_numpy() + np.bincount(doc, own, rows)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *map(pa.array, (size, known, base, value))],
                                             names=[*keep, "n_tokens", "n_known", "unigram_score", "score"])

    types = dict(docs.dtypes)
    return _spelled(docs, model, *keep).mapInArrow(
        run, "".join(f"{c} {types[c]}, " for c in keep) + "n_tokens long, n_known long, unigram_score double, score double")
