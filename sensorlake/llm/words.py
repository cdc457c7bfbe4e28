"""Words of whole texts as 64-bit fingerprints, computed on Arrow batches.

A word is a maximal run of bytes other than space and the control characters 9
to 13.  Its fingerprint depends on its bytes alone, so equal words agree on
every executor; two different words share one with a probability of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_PRIME = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit integers (splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_folded = np.arange(256)
_folded[65:91] += 32
FOLDED_VALUES = BYTE_VALUES[_folded]


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, 1 << 20), base, np.uint64)
        factors[0] = 1
        table = _powers[name] = np.multiply.accumulate(factors)
    return table


class Words:
    """The words of a batch of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``starts`` and
    ``ends`` are byte positions in ``data``; ``hashes`` are the fingerprints.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets = offsets - offsets[0]
        size = len(data)
        space = np.ones(size + 1, bool)
        space[:size] = SPACES[data]
        begins = np.zeros(size + 1, bool)
        begins[offsets] = True
        inside = ~space
        before = np.ones(size + 1, bool)
        before[1:] = space[:-1]
        self.starts = np.flatnonzero(inside & (before | begins))
        self.ends = np.flatnonzero(inside[:size] & (space[1:] | begins[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        sums = np.zeros(size + 1, np.uint64)
        values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[data]
        values *= _power_table("up", _PRIME, size)[:size]
        np.cumsum(values, out=sums[1:])
        down = _power_table("down", pow(_PRIME, -1, 1 << 64), size + 1)
        lengths = (self.ends - self.starts).astype(np.uint64)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + lengths)

    def __len__(self) -> int:
        return len(self.hashes)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    Work on words takes some sixty times the memory of their text, in every task of an executor.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(sizes):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of all runs of ``length`` words inside one text."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.doc[:n] == words.doc[length - 1:])
    key = np.zeros(n, np.uint64)
    for k in range(length):
        key = key * np.uint64(_PRIME) + words.hashes[k:n + k]
    return at, mix(key[at])
