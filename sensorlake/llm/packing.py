"""Packing documents into training sequences without padding or mixing.

Every document is tokenised, closed with an end token and cut into pieces whose
lengths are powers of two: as many full sequences as fit, then the binary digits
of the rest.  Each piece is a sequence of its own, and sequences of one length
form a bucket from which equal-length batches are drawn, so no sequence holds
text of two documents and none is padded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import slices
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """Token ids of a byte-level BPE model in the JSON format of ``tokenizers``.

    No token reaches over a single space that is followed by a word, so texts are cut
    there and the ids of each distinct piece are remembered as packed bytes.
    """

    def __init__(self, model_json: str, remember: int = 1_000_000):
        import tiktoken

        model = json.loads(model_json)
        if model["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(model["pre_tokenizer"]):
            raise ValueError("the tokenizer file doesn't hold a byte-level BPE model")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        encode = coder.encode

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                if len(self) >= remember:
                    self.clear()
                ids = self[piece] = np.array(encode(" " + piece, allowed_special="all"), "<u4").tobytes()
                return ids

        self._pieces = Pieces()
        self._encode = encode
        self._double_space = re.compile(r"\s\s").search
        self._cut = re.compile(r" (?=\S)").split

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        first, *rest = self._cut(text) if self._double_space(text) else text.split(" ")
        head = np.array(self._encode(first, allowed_special="all"), "<u4").tobytes() if first else b""
        return head + b"".join(map(self._pieces.__getitem__, rest))


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``: full sequences, then binary digits."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents as sequences of at most ``longest`` tokens (a power of two).

    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0: a piece fills its
    sequence).  ``length`` is the sequence's bucket.  Null texts count as empty
    and give one piece that holds the end token.  Every row of ``docs`` is
    packed, repeated ones too; other columns are ignored.  The tokenizer file is
    read here and travels with the tasks.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(model.value)
        for whole in batches:
            for batch in slices(whole, limit=2 << 20):
                row, start, length, ids, total = [], [], [], [], []
                for i, text in enumerate(batch.column("text").to_pylist()):
                    packed = (tokenizer.encode(text) if text else b"") + end
                    at, tokens = 0, len(packed) // 4
                    for size in piece_lengths(tokens, longest):
                        row.append(i)
                        start.append(at)
                        length.append(size)
                        ids.append(packed[4 * at:4 * (at + size)])
                        total.append(tokens)
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text")
            .mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences with one folder per length, ready for equal-length batches."""
    pieces.write.partitionBy("length").parquet(path)
