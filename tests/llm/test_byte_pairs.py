"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import os
import random
from base64 import b64decode

import pytest
import tiktoken

from sensorlake.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _texts() -> list[str | None]:
    pick = random.Random(8)
    signs = [32, 10, 65, 97, 39, 115, 0x301, 0x660, 0x1F600, 0x3000, 0xAD, 0x2028, 0xFEFF]
    mixed = ["".join(chr(pick.choice([*signs, pick.randrange(0x20, 0x2FF), pick.randrange(0x300, 0xD7FF)])) for _ in range(200)) for _ in range(200)]
    long = ["a" * 9000, "".join(pick.choice("etaoinshrdlu") for _ in range(20_000)), "=-" * 3000, "words and  spaces \n\n" * 5000]
    return [None, "", " ", "it's <|endoftext|> 'S", "\x00\x1c\x85", *long, *mixed, "twice", "twice"]


def test_ids_and_bytes(spark, library):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "n int, text string, ids string, size int")
    found = byte_pairs.decode(byte_pairs.encode(docs, PATH), PATH)
    assert found.columns == ["n", "size", "ids", "data"]
    rows = {r.n: (r.ids, bytes(r.data)) for r in found.collect()}
    assert rows == {k: (library.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(texts)}


def test_no_rows_and_null_lists(spark):
    nothing = spark.createDataFrame([], "text string")
    assert byte_pairs.encode(nothing, PATH).count() == 0
    lists = spark.createDataFrame([(None,), ([],), ([0, 1],)], "ids array<int>")
    assert [bytes(r.data) for r in byte_pairs.decode(lists, PATH).collect()] == [b"", b"", b'!"']


def test_bytes_that_are_not_text(spark):
    docs = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert bytes(byte_pairs.decode(byte_pairs.encode(docs, PATH), PATH).first().data) == "a�b".encode()
