"""Every stage of the corpus pipeline on a small table with odd rows, and the columns of the stored jobs."""

from __future__ import annotations

import random
import tempfile
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlake.llm import queries, toxicity
from sensorlake.llm.words import Words, slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, band string, content string"
WORDS = [f"word{k}" for k in range(400)]
# Made-up credential.
SECRET = 'login with password = "abcdefgh1234" today'


def _texts() -> dict[int, str | None]:
    pick = random.Random(5)
    texts = {k: " ".join(pick.choices(WORDS, k=70)) for k in range(1, 121)}
    for k in range(2, 121, 2):  # the even ones are marked as toxic
        texts[k] += " nasty vile insult " * 3
    texts |= {201: None, 202: "", 203: SECRET, 204: texts[1], 205: texts[3].replace(" ", " new ", 1), 206: "\U0001f600 " + SECRET}
    return texts


@pytest.fixture(scope="module")
def base(spark):
    folder, texts = tempfile.mkdtemp(prefix="corpus-"), _texts()
    rows = [(k, t, None if k % 5 == 0 else "en", None if k == 7 else f"s{k % 3}", None if t is None else len(t), 0.25, "x", None) for k, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    marks = [(k, 1, int(k % 2 == 0)) for k in range(1, 121)] + [(201, None, None)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark, base):
    stages, texts = dict(corpus_pipeline.STAGES), _texts()
    docs = spark.read.parquet(f"{base}/documents.parquet")

    left = stages["toxicity"](spark, docs, base).collect()
    assert sorted(r.doc_id for r in left) == sorted([1, *(k for k in texts if k % 2 or k > 200)])
    assert {tuple(r) for r in left} <= {tuple(r) for r in docs.collect()}

    docs = spark.createDataFrame(left, SCHEMA)
    unique = stages["near duplicates"](spark, docs, base).collect()
    # 202 equals 201, as a missing text counts as empty; 204 and 205 are copies of 1 and 3
    assert sorted(r.doc_id for r in unique) == sorted({r.doc_id for r in left} - {202, 204, 205})

    docs = spark.createDataFrame(unique, SCHEMA)
    clean = {r.doc_id: r for r in stages["secrets"](spark, docs, base).collect()}
    assert len(clean) == len(unique)
    for r in unique:
        if r.doc_id in (203, 206):
            assert "abcdefgh1234" not in clean[r.doc_id].text and clean[r.doc_id].n_chars == len(clean[r.doc_id].text)
            assert clean[r.doc_id].text.endswith("today")
        else:
            assert clean[r.doc_id].text == r.text

    mixed = stages["mixing"](spark, docs, base)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in unique}

    pieces = stages["packing"](spark, docs, base).groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in unique} and all(r.ids == r["all"] for r in pieces)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_stages_without_documents(spark, base, name):
    none = spark.createDataFrame([], SCHEMA)
    assert dict(corpus_pipeline.STAGES)[name](spark, none, base).isEmpty()


def test_columns_of_the_stored_jobs(spark, base):
    want = {
        queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
        queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
        queries.encoded_documents: "doc_id n_tokens ids_sha256 decoded_sha256",
        queries.near_duplicate_documents: "doc_id class_id class_size kept",
    }
    for job, names in want.items():
        found = job(spark, base)
        assert found.columns == names.split()
        assert all(kind == "bigint" for name, kind in found.dtypes if name.startswith("n_") or name in ("start", "length", "offset", "doc_tokens"))


def test_word_features_take_little_memory_at_a_time():
    # texts made up for the test: 8 MB in one batch
    texts = pa.record_batch({"text": [" ".join(f"w{k * n % 9973}" for n in range(1600)) for k in range(1000)]})
    assert sum(map(len, texts.column("text").to_pylist())) > 8_000_000
    tracemalloc.start()
    rows = 0
    for part in slices(texts):
        toxicity.features(Words(part.column("text"), fold_case=True))
        rows += part.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1000 and peak < 128 << 20
