"""Preparation of a corpus for training, stage by stage.

``run(spark, base)`` takes ``documents.parquet`` in the folder ``base`` through
all stages: toxic documents go, one document of each class of near-duplicates
stays, secrets are blanked out, sources are mixed to their target weights, and
the rest is packed into token sequences.  Each stage is written as Parquet to
the shared folder before the next one reads it, so a rerun or a lost executor
never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import mixing, near_duplicates, packing, secret_scans, toxicity
from sensorlake.llm.storage import documents, labels, stored
from sensorlake.session import fresh_subdir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't mark."""
    model = toxicity.train(docs.select("doc_id", "text"), labels(spark, base).select("doc_id", "toxic"))
    # the other columns travel as one, since the score would replace those of its name
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    return toxicity.score(rows, model).where("predicted = 0").select("text", "_row.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    ledger = fresh_subdir(spark, "secret-ledger")
    secret_scans.start_ledger(spark, ledger)
    clean = secret_scans.redact_versions(docs, ledger)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights, in random order."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of at most 1,024 ids, none with text of two documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
