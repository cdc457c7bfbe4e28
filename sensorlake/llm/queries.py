"""Jobs over the stored tables of a corpus: each takes ``(spark, base)``.

``base`` is a folder with ``documents.parquet`` (``doc_id, text, source``, ...),
``labels.parquet`` (``doc_id, quality, toxic``) and ``embeddings.parquet``
(``vec_id, embedding, label``).  Results are digests of what the operators make:
counts, scores and checksums per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    byte_pairs,
    class_ngrams,
    embedding_duplicates,
    hard_negatives,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    secret_scans,
    toxicity,
)
from sensorlake.llm.measures import COUNTS, MEASURES, text_statistics
from sensorlake.llm.storage import documents, labels, stored
from sensorlake.session import fresh_subdir


def fold(parts: int) -> Column:
    """Number from 0 to ``parts - 1`` that decides which documents a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Keep or reject every document by basic limits and learned rules.

    Basic limits: at least 10 words, at most a fifth of them in repeated runs.
    """
    stats = stored(text_statistics(documents(spark, base), "doc_id"), "document-statistics")
    marks = labels(spark, base).where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    rules = quality_rules.learn_rules(stats.join(marks, "doc_id"), MEASURES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"),
                        quality_rules.first_rule(rules).alias("rule"))


def secret_spans(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Places of secrets in every document, scanned through a ledger of contents.

    With the folder of an earlier run's ``ledger``, only new contents and rules are scanned.
    """
    ledger = ledger or fresh_subdir(spark, "secret-ledger")
    secret_scans.start_ledger(spark, ledger)
    found = secret_scans.scan_versions(documents(spark, base).select("doc_id", "text"), ledger)
    kinds = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found_kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    basic = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a third of the ids never takes part in learning."""
    docs = documents(spark, base).select("doc_id", "text")
    model = toxicity.train(docs, labels(spark, base).where(fold(3) != 1).select("doc_id", "toxic"))
    return toxicity.score(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The corpus with its sources mixed to flatter weights, in random order."""
    docs = documents(spark, base)
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.near_duplicate_classes(documents(spark, base)).select("doc_id", "class_id", "class_size", "kept")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1,024 tokens, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(documents(spark, base), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the ids never takes part in learning."""
    stats = stored(text_statistics(documents(spark, base), "doc_id"), "document-statistics")
    marks = (labels(spark, base).where((fold(4) != 2) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))
    good = rule_ensemble.score(*rule_ensemble.train(stats.join(marks, "doc_id"), MEASURES))
    return stats.select("doc_id", (fold(4) == 2).alias("held_out"), good.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return embedding_duplicates.embedding_links(spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids never takes part in learning."""
    docs = documents(spark, base)
    model = class_ngrams.train(docs.where(fold(7) != 2))
    return class_ngrams.score(docs, model, "doc_id").select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words and those left without passages of earlier documents."""
    found = repeated_passages.repeated_passages(documents(spark, base))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """Check of every document against the manifest of all, as after a copy that lower-cased some texts.

    Where 3 divides the checksum of ``doc_id``, the text found has its ASCII capitals
    lowered; such rows are verified only if they had none.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = ("doc_id", "source", "lang", "n_chars")
    text = F.when(fold(3) == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    rows = documents(spark, base).select("doc_id", "lang", *[
        manifest.row_digest(*map(F.col, fields), t).alias(name) for name, t in (("digest", F.col("text")), ("found", text))])
    proofs = manifest.prove(manifest.build(rows, "lang", "doc_id"), "found", "doc_id", "digest")
    return proofs.withColumnRenamed("digest", "leaf")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as checksums."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = byte_pairs.decode(byte_pairs.encode(documents(spark, base).select("doc_id", "text"), path), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, with a seventh of the labels moved on by one to have wrong ones."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet").where(finite).select(
        "vec_id", label.alias("label"), F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
