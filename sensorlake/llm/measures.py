"""Statistics of whole texts as Spark expressions.

Words are maximal runs of characters other than space and the control characters
9 to 13.  Everything is built from Spark SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares and means that rules and classifiers judge a text by.
MEASURES = ("n_words", "word_length", "symbol_share", "exclamation_share", "capital_share", "digit_share",
            "repeated_line_share", "repeated_word_share", "distinct_word_share")


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_class(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that match a regular expression for one character."""
    return (F.size(F.split(text, characters, -1)) - 1).cast("long")


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs``, the counts and the measures of each row's ``text``.

    * ``word_chars``: characters in words.
    * ``n_symbols``: characters among ``# * $ % & | < >``.
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    * ``n_repeat_words``: words in runs of five words that the text holds twice or more,
      counted once each; runs are compared by 64-bit hashes.
    * The measures in ``MEASURES``: 0 for texts without words.

    Null texts count as empty.
    """
    df = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    df = df.withColumn("_words", split_words(F.col("_text")))
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - RUN),
                       lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(RUN)]))
    df = df.withColumns({
        "_runs": F.when(F.size("_words") >= RUN, runs).otherwise(F.expr("array(0L)")),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    # Only texts that repeat a run sort their runs to find where.
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def hash_at(k: Column) -> Column:
        return F.get("_sorted", k)["h"]

    again = F.filter("_sorted", lambda x, k: hash_at(k - 1).eqNullSafe(x["h"]) | hash_at(k + 1).eqNullSafe(x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct((acc["n"] + i + RUN - F.greatest(acc["end"], i)).alias("n"), (i + RUN).alias("end")),
        lambda acc: acc["n"])
    df = df.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_class(F.col("_text"), r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.array_distinct("_words")).alias("_n_distinct"),
        count_class(F.col("_text"), "!").alias("_n_exclamations"),
        count_class(F.col("_text"), r"\p{Lu}").alias("_n_capitals"),
        count_class(F.col("_text"), "[0-9]").alias("_n_digits"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return df.select(
        *keep, *COUNTS,
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_n_exclamations", "word_chars").alias("exclamation_share"),
        share("_n_capitals", "word_chars").alias("capital_share"),
        share("_n_digits", "word_chars").alias("digit_share"),
        share("n_dup_lines", "_n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("_n_distinct", "n_words").alias("distinct_word_share"))
