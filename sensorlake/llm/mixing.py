"""Mixing sources to target weights by Poisson replication.

Each document is written ``k`` times, where ``k`` follows a Poisson distribution
whose mean is the target repetition rate of the document's source.  ``k`` comes
from inverting the distribution at a uniform number hashed from the document,
so a rerun repeats the same choice without any shared state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

#: Up to this many sources their rates are sent to every task; beyond it Spark picks the join.
BROADCAST_SOURCES = 10_000

#: Largest mean of one Poisson draw, as exp(-mean) must stay above zero; larger rates are sums of several draws.
LARGEST_MEAN = 700


def _uniform(*keys: Column) -> Column:
    """Number in [0, 1) from a hash of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, temperature: float = 0.7, volume: float = 1.0,
                     targets: dict[str, float] | None = None) -> DataFrame:
    """Mean number of copies per document of each source: ``source, rate``.

    A source's target weight is its number of characters to the power
    ``temperature``, or its entry in ``targets`` (sources without one get
    nothing).  Rates are set so that the expected output has ``volume`` times
    the characters of the input.  Documents without a source form one source.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double")
    sources = docs.groupBy("source").agg(size.alias("size"))
    if targets is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        pairs = [F.lit(x) for item in targets.items() for x in item]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None), F.lit(0.0))
    sources = stored(sources.withColumn("weight", weight.cast("double")), "source-sizes")
    total = sources.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return sources.select("source", (F.lit(volume) * share * F.lit(total.size or 0.0) / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to far in the tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda acc, k: F.struct((acc["p"] * rate / k).alias("p"),
                                F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + acc["p"] * rate / k)).alias("steps")),
        lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """Replicate the rows of ``docs`` at the rates of their sources, in random order.

    The columns are those of ``docs``.  Rows are dealt over all partitions by a
    hash of document and copy number and sorted by another one, so every output
    file is a random mixture of all sources, whatever a source's size.  Equal
    rows (same key and text) get equal numbers of copies.  Sources missing from
    ``rates`` give no rows.
    """
    names = docs.columns
    draws = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    steps = rates.where("rate > 0").select(F.col("source").alias("_source"), draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps"))
    if rates.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    joined = docs.join(steps, F.col("source").eqNullSafe(F.col("_source")))

    def drawn(*more: Column) -> Column:
        u = _uniform(F.lit(seed), F.col(key), F.length("text"), *more)
        return F.size(F.filter("_steps", lambda p: p <= u))

    further = F.aggregate(F.sequence(F.lit(2), "_draws"), F.lit(0), lambda total, k: total + drawn(k))
    copies = drawn() + F.when(F.col("_draws") > 1, further).otherwise(0)
    order = F.xxhash64(F.lit(seed + 1), F.col(key), F.length("text"), F.col("_copy"))
    return (joined.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .withColumn("_order", order).drop("_steps", "_draws", "_source", "_copies", "_copy")
            .repartition("_order").sortWithinPartitions("_order").select(*names))
