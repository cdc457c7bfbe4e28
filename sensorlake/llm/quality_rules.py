"""Decision lists for text quality, learned from labelled statistics.

Sequential covering: a rule is a conjunction of thresholds that picks out poor
texts.  It grows one condition at a time by information gain on two thirds of the
labelled rows, is pruned back on the others, and the rows that it covers are set
aside before the next rule grows.  The ordered rules become one Spark
conditional expression.  All counting is done by Spark over all labelled rows;
the program only compares a few hundred sums for each condition.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    test = F.lit(True)
    for condition in rule:
        test = test & condition.column()
    return test


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """FOIL's information gain of narrowing a rule, for catching bad rows."""
    if bad <= 0:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def learn_rules(rows: DataFrame, measures: tuple[str, ...], max_rules: int = 8, max_conditions: int = 4,
                bins: int = 64, least_precision: float = 0.8, least_rows: int = 5) -> list[Rule]:
    """Rules that describe the rows with ``good = false``.

    ``rows`` has ``good`` (boolean), the ``measures`` and any other columns.
    Thresholds are taken from ``bins`` quantiles of each measure over the bad and the good rows.
    A rule is kept if ``least_precision`` of the rows it covers in the pruning
    part, and at least ``least_rows`` in both parts, are bad.  Rows with a null
    label are left out; without bad rows there are no rules.
    """
    points = [k / bins for k in range(1, bins)]
    # a row's own values decide where it belongs, not its place in the table
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(1000)) / 1000
    rows = rows.where("good is not null").select("good", *measures, part.alias("_part"))
    cuts = rows.groupBy("good").agg(*[F.percentile_approx(m, points, 10_000).alias(m) for m in measures]).collect()
    grid = {m: sorted({float(x) for row in cuts for x in row[m] or []}) for m in measures}
    slots = F.array(*[F.struct(F.lit(m).alias("measure"), _slot(F.col(m), grid[m]).alias("slot")) for m in measures])
    left = stored(rows.withColumn("_slots", slots), "labelled-statistics")
    bad = F.sum(F.when(~F.col("good"), 1).otherwise(0))
    good = F.sum(F.when(F.col("good"), 1).otherwise(0))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        grow = left.where("_part < 0.67")
        while len(rule) < max_conditions:
            sums = (grow.where(holds(rule)).select("good", F.explode("_slots").alias("s"))
                    .groupBy("s.measure", "s.slot").agg(bad.alias("bad"), good.alias("good")).collect())
            best = _best_condition(sums, grid, least_rows)
            if best is None:
                break
            rule += (best,)
        rule = _prune(left.where("_part >= 0.67"), rule, least_precision)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def _slot(value: Column, cuts: list[float]) -> Column:
    """Number of cuts below ``value``."""
    return F.size(F.filter(F.lit(cuts or [0.0]), lambda cut: cut < value))


def _best_condition(sums: list, grid: dict[str, list[float]], least_rows: int) -> Condition | None:
    best, most = None, 1e-9
    for measure, cuts in grid.items():
        own = {r["slot"]: r for r in sums if r["measure"] == measure}
        bad_all, good_all = sum(r["bad"] for r in own.values()), sum(r["good"] for r in own.values())
        if not bad_all or not good_all:
            continue
        bad = good = 0
        for slot, cut in enumerate(cuts):
            if slot in own:
                bad, good = bad + own[slot]["bad"], good + own[slot]["good"]
            for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                gain = _gain(b, g, bad_all, good_all)
                if b >= least_rows and gain > most:
                    best, most = Condition(measure, above, cut), gain
    return best


def _prune(rows: DataFrame, rule: Rule, least_precision: float) -> Rule:
    """The beginning of the rule with the best balance of bad over good rows, or no rule."""
    if not rule:
        return ()
    counts = rows.agg(*[F.count(F.when(holds(rule[:k]) & (F.col("good") == good), 1)).alias(f"{'good' if good else 'bad'}{k}")
                        for k in range(1, len(rule) + 1) for good in (False, True)]).first()
    worth = {k: (counts[f"bad{k}"] - counts[f"good{k}"]) / max(1, counts[f"bad{k}"] + counts[f"good{k}"]) for k in range(1, len(rule) + 1)}
    k = max(worth, key=lambda n: (round(worth[n], 3), -n))
    bad, good = counts[f"bad{k}"], counts[f"good{k}"]
    return rule[:k] if bad and bad / (bad + good) >= least_precision else ()


def verdict(rules: list[Rule]) -> Column:
    """True for texts to keep: false at the first rule that holds, true if none does."""
    decision = F
    for rule in rules:
        decision = decision.when(holds(rule), F.lit(False))
    return decision.otherwise(F.lit(True)) if rules else F.lit(True)


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that holds, null if none does."""
    return F.coalesce(*[F.when(holds(rule), F.lit(" and ".join(map(str, rule)))) for rule in rules], F.lit(None).cast("string"))
