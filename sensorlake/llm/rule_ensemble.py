"""Quality scores from a sparse ensemble of rules.

A small random forest proposes rules: the conjunction of thresholds on the way to
every node of every tree.  Logistic regression with a lasso penalty weighs the
rules and drops most of them.  The rest compile into one Spark expression over
the text statistics, so scoring a corpus needs neither the forest nor Python.
"""

from __future__ import annotations

import re
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.quality_rules import Condition, Rule, holds
from sensorlake.llm.storage import stored


def tree_rules(description: str, measures: tuple[str, ...]) -> list[Rule]:
    """Conditions on the way to each node of a forest, from its printed form."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.fullmatch(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        while path and path[-1][0] >= depth:
            path.pop()
        path.append((depth, Condition(measures[int(found[2])], found[3] == ">", float(found[4]))))
        rules[tuple(sorted({c for _, c in path}, key=str))] = None
    return list(rules)


def train(rows: DataFrame, measures: tuple[str, ...], trees: int = 12, depth: int = 3,
          penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that survive the lasso.

    ``rows`` has ``good`` (boolean) and the ``measures``; rows with a null label
    are left out.  Both fits run in Spark over all rows.  With one kind of
    label only there are no rules, and the intercept states that kind.
    """
    rows = stored(rows.where("good is not null").select(
        F.col("good").cast("double").alias("label"), array_to_vector(F.array(*[F.col(m).cast("double") for m in measures])).alias("features"),
        *measures), "labelled-statistics")
    kinds = sorted(r.label for r in rows.select("label").distinct().collect())
    if len(kinds) < 2:
        return (20.0 if kinds == [1.0] else -20.0 if kinds else 0.0), {}
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=5, featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest.toDebugString, measures)
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return log(share / (1 - share)), {}
    tests = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(stored(tests, "rule-matrix"))
    return lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}


def score(intercept: float, weights: dict[Rule, float]) -> Column:
    """Probability that a text is good, over a table with its measures."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
