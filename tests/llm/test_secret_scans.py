"""Secret scans against plain Python.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
import time

from sensorlake.llm import quality_rules, secret_scans

PARTS = ["password=", "é", "😀", "AKIA" + "Z" * 16, "token: ", "abcdefgh123", "﻿x", "secret=deadbeef", "0123456789abcdef" * 2, "\n", "key",
         "api_key = 'Q1w2e3r4t5'", "ghp_" + "a" * 36, " "]


def _plain(text: str, rules) -> list[tuple[int, int, str]]:
    found = []
    for order, rule in enumerate(rules):
        # Python wants flags for a part of a pattern inside a group that doesn't capture
        for m in re.finditer(rule.pattern.replace("((?i:", "(?:(?i:"), text):
            judged = m.group(1) if rule.group else m.group(0)
            if len(judged) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _clean(text: str, spans: list[tuple[int, int, str]]) -> str:
    out, at = "", 0
    for start, end, _ in spans:
        if start >= at:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return out + text[at:]


def _ledger(spark) -> str:
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    secret_scans.start_ledger(spark, path)
    return path


def test_spans_and_blanked_texts_equal_plain_python(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(PARTS) for _ in range(n)) for n in (0, 1, 5, 50, 400, 3000)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "path int, text string")
    ledger = _ledger(spark)
    spans = {r.path: [(s.start, s.end, s.kind) for s in r.spans] for r in secret_scans.scan_versions(docs, ledger).collect()}
    assert spans == {k: _plain(t or "", secret_scans.RULES) for k, t in enumerate(texts)}
    clean = {r.path: r.text for r in secret_scans.redact_versions(docs, ledger).collect()}
    assert clean == {k: t if t is None else _clean(t, spans[k]) for k, t in enumerate(texts)}


def test_time_grows_with_the_text(spark):
    docs = spark.createDataFrame([(1, "password=secret12 é " * 50_000)], "path int, text string")
    begin = time.time()
    assert len(secret_scans.scan_versions(docs, _ledger(spark)).first().spans) == 50_000
    assert time.time() - begin < 60


def test_only_new_rules_and_contents_are_scanned(spark):
    first, second = secret_scans.RULES[:2]
    ledger = _ledger(spark)
    old = spark.createDataFrame([(1, "AKIA" + "Z" * 16)], "path int, text string")
    assert secret_scans.scan_versions(old, ledger, (first,)).first().spans == []
    assert len(secret_scans.scan_versions(old, ledger, (first, second)).first().spans) == 1
    new = old.unionByName(spark.createDataFrame([(2, "token=abcdefgh1")], "path int, text string"))
    assert secret_scans.scan_versions(new, ledger, (first, second)).count() == 2
    scanned = spark.read.parquet(ledger).select("rules").collect()
    assert sorted(len(r.rules) for r in scanned) == [1, 1, 2]
    assert secret_scans.scan_versions(old.limit(0), ledger).count() == 0


def test_learned_rules_dont_depend_on_partitions(spark):
    rows = spark.range(2000).selectExpr("id", "id % 97 / 10D AS a", "id % 31 / 31D AS b").selectExpr("*", "NOT (a > 7 AND b > 0.5) AS good")
    assert quality_rules.learn_rules(rows.repartition(2), ("a", "b")) == quality_rules.learn_rules(rows.repartition(5), ("a", "b")) != []
