"""Secret scans over every version of a set of files, each content scanned once.

A version's text is addressed by its SHA-256.  The ledger, a Parquet dataset,
records which contents have been scanned with which version of which rule and
what was found.  A scan looks only at pairs of content and rule version that the
ledger lacks, appends them, and joins the findings back to all paths.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return sha256(repr((self.kind, self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


#: Order decides between spans that begin at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

SPAN = "struct<start:int,priority:int,end:int,kind:string,rule:string>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda inside refers to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str, block: int = 256) -> Column:
    """What ``step(at, item) -> (next at, output)`` puts out for each item, ``at`` starting from 0.

    ``kind`` is the output's type.  Outputs gather per block of items first, since each
    append copies the list: the time grows with the items, not with their square.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def inner(acc: Column, item: Column) -> Column:
        at, out = step(acc["at"], item)
        return F.struct(at.alias("at"), F.concat(acc["out"], F.array(out)).alias("out"))

    def outer(acc: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(acc["at"].alias("at"), none.alias("out")), inner,
                           lambda done: F.struct(done["at"].alias("at"), F.concat(acc["out"], F.array(done["out"])).alias("out")))

    def run(all_items: Column) -> Column:
        last = F.greatest(F.size(all_items) - 1, F.lit(0))
        parts = F.transform(F.sequence(F.lit(0), F.floor(last / block).cast("int")), lambda k: F.slice(all_items, k * block + 1, F.lit(block)))
        start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
        return F.aggregate(parts, start, outer, lambda done: F.flatten(done["out"]))

    return _bound(items, run)


def rule_spans(text: Column, rule: Rule, priority: int) -> Column:
    """Spans of one rule's matches: ``start, priority, end, kind, rule``; ends are exclusive.

    Positions come from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    matches = F.arrays_zip(found.alias("found"), judged.alias("judged"), F.split(text, rule.pattern, -1).alias("gap"))

    def step(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + F.length(m["gap"])
        end = start + F.length(m["found"])
        span = F.struct(start.alias("start"), F.lit(priority).alias("priority"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("rule"))
        # the text after the last match comes without one
        return end, F.when(F.length(m["judged"]) >= rule.least, span)

    return F.when(text.rlike(rule.pattern), F.filter(_running(matches, step, SPAN), lambda s: s.isNotNull())).otherwise(no_spans())


def read_ledger(spark, path: str) -> DataFrame:
    """One row per scanned content: all rule versions applied to it and all spans found, sorted."""
    spans = F.sort_array(F.flatten(F.collect_list("spans")))
    # two runs at a time may have added the same spans
    once = _bound(spans, lambda found: F.filter(found, lambda s, k: ~s.eqNullSafe(F.get(found, k - 1))))
    return (spark.read.schema(LEDGER).parquet(path).groupBy("blob")
            .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
                 once.alias("spans")))


def start_ledger(spark, path: str) -> None:
    """Create an empty ledger; a folder that holds one already stays as it is."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks among the ``blob, text`` rows and append the results.

    Equal contents meet before any text is moved between executors, so a
    content with very many copies is one row per task at most.
    """
    spark = texts.sparkSession
    seen = read_ledger(spark, ledger).select(F.col("blob").alias("_blob"), F.col("rules").alias("_seen"))
    versions = F.array(*[F.lit(r.version) for r in rules])
    new = texts.dropDuplicates(["blob"]).join(seen, F.col("blob") == F.col("_blob"), "left").select(
        "blob", "text", F.array_except(versions, F.coalesce("_seen", F.expr("cast(array() as array<string>)"))).alias("rules")
    ).where(F.size("rules") > 0)
    spans = [F.when(F.array_contains("rules", r.version), rule_spans(F.col("text"), r, k)).otherwise(F.expr("array()"))
             for k, r in enumerate(rules)]
    new.select("blob", "rules", F.concat(*spans).alias("spans")).write.mode("append").parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``versions``, each distinct content scanned at most once ever.

    ``versions`` has ``text`` and the columns that name a path and its version.
    Returns those columns, ``blob`` (the content's address) and ``spans``: start,
    rule order, end (code points, end exclusive), kind and rule version, sorted,
    of the given rules only.  Null texts count as empty.  The ledger must exist.
    """
    return _with_spans(versions, ledger, rules).drop("text")


def redact_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with every secret in ``text`` replaced by a mark; nulls stay null."""
    return _with_spans(versions, ledger, rules).withColumn("text", redact(F.col("text"), F.col("spans"))).select(*versions.columns)


def _with_spans(versions: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    names = [c for c in versions.columns if c not in ("text", "blob", "spans")]
    addressed = versions.select(*names, "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    update_ledger(addressed.select("blob", F.coalesce("text", F.lit("")).alias("text")), ledger, rules)
    current = F.array(*[F.lit(r.version) for r in rules])
    found = read_ledger(versions.sparkSession, ledger).select(
        F.col("blob").alias("_blob"),
        F.filter("spans", lambda s: F.array_contains(current, s["rule"])).alias("_spans")).where(F.size("_spans") > 0)
    return addressed.join(found, F.col("blob") == F.col("_blob"), "left").select(
        *names, "text", "blob", F.coalesce("_spans", no_spans()).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, overlapping ones merged, replaced by ``mark``."""
    # four bytes for every character, so that each part is cut out without counting characters from the start
    wide, order = F.encode(text, "UTF-32"), F.lit(bytearray(b"\0\0\xfe\xff"))

    def part(letters: Column, start: Column, end: Column) -> Column:
        return F.decode(F.concat(order, F.substring(letters, start * 4 + 1, (end - start) * 4)), "UTF-32")

    def clean(letters: Column) -> Column:
        size = F.floor(F.length(letters) / 4).cast("int")
        # a last span without a length brings the text after the others
        ends = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
                        F.array(F.struct(size.alias("start"), size.alias("end"))))
        parts = _running(ends, lambda at, s: (F.greatest(at, s["end"]), F.when(s["start"] >= at, part(letters, at, s["start"]))), "string")
        return F.array_join(parts, mark)

    return F.when(F.size(spans) == 0, text).otherwise(_bound(wide, clean))
