"""Column helpers for topics, payload text and strict JSON checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def topic_filter_regex(topic_filter: str) -> str:
    """Translate an MQTT subscription filter to an anchored Java regex.

    ``+`` matches exactly one level (possibly empty); ``#`` must be the last level
    and matches the parent level and any number of further levels.  Other levels
    match literally and case-sensitively.
    """
    levels = topic_filter.split("/")
    for i, lvl in enumerate(levels):
        if "#" in lvl and (lvl != "#" or i != len(levels) - 1):
            raise ValueError(f"'#' must be a whole last level in {topic_filter!r}")
        if "+" in lvl and lvl != "+":
            raise ValueError(f"'+' must be a whole level in {topic_filter!r}")
    out = ""
    for i, lvl in enumerate(levels):
        sep = "/" if i else ""
        if lvl == "#":
            # parent level itself, or parent followed by any further levels
            out += "(/.*)?" if i else ".*"
        elif lvl == "+":
            out += sep + "[^/]*"
        else:
            out += sep + re.escape(lvl)
    return "^" + out + "$"


def topic_matches(topic, topic_filter: str) -> Column:
    """True when ``topic`` matches the subscription filter.

    Topics that start with ``$`` (broker internals) match only filters whose first
    level is not a wildcard.
    """
    t = _c(topic)
    cond = t.rlike(topic_filter_regex(topic_filter))
    first = topic_filter.split("/")[0]
    if first in ("+", "#"):
        cond = cond & ~t.startswith("$")
    return cond


def any_topic(topic, filters) -> Column:
    cond = F.lit(False)
    for f in filters:
        cond = cond | topic_matches(topic, f)
    return cond


WHITESPACE = " \t\r\n"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, including newlines."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def looks_like_object(text) -> Column:
    """Text that begins with ``{`` and, after trailing white space, ends with ``}``.

    The JSON reader tolerates trailing text and accepts empty input without
    flagging it, so strict parsing needs this guard as well.  A text whose only
    closing brace is its last character can't continue after the object; any other
    must be exactly one element of a list and one value of an object.
    """
    s = strip_ws(text)
    one = (F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), s, F.lit("}"))).isNotNull()
    return s.startswith("{") & s.endswith("}") & F.when(F.instr(s, "}") == F.length(s), True).otherwise(F.coalesce(one, F.lit(False)))


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_number(text) -> Column:
    """Text in decimal notation as a number; anything else (``21d``, ``0x1p3``, ``nan``) is NULL."""
    return F.when(_c(text).rlike(NUMBER), _c(text).try_cast("double"))


def plain_number_text(number) -> Column:
    """Shortest decimal text of a number, never in scientific notation; whole numbers keep ``.0``."""
    s = _c(number).cast("string")
    plain = F.regexp_replace(s.try_cast("decimal(38,15)").cast("string"), r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def parse_once(parsed: Column) -> Column:
    """``parsed`` (a JSON parse) tied to the task's partition id.

    Filters on parsed fields are normally pushed down through the projection
    that parses, and each pushed condition then carries its own copy of the
    parse, so a payload would be parsed once per condition.  The optimizer does
    not push filters through a projection holding a non-deterministic
    expression; the always-true test on the partition id makes the parsing
    projection one, so the parse runs once per row and filters read its result.
    """
    return F.when(F.spark_partition_id() >= 0, parsed)
