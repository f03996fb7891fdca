"""Judges urls by nested allow and block rules on host and path.

A rule covers a host, its subdomains and every path that starts with the rule's.
Host names are written backwards (``com.example.www``), so that a host and the
hosts above it share their beginnings; behind each of them, a path prefix is an
interval of the sorted paths. One sorted sweep per host then meets the start of
every rule, the urls and the end of every rule, and keeps the stack of rules that
are open at each url; the top one is the longest that fits.

Everything runs as DataFrame expressions. The sweep sees each distinct url once,
and hosts with many urls are swept in several parts, each with all their rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.text import ascii_lower

_OPEN, _URL, _CLOSE = 0, 1, 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _backwards(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sweep(events: DataFrame) -> DataFrame:
    """Number the open rules at each event of a host's sorted paths."""
    order = Window.partitionBy("_node", "_part").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("_depth", F.sum(
        F.when(F.col("_kind") == _OPEN, 1).when(F.col("_kind") == _CLOSE, -1).otherwise(0)).over(order))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", rows_per_part: int = 100_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (column ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The longest
    fitting rule decides (of two as long, the one with the longer host); between equal rules with different verdicts, block does.
    Rules with a null in any column are void. A url that no rule fits, and a null or
    malformed one, gets a null ``rule`` and the ``default`` verdict.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = rules.dropna(subset=["host", "path", "verdict"]) \
        .groupBy(ascii_lower(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict")) \
        .select(_backwards(F.col("host")).alias("_node"), F.col("path").cast("binary").alias("_key"),
                F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                         F.concat("host", "path").alias("rule"), "verdict").alias("_rule"))
    opened = rules.select("*", F.lit(_OPEN).alias("_kind"))
    # No UTF-8 text holds the byte FF, so this ends behind every path with the prefix.
    closed = rules.select("_node", F.concat("_key", F.lit(b"\xff")).alias("_key"),
                          F.lit(None).cast(rules.schema["_rule"].dataType).alias("_rule"), F.lit(_CLOSE).alias("_kind"))
    rule_events = opened.unionByName(closed)
    nesting = _sweep(rule_events.withColumn("_part", F.lit(0))) \
        .agg(F.max("_depth").alias("depth"), F.max(F.size(F.split("_node", r"\."))).alias("labels")).first()

    located = pages.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = located.select("host", "path").distinct()
    labels = F.reverse(F.split("host", r"\."))
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(nesting["labels"] or 1))),
                        lambda n: F.array_join(F.slice(labels, 1, n), "."))
    urls = urls.select("host", "path", F.explode(above).alias("_node"))
    parts = urls.join(rules.select("_node").distinct(), "_node", "left_semi").groupBy("_node") \
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_part)).cast("int").alias("_parts"))

    url_events = urls.join(parts, "_node").select(
        "_node", F.col("path").cast("binary").alias("_key"), F.lit(_URL).alias("_kind"), "host", "path",
        F.pmod(F.xxhash64("host", "path"), "_parts").cast("int").alias("_part"))
    rule_events = rule_events.join(parts, "_node").select(
        "_node", "_key", "_kind", "_rule", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    swept = _sweep(url_events.unionByName(rule_events, allowMissingColumns=True))
    order = Window.partitionBy("_node", "_part").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    stack = [F.last(F.when((F.col("_kind") == _OPEN) & (F.col("_depth") == level), F.col("_rule")), ignorenulls=True).over(order)
             for level in range(1, (nesting["depth"] or 0) + 1)]
    fitting = swept.withColumn("_stack", F.array(*stack) if stack else F.array(F.lit(None).cast(rules.schema["_rule"].dataType))) \
        .where((F.col("_kind") == _URL) & (F.col("_depth") > 0)) \
        .groupBy("host", "path").agg(F.max(F.get("_stack", F.col("_depth").cast("int") - 1)).alias("_rule"))
    return located.join(fitting, ["host", "path"], "left").select(
        *pages.columns, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))
