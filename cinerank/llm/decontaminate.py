"""Finds and removes passages of evaluation benchmarks in training documents.

The benchmark's word windows form a small table that is sent to every executor
after its size was checked (beyond the limit the same join runs as a shuffle).
Documents are scanned in strides so short that every window holds one whole part that
starts at a stride: only those parts are hashed and looked up, yet no window is missed. Hits are then verified word by word.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import ascii_lower, same, text_or_empty

# Words are runs of ASCII letters and digits and of all non-ASCII characters; the rest separates them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: A-Z in lower case, cut at ASCII characters other than letters and digits."""
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct word windows of the items: (window_words, window_length, item_ids).

    An item shorter than ``window`` words is one window of its own length; an item
    without words (or with null text) has none. Repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(text_or_empty()).alias("_words"))
    last = F.greatest(F.size("_words") - window + 1, F.lit(1))
    return items.select("item_id", "_words", F.explode_outer(F.sequence(F.lit(1), last)).alias("_at")) \
        .select("item_id", F.slice("_words", F.col("_at"), window).alias("window_words")).where(F.size("window_words") > 0) \
        .groupBy("window_words").agg(F.collect_set("item_id").alias("item_ids")) \
        .withColumn("window_length", F.size("window_words"))


def _merged(spans: Column) -> Column:
    """Spans (first word, word after the last) sorted, with overlapping and adjoining ones joined, in linear time."""
    inside = F.sort_array(F.array_distinct(F.flatten(F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1)))))
    after = F.transform(inside, lambda word: word + 1)
    # A joined span starts where the word before is outside, and ends before a word outside.
    return F.zip_with(F.array_except(inside, after), F.array_except(after, inside),
                      lambda start, end: F.struct(start.alias("start"), end.alias("end")))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Add to every document the benchmark passages that it holds.

    New columns: ``n_words``, ``spans`` (word positions ``start`` to before ``end``,
    sorted, apart from each other) and ``item_ids`` (text, sorted as text) of the
    items with a window in the document. Null text has no words. Repeated rows each
    get the result; rows with the same ``doc_id`` and other texts are judged apart.
    The benchmark's windows are broadcast if they take at most ``max_broadcast_bytes``.
    """
    documents = documents.drop("n_words", "spans", "item_ids")
    windows = benchmark_windows(benchmark, window)
    sizes = windows.agg(F.collect_set("window_length").alias("lengths"),
                        F.sum(F.octet_length(F.array_join("window_words", " ")) + F.lit(64) * F.size("window_words")
                              + F.octet_length(F.array_join("item_ids", " "))).alias("bytes")).first()
    keyed = documents.select(F.col("doc_id").alias("_id"), F.xxhash64(text_or_empty()).alias("_text"),
                             words(text_or_empty()).alias("_words"))
    found = None
    for length in sorted(sizes["lengths"]) or [window]:
        # Of any run of ``length`` words, one part of ``part`` words starts at a multiple of ``stride``.
        part = (length + 1) // 2
        stride = length - part + 1
        known = windows.where(F.col("window_length") == length) \
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(length - part))).alias("_offset")) \
            .select(F.xxhash64(F.slice("window_words", F.col("_offset") + 1, part)).alias("_hash"),
                    "_offset", F.col("window_words").alias("known"), "item_ids")
        if (sizes["bytes"] or 0) * stride <= max_broadcast_bytes:
            known = F.broadcast(known)
        starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - part, F.lit(0)), F.lit(stride))
        parts = F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at + 1, part)))
        # "Outer", since for a plain explode Spark first computes all hashes once more to drop empty lists.
        hits = keyed.select("_id", "_text", F.posexplode_outer(parts).alias("_part", "_hash")).join(known, "_hash") \
            .select("_id", "_text", F.struct((F.col("_part") * stride - F.col("_offset")).alias("start"), "known", "item_ids").alias("hit")) \
            .where("hit.start >= 0")
        found = hits if found is None else found.unionAll(hits)
    found = found.groupBy("_id", "_text").agg(F.collect_set("hit").alias("_hits"))

    def verified(hits: Column, in_text: Column) -> Column:
        # The text's words go in as an element, so that they are split once and not for every hit.
        return F.get(F.transform(F.array(in_text), lambda all_words: F.filter(
            hits, lambda hit: F.slice(all_words, hit["start"] + 1, F.size(hit["known"])) == hit["known"])), F.lit(0))

    return documents \
        .join(found, same(F.col("doc_id"), F.col("_id")) & (F.xxhash64(text_or_empty()) == F.col("_text")), "left") \
        .withColumn("_words", words(text_or_empty())) \
        .withColumn("_hits", verified(F.col("_hits"), F.col("_words"))) \
        .withColumn("spans", F.when(F.size("_hits") > 0, _merged(F.transform("_hits", lambda hit: F.struct(
            hit["start"].alias("start"), (hit["start"] + F.size(hit["known"])).alias("end")))))) \
        .select(*documents.columns, F.size("_words").cast("long").alias("n_words"),
                F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
                F.coalesce(F.sort_array(F.array_distinct(F.flatten(F.transform("_hits", lambda hit: hit["item_ids"])))),
                           F.expr("cast(array() as array<string>)")).alias("item_ids"))


def n_hit(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_passages(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what separates them."""
    parts = F.zip_with(F.split(text, WORD), F.array_remove(F.split(text, BETWEEN_WORDS), ""),
                       lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    return F.array_join(F.flatten(F.zip_with(edges, F.transform(spans, lambda s: s["start"]), lambda a, b: F.slice(
        parts, a + 1, F.coalesce(b, F.size(parts)) - a))), "")
