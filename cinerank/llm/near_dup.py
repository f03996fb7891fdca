"""Groups near-copies: texts that share most of their five-word runs in the same order.

Texts are sketched by order min-hash: each sketch takes the few smallest of a text's
k-mers (runs of words, each labelled with how often it occurred before) under one hash
function and keeps them in text order, so it favours texts that are alike in edit
distance and not just in vocabulary. Texts with a sketch in common are candidates; a
banded alignment of their k-mers decides.

Exact copies are set aside first. A bucket of candidates is compared with one leading
text, not pair by pair, then with a few more. Only texts that this leaves in different
groups are paired with each other, and only if signatures tell that they may be similar
enough. One of these is a bound that no pair of similar texts fails, and that few others of
common length pass: how many slots of a small hash table differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinerank.llm.text import text_or_empty
from cinerank.operators.graph import connected_components
from cinerank.session import checkpoint_root

_WORDS_PER_KMER = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Odd factors, one for each hash function.
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 1024, dtype="uint64") * np.uint64(2) + np.uint64(1)


def kmers(text: str) -> np.ndarray:
    """Hashes of the text's runs of five words, each labelled with its earlier occurrences. Shorter texts are one run."""
    words = re.findall(r"\w+", text.lower())
    if not words:
        return np.empty(0, "uint64")
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype="uint64")
    length = min(_WORDS_PER_KMER, len(words))
    runs = np.zeros(len(words) - length + 1, "uint64")
    for at in range(length):
        runs = (runs ^ hashed[at:at + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(len(runs))
    earlier = np.empty(len(runs), "uint64")
    earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return runs + earlier * _SEEDS[-1]


def sketch_of(runs: np.ndarray, sketches: int, minima: int, n_bits: int) -> np.ndarray:
    """``sketches`` order min-hashes, then ``n_bits`` bits (up to 1024), 64 in a number.

    An order min-hash combines the ``minima`` smallest k-mers in text order. Each bit is
    one of the smallest k-mer under one more hash function: two texts with similarity s
    agree in a share of (1 + s) / 2 of the bits.
    """
    order, bits = [], []
    step = max(1, 500_000 // len(runs))
    for at in range(0, n_bits, step):
        scores = runs * _SEEDS[at:min(at + step, n_bits), None]
        # The factors are odd, so the lowest bit is the k-mer's own under every function; mixed, the highest depends on all.
        lowest = scores.min(axis=1)
        bits.append((lowest ^ lowest >> np.uint64(32)) * _MIX >> np.uint64(63))
        if at < sketches:
            scores = scores[:sketches - at]
            chosen = np.sort(np.argpartition(scores, minima, axis=1)[:, :minima], axis=1) if len(runs) > minima \
                else np.tile(np.arange(len(runs)), (len(scores), 1))
            value = _SEEDS[at:at + len(scores)].copy()
            for place in chosen.T:
                value = (value ^ runs[place]) * _MIX
                value ^= value >> np.uint64(31)
            order.append(value)
    packed = np.packbits(np.concatenate(bits).astype("uint8")).view("int64")
    return np.concatenate([np.concatenate(order).view("int64"), packed])


def odd_slots(runs: np.ndarray) -> np.ndarray:
    """Which of 512 slots get an odd number of the k-mers, 64 in a number.

    Each k-mer that only one of two texts has changes one slot, so texts never differ in
    more slots than k-mers.
    """
    odd = np.bincount((runs * _SEEDS[-2] >> np.uint64(55)).astype("int64"), minlength=512) & 1
    return np.packbits(odd.astype("uint8")).view("int64")


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of k-mers that an alignment of the two sequences has in common, of all that either has.

    Only k-mers at most as far apart as two texts with similarity ``least`` allow can
    be aligned (the band). 0 if the lengths alone rule ``least`` out.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a):
        return 0.0
    band = (len(a) + len(b)) * (1 - least) / (1 + least) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < least * max(len(a), len(b)):
        return 0.0
    # The longest run of matches that ascends in both texts.
    places = at_b[np.argsort(at_a)]
    if (np.diff(places) > 0).all():
        common = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _texts_of(documents: DataFrame, keys: DataFrame, max_broadcast_keys: int = 4_000_000) -> DataFrame:
    """(text_key, text) of the wanted texts; up to ``max_broadcast_keys`` keys are sent to the documents, not the reverse."""
    keys = keys.distinct().checkpoint()
    if keys.count() <= max_broadcast_keys:
        keys = F.broadcast(keys)
    return documents.select(text_key(), text_or_empty().alias("text")).join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])


def _stored(rows: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
    """The rows from a checkpoint, in as many partitions as they need; later shuffles of few rows then write few files."""
    rows = rows.checkpoint()
    return rows.coalesce(1 + rows.count() // rows_per_task)


def _verified(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """Those pairs (a, b) of text keys whose texts are similar enough."""
    texts = _texts_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("text_key")))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}
        result = []
        for x, y in zip(left, right):
            if x not in known:
                known = {x: kmers(x)}
            result.append(similarity(known[x], kmers(y), least) >= least)
        return pd.Series(result, dtype=bool)
    return pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a") \
        .where(similar("text_a", "text_b")).select("a", "b")


def near_duplicate_classes(documents: DataFrame, least: float = 0.8, sketches: int = 16, minima: int = 3) -> DataFrame:
    """``(text_key, class_key, class_id, kept_key)`` for every distinct text; see ``text_key``.

    Texts of a class are linked, directly or over others, by a similarity of at least
    ``least``. ``class_id`` is the smallest ``doc_id`` of the class (null if it has
    none) and ``kept_key`` that document's text. Null text counts as empty; texts without words are only grouped with exact
    copies. Of two texts just at the limit, all 16 sketches differ once in 10^5 times.
    """
    checkpoint_root(documents.sparkSession)

    @F.pandas_udf(ArrayType(LongType()))
    def sketch(texts: pd.Series) -> pd.Series:
        runs = (kmers(text) for text in texts)
        return pd.Series([sketch_of(r, sketches, minima, 256) if len(r) else np.empty(0, "int64") for r in runs])

    @F.pandas_udf(ArrayType(LongType(), containsNull=False))
    def finer_sketch(texts: pd.Series) -> pd.Series:
        runs = (kmers(text) for text in texts)
        return pd.Series([np.concatenate([sketch_of(r, sketches, minima, 512), odd_slots(r), [len(r)]]) for r in runs])

    # One row per distinct text; only the sketches travel.
    distinct = documents.select(text_key(), F.col("doc_id"), sketch(text_or_empty()).alias("sketch")) \
        .groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")).checkpoint()
    members = distinct.select("text_key", F.slice("sketch", sketches + 1, 4).alias("bits"),
                              F.explode(F.slice("sketch", 1, sketches)).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = _stored(members.join(buckets, "bucket"))

    # First the text with the most company leads: in a group of edited copies, that is mostly their origin.
    company = members.groupBy("text_key").agg(F.sum("size").alias("company"))
    compared = _pairs(members.withColumn("group", F.col("text_key")),
                      members.join(company, "text_key").withColumn("group", F.col("text_key")), F.desc("company"), 1, least)
    compared = _stored(compared)
    links = _stored(_verified(compared, documents, least))
    # Then 16 others for those texts that are not in their group yet, and at last all pairs of groups that are left.
    finer = None
    for leaders in (16, None):
        groups = connected_components(links, "a", "b")
        grouped = members.join(groups, F.col("text_key") == F.col("node"), "left") \
            .select("bucket", "text_key", F.coalesce("component", "text_key").alias("group"))
        mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
        grouped = _stored(grouped.join(mixed, "bucket"))
        if finer is None:
            # Many texts may be only just too different; finer signatures tell most of those pairs.
            # Groups only grow, so the second pass needs no texts that the first has not.
            finer = _texts_of(documents, grouped.select("text_key")).select("text_key", finer_sketch("text").alias("finer")).select(
                "text_key", F.slice("finer", 1, sketches).alias("buckets"), F.slice("finer", sketches + 1, 8).alias("bits"),
                F.slice("finer", sketches + 9, 8).alias("slots"), F.element_at("finer", -1).alias("n_runs")).checkpoint()
        grouped = grouped.join(finer, "text_key")
        new = _pairs(grouped, grouped, F.xxhash64("text_key"), leaders, least).join(compared, ["a", "b"], "left_anti")
        new = _stored(new)
        links = _stored(links.unionByName(_verified(new, documents, least)))
        compared = compared.unionByName(new)
    groups = connected_components(links, "a", "b")
    classes = distinct.join(groups, F.col("text_key") == F.col("node"), "left") \
        .select("text_key", "doc_id", F.coalesce("component", "text_key").alias("class_key")).checkpoint()
    names = classes.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    return classes.join(names, "class_key").select("text_key", "class_key", "class_id", F.col("first.text_key").alias("kept_key"))


def _pairs(members: DataFrame, leading: DataFrame, order: Column, leaders: int | None, least: float) -> DataFrame:
    """Distinct pairs (a < b) of texts that may be alike, from each bucket's texts and its first ``leaders`` in ``order``.

    Pairs within a group are left out. Without a number of leaders, every text is one.
    """
    if leaders:
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(order, "text_key"))
        leading = leading.withColumn("rank", rank).where(F.col("rank") <= leaders)
    right = leading.select(*[F.col(name).alias(f"lead_{name}") for name in members.columns])
    wanted = (F.col("bucket") == F.col("lead_bucket")) & (F.col("group") != F.col("lead_group"))
    wanted = wanted & (F.col("text_key") != F.col("lead_text_key") if leaders else F.col("text_key") < F.col("lead_text_key"))
    if "slots" in members.columns:
        # Few numbers keep the condition small enough for the JVM to compile.
        most = (F.col("n_runs") + F.col("lead_n_runs")) * ((1 - least) / (1 + least)) + 1e-6
        wanted = wanted & (_different_bits("slots", "lead_slots", 8) <= most) & _alike("bits", "lead_bits", least, 8)
    else:
        wanted = wanted & _alike("bits", "lead_bits", least, 4)
    if not leaders:
        # Texts with several buckets in common meet in the first of them only.
        wanted = wanted & (F.array_min(F.array_intersect("buckets", "lead_buckets")) == F.col("bucket"))
    return members.join(right, wanted).select(F.least("text_key", "lead_text_key").alias("a"),
                                              F.greatest("text_key", "lead_text_key").alias("b")).distinct()


def _different_bits(bits: str, others: str, numbers: int) -> Column:
    different = [F.bit_count(F.get(bits, F.lit(i)).bitwiseXOR(F.get(others, F.lit(i)))) for i in range(numbers)]
    return sum(different[1:], different[0])


def _alike(bits: str, others: str, least: float, numbers: int) -> Column:
    """Whether two texts agree in about as many bits as texts with similarity ``least`` do.

    The allowance of four standard deviations misses one pair in 7,000 just at the limit.
    """
    share = (1 + least) / 2
    total = 64 * numbers
    return _different_bits(bits, others, numbers) <= int(total * (1 - share) + 4 * (total * share * (1 - share)) ** 0.5)


def text_key() -> Column:
    """The 64-bit hash that stands for a text; null counts as empty."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def keep_one_of_each(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per class of near-copies: one with the class's smallest ``doc_id``."""
    kept = classes.where("text_key = kept_key").select(F.col("text_key").alias("_key"), F.col("class_id").alias("_id"))
    # Joined on the text's key alone, so that repeated rows are found without moving the texts again.
    its_own = (F.col("doc_id") == F.col("_id")) | (F.col("doc_id").isNull() & F.col("_id").isNull())
    kept = documents.withColumn("_key", text_key()).join(kept, "_key").where(its_own).dropDuplicates(["_key"])
    return kept.select(*documents.columns)
