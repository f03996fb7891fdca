"""Finds collocations: phrases whose words keep together, from exact counts over the whole corpus.

Only words that are frequent themselves can be part of a frequent phrase. They get short
numbers, and each run of two to four of them is packed into one number of few bits. An
invertible permutation scatters these evenly. Its high bits (the quotient) say in which
slot a run belongs, and a slot stores only the rest (the remainder) and a count, so
counters stay small and nothing is lost. Tasks send such filters, cut into shards by
quotient, and a shard merges what it gets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.ordering import global_position
from cinerank.session import checkpoint_root

# Bytes that end a piece of text become full stops, and tabs become spaces.
_BREAK = b"."
_CLEAN = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
_MAX_WORDS = 4
_ROUNDS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case and a full stop where a piece ends."""
    return text.lower().translate(_CLEAN).replace(_BREAK, b" . ").split()


def half_bits(size: int, word_bits: int) -> int:
    """Bits in each of the two halves that hold ``size`` word numbers; at most 62."""
    return (size * word_bits + 1) // 2


def pack(words: list[np.ndarray], word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of two to four words as numbers in two halves; ``words`` holds the first words, then the second, and so on."""
    bits, b = half_bits(len(words), word_bits), np.uint64(word_bits)
    end = words[-2] << b | words[-1]
    start = words[0] << b | words[1] if len(words) == 4 else words[0] if len(words) == 3 else np.zeros_like(end)
    return start << np.uint64(2 * word_bits - bits) | end >> np.uint64(bits), end & np.uint64((1 << bits) - 1)


def unpack(high: np.ndarray, low: np.ndarray, size: int, word_bits: int) -> np.ndarray:
    """One row of ``size`` word numbers for each number."""
    bits, b, one = half_bits(size, word_bits), np.uint64(word_bits), np.uint64((1 << word_bits) - 1)
    shared = np.uint64(2 * word_bits - bits)
    end = (high & np.uint64((1 << int(shared)) - 1)) << np.uint64(bits) | low
    start = high >> shared
    return np.stack([start >> b, start & one, end >> b, end & one][4 - size:], axis=1)


def _scramble(half: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
    mixed = (half + factor) * factor
    return (mixed ^ mixed >> np.uint64(32)) * factor >> np.uint64(64 - bits)


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Permute all numbers of 2 * ``bits`` bits, given as two halves."""
    for factor in _ROUNDS:
        high, low = low, high ^ _scramble(low, factor, bits)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``permute`` turned into these."""
    for factor in reversed(_ROUNDS):
        high, low = low ^ _scramble(high, factor, bits), high
    return high, low


def add_up(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted, with one count for equal numbers."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)])
    return high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _as_bytes(numbers: np.ndarray, bits: int) -> bytes:
    return np.ascontiguousarray(numbers.astype("<u8").view("u1").reshape(-1, 8)[:, :(bits + 7) // 8]).tobytes()


def _from_bytes(data: memoryview, n: int, bits: int) -> tuple[np.ndarray, memoryview]:
    width = (bits + 7) // 8
    wide = np.zeros((n, 8), "u1")
    wide[:, :width] = np.frombuffer(data, "u1", n * width).reshape(n, width)
    return wide.view("<u8").ravel(), data[n * width:]


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int, known: int) -> bytes:
    """A counting quotient filter of sorted, distinct numbers, all alike in their first ``known`` bits.

    There is about one slot for each number. The filter tells how many remainders each
    slot holds, then gives the remainders in order, then their counts. Numbers over 254
    are written out behind.
    """
    slot_bits = min(bits - known, max(0, len(high).bit_length() - 1))
    rest = bits - known - slot_bits
    slots = high >> np.uint64(rest) & np.uint64((1 << slot_bits) - 1)
    used = np.bincount(slots.astype("int64"), minlength=1 << slot_bits)
    remainders = high & np.uint64((1 << rest) - 1)
    head = np.array([len(high), slot_bits], "<i8").tobytes()
    return b"".join([head, _small(used), _as_bytes(remainders, rest), _as_bytes(low, bits), _small(counts)])


def _small(numbers: np.ndarray) -> bytes:
    """One byte a number; 255 stands for a larger one, written out behind."""
    return np.minimum(numbers, 255).astype("u1").tobytes() + numbers[numbers >= 255].astype("<i8").tobytes()


def _from_small(data: memoryview, n: int) -> tuple[np.ndarray, memoryview]:
    numbers, data = np.frombuffer(data, "u1", n).astype("int64"), data[n:]
    large = np.flatnonzero(numbers == 255)
    numbers[large] = np.frombuffer(data, "<i8", len(large))
    return numbers, data[8 * len(large):]


def read_filter(data: bytes, bits: int, known: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers and counts of a filter whose numbers all begin with the ``known`` bits ``prefix``."""
    n, slot_bits = (int(x) for x in np.frombuffer(data, "<i8", 2))
    rest = bits - known - slot_bits
    used, left = _from_small(memoryview(data)[16:], 1 << slot_bits)
    remainders, left = _from_bytes(left, n, rest)
    low, left = _from_bytes(left, n, bits)
    counts, _ = _from_small(left, n)
    slots = np.repeat(np.arange(1 << slot_bits, dtype="uint64"), used) | np.uint64(prefix << slot_bits)
    return slots << np.uint64(rest) | remainders, low, counts


def filters_of(ids: np.ndarray, word_bits: int, shard_bits: int) -> Iterator[tuple[int, int, bytes]]:
    """(length of the runs, shard, filter) for all runs of two to four words in ``ids``, in which 0 ends a piece."""
    for size in range(2, _MAX_WORDS + 1):
        whole = np.ones(max(0, len(ids) - size + 1), bool)
        for at in range(size):
            whole &= ids[at:at + len(whole)] > 0
        starts = np.flatnonzero(whole)
        bits = half_bits(size, word_bits)
        known = min(shard_bits, bits)
        high, low = permute(*pack([ids[starts + at] for at in range(size)], word_bits), bits)
        high, low, counts = add_up(high, low, np.ones(len(high), "int64"))
        shards = high >> np.uint64(bits - known)
        cuts = np.flatnonzero(np.diff(shards, prepend=shards[:1] + np.uint64(1))) if len(shards) else shards
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(shards)]):
            part = slice(start, stop)
            yield size, int(shards[start]), write_filter(high[part], low[part], counts[part], bits, known)


def _runs_at_least(filters: DataFrame, word_bits: int, shard_bits: int, least: int) -> DataFrame:
    """(ids, a) for the runs that all filters together count at least ``least`` times."""
    def merge(shard: pa.Table) -> pa.Table:
        size, prefix = shard["size"][0].as_py(), shard["shard"][0].as_py()
        bits = half_bits(size, word_bits)
        found = [read_filter(data, bits, min(shard_bits, bits), prefix) for data in shard["filter"].to_pylist()]
        high, low, counts = add_up(*(np.concatenate(part) for part in zip(*found)))
        often = counts >= least
        ids = unpack(*restore(high[often], low[often], bits), size, word_bits)
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * size, pa.int32()), pa.array(ids.ravel().astype("int64")))
        return pa.table({"ids": rows, "a": counts[often]})
    return filters.groupBy("size", "shard").applyInArrow(merge, "ids array<long>, a long")


def count_words(documents: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts; words as UTF-8 bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(_BREAK, None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                                                  pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
            counts.clear()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts[lang].update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > 500_000:
                yield from counted()
        yield from counted()
    return documents.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


FILTERS = "size int, shard long, filter binary"


def _filters_by_lookup(documents: DataFrame, vocabulary: DataFrame, count: Callable) -> DataFrame:
    """What ``count`` makes of the texts as word numbers, which are found in a table that every task gets."""
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in vocabulary.collect():
        numbers[row.lang][bytes(row.word)] = row.id
    sent = documents.sparkSession.sparkContext.broadcast(dict(numbers))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [np.fromiter(map(sent.value.get(lang, {}).get, words := words_of(text.as_py()), repeat(0)), "int32", len(words))
                         for lang, text in zip(part.column("lang").to_pylist(), part.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes() for ids in found], pa.binary())], ["ids"])
    return documents.mapInArrow(lambda batches: count(look_up(batches)), FILTERS)


def _filters_by_join(documents: DataFrame, vocabulary: DataFrame, count: Callable) -> DataFrame:
    """The same for any size of the vocabulary: words travel to their numbers and back to their texts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lang, text in zip(batch.column("row").to_pylist(), batch.column("lang").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(words), pa.int64()), pa.array(range(len(words)), pa.int32()),
                                                  pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary())], ["row", "at", "lang", "word"])

    @F.pandas_udf("binary")
    def as_bytes(ids):
        return ids.map(lambda x: np.asarray(x, "int32").tobytes())
    words = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(split, "row long, at int, lang string, word binary")
    return words.join(vocabulary, ["lang", "word"], "left").groupBy("row") \
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id")))).alias("found")) \
        .select(as_bytes("found.id").alias("ids")).mapInArrow(count, FILTERS)


def frequent_phrases(documents: DataFrame, least: int = 30, max_lookup_words: int = 1_000_000, chunk_words: int = 1_000_000,
                     shard_words: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, f)`` for all phrases of one to four words found ``least`` times, and ``(lang, n)`` with all word occurrences.

    Up to ``max_lookup_words`` frequent words, their numbers are sent to every task; beyond
    that they are joined. A task counts about ``chunk_words`` at a time, and a shard
    gets the runs of about ``shard_words``.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = count_words(documents).checkpoint()
    vocabulary = global_position(words.where(F.col("n") >= least), [F.col("lang"), F.col("word")], "id").checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words, n_frequent = totals.agg(F.sum("n")).first()[0] or 0, vocabulary.count()
    word_bits, shard_bits = max(1, n_frequent.bit_length()), max(0, n_words // shard_words).bit_length()

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def filters() -> pa.RecordBatch:
            rows = list(filters_of(np.concatenate(held), word_bits, shard_bits))
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], type_) for i, type_ in enumerate(
                (pa.int32(), pa.int64(), pa.binary()))], ["size", "shard", "filter"])
        for batch in batches:
            for ids in batch.column("ids"):
                held += [np.frombuffer(ids.as_py(), "int32").astype("uint64"), np.zeros(1, "uint64")]
                n += len(held[-2]) + 1
                if n >= chunk_words:
                    yield filters()
                    held, n = [], 0
        if held:
            yield filters()

    counted = _filters_by_lookup if n_frequent <= max_lookup_words else _filters_by_join
    filters = counted(documents, vocabulary.select("lang", "word", "id"), count_runs)
    runs = _runs_at_least(filters, word_bits, shard_bits, least).checkpoint()
    spelt = runs.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "lang", "word"), "id") \
        .groupBy("ids").agg(F.first("lang").alias("lang"), F.first("a").alias("f"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    phrases = spelt.select("lang", F.transform("words", lambda w: w["word"].cast("string")).alias("words"), "f")
    return phrases.unionByName(vocabulary.select("lang", F.array(F.col("word").cast("string")).alias("words"), F.col("n").alias("f"))), totals


def collocations(documents: DataFrame, least: int = 30, absorbed_percent: int = 80, best: int = 2000, **counting) -> DataFrame:
    """The ``best`` collocations of every language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z are lower-cased; texts end a piece at ``.,;:!?`` and at line breaks, and phrases lie
    within a piece. A phrase of two to four words found ``a`` >= ``least`` times is cut in two;
    with ``l`` and ``r`` occurrences of the parts it scores 2,000,000 * a / (l + r), the
    share of the parts that stand together, in millionths. Its weakest cut counts, the
    first of equal ones. A phrase is left out if a longer one of at least ``least`` occurrences
    contains it and has ``absorbed_percent`` of its occurrences. ``n`` counts the language's words.
    Order: score, then ``a``, both falling, then the phrase. Null text is empty, null ``lang`` is ``und``;
    repeated rows count each time. ``counting`` goes to ``frequent_phrases``.
    """
    phrases, totals = frequent_phrases(documents, least, **counting)
    phrases = phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), "f").checkpoint()
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
    known = phrases.select("lang", "phrase", "f")
    cuts = candidates.select("lang", "phrase", "a", F.size("words").alias("size"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")) \
        .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
                F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"))
    scored = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"]) \
        .withColumn("score", F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) DIV CAST(l + r AS DECIMAL(20, 0))")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inside = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    absorbed = F.expr(f"100BD * longest >= {int(absorbed_percent)}BD * a")
    left = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of 64 parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = left.withColumn("_nth", F.row_number().over(part)).where(F.col("_nth") <= best) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
