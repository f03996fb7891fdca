"""Packs tokenised documents into as few training sequences as it can, planned from the histogram of their lengths.

How many documents have which length is a small table at any size of the corpus. Patterns
of two or three lengths that fill a sequence exactly get repeat counts by non-negative
least squares, so that together they use up the histogram; the counts are rounded and
the lengths left over are packed best-fit decreasing, all documents of a length at once.
The plan says where the n-th document of each length goes. Texts are tokenised once,
where they are read, and never meet in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.bpe import byte_level_encoding
from cinerank.llm.text import text_or_empty
from cinerank.session import checkpoint_root


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with two or three of the ``lengths``, longest first; 0 stands for no third one."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = present[0] = True
    found = []
    for longest in np.flatnonzero(present[:capacity]):
        second = np.arange((capacity - longest + 1) // 2, min(longest, capacity - longest) + 1)
        second = second[present[second] & present[capacity - longest - second] & (second > 0)]
        found.append(np.stack([np.full(len(second), longest), second, capacity - longest - second], axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), int)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against the histogram.

    Multiplying by the ratio of the two sides of the normal equations keeps every count
    positive and never raises the error.
    """
    known = np.append(histogram[1:], 0.0)  # the last place, for "no third length", counts for nothing
    at = patterns - 1
    wanted = known[at].sum(axis=1)
    repeats = known[at[:, 0]] / np.maximum(1, np.bincount(at[:, 0], minlength=len(known))[at[:, 0]])
    for _ in range(steps):
        used = sum(np.bincount(at[:, i] % len(known), repeats, len(known)) for i in range(3))
        used[-1] = 0
        repeats *= wanted / np.maximum(used[at].sum(axis=1), 1e-12)
    return repeats


class Plan:
    """Runs of equally filled sequences: the documents of one length, by their number, and where they go."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.astype("int64").copy()  # documents of each length without a place
        self.next = np.zeros(len(histogram), "int64")  # number of the first of them
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        """Place the next ``n`` documents of a length, ``each`` of them side by side in every sequence."""
        self.runs.append((length, int(self.next[length]), sequence, offset, each))
        self.next[length] += n
        self.left[length] -= n

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset in it) of the documents with these lengths and numbers."""
        runs = np.array(sorted(self.runs), "int64").reshape(-1, 5)
        run = runs[np.searchsorted((runs[:, 0] << 44) + runs[:, 1], (length << 44) + number, "right") - 1]
        later = number - run[:, 1]
        return run[:, 2] + later // run[:, 4], run[:, 3] + later % run[:, 4] * length


def plan_sequences(histogram: np.ndarray, capacity: int, shares: tuple[float, ...] = (0.9, 0.5, 0.0)) -> Plan:
    """Place ``histogram[n]`` documents of every length n up to ``capacity``.

    Patterns get a share of their fitted counts; of the rest, short documents fill the
    gaps that rounding leaves. The share that needs the fewest sequences is taken: a
    large one with many documents, none with a few, whose lengths fit no pattern well.
    """
    patterns = exact_patterns(np.flatnonzero(histogram), capacity)
    repeats = fit_repeats(patterns, histogram)
    return min((_planned(histogram, capacity, patterns, share * repeats) for share in shares), key=lambda plan: plan.sequences)


def _planned(histogram: np.ndarray, capacity: int, patterns: np.ndarray, repeats: np.ndarray) -> Plan:
    plan = Plan(histogram)
    # Rounding the running total keeps the sum of many small counts.
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype("int64")
    for i in np.flatnonzero(rounded):
        needed: dict[int, int] = defaultdict(int)
        for length in patterns[i].tolist():
            if length:
                needed[length] += 1
        n = min(int(rounded[i]), *(int(plan.left[length]) // each for length, each in needed.items()))
        offset = 0
        for length, each in needed.items() if n else ():
            plan.put(length, n * each, plan.sequences, offset, each)
            offset += length * each
        plan.sequences += n
    _pack_rest(plan, capacity)
    return plan


def _pack_rest(plan: Plan, capacity: int) -> None:
    """Best-fit decreasing for what has no place yet, all documents of a length at once."""
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: (first sequence, how many)
    for length in range(capacity, 0, -1):
        room = length
        while plan.left[length]:
            while room < capacity and not rooms[room]:
                room += 1
            left = int(plan.left[length])
            if room == capacity and not rooms[room]:
                rooms[room].append((plan.sequences, -(-left // (capacity // length))))
                plan.sequences += rooms[room][0][1]
            first, n = rooms[room].pop()
            each = min(room // length, left)
            taken = min(n, left // each)
            plan.put(length, taken * each, first, capacity - room, each)
            rooms[room - each * length].append((first, taken))
            if n > taken:
                rooms[room].append((first + taken, n - taken))


@lru_cache(maxsize=1)
def _encoding(path: str):
    """One encoding per Python process, which serves one task after another."""
    return byte_level_encoding(path)


def cut_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenise every document and cut those over ``capacity`` tokens; one row per piece.

    A document is its token ids and ``end_id``; null or empty text is ``end_id`` alone.
    Repeated rows are cut as often as they occur. All pieces of a document are full but
    the first. Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), and for
    ``place_pieces`` the ``task`` that cut it and its ``nth`` place there among pieces of
    its length. ``tokenizer_path`` is a byte-level vocabulary file of the ``tokenizers``
    library that every executor can read.
    """
    end = np.asarray([end_id], "<u4")
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, seen = _encoding(tokenizer_path), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.slice(at, 200), []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end)
                    first = len(ids) % capacity or capacity
                    for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                        length = capacity if piece else first
                        rows.append((i, piece, start, length, ids[start:start + length].tobytes(), task, seen[length]))
                        seen[length] += 1
                i, piece, start, length, ids, tasks, nth = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(i)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(tasks, pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return documents.select("doc_id", text_or_empty().alias("text")) \
        .mapInArrow(cut, f"doc_id {doc_type}, piece int, start long, length long, ids binary, task int, nth long")


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Replace ``task`` and ``nth`` of pieces from ``cut_documents`` by ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0. Other columns
    pass through; they are stored once on the way, so leave out what isn't needed.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, "int64")
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        histogram[row.length] = row.n
    plan = plan_sequences(histogram, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.places(length.to_numpy(), number.to_numpy()))))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    placed = pieces.join(before, ["task", "length"]).withColumn("_place", place("length", F.col("_before") + F.col("nth")))
    kept = [name for name in pieces.columns if name not in ("task", "nth")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")


def pack_by_patterns(documents: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """All documents in as few sequences as the plan finds; see ``cut_documents`` and ``place_pieces``."""
    return place_pieces(cut_documents(documents, tokenizer_path, end_id, capacity), capacity)
