"""Removes passages of several sentences that occurred before, in the same or another document.

From each sentence on, and up to each sentence, the shortest run of at least two consecutive
sentences with enough words is hashed: together these runs cover any repeated passage
of that length to its first and last sentence. Runs are joined over all documents; the
first occurrence stays, and the sentences of all others go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinerank.llm.text import same, text_or_empty

# A sentence ends behind white space that follows a full stop, question or exclamation mark, and behind a line break.
_SENTENCE_END = re.compile(r"(?<=[.!?。！？]\s)(?=\S)|(?<=\n)")


def sentences(text: str) -> list[str]:
    """The text cut into sentences, each with the white space behind it; joined they are the text."""
    return [part for part in _SENTENCE_END.split(text) if part]


def runs(text: str, min_words: int) -> set[tuple[int, int, int]]:
    """(hash, first sentence, sentence behind the last) of each shortest run of two or more sentences with ``min_words`` words.

    Case and white space do not matter. Sentences without words never start or end a run.
    """
    parts = [part.lower().split() for part in sentences(text)]
    worded = [i for i, words in enumerate(parts) if words]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(parts[i])) for i in worded], dtype="uint64")
    behind = np.cumsum([0, *(len(parts[i]) for i in worded)])
    starts, ends = np.arange(len(worded)), np.arange(1, len(worded) + 1)
    found = {*zip(starts.tolist(), np.maximum(np.searchsorted(behind, behind[:-1] + min_words), starts + 2).tolist()),
             *zip(np.minimum(np.searchsorted(behind, behind[1:] - min_words, side="right") - 1, ends - 2).tolist(), ends.tolist())}
    return {(xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) - (1 << 63), worded[a], worded[b - 1] + 1)
            for a, b in found if a >= 0 and b <= len(worded)}


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for text, covered in zip(texts, spans):
        if text is None:
            kept.append(None)
            continue
        parts = sentences(text)
        change = np.zeros(len(parts) + 1, int)
        for span in covered:
            change[span["start"]] += 1
            change[span["end"]] -= 1
        kept.append("".join(part for part, over in zip(parts, np.cumsum(change)) if not over))
    return pd.Series(kept, dtype=object)


def drop_repeated_spans(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Add ``kept_text``, the text without the sentences of repeated runs, and ``n_spans``, how many runs were repeats.

    Of equal runs the one with the smallest ``doc_id`` (null first), and there the
    first one, stays. Null text counts as empty. Rows with the same ``doc_id`` and text
    count as one document: neither is a repeat of the other.
    """
    documents = documents.drop("kept_text", "n_spans")
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sources = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = runs(text, min_words)
                rows += found
                sources += [i] * len(found)
            hashes, starts, ends = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(sources, "int64")), batch.column("key").take(pa.array(sources, "int64")),
                 pa.array(hashes, "int64"), pa.array(starts, "int32"), pa.array(ends, "int32")], ["_id", "_key", "hash", "start", "end"])

    found = documents.select("doc_id", F.xxhash64(text_or_empty()).alias("key"), text_or_empty().alias("text")) \
        .mapInArrow(find, f"_id {id_type}, _key long, hash long, start int, end int")
    place = F.struct("_id", "start", "_key")
    repeated = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash", "first")
    spans = found.join(repeated, "hash").where(place != F.col("first")) \
        .groupBy("_id", "_key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    return documents.join(spans, same(F.col("doc_id"), F.col("_id")) & (F.xxhash64(text_or_empty()) == F.col("_key")), "left") \
        .withColumn("_cut", _without(F.when(F.col("_spans").isNotNull(), text_or_empty()), "_spans")) \
        .select(*documents.columns, F.coalesce("_cut", text_or_empty()).alias("kept_text"),
                F.coalesce(F.size("_spans"), F.lit(0)).cast("long").alias("n_spans"))
