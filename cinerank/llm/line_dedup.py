"""Removes lines that recur across documents (menus, notices, boiler-plate).

Every line is normalised and hashed; the hashes are counted per distinct document;
lines over the threshold are dropped everywhere but in one document, and the rest
is put together again by position. Only hashes and document ids are shuffled for
the counting; the text itself moves once, to meet the list of its dropped lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cinerank.llm.text import SPACES, ascii_lower, same, text_or_empty


@F.pandas_udf(ArrayType(IntegerType()))
def _kept_positions(hashes: pd.Series, dropped: pd.Series) -> pd.Series:
    """Positions whose hash is not among the dropped ones, in linear time."""
    return pd.Series([None if h is None or d is None else np.flatnonzero(~np.isin(h, d)).astype("int32")
                      for h, d in zip(hashes, dropped)])


def drop_common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to every row of ``documents``.

    A line's key is the line without white space at its ends and with A-Z in lower
    case. A key of at least ``min_chars`` characters found in at least
    ``min_documents`` documents loses all its lines, except those in the document
    with the largest ``doc_id`` that holds it.

    Null text counts as one empty line. Rows that share a ``doc_id`` count as one
    document and are all cut by the same list. Rows without ``doc_id`` count as one
    document that never keeps a common line, though each text has its own list. Other columns pass through; columns
    already named like the three new ones are replaced.
    """
    documents = documents.drop("kept_text", "n_lines", "n_dropped")
    split_up = documents.withColumn("_lines", F.split(text_or_empty(), "\n"))
    # 0 stands for a line too short to be judged.
    hashes = F.transform("_lines", lambda line: F.when(
        F.char_length(F.btrim(line, F.lit(SPACES))) >= min_chars,
        F.xxhash64(ascii_lower(F.btrim(line, F.lit(SPACES))))).otherwise(F.lit(0).cast("long")))

    # Any number of rows may lack an id; their text tells them apart, so that no list grows with the table.
    part = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    seen = split_up.select(F.col("doc_id").alias("_id"), part.alias("_part"), F.explode_outer(F.array_distinct(hashes)).alias("_hash")) \
        .where("_hash != 0").distinct()
    common = seen.groupBy("_hash").agg((F.count("_id") + F.max(F.col("_id").isNull().cast("int"))).alias("_n"), F.max("_id").alias("_keeper")) \
        .where(F.col("_n") >= min_documents).select("_hash", "_keeper")
    dropped = seen.join(common, "_hash").where(~same(F.col("_id"), F.col("_keeper"))) \
        .groupBy("_id", "_part").agg(F.collect_list("_hash").alias("_dropped"))

    joined = split_up.join(dropped, same(F.col("doc_id"), F.col("_id")) & (part == F.col("_part")), "left")
    kept = joined.withColumn("_kept", _kept_positions(F.when(F.col("_dropped").isNotNull(), hashes), "_dropped"))
    return kept.select(
        *documents.columns,
        F.when(F.col("_kept").isNull(), text_or_empty()).otherwise(
            F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n")).alias("kept_text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"))
