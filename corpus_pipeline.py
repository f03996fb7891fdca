"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before kept,
and works on all of it; every result is stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontaminate, line_dedup, near_dup, packing, queries, toxicity
from cinerank.session import new_run_dir, table_path


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with ``text`` replaced, and ``n_chars`` where there is one."""
    new = {"text": F.col(text)} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return changed.withColumns(new).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the learned lexicon finds toxic."""
    lexicon = queries.learned_lexicon(spark, docs, spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic"))
    return toxicity.score_toxicity(docs, lexicon).where("score < 0.5").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the lines that many documents share, but for one copy of each."""
    return _with_text(docs, line_dedup.drop_common_lines(docs), "kept_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_dup.keep_one_of_each(docs, near_dup.near_duplicate_classes(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages of the benchmark, nor documents in which nothing else is left."""
    found = decontaminate.find_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    hit = decontaminate.n_hit(F.col("spans"))
    cleaned = found.where((hit == 0) | (hit < F.col("n_words"))).withColumn(
        "_clean", F.when(F.size("spans") > 0, decontaminate.without_passages(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    return _with_text(docs, cleaned, "_clean")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: one row per piece of a document, with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results are stored in a new folder below ``spark.checkpoint.dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
