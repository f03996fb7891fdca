"""The corpus operators applied to whole tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (chat, collocations, decontaminate, infilling, line_dedup, near_dup, packing, pattern_packing, quality, span_dedup,
                          surrogates, toxicity)
from cinerank.session import checkpoint_root, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them are common ones, and the hash of what stays."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with the checksum of its ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, data_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text counts, whether the base rule fails it, and whether it is kept."""
    checkpoint_root(spark)
    measured = quality.measure(_table(spark, data_dir, "documents").select("doc_id", "lang", "text")) \
        .drop("text").checkpoint()
    cutoffs = quality.choose_cutoffs(measured, _table(spark, data_dir, "labels").select("doc_id", "quality"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang")


def conversation_formats(turns: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) for training and summarise what reads back from the output."""
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    said = chat.canonical_turns(records).select("conv_id", "turn", F.posexplode("turns").alias("part", "said")) \
        .select("conv_id", "turn", "part", "said.role", "said.text")
    # Turns with equal numbers are ordered by role and text, whatever the order of the rows.
    return chat.conversation_digests(chat.format_turns(said), "conv_id", ["turn", "part", "role", "text"])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and which items they come from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(documents, _table(spark, data_dir, "benchmark"))
    return found.withColumn("n_hit", decontaminate.n_hit(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_lexicon(spark: SparkSession, documents: DataFrame, labels: DataFrame, max_examples: int = 30_000) -> toxicity.Lexicon:
    """Learn the toxicity lexicon from at most ``max_examples`` labelled documents outside the held-out fifth.

    Which ones is decided by a hash of their ids, so it does not depend on their order.
    """
    checkpoint_root(spark)
    chosen = labels.where(F.col("toxic").isNotNull() & ~_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # One row for each chosen id, so repeated ids never exceed the bound.
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic") \
        .agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("text", "toxic")
    return toxicity.learn_lexicon(examples.repartition(spark.sparkContext.defaultParallelism).checkpoint())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score and verdict, and whether its label was held out from learning."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learned_lexicon(spark, documents, _table(spark, data_dir, "labels").select("doc_id", "toxic"))
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest doc_id among its near-copies, itself included."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    classes = near_dup.near_duplicate_classes(documents)
    return documents.select("doc_id", near_dup.text_key()).join(classes, "text_key").select("doc_id", "class_id")


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without passages that an earlier document, or the document itself, held before."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return span_dedup.drop_repeated_spans(documents).select("doc_id", F.col("kept_text").alias("text"), "n_spans")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Per document: its text with surrogates in place of personal data, and how many there are.

    ``key`` is the secret that surrogates depend on; without one, a new one is drawn for this run.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, key or secrets.token_hex(16)) \
        .select("doc_id", F.col("safe_text").alias("text"), "n_entities")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the form and hash of its fill-in-the-middle example, and the hash of the text that reads back from it."""
    examples = infilling.to_infilling(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return examples.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("example", 256).alias("output_sha256"), F.sha2(infilling.restored_text(), 256).alias("restored_sha256"))


def fewest_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few training sequences as possible: one row per piece, with the checksum of its ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pattern_packing.cut_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return pattern_packing.place_pieces(pieces.withColumn("ids", F.crc32("ids"))).select(
        "doc_id", "piece", "start", "length", F.col("ids").alias("ids_crc32"), "sequence_id", "offset")


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(_table(spark, data_dir, "documents").select("lang", "text"))
