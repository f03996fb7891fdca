"""Quality rules whose cut-offs carry a guarantee about the good documents they reject.

Every document gets a few measures. Labelled documents, which the measures never
learned from, show for each group of documents and each possible cut-off how many
good documents it would reject, together with the cut-offs already chosen; an exact
binomial bound turns the count into an upper limit of the true share. Only cut-offs
whose joint limit stays under the allowed share, at a confidence shared out over all
sets of cut-offs, may be used.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinerank.llm.text import SPACES, same, text_or_empty
from cinerank.session import checkpoint_root

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[str], window: int = 5) -> int:
    """How many words lie in a run of ``window`` words that the text holds at least twice."""
    if len(words) <= window:
        return 0
    # Equal runs get equal numbers: first single words, then runs longer by one word.
    codes = pd.factorize(np.array(words, dtype=object))[0].astype("int64")
    runs = codes
    for at in range(1, window):
        runs = pd.factorize(runs[:-1] * len(words) + codes[at:])[0].astype("int64")
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, dtype="int64")
    np.add.at(edges, found, 1)
    np.add.at(edges, found + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _COUNTS]))
def _text_counts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        lines = [(line, line.translate(_NO_SPACES)) for line in text.split("\n")]
        worded = [line for line, visible in lines if visible]
        words = text.translate(_ONE_SPACE).split(" ")
        words = [w for w in words if w]
        rows.append((len(words), sum(len(visible) for _, visible in lines), sum(map(text.count, "#*$%&|<>")),
                     len(worded) - len(set(worded)), repeated_words(words)))
    return pd.DataFrame(rows, columns=_COUNTS)


_NO_SPACES = dict.fromkeys(map(ord, SPACES))
_ONE_SPACE = dict.fromkeys(map(ord, SPACES), " ")


def measure(documents: DataFrame) -> DataFrame:
    """Add counts of each whole text and ``base_failed``. Null text has no words.

    ``n_words`` (runs of anything but white space), ``word_chars``, ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in five-word runs found at least twice). The base rule
    fails texts under ten words and those with over a fifth of repeated words.
    """
    return documents.drop(*_COUNTS, "base_failed").withColumn("_counts", _text_counts(text_or_empty())) \
        .select("*", *[F.col(f"_counts.{c}").alias(c) for c in _COUNTS]).drop("_counts") \
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def rule_measures() -> dict[str, Column]:
    """Each rule's measure; a document is rejected where it is at or over the rule's cut-off."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_share": F.col("n_repeat_words") / words,
            "repeated_lines_per_word": 10 * F.col("n_dup_lines") / words,
            "long_words": F.col("word_chars") / words / 20,
            "short_text": 10 / words}


def upper_limit(rejected: int, total: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper limit of a share, of which ``rejected`` of ``total`` were seen.

    The true share is above it with a probability of at most ``error``.
    """
    if rejected >= total:
        return 1.0
    # Shares from rejected / total on make the last terms of the sum the largest; those further down are below double precision.
    seen = np.arange(max(0, rejected - 1000 - int(60 * rejected ** 0.5)), rejected + 1)
    choose = np.array([math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in seen.tolist()])
    low, high = rejected / total, 1.0
    for _ in range(50):
        share = (low + high) / 2
        tail = np.exp(choose + seen * math.log(share) + (total - seen) * math.log1p(-share)).sum() if 0 < share < 1 else 0.0
        low, high = (share, high) if tail > error else (low, share)
    return high


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.01,
                   error: float = 0.05, steps: int = 50) -> list[tuple[str | None, str, float]]:
    """(stratum, rule, cut-off) for every rule that may be used in a stratum.

    All documents with a ``quality`` label (1 good, 0 poor) count; documents that the
    base rule fails are decided already and left out. Cut-offs tried are the
    multiples of ``1 / steps`` up to 1. The limit holds for the good documents that the
    chosen rules of a stratum reject together: rules are added one after another, each
    judged by the documents that those before it leave. ``error`` is shared out over all
    strata and all sets of cut-offs that could be chosen (Bonferroni), so all limits
    hold together with probability ``1 - error``. Of the allowed cut-offs the one with
    the most poor documents rejected per lost good one is taken, and of equals the
    mildest. Only the counts per stratum, rule and step come to the driver.
    """
    checkpoint_root(measured.sparkSession)
    rules = rule_measures()
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality")).where(F.col("_quality").isNotNull())
    left = measured.where(~F.col("base_failed")).join(labels, "doc_id").select(
        F.col(stratum).alias("stratum"), (F.col("_quality") > 0).alias("good"),
        *[F.floor(F.least(value, F.lit(1.0)) * steps).alias(name) for name, value in rules.items()]) \
        .groupBy("stratum", "good", *rules).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    steps_of = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("step")) for name in rules]))
    chosen: list[tuple[str | None, str, float]] = []
    all_good: dict[str | None, int] = {}
    open_: set[str | None] = set()
    for n_chosen in range(1, len(rules) + 1):
        counts: dict = defaultdict(lambda: [[0] * (steps + 1), [0] * (steps + 1)])
        for row in left.select("stratum", "good", "n", steps_of.alias("at")).groupBy("stratum", "at", "good").agg(F.sum("n").alias("n")).collect():
            counts[row["stratum"], row["at"]["rule"]][row["good"]][row["at"]["step"]] += row["n"]
        if n_chosen == 1:
            all_good = {name: sum(good) for (name, _), (_, good) in counts.items()}
            open_ = set(all_good)
        # Each number of rules gets an equal part of the error, shared by all sets of so many cut-offs.
        each = error / max(1, len(all_good) * len(rules) * math.comb(len(rules), n_chosen) * steps ** n_chosen)
        best: dict[str | None, tuple[float, str, int]] = {}
        for (name, rule), by_quality in counts.items():
            if name not in open_ or any((name, rule) == taken[:2] for taken in chosen):
                continue
            # Documents at or over each step, from the highest step down.
            poor, good = ([*accumulate(reversed(c))][::-1] for c in by_quality)
            lost = all_good[name] - good[0]
            for step in range(steps, 0, -1):
                gain = poor[step] - good[step] / max_false_rejection / 10
                if gain > best.get(name, (0.0,))[0] and upper_limit(lost + good[step], all_good[name], each) <= max_false_rejection:
                    best[name] = gain, rule, step
        chosen += [(name, rule, step / steps) for name, (_, rule, step) in best.items()]
        open_ = set(best)
        if not open_:
            break
        for name, (_, rule, step) in best.items():
            left = left.where(~(same(F.col("stratum"), F.lit(name)) & (F.col(rule) >= step)))
    return chosen


def judge(measured: DataFrame, cutoffs: list[tuple[str | None, str, float]], stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false where the base rule fails a document or it reaches a cut-off of its stratum."""
    rules = rule_measures()
    rejected = F.col("base_failed")
    for name, rule, cutoff in cutoffs:
        rejected = rejected | (same(F.col(stratum), F.lit(name)) & (F.least(rules[rule], F.lit(1.0)) >= cutoff))
    return measured.withColumn("kept", ~rejected)
