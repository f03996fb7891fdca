"""Turns documents into fill-in-the-middle examples, cut at line ends.

The text is never split into rows or arrays of lines: counting the lines gives each
document's two cut points, and one match of a pattern made for the row, with counted
possessive groups, captures the prefix, the middle and the suffix.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import text_or_empty

# A line with its line break, or what follows the last one.
UNIT = r"(?:[^\n]*+\n|[^\n]++)"
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and ``doc_id`` (null counts as an empty id)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def to_infilling(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                 marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``example``, ``form``, ``n_lines``, ``prefix_chars`` and ``middle_chars`` to every row of ``documents``.

    ``percent`` of the documents are cut at two random line ends. The form ``psm`` gives
    prefix, suffix, middle; ``spm``, for ``suffix_first_percent`` of them, suffix, prefix,
    middle; each part follows its mark. Other documents stay ``plain``, and so do empty
    and null texts and those that hold a mark; their two lengths are null. Rows with equal
    ``doc_id`` and text get equal examples. Other columns pass through; columns already
    named like the new ones are replaced.
    """
    if len(set(marks)) < 3 or not all(re.fullmatch("<[^<>]+>", mark) for mark in marks):
        raise ValueError("marks must be three different words in angle brackets")
    prefix, suffix, middle = marks
    new = ["example", "form", "n_lines", "prefix_chars", "middle_chars"]
    documents = documents.drop(*new)
    text, (one, other, chosen, order) = text_or_empty(), _draws(seed)

    plain = (text == "") | (chosen % 100 >= percent)
    for mark in marks:
        plain = plain | text.contains(mark)
    counted = documents.withColumns({
        "n_lines": F.regexp_count(text, F.lit(UNIT)).cast("long"),
        "form": F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")})

    cuts = [one % (F.col("n_lines") + 1), other % (F.col("n_lines") + 1)]
    first = F.least(*cuts)
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), first, F.lit(rf"}}+)({UNIT}{{"), F.greatest(*cuts) - first, F.lit(r"}+)(.*)\z"))
    p, s, m = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    layout = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    cut = counted.withColumn("example", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, layout)))

    def place(mark: str) -> Column:
        return F.locate(mark, F.col("example"))
    after_prefix = F.when(F.col("form") == "psm", place(suffix)).when(F.col("form") == "spm", place(middle))
    return cut.select(
        *documents.columns, "example", "form", "n_lines",
        (after_prefix - place(prefix) - len(prefix)).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.char_length("example") + 1 - place(middle) - len(middle)).cast("long").alias("middle_chars"))


def restored_text(marks: tuple[str, str, str] = MARKS) -> Column:
    """The document's text, put together again from ``example`` and ``form``."""
    parts = F.split("example", "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return F.when(F.col("form") == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))) \
        .when(F.col("form") == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))) \
        .otherwise(F.col("example"))
