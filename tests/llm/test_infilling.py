"""Fill-in-the-middle examples against a version that cuts plain lists of lines."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from cinerank.llm import infilling


def expected(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    if not text or re.search("<[PSM]>", text):
        return text or "", "plain", len(lines), None, None
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_examples_equal_cut_lists_and_read_back(spark):
    odd = [None, "", "\n", "\n\n\n", "one line", "no end\nhere", "end\n", "a\r\nb\r\n", "  x\n\u0085y\n", "$1 \\ {3}\n" * 5, "é😀\n" * 7,
           "<P", "has <S> inside\nb", "<\n<S\n>M>\n", "x" * 300_000 + "\n" + "y" * 10, "line\n" * 60_000]
    rows = [(i if i % 7 else None, text, "own") for i, text in enumerate(odd * 6)]
    examples = infilling.to_infilling(spark.createDataFrame(rows, "doc_id long, text string, form string")).withColumn("back", infilling.restored_text())
    got = sorted((r.text or "", r.example, r.form, r.n_lines, r.prefix_chars or 0, r.middle_chars or 0) for r in examples.collect())
    assert got == sorted((text or "", *(x or 0 if i > 2 else x for i, x in enumerate(expected(i_, text)))) for i_, text, _ in rows)
    assert examples.where("back != coalesce(text, '')").count() == 0
    assert {r.form for r in examples.select("form").collect()} == {"plain", "psm", "spm"}


def test_shares_marks_and_empty_tables(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in infilling.to_infilling(docs, percent=40, suffix_first_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 110 < forms["psm"] < 210
    assert infilling.to_infilling(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infilling.to_infilling(docs, marks=("<A>", "<A>", "<B>"))
