"""Packing by length patterns: every token is placed once, and few sequences are used."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import pattern_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("lengths", [
    [], [2048], [1], [1024] * 5, [3] * 7000, [1500] * 300 + [548] * 100 + [274] * 400,
    [random.Random(3).randint(1, 2048) for _ in range(4000)], [1 + int(abs(random.Random(i).gauss(0, 400))) % 2048 for i in range(5000)]])
def test_plan_gives_each_document_its_own_place(lengths):
    histogram = np.bincount(lengths, minlength=2049) if lengths else np.zeros(2049, int)
    plan = pattern_packing.plan_sequences(histogram, 2048)
    all_lengths = np.sort(np.array(lengths, "int64"))
    numbers = np.concatenate([np.arange(n) for n in histogram]).astype("int64")
    sequence, offset = plan.places(all_lengths, numbers) if lengths else (np.empty(0), np.empty(0))
    order = np.lexsort((offset, sequence))
    sequence, offset, ends = sequence[order], offset[order], (offset + all_lengths)[order]
    first = np.diff(sequence, prepend=-1) != 0
    assert (offset[first] == 0).all() and (offset[~first] == ends[:-1][~first[1:]]).all() and (ends <= 2048).all()
    assert len(set(sequence.tolist())) == plan.sequences
    if len(lengths) > 4500:  # short ones fill every gap
        assert plan.sequences <= 1.002 * sum(lengths) / 2048 + 1


def test_pieces_hold_the_tokens_of_their_documents(spark):
    draw = random.Random(4)
    odd = [None, "", " ", "a  b   c\n\n d\t\n", "it's 12,345 é ß 漢字 😀 x", "<|endoftext|> made up for the test", "x" * 5000, "word " * 9000]
    texts = odd + odd[:3] + [" ".join(draw.choice(["stone", "river's", "Qzx", "\n"]) for _ in range(draw.randint(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pattern_packing.pack_by_patterns(docs, VOCABULARY).orderBy("doc_id", "piece").collect()
    tokenizer, back = Tokenizer.from_file(VOCABULARY), {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 2048 and r.start == len(back.get(r.doc_id, [])) and (r.piece == 0 or r.length == 2048)
        back.setdefault(r.doc_id, []).extend(ids)
    assert back == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048 and len(used) <= 1.03 * sum(used.values()) / 2048 + 1


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "some words")] * 3, "doc_id string, text string")
    assert pattern_packing.pack_by_patterns(docs, VOCABULARY).select(F.countDistinct("sequence_id"), F.countDistinct("offset")).first()[:] == (1, 3)
    assert pattern_packing.pack_by_patterns(docs.limit(0), VOCABULARY).count() == 0
