"""Collocations against counting every phrase in plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinerank.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, best=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("lookup, best", [(1_000_000, 2000), (0, 2000), (1_000_000, 7)])
def test_equals_brute_force(spark, lookup, best):
    draw = random.Random(1)
    names = ["Red", "red", "stone", "été", "ÉTÉ", "a b", " ", "of", "the", "x-1", "rare"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(
        draw.choices(names, [9, 9, 9, 5, 5, 3, 3, 20, 20, 3, .1], k=draw.randint(0, 60)) + [draw.choice(["", ".", "\n", "\r\n", "\tof\tthe", "?!"])])) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, " . "), ("en", "of the " * 3000), ("de", "only one text")] + [("es", "una vez más, una vez más")] * 40
    docs = spark.createDataFrame([(*row, 5) for row in rows], "lang string, text string, n int").repartition(3)
    got = C.collocations(docs, least=20, best=best, max_lookup_words=lookup, chunk_words=3000, shard_words=2000)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 20, best)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("size", [2, 3, 4])
@pytest.mark.parametrize("word_bits", [1, 5, 17, 31])
def test_filters_lose_nothing(size, word_bits):
    words = np.random.default_rng(2).integers(1, 1 << word_bits, (20_000, size), dtype="uint64")
    words[:300] = words[0]
    bits = C.half_bits(size, word_bits)
    high, low = C.permute(*C.pack(list(words.T), word_bits), bits)
    assert (C.unpack(*C.restore(high, low, bits), size, word_bits) == words).all()
    high, low, counts = C.add_up(high, low, np.ones(len(high), "int64"))
    known = min(2, bits)
    for prefix in range(1 << known):
        part = high >> np.uint64(bits - known) == prefix
        if part.any():
            back = C.read_filter(C.write_filter(high[part], low[part], counts[part], bits, known), bits, known, prefix)
            assert all((a == b).all() for a, b in zip(back, (high[part], low[part], counts[part])))
