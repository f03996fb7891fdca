"""Scores texts for toxicity with a weighted lexicon.

Texts are folded first: look-alike letters of other scripts, accents, and digits or
signs that stand for letters become plain letters. One Aho-Corasick automaton finds
all terms and exception phrases in a single pass. The weights found, with and without
relation to the length of the text, give the score.

The lexicon is learned from labelled texts. Terms are whole words or the beginnings
that inflected words share. A beginning that harmless words have by chance may still
tell when a text holds several words with it; such stems count only then.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import text_or_empty

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
               "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ɡ": "g", "α": "a", "ε": "e", "ι": "i",
               "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
# Digits and signs that stand for letters. One and l can mean i or l, so all three become i.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}
_INVISIBLE = "­​‌‍⁠﻿"
_SHORTEST, _LONGEST = 4, 12


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = dict.fromkeys(map(ord, _INVISIBLE))
    for code in [*range(0xC0, 0x250), *range(0xFF01, 0xFF5F)]:  # accented and full-width Latin
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = STAND_INS.get(plain, plain)
    return table | {ord(k): v for k, v in (LOOK_ALIKES | STAND_INS).items()}


_FOLDING = _folding()


def fold(text: str) -> str:
    """Words of the text in plain letters, each with one space before it."""
    return " " + re.sub(r"[\W_]+", " ", text.lower().translate(_FOLDING)).strip()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms (word beginnings), phrases in which they do not count, the score's coefficients, and weighted
    stems: beginnings that count where a text has at least two different words with them."""
    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 1.0)
    stems: dict[str, float] = field(default_factory=dict)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for words, is_stem in ((self.stems, True), (self.terms, False), (dict.fromkeys(self.exceptions), False)):
            for word, weight in words.items():
                found.add_word(" " + word, (len(word) + 1, weight, is_stem))
        found.make_automaton()
        return found


def hits(folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """(position, weight) of each word that starts with a term, outside exception phrases; the longest term counts."""
    terms, excused, stems = {}, [], defaultdict(list)
    for end, (length, weight, is_stem) in (automaton.iter(folded) if len(automaton) else ()):
        at = end - length + 1
        if weight is None:
            excused.append((at - 1, end))
        elif is_stem:
            stems[folded[at:end + 1]].append((at, end, weight))
        else:
            terms[at] = (end, weight)
    for found in stems.values():
        if len({folded[end + 1:end + 40].split(" ")[0] for _, end, _ in found}) > 1:
            for at, end, weight in found:
                terms.setdefault(at, (end, weight))
    # Phrases come in the order of their ends: the first one that ends behind a term is compared by the smallest start from there on.
    starts = list(accumulate((a for a, _ in reversed(excused)), min))[::-1]
    ends = [b for _, b in excused]
    kept = []
    for at, (end, weight) in terms.items():
        i = bisect_left(ends, end)
        if i == len(ends) or starts[i] >= at:
            kept.append((at, weight))
    return kept


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """The text's total weight, and its weight per hundred words, both damped."""
    folded = fold(text)
    total = sum(weight for _, weight in hits(folded, automaton))
    return math.log1p(total), math.log1p(100 * total / max(10, folded.count(" ")))


def _count(examples: DataFrame, terms_of: Callable[[str], dict[str, str]]) -> DataFrame:
    """(term, toxic, clean): in how many toxic and clean texts each term occurs, copies aside.

    ``terms_of`` gives a text's terms, each with the words around it. Copied texts repeat a
    term among the same words, so a term that is found in few different surroundings for
    its number of texts is left out. Those are counted in 63 bits.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            beside: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                terms = terms_of(fold(text))
                counts[not toxic].update(terms.keys())
                for term, word in terms.items():
                    beside[term] |= 1 << zlib.crc32(word.encode()) % 63
            if beside:  # an empty column of text has no form that Arrow takes
                yield pd.DataFrame({"term": list(beside), "toxic": [counts[0][x] for x in beside],
                                    "clean": [counts[1][x] for x in beside], "beside": list(beside.values())})
    return examples.mapInPandas(count, "term string, toxic long, clean long, beside long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("beside")).alias("beside")) \
        .where((F.col("beside") >= 3) & ((F.col("beside") >= 45) | (3 * F.col("beside") >= F.col("toxic") + F.col("clean"))))


def _beginnings(folded: str) -> dict[str, str]:
    """Each beginning of a word with such a word and the one before; those of several different words once more, marked by a "+"."""
    words = folded.split()
    found: dict[str, str] = {}
    shared: dict[str, str] = {}
    for word, before in dict(zip(words, ["", *words])).items():
        near = f"{before} {word}"
        for n in range(_SHORTEST, min(len(word), _LONGEST) + 1):
            term = word[:n]
            if term in found:
                shared[f"{term}+"] = near
            else:
                found[term] = near
    return found | shared


def _most_telling(evidence: dict[str, float], known: Collection[str] = ()) -> list[str]:
    """Of nested beginnings the one with the most evidence, of equals the longest; none that starts with a known one."""
    chosen: dict[str, None] = {}
    for term in sorted(evidence, key=len):
        if any(term[:n] in chosen or term[:n] in known for n in range(_SHORTEST, len(term) + 1)):
            continue
        longer = [x for x in evidence if len(x) > len(term) and x.startswith(term) and evidence[x] >= evidence[term] - 1e-9]
        chosen[max(longer, key=len, default=term)] = None
    return list(chosen)


def learn_lexicon(examples: DataFrame, max_terms: int = 20_000) -> Lexicon:
    """Learn a lexicon from rows of ``text`` and ``toxic`` (0 or 1); null in either leaves a row out.

    A term is taken if the odds that its texts are toxic are over twenty times the usual
    ones, and chance would do that to one term in 10^8 at most. Of nested
    beginnings the most telling one stays. Phrases of two words around a term that are
    found in clean texts only are exceptions. ``max_terms`` bounds the candidates that
    come to the driver, the likeliest first. Without a toxic example the lexicon is empty.
    """
    examples = examples.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    sizes = examples.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = sizes["toxic"] or 0, sizes["all"] - (sizes["toxic"] or 0)
    if not toxic or not clean:
        return Lexicon({}, coefficients=(0.0 if toxic else -5.0, 0.0, 0.0))
    share = toxic / (toxic + clean)
    # Evidence: log-likelihood of the term's toxic share against the overall one.
    here = (F.col("toxic") + F.lit(0.0)) / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(here / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - here) / (1 - share))).otherwise(0.0)
    # How many surroundings there are, from the share of the 63 bits that is set; nearly full, it tells of no copies.
    surroundings = -63 * F.log(1 - F.col("beside") / 63)
    contexts = F.when(F.col("beside") < 45, F.least(F.lit(1.0), surroundings / (F.col("toxic") + F.col("clean")))).otherwise(1.0)
    found = _count(examples, _beginnings).where((F.col("toxic") > 0) & (here / (1 - here + 1e-9) > 20 * share / (1 - share))) \
        .withColumn("evidence", evidence * contexts).where(F.col("evidence") > math.log(1e8)).orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    weights = {row["term"]: math.log((row["toxic"] + 0.5) / (toxic + 1)) - math.log((row["clean"] + 0.5) / (clean + 1)) for row in found}
    evident = {row["term"]: row["evidence"] for row in found}
    terms = {term: weights[term] for term in _most_telling({x: e for x, e in evident.items() if not x.endswith("+")})}
    stems = {stem: weights[f"{stem}+"] for stem in _most_telling({x[:-1]: e for x, e in evident.items() if x.endswith("+")}, terms)}
    plain = Lexicon(terms)

    def phrases(folded: str) -> dict[str, str]:
        near = {}
        for at, _ in hits(folded, cached_automaton(plain)):
            before, after = folded[max(0, at - 80):at].split(" ")[-2:], (folded[at + 1:at + 120].split(" ") + ["", ""])[:3]
            near |= {f"{before[-1]} {after[0]}": after[1], f"{after[0]} {after[1]}": before[-1]}
        return near

    excused = _count(examples, phrases).where("toxic = 0").orderBy(F.desc("clean"), "term").limit(max_terms).collect()
    lexicon = Lexicon(terms, tuple(row["term"] for row in excused), stems=stems)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text, cached_automaton(lexicon)) for text in batch["text"]]
            yield pd.DataFrame({"total": [x for x, _ in found], "dense": [y for _, y in found], "toxic": batch["toxic"]})
    points = examples.mapInPandas(measured, "total double, dense double, toxic int").toPandas()
    return replace(lexicon, coefficients=_fit(points[["total", "dense"]].to_numpy(), points["toxic"].to_numpy()))


def _fit(values: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton's method."""
    x, weights = np.column_stack([np.ones(len(values)), values]), np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - penalty * weights
        weights += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(3), slope)
    return tuple(map(float, weights))


_AUTOMATA: dict[int, tuple[Lexicon, ahocorasick.Automaton]] = {}


def cached_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """The lexicon's automaton, built once per Python process and lexicon object."""
    if id(lexicon) not in _AUTOMATA:
        _AUTOMATA.clear()
        _AUTOMATA[id(lexicon)] = (lexicon, lexicon.automaton())
    return _AUTOMATA[id(lexicon)][1]


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole text is toxic. Null text counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, (base, by_total, by_density) = lexicon.automaton(), lexicon.coefficients
        for texts in batches:
            found = np.array([features(text, automaton) for text in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(base + by_total * found[:, 0] + by_density * found[:, 1], -30, 30))))
    return documents.withColumn("score", score(text_or_empty()))
