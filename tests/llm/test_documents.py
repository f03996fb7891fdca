"""Operators on documents against brute-force versions, on small tables with odd rows.

All texts, secrets and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import decontaminate, line_dedup, near_dup, packing, quality, queries, span_dedup, surrogates, toxicity

WORDS = [a + b for a in "ba ke li mo nu".split() for b in "ra se ti vo zu".split()]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) + draw.choice(["", "", "", ".", ".\n"]) for _ in range(n))


def frame(spark, rows):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")


ODD = [(None, None), (None, "a line of no document"), (1, None), (2, ""), (3, " \n\t"), (3, " \n\t"), (4, "é" * 50), (4, "another text, same id")]


def test_common_lines_stay_in_the_last_document_only(spark):
    line = "This Notice is on every page"
    rows = ODD + [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\nshort\n{line}") for i in range(10, 15)] + [(14, line)]
    got = {(r.doc_id, r.text): r for r in line_dedup.drop_common_lines(frame(spark, rows)).collect()}
    assert got[10, rows[len(ODD)][1]].kept_text == "own 10\nshort"
    assert got[14, line].kept_text == line and got[14, line].n_dropped == 0
    assert got[2, ""].n_lines == got[1, None].n_lines == 1 and got[1, None].kept_text == ""
    assert line_dedup.drop_common_lines(frame(spark, [])).count() == 0


def test_repeated_passage_stays_once(spark):
    passage = prose(1, 60) + ".\n"
    rows = ODD + [(7, prose(2, 50) + ".\n" + passage), (5, passage + prose(3, 40)), (9, prose(4, 80)), (9, prose(4, 80))]
    got = {r.doc_id: r.kept_text for r in span_dedup.drop_repeated_spans(frame(spark, rows)).collect()}
    assert got[5] == passage + prose(3, 40) and got[7] == prose(2, 50) + ".\n" and got[9] == prose(4, 80)


def test_runs_have_two_sentences_and_cover_repeated_passages(spark):
    long_one, pair = prose(1, 30).replace(".", "").replace("\n", "") + ".\n", "Some words come here.\n" + prose(2, 30).replace(".", "").replace("\n", "") + ".\n"
    rows = [(1, "One start.\n" + long_one + "One end.\n"), (2, "Another start.\n" + long_one + "Another end.\n"), (3, "x.\n" + pair), (4, pair + "y.\n")]
    got = {r.doc_id: r.kept_text for r in span_dedup.drop_repeated_spans(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1], 3: rows[2][1], 4: "y.\n"}


def test_near_copies_share_a_class(spark):
    base = prose(5, 300).split(" ")
    edited = base[:100] + ["changed"] + base[101:]
    rows = ODD + [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(edited)), (23, prose(6, 300)), (24, " ".join(base[:150]) + prose(7, 150))]
    docs = frame(spark, rows)
    classes = near_dup.near_duplicate_classes(docs)
    got = {r.doc_id: r.class_id for r in docs.select("doc_id", near_dup.text_key()).join(classes, "text_key").collect()}
    assert (got[20], got[21], got[22], got[23], got[24]) == (20, 20, 20, 23, 24)
    kept = near_dup.keep_one_of_each(docs, classes)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if (r.doc_id or 0) >= 20) == [20, 23, 24]


def test_leaders_and_leftovers_join_a_chain_of_copies(spark):
    # each text changes three more words than the one before; only neighbours are alike
    words, rows = prose(8, 200).split(" "), []
    for i in range(12):
        rows.append((i, " ".join(words)))
        for at in range(3):
            words[i * 15 + at * 5] = f"new{i}x{at}"
    docs = frame(spark, rows)
    assert {r.class_id for r in near_dup.near_duplicate_classes(docs).collect()} == {0}


def test_short_texts_with_a_word_appended_share_a_class(spark):
    # eight words, then nine: four of five runs in common, just at the limit
    words = [[f"w{i}x{at}" for at in range(9)] for i in range(300)]
    docs = frame(spark, [(2 * i + more, " ".join(w[:8 + more])) for i, w in enumerate(words) for more in (0, 1)])
    classes = near_dup.near_duplicate_classes(docs)
    assert classes.select("class_key").distinct().count() == 300


def test_benchmark_words_are_found_and_removed(spark):
    item = prose(9, 25)
    bench = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (4, ""), (11, item)], "item_id long, text string")
    rows = ODD + [(30, prose(10, 40) + " " + item.upper() + " " + prose(11, 30)), (31, "a tiny, ITEM here"), (32, prose(12, 50))]
    found = decontaminate.find_benchmark_passages(frame(spark, rows).drop("n_words"), bench)
    got = {r.doc_id: r for r in found.withColumn("hit", decontaminate.n_hit(F.col("spans"))).withColumn(
        "clean", decontaminate.without_passages(F.col("text"), F.col("spans"))).collect()}
    assert got[30].hit == 25 and got[30].item_ids == ["1", "11"] and got[30].n_words == 95
    assert re.findall(r"\w+", got[30].clean) == re.findall(r"\w+", prose(10, 40) + " " + prose(11, 30))
    assert got[31].hit == 2 and got[31].clean == "a here" and got[32].hit == 0 and got[32].clean == rows[-1][1]


def test_surrogates_keep_form_distinctness_and_identity(spark):
    text = "Ask ann.lee@mail.example.org or +1 (743) 555-0100, card 4111 1111 1111 1111, Mrs. Ann Lee, 10.0.0.7, password=abc12345de"
    rows = ODD + [(40, text), (41, "again ann.lee@mail.example.org"), (42, "госпожа Анна Иванова")] + [(i, f"ip {i - 50}.1.1.1") for i in range(50, 90)]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    safe = got[40].safe_text
    assert got[40].n_entities == 6 and re.fullmatch(
        r"Ask [a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.org or \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} ?){4}, Mrs\. \w+lina \w+lina, [\d.]+, password=\w{10}", safe)
    assert not any(x in safe for x in ("ann.lee", "555-0100", "4111 1111", "Ann", "abc12345de"))
    assert got[41].safe_text.split()[1] in safe and re.fullmatch("госпожа [а-яА-Я]+ [а-яА-Я]+", got[42].safe_text)
    assert len({got[i].safe_text for i in range(50, 90)}) == 40 and got[1].safe_text is None


def test_national_phone_numbers_are_replaced_and_plain_numbers_stay(spark):
    # all numbers are made up
    phones = ["743-555-3824", "1-743-555-3824", "743.555.3824", "030 1234567", "(030) 1234567", "030/123 45 67", "0151 23456789", "020 7946 0958",
              "06 12 34 56 78", "06.12.34.56.78", "0612345678", "612 345 678", "612 34 56 78", "91 123 45 67"]
    plain = ["1234567", "2024-01-15", "01.02.2024 12:30", "01/02/2024", "10 000 000", "750 000 000", "1 612 345 678", "1990-1995", "3.14159",
             "743 555", "012", "978-3-16-148410-0", "1,234,567.89", "7435553824"]
    rows = [(i, f"call {x}, now") for i, x in enumerate(phones + plain)]
    got = {r.doc_id: r.safe_text for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    for i, text in rows:
        assert (got[i] == text) == (i >= len(phones)), text
        assert re.sub(r"\d", "9", got[i]) == re.sub(r"\d", "9", text)


def test_words_of_names_have_distinct_surrogates_everywhere(spark):
    # made-up surnames, enough for some to draw the same syllables
    surnames = [f"{a}{b}{c}".capitalize() for a in WORDS for b in WORDS for c in WORDS[:5]]
    rows = [(i, f"{'Mr' if i % 2 else 'Herr'} {x}; Mr John {x}; Mrs {x}") for i, x in enumerate(surnames)]
    seen = set()
    for row in surrogates.replace_personal_data(frame(spark, rows), "key").collect():
        alone, full, wife = (name.split(" ")[-1] for name in row.safe_text.split("; "))
        assert alone == full and wife.removesuffix("lina") == alone.removesuffix("ron")
        seen.add(alone)
    assert len(seen) == len(surnames)


def test_names_are_replaced_whole_and_wherever_they_return(spark):
    # made-up people
    rows = [(1, "Mrs Ann Maria Lee came. Ann Lee sat; Lee's hat, ANN too. Leeds and Annex stay, and so does Bob."),
            (2, "Frau Anna Müller-Schmidt, dann Schmidt und Müller."), (3, "Zora Lee has a rare name and no title here."),
            (4, "Mr J. O'Brien met Herr von Braun. O'Brien left, Braun stayed, Mr Braun too.")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    ann, maria, lee = re.match(r"Mrs (\w+lina) (\w+lina) (\w+lina) came", got[1].safe_text).groups()
    assert got[1].safe_text == f"Mrs {ann} {maria} {lee} came. {ann} {lee} sat; {lee}'s hat, {ann.upper()} too. Leeds and Annex stay, and so does Bob."
    assert got[1].n_entities == 4 and len({ann, maria, lee}) == 3
    mueller, schmidt = re.match(r"Frau \w+lina (\w+lina)-(\w+lina),", got[2].safe_text).groups()
    assert got[2].safe_text.endswith(f", dann {schmidt} und {mueller}.") and got[3].safe_text == rows[2][1]
    brien, braun = re.match(r"Mr [A-Z]\. (\w+ron) met Herr von (\w+ron)\.", got[4].safe_text).groups()
    assert got[4].safe_text.endswith(f". {brien} left, {braun} stayed, Mr {braun} too.")


def test_names_are_told_from_other_words(spark):
    # made-up people; "*" marks what has to be replaced
    marked = ["Hier soir, M. *Dupont a parlé.", "Dr. *Smith and Srta. *López met Prof. *Weber.", "*John *Smith Sr. The firm grew. The end, *Smith said.",
              "Mrs *May came in May. May I go? Ask Mrs *May or *Julia *May.", "*Jean-*Pierre *Martin est venu. Le *Martin d'hier.",
              "*Anna J. *Meyer, dann *Meyer allein.", "*Иван *Петров пришёл.", "Paul came, and The Times too. 5 M. Euro in Rom."]
    rows = [(i, text.replace("*", "")) for i, text in enumerate(marked)]
    got = {r.doc_id: r.safe_text for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    for i, text in enumerate(marked):
        form = re.sub(r"\\\*[\w]+", lambda _: r"(\w+)", re.escape(text).replace("J\\.", r"[A-Z]\."))
        found, names = re.fullmatch(form, got[i]), re.findall(r"\*(\w+)", text)
        assert found and not set(found.groups()) & set(names), (text, got[i])
    assert re.search(r"\w+lina \w+lina$", got[3].rstrip(".")) and re.match(r"\w+ron \w+ron Sr", got[2])


def test_long_texts_full_of_passages_take_linear_time(spark):
    # 100,000 hits apart from each other in a text of over 1 MB
    text = "alpha beta gamma x " * 100_000
    benchmark = spark.createDataFrame([("b", "Alpha beta gamma")], "item_id string, text string")
    found = decontaminate.find_benchmark_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), benchmark)
    started = time.monotonic()
    row = found.select(F.size("spans").alias("n"), decontaminate.n_hit(F.col("spans")).alias("hit"), F.col("spans")[99_999].alias("last")).first()
    assert (row.n, row.hit, tuple(row.last)) == (100_000, 300_000, (399_996, 399_999)) and time.monotonic() - started < 20


def test_common_lines_of_rows_without_id(spark):
    notice, other = "All rights reserved by us", "Another line that is long"
    rows = [(None, f"{notice}\n{i}") for i in range(5)] + [(None, f"{other}\n{i}") for i in range(5)] + [(1, notice), (2, f"{notice}\nb"), (3, other)]
    got = line_dedup.drop_common_lines(frame(spark, rows)).collect()
    kept = sorted((r.doc_id or 0, r.kept_text) for r in got)
    # the rows without id count as one document, so only the first line is in three
    assert kept == sorted([(0, str(i)) for i in range(5)] + [(0, f"{other}\n{i}") for i in range(5)] + [(1, ""), (2, f"{notice}\nb"), (3, other)])


def test_lexicon_is_learned_and_sees_through_disguise(spark):
    draw = random.Random(3)
    rows = [(f"{prose(i, 30)} {'wretch' if i % 4 == 0 else ''} {prose(i + 999, draw.randrange(60))}", int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    assert toxicity.fold("wretch").strip() in lexicon.terms
    docs = frame(spark, ODD + [(60, "you wr3tсh"), (61, prose(5000, 50))])  # with a digit and a Cyrillic letter
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert got[60] > 0.5 > got[61] and 0 <= got[2] < 0.5
    excused = toxicity.Lexicon({"wretch": 5.0}, ("poor wretch",)).automaton()
    assert toxicity.hits(toxicity.fold("poor wretch"), excused) == [] and toxicity.hits(toxicity.fold("a wretch"), excused)


def test_stems_count_only_where_several_words_share_them(spark):
    """Toxic texts hold two words with a stem that every other clean text has once."""
    endings = [a + b for a in "ba ke li mo nu".split() for b in "rt sp tz vl zz".split()]

    def text(i: int) -> str:
        draw = random.Random(i)
        stems = [f"gromph{ending}" for ending in draw.sample(endings, 2 if i % 4 == 0 else i % 2)]
        return " ".join(f"{prose(i + at, 12)} {word}" for at, word in enumerate(stems + [""]))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(600)], "text string, toxic int"))
    assert any("gromph".startswith(stem) or stem.startswith("gromph") for stem in lexicon.stems)
    unseen = range(1000, 1080)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, [(i, text(i)) for i in unseen]), lexicon).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in unseen)
    found = toxicity.Lexicon({}, stems={"gromph": 2.0}).automaton()
    assert toxicity.hits(toxicity.fold("gromphed gromphed"), found) == []
    assert len(toxicity.hits(toxicity.fold("gromphed, gromphs"), found)) == 2


def test_upper_limit_is_the_exact_binomial_bound():
    # with no rejection among n, the limit solves (1 - p)^n = error
    assert quality.upper_limit(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-9)
    assert quality.upper_limit(3, 3, 0.05) == 1.0 and quality.upper_limit(5, 100, 0.05) > 0.05


def test_large_inputs_take_no_time_per_pair():
    began = time.monotonic()
    assert 0.01 < quality.upper_limit(100_000, 10_000_000, 0.05) < 0.0101
    lexicon = toxicity.Lexicon({"wretch": 5.0}, ("poor wretch", "wretch of")).automaton()
    text = toxicity.fold("a wretch is a poor wretch, wretch of old " * 25_000)  # 1 MB
    assert len(toxicity.hits(text, lexicon)) == 25_000 and time.monotonic() - began < 15


def test_cutoffs_follow_the_labels(spark):
    rows = [(i, prose(i, 60) + (" ### $$$ %%%" * 20 if i % 10 == 0 else "")) for i in range(1500)]
    docs = frame(spark, rows).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(1500)] + [(None, 1), (3, None)], "doc_id long, quality int")
    measured = quality.measure(docs.withColumn("text", F.regexp_replace("text", " ### ", F.lit(" ###")))).cache()
    cutoffs = quality.choose_cutoffs(measured, labels)
    verdicts = Counter((r.doc_id % 10 == 0, r.kept) for r in quality.judge(measured, cutoffs).collect())
    assert verdicts[False, True] == 1350 and verdicts[True, False] == 150


def test_rules_together_keep_the_limit_of_lost_good_documents(spark):
    # each of two rules alone would lose 0.7 % of the good documents, and not the same ones
    kinds = [(19_720, 1, 0, 0), (140, 1, 60, 0), (140, 1, 0, 60), (3000, 0, 60, 0), (3000, 0, 0, 60)]
    rows = [(good, symbols, repeats) for n, good, symbols, repeats in kinds for _ in range(n)]
    docs = spark.createDataFrame([(i, "en", 100, 500, s, 0, r, False, q) for i, (q, s, r) in enumerate(rows)],
                                 "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, quality int")
    cutoffs = quality.choose_cutoffs(docs.drop("quality"), docs.select("doc_id", "quality"))
    lost = quality.judge(docs, cutoffs).where("quality = 1 and not kept").count()
    assert cutoffs and lost <= 200


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = ODD + [(i, prose(i, 10 + 37 * (i % 50)) + " É<|endoftext|>\u00a0it's\x1c x") for i in range(100, 200)] + [(300, prose(1, 9000))]
    plain = Tokenizer.from_file(path)
    expected = Counter((i, bytes(np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4"))) for i, t in rows)
    pieces, windows = defaultdict(list), defaultdict(list)
    got = packing.pack(frame(spark, rows).where("doc_id >= 100"), path, block_tokens=20_000).collect()
    for r in got:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        windows[r.sequence_id].append((r.offset, r.length))
    assert all(expected[i, b"".join(x for _, x in sorted(parts))] == 1 for i, parts in pieces.items()) and len(pieces) == 101
    for parts in windows.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
        assert 2048 - ends[-1] <= 20 or ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(frame(spark, ODD), path).where("start = 0").count() == len(ODD)


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([7, 6, 3, 4], 10) == [[0, 2], [1, 3]]


def test_line_query_matches_brute_force(spark, root):
    folder = os.path.join(root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    last = {k: max(x for x in ids if x is not None) for k, ids in holders.items() if len(ids) >= 3}
    expected = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), i) == i]
        expected[i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, queries.documents_without_common_lines(spark, folder).collect())) == expected


def test_packing_query_checksums(spark, root):
    got = queries.packed_documents(spark, os.path.join(root, "sf0.001")).orderBy("doc_id", "start").first()
    text = spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet")).where(f"doc_id = {got.doc_id}").first().text
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(text, add_special_tokens=False).ids + [1]
    assert got.ids_crc32 == zlib.crc32(np.array(ids[:got.length], "<u4").tobytes()) and got.doc_tokens == len(ids)


def test_texts_differ_in_no_more_slots_than_runs():
    """The bound that rules out pairs before their texts are compared never rules out a similar one."""
    words = [f"w{i}" for i in range(400)]
    for edited in (0, 1, 5, 40, 200):
        a, b = near_dup.kmers(" ".join(words)), near_dup.kmers(" ".join(words[:edited] + ["new"] * edited + words[2 * edited:]))
        differ = near_dup.odd_slots(a) ^ near_dup.odd_slots(b)
        assert sum(int(x).bit_count() for x in differ.view("uint64")) <= len(set(a.tolist()) ^ set(b.tolist()))
