"""The corpus pipeline end to end on a small made-up corpus."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [a + b for a in "ba ke li mo nu".split() for b in "ra se ti vo zu".split()]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def test_each_stage_does_its_part_and_clean_documents_stay(spark, tmp_path):
    notice, item = "This notice stands on every page of the site", prose(1, 30)
    # one made-up word stands for toxic text
    docs = {i: f"{prose(1000 + i, 40)} {'wretch ' * (i % 4 == 0)}{prose(3000 + i, 40)}" for i in range(400)}
    docs |= {501: docs[1] + " more", 502: f"{prose(5, 60)}\n{notice}", 503: f"{prose(6, 60)}\n{notice}", 504: f"{prose(7, 60)}\n{notice}",
             505: f"{prose(8, 50)} {item} {prose(9, 50)}", 506: None, 507: ""}
    rows = [(i, text, "en", "s", len(text or ""), 7) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenizer, back = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect():
        back.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    texts = {i: tokenizer.decode(ids[:-1]).replace(" ", "").replace("</w>", " ").strip() for i, ids in back.items()}
    assert not set(range(0, 400, 4)) & set(texts)
    clean = {i for i in range(2, 400) if i % 4}
    assert clean <= set(texts) and all(texts[i] == docs[i] for i in clean)
    assert len({1, 501} & set(texts)) == 1
    assert [notice.lower() in texts[i] for i in (502, 503, 504)] == [False, False, True]
    assert texts[505] == f"{prose(8, 50)} {prose(9, 50)}"


def test_stages_keep_columns_and_take_empty_tables(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").withColumn("n_lines", F.lit("own")).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns and stage(spark, docs, folder).count() == 0
