import os
import random
from collections import Counter

import corpus_pipeline


def test_documents_stay_when_none_has_a_language_label(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "word_pieces", lambda: ["▁", "a", "b"])
    docs = spark.createDataFrame([(1, "a b", None), (2, "12 -", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_pipeline_over_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    assert 0.5 * docs.count() < done.count() < 1.5 * docs.count()
    assert done.where("token_ids is null or size(token_ids) = 0").count() == 0


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    rnd = random.Random(1)
    prose = lambda: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(200))
    one, two, three = prose(), prose(), prose()
    rows = [(1, one), (2, one), (2, two), (3, two + " more"), (4, three), (5, None), (6, "12 34"), (None, three + " end")]
    columns = "doc_id long, text string, lang string, source string, score string, `a.b` long"
    table = spark.createDataFrame([(i, t, "en", "s", "own", n) for n, (i, t) in enumerate(rows)], columns)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == table.columns and {r.score for r in docs.collect()} == {"own"}
        kept.append(Counter(r["a.b"] for r in docs.collect()))
    assert kept == [Counter([0, 1, 2, 3, 4, 7]), Counter([0, 2, 3, 4, 7]), Counter([0, 2, 4]), Counter([0, 2, 4])]
    (tmp_path / "none").mkdir()
    table.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
