"""Stages of the corpus pipeline on small made-up documents."""

import random

import pytest

from envmart.llm.storage import stored

pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = ("doc_id long, text string, lang string, source string, score string, size string, target string, leaks string, "
          "spans string, _key string, known_share string, taken string")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = "which of these rivers is the longest one on the whole continent"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(60)) for _ in range(30)]
    texts += [texts[0], texts[1] + " more", "1234 5678", None, "", "she asked which of these rivers is the longest one on the whole continent today"]
    return spark.createDataFrame([(k, t, "en", "st"[k % 2], *[f"own {k}"] * 8) for k, t in enumerate(texts)], SCHEMA)


def test_stages_before_the_last_return_the_documents_columns(spark, docs, root):
    before = {r["doc_id"]: tuple(r) for r in docs.collect()}
    left = []
    for name, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        rows = docs.collect()
        assert all(tuple(r) == before[r["doc_id"]] for r in rows), name
        left.append({r["doc_id"] for r in rows})
    clean = set(range(30))
    assert left[0] == clean | {30, 31, 35} and left[1] == clean | {35} and left[2] == clean


def test_stages_take_an_empty_table(spark, docs, root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0


def test_language_stage_drops_unknown_scripts(spark):
    # Sentences made up for this test.
    rows = [
        (1, "the cat sat on the mat with the dog", "en"), (2, "кошка сидит на полу", "ru"),
        (3, "แมวนั่งอยู่บนเสื่อ", None), (4, "고양이가 매트 위에 앉았다", None), (5, "the word แมว means cat", None),
        (6, "ｔｈｅ ｃａｔ", None), (7, "12 3", None), (8, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5, 6}
