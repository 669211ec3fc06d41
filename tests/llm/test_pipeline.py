"""The stages of the corpus pipeline on texts made up for the test, with null, empty and repeated rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, ids string"


def made_up_words(name: str, n: int) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = made_up_words("near", 200)
    shared = ". ".join(made_up_words(f"shared{k}x", 12) for k in range(8)) + "."
    item = made_up_words("exam", 40)
    texts = [None, "", " ", near, near, near.replace("near100 ", ""), f"{made_up_words('a', 300)}. {shared}", f"{shared} {made_up_words('b', 300)}.",
             f"{item} {made_up_words('c', 100)}", f"{made_up_words('exam', 13)} {made_up_words('d', 900)}", made_up_words("e", 30)]
    rows = [(k, text, "en", None, len(text or ""), 1, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "A row without an id.", None, None, None, 1, "x")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, made_up_words("exam", 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(frame) -> dict:
    return {r.doc_id: r.text for r in frame.collect()}


def test_one_of_near_copies_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(texts_of(kept)) == {None, 0, 1, 2, 3, 6, 7, 8, 9, 10}


def test_repeated_passages_stay_once(spark, docs, folder):
    clean = docs.where("doc_id is null or doc_id not in (4, 5)")
    given, cut = texts_of(clean), corpus_pipeline.cut_repeated_passages(spark, clean, folder)
    texts = texts_of(cut)
    assert cut.columns == docs.columns and texts.keys() == given.keys()
    assert {k for k in texts if texts[k] != given[k]} == {7} and "shared3x5" not in texts[7] and "b299" in texts[7]
    assert all(r.n_chars == len(r.text) for r in cut.collect() if r.n_chars and r.text)


def test_contaminated_texts_go(spark, docs, folder):
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and set(texts_of(docs)) - set(texts_of(kept)) == {8}


def test_every_text_is_encoded(spark, docs, folder):
    rows = {r.doc_id: r.ids for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert rows.keys() == texts_of(docs).keys() and rows[0] == rows[1] == [] and len(rows[3]) > 200


def test_toxic_texts_go(spark, sf01):
    """On the larger tables: the smaller ones label too few toxic texts to learn all their insults."""
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    given = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = set(texts_of(corpus_pipeline.drop_toxic(spark, given, folder)))
    gone = set(texts_of(given)) - kept
    toxic, clean = ({k for k, v in labels.items() if v == value} for value in (1, 0))
    assert len(gone & toxic) >= 0.9 * len(toxic) and len(gone & clean) <= 0.05 * len(clean)
