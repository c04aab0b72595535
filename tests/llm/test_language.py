import numpy as np

from quiver.llm import language
from quiver.llm.language import WINDOW, drop_unknown_languages, fit_languages, predict_languages, windows_of
from quiver.llm.queries import document_languages
from quiver.sources.collections import read_table
from tests.llm.rows import ODD, by_id, documents


def test_held_out_accuracy(spark, tables):
    known = {r["doc_id"]: r["lang"] for r in read_table(spark, tables, "documents").where("lang is not null").collect()}
    held = [r for r in document_languages(spark, tables).collect() if r["held_out"] and r["lang_pred"] != "und" and r["doc_id"] in known]
    assert len(held) > 100
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in held]) > 0.95


def test_odd_rows(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)] * 20
    network = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = documents(spark, [*ODD, "12 34 ...", "½ ② _"])
    found = by_id(predict_languages(docs, network).select("row.doc_id", "lang_pred", "score"))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {0, 1, 2, len(ODD), len(ODD) + 1}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert predict_languages(docs.limit(0), network).count() == 0
    assert predict_languages(docs, fit_languages(docs.selectExpr("text", "row as lang"))).count() == len(ODD) + 2


def test_copies_of_a_text_are_learnt_once(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda windows, labels, languages: len(windows))
    rows = [("the cat", "en")] * 300 + [(f"the dog {i}", "en") for i in range(3)]
    assert fit_languages(spark.createDataFrame(rows, "text string, lang string"), texts=5) == 4


def test_windows_cover_whole_texts():
    windows, counts = windows_of([b"", b"A" * WINDOW, b"b" * (WINDOW + 1)])
    assert counts.tolist() == [1, 1, 2] and np.count_nonzero(windows) == 2 * WINDOW + 1


def test_clean_documents_stay_in_several_languages_or_without_labels(spark):
    parts = {"en": "the cat and the dog ", "de": "der hund und die katze ", "fr": "le chat et le chien "}
    rows = [(part * 20 + str(i), lang) for lang, part in parts.items() for i in range(40)]
    docs = documents(spark, ["".join(part * 60 for part in parts.values()), "12 34 ...", None, "the cat"])
    network = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert by_id(predict_languages(docs, network).select("row.doc_id", "score"))[0]["score"] < 0.5
    for known in (network, None):
        kept = drop_unknown_languages(docs, known)
        assert kept.columns == docs.columns and sorted(by_id(kept)) == [0, 3]
