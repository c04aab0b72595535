"""The insults in these tests are made up or mild, and serve only the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quiver.llm.queries import toxicity_scores
from quiver.llm.toxicity import FUZZY_LENGTH, FuzzyLexicon, TextScorer, ToxicityModel, distinct_words, fit_toxicity, score_toxicity
from quiver.sources.collections import read_table
from tests.llm.rows import ODD, documents, prose

TERMS = {"blarg": 3.0, "blargs": 2.0, "zorkmid": 2.5, "fop": 2.0}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


LEXICON = FuzzyLexicon(TERMS)


@given(st.text(alphabet="blargszokmidfp", max_size=9) | st.sampled_from(["blarg", "blrg", "blaargs", "zorkmd", "zorrkmid", "fop", "fp", "xblarg", ""]))
def test_automaton_equals_edit_distance(word):
    near = [(distance(word, t), -w, t) for t, w in TERMS.items() if distance(word, t) <= (len(t) >= FUZZY_LENGTH)]
    assert LEXICON.find(word) == ((min(near)[2], min(near)[0]) if near else None)


def test_quotation_counts_apart():
    scorer = TextScorer(ToxicityModel(TERMS))
    abuse, quoted, misspelt, *_ = scorer.features(b"You blarg! She said \"what a zorkmid\" to him. Blrg")
    assert min(abuse, quoted, misspelt) > 0
    assert scorer.features(b"nothing here")[:4] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("text", "is_quoted"),
    [
        ("“Hello.” You are a blarg. “Bye.”", False),
        ('"Hello." You are a blarg. "Bye."', False),
        ("He shouted “you are a blarg” and left", True),
        ("„Du blarg“ rief er", True),
        ("«blarg» et »blarg«", True),
        ("a stray “ mark, then “hello” and blarg", False),
        ("I said you are a blarg", False),
        ("she said you are a blarg", True),
        ("j'ai dit blarg", False),
    ],
)
def test_only_words_between_paired_marks_or_after_a_report_are_quoted(text, is_quoted):
    abuse, quoted, *_ = TextScorer(ToxicityModel(TERMS)).features(text.encode())
    assert (quoted > 0, abuse > 0) == (is_quoted, not is_quoted)


def test_copies_with_different_labels_count_as_toxic(spark):
    texts = [prose(30, i) + (" you blarg" if i % 2 else "") for i in range(80)]
    docs = documents(spark, texts + texts)
    labels = spark.createDataFrame([(i, i % 2 if i < 80 else 0) for i in range(160)], "doc_id bigint, toxic int")
    assert "blarg" in fit_toxicity(docs, labels).terms


@pytest.mark.parametrize("text", ["_blarg_", "l’blarg", "so–blarg—then", "blarg…", "cafe\u0301 blarg", "__you_blarg__"])
def test_hits_count_whatever_marks_join_them(text):
    assert TextScorer(ToxicityModel(TERMS)).features(text.encode())[0] > 0


def test_accents_are_part_of_words():
    scorer = TextScorer(ToxicityModel({"crétin": 3.0}))
    assert scorer.features("un cre\u0301tin".encode()) == scorer.features("un crétin".encode()) != [0, 0, 0, 0, 1]
    assert distinct_words("“हिन्दी” l’été".encode()) == {"हिन्दी", "l", "été"}


def test_held_out_accuracy(spark, tables):
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, tables.replace("sf0.01", "sf0.1"), "labels").collect()}
    held = [r for r in toxicity_scores(spark, tables.replace("sf0.01", "sf0.1")).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    toxic = [r["predicted"] for r in held if labels[r["doc_id"]]]
    clean = [r["predicted"] for r in held if not labels[r["doc_id"]]]
    assert sum(toxic) / len(toxic) > 0.9 and sum(clean) / len(clean) < 0.02


def test_odd_rows(spark):
    texts = [prose(30, i) + (" you blarg" if i % 2 else "") for i in range(80)]
    docs = documents(spark, [*ODD, *texts])
    labels = spark.createDataFrame([(len(ODD) + i, i % 2) for i in range(80)] + [(0, 1), (1, None), (999, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    assert "blarg" in model.terms
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).select("row.doc_id", "score").collect()}
    assert len(scores) == len(ODD) + 80 and scores[len(ODD) + 1] > 0.7 > scores[len(ODD)] and scores[0] < 0.5
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("score > 0.5").count() == 0
