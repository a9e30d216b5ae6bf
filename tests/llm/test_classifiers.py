"""Accuracy on documents that the models never learned from, and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import language, quality, toxicity
from canvass.llm.common import read_table

ODD = [(-1, None), (-2, ""), (-3, "12 !? \n"), (-4, "x " * 100_000), (None, "the")]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.1", "documents"), read_table(spark, f"{data_root}/sf0.1", "labels")


def with_odd(spark, docs):
    extra = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD], docs.schema)
    return docs.union(extra)


def test_language(spark, tables):
    docs = with_odd(spark, tables[0])
    got = language.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got["held_out"] & got["lang"].notna()]
    assert (held["lang"] == held["lang_pred"]).mean() > 0.98 and got["score"].between(0, 1).all()
    assert (got[got["doc_id"].isin([-1, -2, -3])]["lang_pred"] == "und").all()
    nothing = language.predicted_languages(spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string"))
    assert nothing.first()["lang_pred"] == "und"


@pytest.mark.parametrize("target,scored", [("quality", quality.scored_quality), ("toxic", toxicity.scored_toxicity)])
def test_labels(spark, tables, target, scored):
    docs, labels = with_odd(spark, tables[0]), tables[1]
    rows = scored(docs, labels).select("doc_id", "held_out", "score", "predicted").toPandas()
    assert len(rows) == docs.count() and rows["score"].between(0, 1).all()
    held = rows.merge(labels.toPandas(), on="doc_id")
    held = held[held["held_out"]]
    assert (held["predicted"] == held[target]).mean() > 0.96
    assert scored(docs.limit(5), labels.limit(0)).count() == 5 and scored(docs.limit(0), labels).count() == 0


def test_quality_of_a_thinned_sample(spark):
    """Scores stand for the share of good documents, however few examples are taken of the common label."""
    # Made up for the test: two kinds of text, of which 80 and 95 in 100 are labelled good.
    kinds = {"Plain words in a short line.": 0.8, "MANY 12 marks !! ?? 34 " * 9: 0.95}
    rows = [(i, text, int(i // 2 % 100 >= 100 - round(100 * good))) for i in range(12_000) for text, good in [list(kinds.items())[i % 2]]]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = np.array([quality.document_statistics(text) for text in kinds])
    for examples in (100_000, 400):
        model = quality.fit_quality(made.select("doc_id", "text"), made.select("doc_id", "quality"), examples)
        assert np.abs(model.score(texts) - list(kinds.values())).max() < 0.06


def test_rare_words_find_their_toxic_example(spark):
    """A text is compared by all words of the examples, also by those that a single toxic example has."""
    # Made up for the test: each toxic example has a word of its own.
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"{letters[i % 20] * 4}{letters[i // 20] * 4}" if i % 2 else "good plain words", i % 2) for i in range(400)]
    learnt = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(learnt.select("doc_id", "text"), learnt.select("doc_id", "toxic"))
    words = {r["doc_id"]: r["words"] for r in learnt.select("doc_id", toxicity.text_words(F.col("text")).alias("words")).collect()}
    toxic = [int(i) for i, y in zip(model.index.ids, model.index.toxic, strict=True) if y]
    assert len(toxic) > 50
    for i in toxic:
        ((places, cosines),) = model.index.nearest([words[i]], [None])
        assert model.index.ids[places[0]] == i and cosines[0] > 0.999


def test_equal_texts_have_equal_toxicity(spark):
    # Made up for the test: the same few texts under many ids, labelled both ways.
    texts = ["you stupid clown", "a calm walk by the sea", "bread and butter", ""]
    rows = [(i, texts[i % 4], int(i % 4 == 0)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.scored_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).toPandas()
    assert got.groupby(got["doc_id"] % 4)["score"].nunique().tolist() == [1, 1, 1, 1]


@pytest.mark.parametrize("n", [2, 3, 10])
def test_few_labels(spark, n):
    """However few labels there are and wherever chance puts them, scores stay near what the labels say."""
    # Made up for the test: one bad or toxic text among clean ones.
    for first in range(0, 60, 10):
        rows = [(first + i, "vile scum and trash" if i == 0 else f"plain line {i} of a calm text", int(i == 0), int(i > 0)) for i in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
        toxic = toxicity.scored_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).toPandas()
        assert toxic["score"].between(0, 0.7).all()
        good = quality.scored_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).toPandas()
        assert good["score"].between(0, 1).all()
