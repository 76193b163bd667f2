"""Held-out accuracy of the quality and toxicity scores on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import odd_documents, sentence
from skymart.llm import quality, toxicity


def labelled(spark, bad_text):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        parts = [sentence(rng, 12) for _ in range(rng.randint(2, 8))]
        label = i % 4 == 0
        if label:
            parts.insert(rng.randrange(len(parts)), bad_text(rng))
        rows.append((i, "\n".join(parts), int(label)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def errors(scored):
    return scored.filter((F.col("score") >= 0.5) != (F.col("label") == 1)).count()


def test_quality_finds_the_passage_that_decides(spark):
    docs = labelled(spark, lambda rng: " ".join(sentence(rng, 1).upper() + "!!" for _ in range(70)))
    model = quality.train(docs, docs.filter("doc_id % 3 != 0").select("doc_id", F.col("label").alias("quality")))
    held = docs.filter("doc_id % 3 = 0").withColumn("score", quality.quality_score(F.col("text"), model))
    assert errors(held) <= 4


def test_passages_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["no no no no", "no no", "", "one", "no no no", None, "a b a b a b"]
    together, firsts = quality.encode_passages(texts)
    alone = [quality.encode_passages([text])[0] for text in texts]
    assert firsts.tolist() == list(range(len(texts)))
    np.testing.assert_array_equal(together, np.concatenate(alone))
    assert together[:, 131].tolist() == pytest.approx([1 / 4, 0, 0, 0, 0, 0, 2 / 6])


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, firsts, y = rng.normal(size=(7, 5)), np.array([0, 3]), np.array([1.0, 0.0])
    model = quality.fit(x, firsts, y, epochs=1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    loss = lambda: -np.mean(np.log(np.where(y == 1, (p := model.forward(x, firsts)["p"]), 1 - p)))
    for name, g in quality._gradients(model, x, firsts, y).items():
        at = tuple(0 for _ in model.weights[name].shape)
        start, h = loss(), 1e-6
        model.weights[name][at] += h
        assert (loss() - start) / h == pytest.approx(g[at], abs=1e-4)
        model.weights[name][at] -= h


def test_toxicity_separates_abuse_from_quotation_and_catches_misspelling(spark):
    docs = labelled(spark, lambda rng: f"You {rng.choice(['zwickling', 'quorpface', 'blunzhead'])} go away.")
    model = toxicity.train(docs, docs.filter("doc_id % 3 != 0").select("doc_id", F.col("label").alias("toxic")))
    held = docs.filter("doc_id % 3 = 0").withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    assert errors(held) <= 2
    assert model.score("go away you zwickling") > 0.5 > model.score('the term "zwickling" is old')


def test_trained_toxicity_finds_held_out_misspellings(spark):
    # The abusive words and their misspellings are made up for the test.
    docs = labelled(spark, lambda rng: rng.choice(["zwickling", "quorpface", "blunzhead"]))
    model = toxicity.train(docs, docs.filter("doc_id % 3 != 0").select("doc_id", F.col("label").alias("toxic")))
    misspelled = F.col("text")
    for word, edited in (("zwickling", "zwckling"), ("quorpface", "qorpface"), ("blunzhead", "blonzhead")):
        misspelled = F.replace(misspelled, F.lit(word), F.lit(edited))
    held = docs.filter("doc_id % 3 = 0").withColumn("text", misspelled)
    assert errors(held.withColumn("score", toxicity.toxicity_score(F.col("text"), model))) <= 2
    assert model.score("go away you zwckling") > 0.5 > model.score("go away you wanderer")


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng, terms = random.Random(1), ["abcab", "bacca", "cabbage", "aab"]
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcg", k=rng.randint(0, 8)))
        exact = any(word.startswith(t) for t in terms)
        close = any(len(t) >= toxicity.FUZZY_FROM and distance(word, t) <= 1 for t in terms)
        assert automaton.match(word) == (2 if exact else int(close)), word


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for score in (quality.quality_score(F.col("text"), quality.train(docs, none)), toxicity.toxicity_score(F.col("text"), toxicity.train(docs, none))):
        assert [r[0] for r in docs.select(score).collect()] == pytest.approx([0.5] * 11)
        assert docs.limit(0).select(score).count() == 0
