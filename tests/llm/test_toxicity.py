"""Toxicity grades on made-up texts: held-out accuracy, ordered thresholds and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import toxicity

WORDS = ["river", "stone", "walk", "green", "house", "bread", "paper", "window", "quiet", "table"]
#: Made-up stems; the more of the second kind, the worse the text is graded.
MILD, HARSH = "grumblo", "zorknak"


def made_up(n, seed):
    rng = random.Random(seed)
    texts, grades = [], []
    for _ in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 200))
        grade = rng.choice([0, 0, 0, 1, 2])
        if grade:
            for _ in range(3):
                stem = MILD if grade == 1 else HARSH
                words.insert(rng.randrange(len(words)), stem + rng.choice(["s", "ing", "ed", ""]))
        texts.append(" ".join(words).capitalize())
        grades.append(grade)
    return texts, grades


def test_held_out_grades(spark):
    texts, grades = made_up(900, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 600],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = range(600, 900)
    assert np.mean([round(got[i].severity) == grades[i] for i in held]) > 0.97
    assert np.mean([got[i].toxic == (grades[i] > 0) for i in held]) > 0.99


def test_thresholds_are_ordered_and_share_weights():
    texts, grades = made_up(500, 4)
    model = toxicity.fit(pa.array(texts), np.array(grades))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    assert len(model.weights) == len(model.features) < 60
    mild, harsh = model.expected(pa.array([f"the {MILD}ing stone", f"the {HARSH}ed stone"]))
    assert mild < harsh


def test_driver_gets_the_model_only(spark, monkeypatch):
    texts, grades = made_up(300, 6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(grades)), "doc_id long, toxic int")
    want = toxicity.fit(pa.array(texts), np.array(grades))
    monkeypatch.setattr(toxicity, "fit", lambda *_: pytest.fail("fitted on the driver"))
    got = toxicity.fit_labelled(docs, labels)
    assert got.features.tolist() == want.features.tolist() and got.grades.tolist() == want.grades.tolist()
    assert np.allclose(got.weights, want.weights) and np.allclose(got.thresholds, want.thresholds)


def test_odd_rows(spark):
    texts, grades = made_up(300, 5)
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    odd = [(None, None, None, None), (1000, "", None, None), (0, texts[0], "x", 1.0),
           (1001, "river " * 300_000 + HARSH, "long", 2.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic string, severity double")
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert None in ids and 1000 in ids and 1001 not in ids
    assert ids.count(0) == (0 if grades[0] else 2)


@pytest.mark.parametrize("grades", [[], [(1, 0)], [(1, 1)]])
def test_labels_of_one_grade_or_none(spark, grades):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame(grades, "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert [r.severity for r in got] == [float(grades[0][1]) if grades else 0.0] * 2
