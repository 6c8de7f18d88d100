"""Language models on made-up languages: held-out accuracy, exact chances and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import language as L

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "ung", "über", "tz"], "cc": ["eau", "oix", "é", "que"]}


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        rows.append((i, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(20)).title(), lang))
    return rows


def test_held_out_texts(spark):
    rows = made_up(400, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = L.fit(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in L.identify(docs, models).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 and got[i].known for i, _, lang in rows[200:])
    other = spark.createDataFrame([(1, "Жили были дед да баба ели кашу")], "doc_id long, text string")
    assert not L.identify(other, models).first().known


def test_chances_of_all_next_letters_add_up():
    model = L._join(["aa"], [L.fit_one(pa.array(["kalo mitu kaka lolo mimi", "tutu kalo"]))])
    letters = "kalomitu "

    def chance(context, letter):
        codes = np.array([ord(c) for c in context + letter], dtype=np.uint64)
        return float(np.exp(-model._cost(codes, np.array([0]))[0, 0]))

    for context in ("kal", "o m", "zzz"):
        seen = sum(chance(context, letter) for letter in letters)
        assert seen + (L.ALPHABET - len(letters)) * chance(context, "q") == pytest.approx(1)


def test_odd_rows(spark):
    docs = spark.createDataFrame(made_up(60, 2) + [(None, None, None), (100, "", "aa"), (101, "12 ?!", None),
                                                   (102, "kalo " * 500_000, None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in L.identify(docs, L.fit(docs)).collect()}
    assert [got[i].lang_pred for i in (None, 100, 101, 102)] == ["und", "und", "und", "aa"]
    assert got[101].score == 0 and not got[101].known
    none = L.fit(docs.limit(0))
    assert none is None and {r.lang_pred for r in L.identify(docs, none).collect()} == {"und"}
