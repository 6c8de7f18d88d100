"""Pseudonyms keep formats, link equal values and keep different ones apart. All values are made up."""

import re

import pytest
from pyspark.sql import functions as F

from lotlens.llm import pseudonyms as P


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def changed(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = P.pseudonymise(docs, key, count_col="n").orderBy("doc_id").collect()
    return [r.text for r in rows], [r.n for r in rows]


def shape(text):
    return re.sub("[a-z]", "a", re.sub(r"\d", "9", text))


@pytest.mark.parametrize("value", [
    "4111 1111 1111 1111", "4111-1111-1111-1111", "378282246310005", "+1 (017) 555-7713", "(017) 555-7713",
    "017-555-7713", "+49 30 1234567", "2024-02-29", "31/12/1999", "24.12.2010", "123-45-6789",
    "ann.lee7@mail.example.com", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"])
def test_format_stays_and_value_goes(spark, value):
    (text, other), counts = changed(spark, [f"Say ({value}), or {value}.", "plain"])
    new = text[5:5 + len(value)]
    assert new != value and text == f"Say ({new}), or {new}." and shape(new) == shape(value)
    assert counts == [2, 0] and other == "plain"
    assert changed(spark, [value], "other key")[0][0] != new


def test_spellings_of_a_number_stay_linked(spark):
    texts, _ = changed(spark, ["4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-7713", "017-555-7713",
                               "Ann.Lee@example.com", "ann.lee@example.com", "10.0.0.1", "see 10.0.0.1!"])
    digits = [re.sub(r"\D", "", t) for t in texts]
    assert digits[0] == digits[1] and luhn(digits[0]) and digits[2] == "1" + digits[3]
    assert texts[4] == texts[5] and texts[7] == f"see {texts[6]}!"
    assert all(int(octet) < 256 for octet in texts[6].split("."))


def test_numbers_next_to_each_other_are_told_apart(spark):
    card, phone = "4111 1111 1111 1111", "+1 (555) 555-5657"
    texts = [card, card.replace(" ", ""), phone, "4111111111111111 12/27", f"{card} 123", "2 4111111111111111",
             f"{phone} {card}", f"2027 {card} {card}", f"{card} 123-45-6789", "+49 30 1234567 2024-05-01", "3056 930902 5904"]
    (spaced, solid, other, *got), counts = changed(spark, texts)
    assert spaced != card and other != phone and solid == spaced.replace(" ", "")
    assert got[:5] == [f"{solid} 12/27", f"{spaced} 123", f"2 {solid}", f"{other} {spaced}", f"2027 {spaced} {spaced}"]
    assert got[5].startswith(f"{spaced} ") and "123-45-6789" not in got[5] and "2024-05-01" not in got[6]
    assert got[7] != texts[-1] and luhn(got[7])
    assert counts == [1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 1]


def test_dates_with_the_month_first(spark):
    texts = [f"{month:02}/{day}/1990" for month in range(1, 13) for day in range(13, 29)]
    got, counts = changed(spark, texts)
    assert counts == [1] * len(texts) and len(set(got)) == len(texts)
    assert all(re.fullmatch(r"(0[1-9]|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}", text) for text in got)
    assert changed(spark, ["02/30/1990", "13/13/1990"])[1] == [0, 0]


def test_invalid_and_harmless_values_stay(spark):
    texts = ["4111111111111112", "2024-02-30", "999.1.1.1", "License 2.0, CC BY-NC 4.0.", "1234", "a@b", "x" * 500,
             None, "", "1.2.3.4.5"]
    assert changed(spark, texts) == (texts, [0] * len(texts))


def test_networks_are_permutations(spark):
    numbers = spark.range(12 * 35).select(P.permute_number(F.col("id"), "k", (12, 35)).alias("v"))
    assert sorted(r.v for r in numbers.collect()) == list(range(12 * 35))
    texts = spark.range(1000).select(P.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("v"))
    assert sorted(r.v for r in texts.collect()) == [f"{i:03}" for i in range(1000)]


def test_odd_rows_and_very_long_text(spark):
    long = "!-" * 400_000 + " 4111111111111111 " + "a.a@" * 50_000 + "a@a" + ".a" * 50_000
    docs = spark.createDataFrame([(1, long, "x"), (1, long, "x"), (None, None, None)],
                                 "doc_id long, text string, old string")
    got = P.pseudonymise(docs, "k")
    assert got.columns == docs.columns
    rows = got.collect()
    assert len(rows) == 3 and rows[0].text == rows[1].text != long and len(rows[0].text) == len(long)
    assert P.pseudonymise(docs.limit(0), "k").count() == 0
