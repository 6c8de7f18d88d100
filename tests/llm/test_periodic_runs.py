"""Runs against a search that tries every period at every place."""

import random
import time

from lotlens.llm.periodic_runs import collapse_runs


def plain_runs(words, min_length=6, min_periods=4):
    """Start, length and smallest period of each run."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_text(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        piece = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
        words += piece * rng.choice((1, 1, 2, 5)) + piece[:rng.randrange(len(piece))]
    return words


def test_random_texts_as_by_trying_all_periods(spark):
    rng = random.Random(8)
    texts = [made_up_text(rng) for _ in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for length, periods in ((6, 4), (2, 2), (5, 3)):
        for row in collapse_runs(docs, min_length=length, min_periods=periods).collect():
            expected = plain_runs(texts[row.doc_id], length, periods)
            assert [tuple(r) for r in row.runs] == expected
            assert row.text == plain_text(texts[row.doc_id], expected)


def test_odd_rows(spark):
    texts = [None, "", " \t\n", "one", "a\x0ba  a\na a a", "a a a a a", "A a A a A a A a", "é é é é é é", "a b " * 4]
    docs = spark.createDataFrame([(None, t, "kept") for t in texts + texts], "doc_id long, text string, found string")
    found = {r.text_was: ([tuple(x) for x in r.runs], r.text, r.found) for r in
             collapse_runs(docs.withColumn("text_was", docs.text)).collect()}
    assert found == {None: ([], None, "kept"), "": ([], "", "kept"), " \t\n": ([], "", "kept"), "one": ([], "one", "kept"),
                     texts[4]: ([(0, 6, 1)], "a", "kept"), "a a a a a": ([], "a a a a a", "kept"),
                     texts[6]: ([(0, 8, 2)], "A a", "kept"), texts[7]: ([(0, 6, 1)], "é", "kept"),
                     texts[8]: ([(0, 8, 2)], "a b", "kept")}
    assert collapse_runs(docs.limit(0)).collect() == []


def test_long_texts_take_time_in_proportion(spark):
    begin = time.time()
    texts = ["a " * 300_000, "x y z " * 100_000, "".join(f"w{i % 50_000} " for i in range(300_000))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(tuple(r.runs[0]) for r in collapse_runs(docs).collect()) == \
        [(0, 300_000, 1), (0, 300_000, 3), (0, 300_000, 50_000)]
    assert time.time() - begin < 120
