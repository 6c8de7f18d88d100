"""Removed passages against a search through all earlier windows."""

import random

from lotlens.llm.repeated_passages import SuffixAutomaton, remove_repeats


def plain(texts, min_words):
    """Kept words of each text, by comparing every window with all before it."""
    seen, out = set(), {}
    for row, text in texts:
        words = (text or "").encode().split()
        dropped = set()
        for i in range(len(words) - min_words + 1):
            window = tuple(words[i:i + min_words])
            if window in seen:
                dropped.update(range(i, i + min_words))
            seen.add(window)
        out[row] = (b" ".join(w for i, w in enumerate(words) if i not in dropped).decode(), len(words), len(dropped))
    return out


def made_up_texts(rng, count, vocabulary):
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            if texts:
                source = rng.choice(texts).split()
                at = rng.randrange(len(source) + 1)
                begin = rng.randrange(len(words) + 1)
                words[begin:begin] = source[at:at + rng.randrange(40)]
        texts.append(" ".join(words))
    return texts


def result(df):
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in df.collect()}


def test_random_texts_as_by_comparing_all_windows(spark):
    rng = random.Random(5)
    for vocabulary, min_words, shard in ((2, 7, 5000), (400, 20, 5000), (3, 9, 5)):
        texts = list(enumerate(made_up_texts(rng, 150, vocabulary)))
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
        assert result(remove_repeats(docs, min_words, shard_passages=shard)) == plain(texts, min_words)


def test_odd_rows(spark):
    twenty = " ".join(f"a{i}" for i in range(20))
    texts = [(None, f"\t{twenty}\n"), (1, twenty), (2, None), (3, ""), (4, " \x0b \n"), (5, "short"), (6, "short"),
             (7, "same " * 5000), (8, f"é x {twenty} end"), (9, twenty.replace("a19", "A19"))]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, place long, n_words int")
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "place", "n_words", "n_removed"]
    assert result(found) == plain(texts, 20) | {2: (None, 0, 0)}


def test_repeated_rows_count_once(spark):
    text = " ".join(f"a{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_automaton_gives_the_longest_known_stretch():
    rng = random.Random(1)
    known = [[rng.choice("ab") for _ in range(30)] for _ in range(4)]
    automaton = SuffixAutomaton()
    for words in known:
        automaton.add(words)
    text = [rng.choice("abc") for _ in range(200)]
    stretches = {tuple(w[i:j]) for w in known for i in range(30) for j in range(i, 31)}
    longest = [max(n for n in range(end + 2) if tuple(text[end + 1 - n:end + 1]) in stretches) for end in range(200)]
    assert list(automaton.matches(text)) == longest
