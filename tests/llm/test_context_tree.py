"""Text scores against a plain context-tree recursion and plain word counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.llm import context_tree as C


def plain_scores(texts, held):
    """Log10 chance and code length by direct recursion over contexts, one bit at a time."""
    def sequence(text):
        return b"\n" * C.DEPTH + b" ".join((text or "").lower().encode().split()) + b"\n"

    counts = Counter()
    for i, text in texts.items():
        if not held(i):
            s = sequence(text)
            for p in range(C.DEPTH, len(s)):
                for turn in range(8):
                    for d in range(C.DEPTH + 1):
                        counts[s[p - d:p], 1 << turn | s[p] >> 8 - turn, s[p] >> 7 - turn & 1] += 1
    nodes = {(c, n) for c, n, _ in counts}
    children = {}
    for c, n in nodes:
        if c:
            children.setdefault((c[1:], n), []).append((c, n))

    def estimate(node):
        a, b = counts[*node, 0], counts[*node, 1]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    memo = {}

    def weighted(node):
        if node not in memo:
            memo[node] = estimate(node)
            if len(node[0]) < C.DEPTH:
                below = sum(weighted(c) for c in children[node])
                top = max(memo[node], below)
                memo[node] = top + math.log(math.exp(memo[node] - top) + math.exp(below - top)) - math.log(2)
        return memo[node]

    def chance(s, p, turn, d):
        node = (s[p - d:p], 1 << turn | s[p] >> 8 - turn)
        own = (counts[*node, s[p] >> 7 - turn & 1] + .5) / (counts[*node, 0] + counts[*node, 1] + 1)
        deeper = (s[p - d - 1:p], node[1])
        if d == C.DEPTH or deeper not in nodes:
            return own
        stay = math.exp(estimate(node) - math.log(2) - weighted(node))
        return stay * own + (1 - stay) * chance(s, p, turn, d + 1)

    return {i: sum(math.log10(chance(s, p, turn, 0)) for p in range(C.DEPTH, len(s)) for turn in range(8))
            for i, s in ((i, sequence(t)) for i, t in texts.items())}


TEXTS = {0: "The cat sat on the mat.", 1: "the cat  ate\n\nthe rat", 2: "A rat sat on a CAT", 3: "été à la mer",
         4: None, 5: "", 6: " \t\n", 7: "zebra quiz", 8: "the mat", 9: "the mat"}


@pytest.mark.parametrize("fan, block_bytes", [(64, 1 << 24), (64, 20), (2, 20)])
def test_matches_plain_recursion(spark, monkeypatch, fan, block_bytes):
    monkeypatch.setattr(C, "FAN", fan)
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in C.score_texts(docs, F.col("doc_id") % 4 == 2, block_bytes=block_bytes).collect()}
    want = plain_scores(TEXTS, lambda i: i % 4 == 2)
    assert {i: r.score for i, r in got.items()} == {i: pytest.approx(w) for i, w in want.items()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in TEXTS.items()}
    counts = Counter(t for i, ts in tokens.items() if i % 4 != 2 for t in ts)
    for i, r in got.items():
        total = sum(counts.values())
        assert (r.n_tokens, r.n_known) == (len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]))
        assert r.train_tokens == total and r.held_out == (i % 4 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]))


def test_held_out_texts_beat_word_counts(spark):
    """Made-up words whose last letter repeats the first, five letters back."""
    rng = random.Random(4)
    texts = [(i, " ".join(f"{c}tion{c} of" for c in rng.choices("abcdefghjklmpqrs", k=60))) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    held = C.score_texts(docs, F.col("doc_id") % 4 == 0).where("held_out").collect()
    assert len(held) == 20 and all(r.score > r.base_score for r in held)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "a b", 2), (1, "a b", 2)], "doc_id long, text string, score int")
    got = C.score_texts(docs, F.lit(True)).collect()
    assert len(got) == 3 and all(r.train_tokens == r.n_known == 0 for r in got)
    assert {round(r.bits_per_byte, 6) for r in got} == {8.0}
    assert C.score_texts(docs.limit(0), F.lit(False)).count() == 0
    long = spark.createDataFrame([(1, "word " * 700_000), (2, "word word")], "doc_id long, text string")
    got = {r.doc_id: r for r in C.score_texts(long, F.lit(False)).collect()}
    assert got[1].n_tokens == 700_001 and got[1].bits_per_byte < 0.01
