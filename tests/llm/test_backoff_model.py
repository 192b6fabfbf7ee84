"""Scores of the word model against the same formulas on plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.backoff_model import score_texts

SCHEMA = "doc_id long, text string, train boolean, block string"
SPACES = " \t\n\x0b\f\r"


def words(text):
    for c in SPACES:
        text = (text or "").replace(c, " ")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w] + [None]


def expected(rows, share):
    counts, after = Counter(), defaultdict(Counter)
    for _, text, train, _ in rows:
        if train is not False:
            counts.update(words(text))
            for a, b in zip(["", *words(text)], words(text)):
                after[a][b] += 1
    total = sum(counts.values())
    states = {w for w, n in counts.items() if w is not None and n >= share * total} | {""}
    result = Counter()
    for doc_id, text, *_ in rows:
        base = score = 0.0
        state = ""
        for w in words(text):
            p = (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))
            base += math.log10(p)
            if state in states and after[state]:
                seen, kinds = sum(after[state].values()), len(after[state])
                p = (after[state][w] + kinds * p) / (seen + kinds)
            score += math.log10(p)
            state = w
        result[doc_id, len(words(text)), sum(counts[w] > 0 for w in words(text)), total, round(base, 6), round(score, 6)] += 1
    return result


@pytest.mark.parametrize("share", [0.0005, 0.05])
def test_scores_equal_the_formulas(spark, share):
    draw = random.Random(3)
    vocabulary = ["The", "the", "a", "É", "é", "x\xa0y", "\x1c", *(f"word{i}" for i in range(40))]
    rows = [(i, draw.choice(SPACES).join(draw.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=draw.randint(0, 60))), i % 4 != 1, "x")
            for i in range(150)]
    rows += [(500, None, True, "x"), (501, "", False, "x"), (502, "never seen", False, "x"), (503, "the a " * 20_000, True, "x"), (7, "the", None, "x"), (7, "the", None, "x")]
    got = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("train"), share, block_bytes=2000).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6), round(r["score"], 6)) for r in got) == expected(rows, share)


def test_next_words_share_all_probability(spark):
    """After a state, the probabilities of all known words and one unknown word add up to 1."""
    train = [(i, t, True, "") for i, t in enumerate(("a b", "a c", "a b c", "b a"))]
    ask = [(10 + i, f"a {w}".strip(), False, "") for i, w in enumerate(("a", "b", "c", "zzz"))] + [(20, "a", False, "")]
    got = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(train + ask, SCHEMA), F.col("train"), 0.01).collect()}
    plain = expected(train + ask, 0.01)
    assert {(k[0], k[5]) for k in plain} == {(i, round(r["score"], 6)) for i, r in got.items()}


def test_rare_words_have_arcs_of_their_own(spark):
    """However large the corpus, a word seen twice still tells which word follows it."""
    rows = [(0, "the " * 9000, True, ""), (1, "rare pair", True, ""), (2, "rare pair", True, ""), (3, "pair", True, ""),
            (10, "rare pair", False, ""), (11, "pair rare", False, "")]
    got = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("train")).collect()
    assert {(r["doc_id"], round(r["score"], 6)) for r in got} == {(k[0], k[5]) for k in expected(rows, 0)}


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("train")).collect() == []
