"""Quality figures against a plain recount."""

import random
import re
from collections import Counter

from tidemark.llm.quality_rules import quality_rules

SCHEMA = "doc_id long, text string, n_words string"


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_figures_match_a_recount(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "é", "x#", "\x1cy", "😀", "Löwe", "$$"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(rng.randrange(60)))
             for _ in range(150)]
    texts += [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "a a a a a a", "same line\nsame line\nsame line", "w " * 30_000, texts[0]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None)]
    got = quality_rules(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "n_words", "quality"]
    for r in got.collect():
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == brute(r.text), r.text
        assert not (q.base_failed and q.kept)


def test_verdict_and_empty_table(spark):
    prose = " ".join(f"{w} the harbour of {w}ton was quiet" for w in ("red", "blue", "green", "white", "black", "grey", "pink", "brown"))
    rows = [(1, prose, ""), (2, " ".join(f"word{i}###" for i in range(60)), ""), (3, " ".join("abcdefghijklmnop"), "")]
    assert {r.doc_id: r.quality.kept for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()} == {1: True, 2: False, 3: False}
    assert quality_rules(spark.createDataFrame([], SCHEMA)).collect() == []
