"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import ngram_join
from tidemark.llm.ngram_join import link_sets, ngram_jaccard_components

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    return sorted((r[0], len(s), min(rows[k][0] for k in range(len(rows)) if label[k] == label[i]))
                  for i, (r, s) in enumerate(zip(rows, sets)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    common = [rng.choice(words) for _ in range(30)]
    out = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 120]))] + common * (family % 2)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out += ["", " \t\n", None, "One two", "ONE\x0btwo", "one two three four five", "a b c d e", "A b c d e\n", "x" * 50_000]
    rng.shuffle(out)
    return [(i * 7 % 1009, text, "clash") for i, text in enumerate(out)]


@pytest.mark.parametrize("block_sets", [4000, 3])
def test_components_match_brute_force(spark, rows, block_sets):
    got = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA), block_sets=block_sets, pivots=1)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_no_task_holds_a_whole_family_of_unlinked_pages(spark, monkeypatch):
    template = " ".join(f"t{i}" for i in range(89))
    rows = [(i, f"{template} " + " ".join(f"p{i}w{k}" for k in range(15))) for i in range(150)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 150, 10)]
    whole = ngram_join._join_block

    def bounded(percent):
        join = whole(percent)

        def checked(table):
            if len(table) > 60:
                raise ValueError(f"{len(table)} sets in one task")
            return join(table)
        return checked

    monkeypatch.setattr(ngram_join, "_join_block", bounded)
    got = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), block_sets=20, pivots=1)
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_empty_table_and_null_ids(spark):
    assert ngram_jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "one two three four five six"
    got = ngram_jaccard_components(spark.createDataFrame([(None, text, ""), (4, text, ""), (4, text, ""), (None, None, "")], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == [(4, 2, 4), (4, 2, 4), (None, 0, None), (None, 2, 4)]


def test_only_pairs_with_a_probe_are_linked():
    sets = [np.arange(k, 100, dtype=np.uint64) for k in range(4)]
    assert len(set(link_sets(sets, np.arange(4), np.array([False] * 4), 80))) == 4
    assert len(set(link_sets(sets, np.arange(4), np.array([False, False, True, False]), 80))) == 1


def test_a_common_shingle_alone_makes_no_candidates():
    own = [np.append(np.arange(50) + 100 * k, 9999).astype(np.uint64) for k in range(1, 40)]
    sets = ngram_join.by_rarity([*own, np.delete(own[7], 3)])
    near = [ngram_join.Holders(sets).near(i, np.arange(40), 80).tolist() for i in range(40)]
    assert near == [[]] * 39 + [[7]]
