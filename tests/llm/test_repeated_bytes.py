"""Removal of repeated byte strings against a brute-force search over all windows."""

import collections
import hashlib
import random

import pytest

from tidemark.llm import repeated_bytes
from tidemark.llm.repeated_bytes import remove_repeated_bytes

SCHEMA = "doc_id long, text string, text_key string"


def brute(rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    seen = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, *_), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [noise(n) for n in (150, 190, 199, 200, 201, 260, 700)]
    texts = [noise(rng.randrange(300)) + rng.choice(shared) + noise(rng.randrange(300)) for _ in range(40)]
    texts += [noise(50) + shared[6][100:450] + noise(9) + shared[6][300:], "ab" * 400, "z" * 200, "z" * 201, None, "", "short", "short"]
    texts += [shared[5], shared[5], noise(900), texts[0]]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(None, shared[4], None)]


@pytest.mark.parametrize("group_places", [20_000, 2])
def test_matches_brute_force(spark, rows, group_places):
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), group_places=group_places)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows, 200)


def test_places_of_a_common_footer_are_dealt_over_groups(spark, monkeypatch):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    footer = noise(400)
    rows = [(i, noise(250) + footer, "") for i in range(300)]
    whole = repeated_bytes._repeated_windows

    def bounded(length):
        compare = whole(length)

        def checked(table, elsewhere):
            places = sum(len(x.as_py()) // 8 for x in table["sizes"])
            if places > 150:
                raise ValueError(f"{places} places in one task")
            return compare(table, elsewhere)
        return checked

    monkeypatch.setattr(repeated_bytes, "_repeated_windows", bounded)
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), group_places=10)
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows, 200)


def test_texts_longer_than_a_block(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh", k=2_500_000))
    rows = [(1, long, ""), (2, "x" + long[1_048_400:1_048_900] + "y", "")]
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), with_text=True).collect()}
    assert bytes(got[2].kept) == b"xy" and got[1].n_removed == 500 and got[1].n_spans == 1


def test_short_patterns_are_sent_once(spark, monkeypatch):
    rows = [(1, "a" * 2_000_000, ""), (2, "kept" + "-=" * 50_000, ""), (3, "b" * 200, ""), (4, "c" * 199 + "d", ""), (5, "e" * 201, "")]
    surroundings = repeated_bytes._surroundings

    def measured(parts, length):
        cut = surroundings(parts, length)

        def checked(batches):
            for batch in cut(batches):
                if len(batch["bytes"][0].as_py()) > 2_200_000:
                    raise ValueError("more bytes than the texts have")
                yield batch
        return checked
    monkeypatch.setattr(repeated_bytes, "_surroundings", measured)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2_000_000, 2_000_000, 1), 2: (100_004, 100_000, 1), 3: (200, 0, 0), 4: (200, 0, 0), 5: (201, 201, 1)}


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_bytes(spark.createDataFrame([], SCHEMA), length=100)
