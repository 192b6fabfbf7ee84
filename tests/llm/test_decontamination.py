"""Benchmark passages against an exact comparison of every window."""

import random
from collections import Counter

from tidemark.llm.decontamination import find_benchmark_passages, remove_contaminated
from tidemark.scratch import Scratch

DOCS, ITEMS = "doc_id long, text string, item_id string, start string", "item_id long, text string, doc_id string"


def brute(docs, items):
    grams = lambda text: [tuple(w[i:i + 5]) for w in [(text or "").lower().split()] for i in range(len(w) - 4)]
    best = {}
    for doc, text, *_ in docs:
        for item, passage, *_ in items:
            b, all_grams = grams(passage), grams(text)
            for s in range(len(all_grams) if b else 0):
                a = all_grams[s:s + len(b)]
                common = sum((Counter(a) & Counter(b)).values())
                best[doc, item] = max(best.get((doc, item), 0), common / (len(a) + len(b) - common))
    return {k for k, v in best.items() if v >= 0.8}


def test_finds_what_a_full_comparison_finds(spark):
    rng = random.Random(4)
    prose = lambda n: [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(900)}é" for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(12, 60))), "clash") for i in range(15)] + [(15, "too short", ""), (16, None, ""), (None, "", "")]
    docs = []
    for i in range(120):
        passage = rng.choice(items[:15])[1].split()
        for _ in range(i % 4):
            passage[rng.randrange(len(passage))] = "changed"
        for _ in range(i % 5 // 2):
            passage.insert(rng.randrange(len(passage)), "added")
        text = prose(rng.randrange(80)) + (passage if i % 3 else []) + prose(rng.randrange(80))
        docs.append((i, " ".join(text).upper() if i % 7 == 1 else "\n ".join(text), "a", "b"))
    docs += [docs[1], (200, None, "", ""), (201, "", "", ""), (202, items[0][1], "", ""), (None, items[1][1], "", ""), (203, "long text " * 30_000, "", "")]
    found = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == brute(docs, items) and len(found) == len({(r.doc_id, r.item_id) for r in found})
    dirty = {r.doc_id for r in found}
    clean = remove_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert clean.columns == ["doc_id", "text", "item_id", "start"]
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d[0] for d in docs if d[0] not in dirty)


def test_counts_repeated_shingles_as_often_as_both_have_them(spark):
    again = "a b c d e a b c d e a b c d e f g h i j k l m n o p"
    docs = [(1, f"x y {again} z", "", ""), (2, again.replace("a b c d e ", "", 1), "", ""), (3, "a b c d e " * 9, "", ""), (4, again[:-4] + " a b c d e", "", "")]
    items = [(1, again, ""), (2, "a b c d e " * 4, ""), (2, "same id but other words in here", "")]
    found = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == brute(docs, items)
    assert {(r.doc_id, r.start_word, r.similarity) for r in found if r.item_id == 1 and r.doc_id == 1} == {(1, 2, 1.0)}


def test_a_shared_instruction_proposes_no_window(spark, monkeypatch):
    saved, keep = {}, Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, frame, name: saved.setdefault(name, keep(self, frame, name)))
    told = "read the text below and give the answer that fits best of all"
    own = lambda kind, i: " ".join(f"{kind}{i}w{k}" for k in range(30))
    docs = spark.createDataFrame([(i, f"{told} {own('d', i)}", "", "") for i in range(300)], DOCS)
    items = spark.createDataFrame([(i, f"{told} {own('b', i)}", "") for i in range(300)], ITEMS)
    assert find_benchmark_passages(docs, items).collect() == []
    assert saved["hits"].count() == 300 * 9 and saved["places"].count() == 0


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b c d e f g", "")], ITEMS)
    assert find_benchmark_passages(none, items).collect() == []
    docs = spark.createDataFrame([(1, "a b c d e f g", "", "")], DOCS)
    assert find_benchmark_passages(docs, spark.createDataFrame([], ITEMS)).collect() == []
