"""Token ids against the tokenizer itself, and packing against its rules and an exhaustive search."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import best_fill, pack, pack_documents
from tidemark.llm.tokens import WordEncoder, count_tokens, read_specification, tokenizer_file

TEXTS = ["Hello, World! it's 42", " \t\nTwo words and\x1cmore ", "É́ é İstanbul ΣΑΣ ß", "a<|endoftext|>b <|startoftext|>", "", None,
         "日本語 😀😀 x_y--z", "don't we'LL I'd", "x" * 300, "word " * 9000, "word " * 9000]


def reference_ids(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_ids_match_the_tokenizer(monkeypatch):
    own = WordEncoder(read_specification(tokenizer_file()))
    for text in TEXTS:
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == reference_ids(text)
    monkeypatch.setattr("tidemark.llm.tokens.KEPT_WORDS", 2)
    assert np.frombuffer(own.encode(" ".join(filter(None, TEXTS))), "<u4").tolist() == reference_ids(" ".join(filter(None, TEXTS)))


def test_fill_is_as_close_as_any_subset():
    rng = random.Random(0)
    for _ in range(200):
        sizes = [rng.randrange(1, 40) for _ in range(rng.randrange(0, 9))]
        room = rng.randrange(0, 90)
        best = max(s for n in range(len(sizes) + 1) for c in itertools.combinations(sizes, n) if (s := sum(c)) <= room)
        taken = best_fill(Counter(sizes), sorted(set(sizes)), room)
        assert sum(k * v for k, v in taken.items()) == best and not taken - Counter(sizes)


def test_little_padding():
    sizes = np.random.default_rng(1).integers(1, 4097, 5000)
    sequence, _ = pack(sizes)
    assert 4096 * (sequence.max() + 1) <= 1.01 * sizes.sum()


def test_pieces_cover_every_document_once(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "lost id", None)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text, _ in rows:
        ids, at = np.array([*reference_ids(text), 2], "<u4"), 0
        for r in sorted(pieces.pop(doc), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_empty_table_and_counts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty).collect() == [] and count_tokens(empty).collect() == []
    rows = spark.createDataFrame([(1, TEXTS[0], "x"), (2, None, "y")], "doc_id long, text string, lang string")
    assert sorted(map(tuple, count_tokens(rows).collect())) == [(1, "x", len(reference_ids(TEXTS[0]))), (2, "y", 0)]
