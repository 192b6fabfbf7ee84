"""Secret spans against plain pattern searches, and the chain field against all labellings.

All credentials here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from tidemark.llm import secret_scan
from tidemark.llm.secret_scan import CHAINS_PER_DOCUMENT, PLAIN_CHAINS_PER_DOCUMENT, ChainField, Scanner, _examples, chains, context_features, find_secrets, token_features

SCHEMA = "doc_id long, text string, spans string"


def brute(text):
    text, found = text or "", []
    for m in re.finditer(r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
                         r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text):
        found += [(m.start(), 0, "assign", m.end())] * (len(m[2]) >= 6)
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def rows():
    rng = random.Random(1)
    letters = lambda n, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(n))
    out = []
    for i in range(400):
        secret = (f"password={letters(18)}", f'Token = "{letters(40)}"', f"AKIA{letters(16, 'ABCDEFGHIJ234567')}", f"in {rng.randrange(1900, 2030)}",
                  f"at 10.0.{i % 250}.7", f"call +1 (555) 010-{i:04}", "nothing")[i % 7]
        out.append(f"é some words of text {secret} and the rest of it")
    out += ["", None, "apikey:short", "API_KEY: 'abcdef' secret=a=b==", "AKIA123", "f" * 23 + "g" + "f" * 24, "password=\npassword=x.y.z1", "1a" * 40_000,
            "tokens 1-2-3:4 passwd='12345' ſecret=abcdefgh"]
    return [(i, t, "clash") for i, t in enumerate(out)] + [(None, out[0], None), (0, out[0], "clash")]


def test_pattern_spans_match_and_the_model_adds(spark):
    data = rows() + [(9000, "é some words: the password is b7db7aa4a5fcc78305 and the rest of it", ""),
                     (9001, "é some words: the password is QwErTzUiXpAsDfGhKlBv and the rest of it", ""),
                     (9002, "é some words: the password is somewhere in the rest of it", "")]
    got = find_secrets(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(data)
    for r, (doc, text, _) in zip(sorted(got, key=lambda r: str(r.doc_id)), sorted(data, key=lambda r: str(r[0]))):
        base, spans = brute(text), r.spans.split(",") if r.spans else []
        assert [s for s in spans if not s.startswith("model")] == base
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))
    added = {r.doc_id: r.spans for r in got if r.n_model}
    assert added.get(9000) == "model:30:48" and added.get(9001) == "model:30:50" and 9002 not in added
    assert not any(data[i][1] and re.search("in [0-9]{4}|10[.]0|555|nothing", data[i][1]) for i in added if i < 9000)


def test_nothing_to_learn_from(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_secrets(spark.createDataFrame([(1, "room 101", "")], SCHEMA).select("doc_id", "text")).first().spans == ""


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    field = ChainField({"a": 0, "b": 1, "c": 2})
    for _ in range(50):
        field.weights, field.steps = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
        tokens = [[rng.choice(["a", "b", "c"])] for _ in range(rng.integers(1, 6))]
        emitted = field.scores(tokens)
        allowed = [x for x in itertools.product(range(3), repeat=len(tokens)) if x[0] != 2 and (0, 2) not in set(zip(x, x[1:]))]
        value = lambda x: sum(emitted[i, k] for i, k in enumerate(x)) + sum(field.steps[p] for p in zip(x, x[1:]))
        assert np.isclose(value(field.decode(tokens)), max(map(value, allowed)))


def test_chains():
    text = "ab12.c3:9 x 7"
    spans = [m.span() for m in re.finditer("[a-z0-9]+", text)]
    assert [[text[a:b] for a, b in spans[first:end]] for first, end in chains(text, spans)] == [["ab12", "c3", "9"], ["x"], ["7"]]


def test_examples_come_from_the_whole_text():
    text = " ".join([f"room {i}" for i in range(300)] + [f"password=made{i}up" for i in range(300)])
    labels = next(_examples(iter([pa.record_batch([pa.array([text])], ["text"])])))["labels"].to_pylist()
    assert len(labels) >= CHAINS_PER_DOCUMENT + PLAIN_CHAINS_PER_DOCUMENT and {any(x) for x in labels} == {True, False}


def test_skipping_hopeless_tokens_changes_nothing():
    """The scan against decoding every chain, for random weights and texts."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "password", "is", "x9k.Q2", "word,word", "AbCd", "10:45", "é-é"]) for _ in range(rng.randrange(12))) for _ in range(150)]
    places = [[m.span() for m in secret_scan._TOKEN.finditer(t)] for t in texts]
    features = [[token_features(t[slice(*p[i])]) + context_features(t, p, i, secret_scan._about(t)) for i in range(len(p))] for t, p in zip(texts, places)]
    names = sorted({n for text in features for token in text for n in token})
    some = 0
    for seed in range(12):
        field = ChainField({n: i for i, n in enumerate(names)})
        draw = np.random.default_rng(seed)
        field.weights[:-1], field.steps = draw.normal(size=(len(names), 3)) * 0.5, draw.normal(size=(3, 3))
        field.weights[field.names["bias"], 0] += 2 + seed % 4
        scanner = Scanner(field)
        for text, spans, known in zip(texts, places, features):
            want = []
            for first, end in chains(text, spans) if spans else ():
                for (a, b), label in zip(spans[first:end], field.decode(known[first:end])):
                    if label == 2:
                        want[-1] = (want[-1][0], 3, b)
                    elif label == 1:
                        want.append((a, 3, b))
            assert scanner.spans(text, []) == want
            some += bool(want)
    assert some


def test_only_chains_that_could_hold_a_secret_are_decoded(monkeypatch):
    """A text without any announcing word speaks against secrets as a whole, so its odd tokens stay closed."""
    names = ["text False", "text True", "runs 1", "runs 3", "word ", "near ", "next "]
    field = ChainField({name: i for i, name in enumerate(names)})
    field.weights[:-1, 1:] = np.array([[-3, 1, -4, 2, 0.1, 0.1, 0.1]]).T
    decoded = []
    monkeypatch.setattr(field, "decode", lambda tokens: decoded.append(len(tokens)) or ChainField.decode(field, tokens))
    scanner = Scanner(field)
    for text in ("", "x", "the ab1cd is one of many codes", "the code in the list is ab1cd", "one two three"):
        assert scanner.spans(text, []) == []
    assert not decoded
    # made up for this test
    assert scanner.spans("what the old password said was ab1cd and no more", []) == [(31, 3, 36)] and decoded
