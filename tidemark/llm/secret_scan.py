"""Search of texts for secrets: fixed patterns, and a conditional random field for what they miss.

The field is a linear chain over all tokens of a text.  It tags each as the begin of a secret, inside one or outside, from
its shape, the words next to it and properties of the whole text.  Blanks end a chain.  The weights are learned from the
spans that the patterns find.  Most words score so low by themselves that no neighbours could make them a secret; the
scan remembers these scores and decodes only chains in which a token could be one, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import load

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "model")

TRAINING_DOCUMENTS = 5_000
CHAINS_PER_DOCUMENT = 50
LONGEST_TRAINING_CHAIN = 32
PLAIN_CHAINS_PER_DOCUMENT = 5
LEAST_USE = 5
KEPT_WORDS = 500_000

_TOKEN = re.compile(r"[\w+/-]+")
_DIGIT = re.compile(r"[0-9]")
_RUNS = re.compile(r"[0-9]+|[^\W\d_A-Z]+|[A-Z]+")
_LETTERS = str.maketrans("0123456789", "QxWjZkYvHq")


def pattern_spans(text: str, values: bool = False) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, in order; of an assignment only the value if ``values``."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(2 * values), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def chains(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """``(first, end)`` of each chain in the token ``spans``: at most two characters, none of them blank, part its tokens."""
    first = 0
    for i in range(1, len(spans) + 1):
        if i == len(spans) or spans[i][0] - spans[i - 1][1] > 2 or any(map(str.isspace, text[spans[i - 1][1]:spans[i][0]])):
            yield first, i
            first = i


def token_features(token: str) -> list[str]:
    """What the field knows about a token by itself."""
    runs = _RUNS.findall(token)
    kinds = "".join(sorted({"9" if r[0].isdigit() else "A" if r[0] <= "Z" else "a" for r in runs}))
    letters = sum(map(str.isalpha, token))
    vowels = sum(map(token.lower().count, "aeiouyäöüéèêáíóú")) * 8 // letters if letters else -1
    return ["bias", f"length {min(len(token) // 4, 10)}", f"shape {kinds}", f"runs {min(len(runs), 8)}", f"long {kinds} {min(len(token) // 8, 4)}",
            f"vowels {min(vowels, 4)} {min(len(token) // 8, 2)}", f"plain {'9' not in kinds}"]


def _neighbour(word: str) -> str:
    """A word next to a token; all words that announce secrets count as one."""
    lower = word.lower()
    return "KEYWORD" if lower in KEYWORDS else lower


def context_features(text: str, spans: list[tuple[int, int]], i: int, about_text: str) -> list[str]:
    """What the field knows about the surroundings of token ``i``; its length never varies."""
    start, end = spans[i]
    near = ["", "", "", *(_neighbour(text[a:b]) for a, b in spans[max(0, i - 3):i])][-3:]
    following = _neighbour(text[slice(*spans[i + 1])]) if i + 1 < len(spans) else ""
    return [f"after {text[max(0, start - 1):start]}", f"before {text[end:end + 1]}", f"word {near[-1]}", f"next {following}", about_text,
            *(f"near {word}" for word in near)]


def _about(text: str) -> str:
    lower = text.lower()
    return f"text {any(word in lower for word in KEYWORDS)}"


def _variants(tokens: list[str], around: list[list[str]], label: list[int], about: str) -> Iterator[tuple[list[str], list[list[str]]]]:
    """A chain with a secret as the patterns find it, and as they would miss it: shorter, without digits, told in a sentence."""
    announced = any("near KEYWORD" in c for c, is_secret in zip(around, label) if is_secret)
    told = [["after  ", "before  ", "word ", "next ", about, "near ", "near KEYWORD", "near "] if is_secret else c for c, is_secret in zip(around, label)]
    for change in (str, lambda t: t.translate(_LETTERS), lambda t: t[:20].translate(_LETTERS), lambda t: t[:20].translate(_LETTERS).lower()):
        for places in (around, told) if announced else (around,):
            yield [change(t) for t in tokens], places


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the training texts: the features of each token, and 0 outside, 1 at the begin of, 2 inside a secret."""
    for batch in batches:
        rows, labels = [], []
        for value in batch["text"]:
            text = value.as_py()
            secrets, about = pattern_spans(text, values=True), _about(text)
            spans = [m.span() for m in _TOKEN.finditer(text)]
            with_digit, plain = [], []
            for first, end in chains(text, spans):
                if end - first <= LONGEST_TRAINING_CHAIN:
                    (with_digit if _DIGIT.search(text, spans[first][0], spans[end - 1][1]) else plain).append((first, end))
            by_hash = lambda chain: zlib.crc32(text[max(0, spans[chain[0]][0] - 20):spans[chain[1] - 1][1]].encode())
            for kept, group in ((CHAINS_PER_DOCUMENT, with_digit), (PLAIN_CHAINS_PER_DOCUMENT, plain)):
                for first, end in heapq.nsmallest(kept, group, key=by_hash):
                    inside = [next((s for s in secrets if s[0] < b and a < s[2]), None) for a, b in spans[first:end]]
                    label = [0 if s is None else 1 + (i > 0 and inside[i - 1] == s) for i, s in enumerate(inside)]
                    tokens = [text[a:b] for a, b in spans[first:end]]
                    around = [context_features(text, spans, i, about) for i in range(first, end)]
                    for words, places in _variants(tokens, around, label, about) if any(label) else ((tokens, around),):
                        rows.append([token_features(t) + c for t, c in zip(words, places)])
                        labels.append(label)
        yield pa.record_batch([pa.array(rows, pa.list_(pa.list_(pa.string()))), pa.array(labels, pa.list_(pa.int32()))],
                              ["tokens", "labels"])


class ChainField:
    """A linear-chain conditional random field with the labels outside, begin and inside."""

    def __init__(self, names: dict[str, int]) -> None:
        self.names = names
        self.weights = np.zeros((len(names) + 1, 3))
        self.steps = np.zeros((3, 3))

    def scores(self, tokens: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.names.get(name, -1) for name in token]].sum(0) for token in tokens])

    def decode(self, tokens: list[list[str]]) -> list[int]:
        """The likeliest labels (Viterbi); the first token of a chain and one after an outside token cannot be inside."""
        emitted, steps = self.scores(tokens), self.steps + _FORBIDDEN
        best, back = emitted[0] + _FORBIDDEN[0], []
        for row in emitted[1:]:
            reached = best[:, None] + steps
            back.append(reached.argmax(0))
            best = reached.max(0) + row
        labels = [int(best.argmax())]
        for row in reversed(back):
            labels.append(int(row[labels[-1]]))
        return labels[::-1]

    def fit(self, tokens: list[list[list[str]]], labels: list[list[int]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-2) -> None:
        """Maximum likelihood by forward-backward sums over chains of one length at a time, with Adam steps."""
        groups = []
        order = sorted(range(len(tokens)), key=lambda i: len(tokens[i]))
        for _, rows in groupby(order, key=lambda i: len(tokens[i])):
            rows = list(rows)
            width = max(len(token) for i in rows for token in tokens[i])
            groups.append((np.array([[[self.names.get(n, -1) for n in token] + [-1] * (width - len(token)) for token in tokens[i]] for i in rows]), np.array([labels[i] for i in rows])))
        total = max(1, len(tokens))
        moments = [np.zeros_like(p) for p in (self.weights, self.steps) for _ in range(2)]
        for t in range(1, rounds + 1):
            slopes = [-decay * self.weights, -decay * self.steps]
            for ids, truth in groups:
                self._slope(ids, truth, slopes, total)
            slopes[0][-1] = 0  # stands for names that are not known
            for k, parameter in enumerate((self.weights, self.steps)):
                first, second = moments[2 * k], moments[2 * k + 1]
                first += 0.1 * (slopes[k] - first)
                second += 0.01 * (slopes[k] ** 2 - second)
                parameter += rate * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)

    def _slope(self, ids: np.ndarray, truth: np.ndarray, slopes: list[np.ndarray], total: int) -> None:
        """Adds what the observed labels exceed the expected ones by, for chains of one length."""
        emitted = self.weights[ids].sum(2)
        count, length, _ = emitted.shape
        steps = self.steps + _FORBIDDEN
        ahead, behind = np.empty_like(emitted), np.zeros_like(emitted)
        ahead[:, 0] = emitted[:, 0] + _FORBIDDEN[0]
        for i in range(1, length):
            ahead[:, i] = _log_sum(ahead[:, i - 1, :, None] + steps, 1) + emitted[:, i]
        for i in range(length - 2, -1, -1):
            behind[:, i] = _log_sum(steps + (emitted[:, i + 1] + behind[:, i + 1])[:, None], 2)
        whole = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - whole[:, None, None])
        excess = (np.eye(3)[truth] - expected) / total
        np.add.at(slopes[0], ids.reshape(-1), np.repeat(excess.reshape(-1, 3), ids.shape[2], 0))
        for i in range(1, length):
            pair = np.exp(ahead[:, i - 1, :, None] + steps + (emitted[:, i] + behind[:, i] - whole[:, None])[:, None])
            np.add.at(slopes[1], (truth[:, i - 1], truth[:, i]), 1 / total)
            slopes[1] -= pair.sum(0) / total


_FORBIDDEN = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]], float)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(texts: DataFrame) -> ChainField | None:
    """A field learned from about ``TRAINING_DOCUMENTS`` of ``texts``; None if the patterns find nothing there.

    Each document gives at most ``CHAINS_PER_DOCUMENT`` chains with a digit and ``PLAIN_CHAINS_PER_DOCUMENT`` without,
    chosen by hash over its whole text.  Chains of more than ``LONGEST_TRAINING_CHAIN`` tokens are no examples.  These
    numbers bound the training only; the search reads whole texts and tags every token.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sorted((r.tokens, r.labels) for r in sample.select("text").mapInArrow(
        _examples, "tokens array<array<string>>, labels array<int>").toLocalIterator())
    if not any(any(labels) for _, labels in rows):
        return None
    seen = Counter(name for tokens, _ in rows for token in tokens for name in token)
    # Rare features would let the field learn by heart which tokens the patterns missed.
    field = ChainField({name: i for i, name in enumerate(sorted(n for n, times in seen.items() if times >= LEAST_USE))})
    field.fit(*map(list, zip(*rows)))
    return field


class Scanner:
    """Finds the tokens that a field tags as secrets, decoding only where the tag is open.

    ``own[token]`` is what a token itself adds to a secret at best.  A chain whose tokens all stay below 0 even with the
    best surroundings and transitions is outside as a whole.  What the text as a whole adds is known before and counts as
    it is.  The first tokens and the last lack neighbours, which counts as a surrounding of its own, so they have their own
    bound.  A few telling words speak for a secret so much that their neighbours are always decoded; the best surroundings
    leave them out.
    """

    def __init__(self, field: ChainField) -> None:
        self.field, scanner = field, self
        gain = (field.weights[:, 1:] - field.weights[:, :1]).max(1).tolist()
        self.gains = {name: gain[i] for name, i in field.names.items()}
        best = {kind: max([0.0, *(g for n, g in self.gains.items() if n.startswith(kind))]) for kind in ("after ", "before ")}
        steps = 2 * max(0.0, float((field.steps - field.steps[0, 0]).max()))
        words = {n: g for n, g in self.gains.items() if n.startswith(("word ", "near ", "next "))}
        telling = {n[5:] for n, g in words.items() if g > 0.1} - {""}

        self.telling = telling | set(KEYWORDS)
        top = {kind: max([0.0, *(g for n, g in words.items() if n.startswith(kind) and n[5:] and n[5:] not in telling)]) for kind in ("word ", "near ", "next ")}
        edge = {kind: max(value, words.get(kind, 0.0)) for kind, value in top.items()}
        self.least, self.least_at_edge = (-(sum(best.values()) + steps + t["word "] + t["next "] + 3 * t["near "]) for t in (top, edge))

        class Own(dict):
            def __missing__(self, token: str) -> float:
                if len(self) > KEPT_WORDS:
                    self.clear()
                self[token] = value = sum(scanner.gains.get(name, 0.0) for name in token_features(token))
                return value

        self.own = Own()

    def spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Secrets outside the ``known`` spans."""
        words, own, about, found = _TOKEN.findall(text), self.own, _about(text), []
        known_gain = self.gains.get(about, 0.0)
        least, least_at_edge = self.least - known_gain, self.least_at_edge - known_gain
        near = {i for i in {0, 1, 2, len(words) - 1} if 0 <= i < len(words) and own[words[i]] > least_at_edge}
        lower = text.lower()
        if any(word in lower for word in self.telling):
            near.update(i + k for i, word in enumerate(words) if word.lower() in self.telling for k in (-1, 1, 2, 3))
        open_tokens = [i for i, word in enumerate(words) if own[word] > least or i in near]
        if not open_tokens:
            return []
        places, done = [m.span() for m in _TOKEN.finditer(text)], 0
        joined = lambda i: 0 < i < len(places) and places[i][0] - places[i - 1][1] <= 2 and not any(map(str.isspace, text[places[i - 1][1]:places[i][0]]))
        for i in open_tokens:
            if i < done:
                continue
            first, done = i, i + 1
            while joined(first):
                first -= 1
            while joined(done):
                done += 1
            labels = self.field.decode([token_features(words[k]) + context_features(text, places, k, about) for k in range(first, done)])
            for (start, end), label in zip(places[first:done], labels):
                if label == 2:
                    found[-1] = (found[-1][0], 3, end)
                elif label == 1:
                    found.append((start, 3, end))
        return [s for s in found if not any(k[0] < s[2] and s[0] < k[2] for k in known)]


def _scan(field) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(field.value) if field.value else None
        listed = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        for batch in batches:
            out = []
            for value in batch["text"]:
                text = value.as_py()
                base = pattern_spans(text)
                more = scanner.spans(text, base) if scanner else []
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                out.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(sorted(base + more)), len(more)))
            columns = list(zip(*out)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_model"])
    return scan


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the pattern matches; ``n_model`` what the field adds.  ``spans``
    lists them all as ``kind:start:end`` in characters, and ``base_sha256`` is the digest of the pattern matches in that
    form.  Null and empty texts have none, repeated rows and null ids stay, an empty table gives an empty result, and other
    columns are not read.  Where the patterns find nothing to learn from, they are all there is.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    field = documents.sparkSession.sparkContext.broadcast(train(texts))
    return texts.mapInArrow(_scan(field), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_model long")


def run_find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return find_secrets(load(spark, root, "documents"))
