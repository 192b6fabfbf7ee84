"""Language of texts by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes of a text, one from each side, and together give every byte the probability
of each language.  A text gets the mean over all its bytes.  It is read in short stretches, many at a time, so that
numpy works on whole matrices; every byte belongs to one stretch.  The network is trained here, by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_blocks
from tidemark.sources import load

HIDDEN = 8
STRETCH = 64
ROWS = 4096
DOCUMENTS_PER_LANGUAGE = 500
STRETCHES_PER_DOCUMENT = 8
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Layer:
    """One gated recurrent layer and its share of the output scores; matrices have a column for each text stretch."""

    def __init__(self, languages: int, rng: np.random.Generator) -> None:
        small = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        self.parameters = [small(256, 3 * HIDDEN), small(3 * HIDDEN, HIDDEN), small(languages, HIDDEN)]

    def scores(self, stretches: np.ndarray, order: range) -> np.ndarray:
        """Scores by position, language and stretch."""
        by_byte, recurrent, out = self.parameters
        hidden = np.zeros((HIDDEN, stretches.shape[1]), np.float32)
        result = np.empty((stretches.shape[0], len(out), stretches.shape[1]), np.float32)
        by_byte = np.ascontiguousarray(by_byte)
        for t in order:
            given, kept = by_byte[stretches[t]].T, recurrent @ hidden
            gates = _sigmoid(given[:2 * HIDDEN] + kept[:2 * HIDDEN])
            new = np.tanh(given[2 * HIDDEN:] + gates[:HIDDEN] * kept[2 * HIDDEN:])
            hidden = new + gates[HIDDEN:] * (hidden - new)
            result[t] = out @ hidden
        return result

    def slopes(self, stretches: np.ndarray, order: range, wanted: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
        """Gradients by backpropagation through time; a generator-like callback is not needed, as scores are linear in the state."""
        by_byte, recurrent, out = self.parameters
        states, steps = {}, list(order)
        hidden = np.zeros((HIDDEN, stretches.shape[1]), np.float32)
        for t in steps:
            given, kept = by_byte[stretches[t]].T, recurrent @ hidden
            gates = _sigmoid(given[:2 * HIDDEN] + kept[:2 * HIDDEN])
            new = np.tanh(given[2 * HIDDEN:] + gates[:HIDDEN] * kept[2 * HIDDEN:])
            after = new + gates[HIDDEN:] * (hidden - new)
            states[t] = hidden, kept, gates, new, after
            hidden = after
        slopes = [np.zeros_like(p) for p in self.parameters]
        back = np.zeros_like(hidden)
        for t in reversed(steps):
            before, kept, gates, new, after = states[t]
            error = wanted(t)
            slopes[2] += error @ after.T
            back = back + out.T @ error
            reset, update = gates[:HIDDEN], gates[HIDDEN:]
            of_new = back * (1 - update) * (1 - new * new)
            of_gates = np.concatenate([of_new * kept[2 * HIDDEN:], back * (before - new)]) * gates * (1 - gates)
            of_given = np.concatenate([of_gates, of_new])
            of_kept = np.concatenate([of_gates, of_new * reset])
            np.add.at(slopes[0], stretches[t], of_given.T)
            slopes[1] += of_kept @ before.T
            back = back * update + recurrent.T @ of_kept
        return slopes


class ByteNetwork:
    """The two layers, which read forwards and backwards, and the names of the languages."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(len(languages), rng), Layer(len(languages), rng)]

    @staticmethod
    def _orders(length: int) -> tuple[range, range]:
        return range(length), range(length - 1, -1, -1)

    def probabilities(self, stretches: np.ndarray) -> np.ndarray:
        """By position, language and stretch."""
        scores = sum(layer.scores(stretches, order) for layer, order in zip(self.layers, self._orders(len(stretches))))
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def fit(self, stretches: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 0) -> None:
        """``stretches`` has a row for each; every position of it has the label of its text."""
        rng = np.random.default_rng(seed)
        parameters = [p for layer in self.layers for p in layer.parameters]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(stretches), batch)
            part = np.ascontiguousarray(stretches[rows].T)
            error = self.probabilities(part)
            error[:, labels[rows], np.arange(batch)] -= 1
            error /= error.shape[0] * batch
            slopes = [s for layer, order in zip(self.layers, self._orders(len(part))) for s in layer.slopes(part, order, error.__getitem__)]
            for parameter, slope, (first, second) in zip(parameters, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                parameter -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over all bytes of each text in a block; texts without bytes have zeros."""
        sizes = np.diff(offsets)
        parts = -(-sizes // STRETCH)
        own = np.repeat(np.arange(len(sizes)), parts)
        start = offsets[own] + STRETCH * (np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts))
        length = np.minimum(STRETCH, offsets[own + 1] - start)
        total = np.zeros((len(sizes), len(self.languages)))
        for a in range(0, len(own), ROWS):
            rows = slice(a, a + ROWS)
            place = np.minimum(start[rows] + np.arange(STRETCH)[:, None], len(data) - 1)
            inside = np.arange(STRETCH)[:, None] < length[rows]
            found = np.einsum("tks,ts->sk", self.probabilities(np.where(inside, data[place], 0)), inside.astype(np.float32))
            np.add.at(total, own[rows], found)
        return total / np.maximum(sizes, 1)[:, None]


def _part(id_col: str) -> F.Column:
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4))


def train(documents: DataFrame) -> ByteNetwork | None:
    """A network learned from about ``DOCUMENTS_PER_LANGUAGE`` of ``documents`` (``doc_id``, ``text``, ``lang``) for each language."""
    known = documents.where("lang is not null and text is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = documents.sparkSession.createDataFrame(
        [(lang, int(1e6 * min(1, DOCUMENTS_PER_LANGUAGE / n)) + 1) for lang, n in counts.items()], "lang string, share long")
    data = F.encode("text", "UTF-8")
    cut = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES_PER_DOCUMENT - 1)), lambda i: F.substring(
        F.col("data"), (1 + i * F.greatest(F.octet_length("data") - STRETCH, F.lit(0)) / STRETCHES_PER_DOCUMENT).cast("int"), F.lit(STRETCH)))
    # One row per language, so the texts need no shuffle to find their share.
    rows = (known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.col("share"))
            .select("lang", data.alias("data")).select("lang", cut.alias("cut")).collect())
    network = ByteNetwork(sorted(counts))
    examples = sorted((bytes(piece).ljust(STRETCH, b" "), network.languages.index(r["lang"])) for r in rows for piece in r["cut"])
    if examples:
        network.fit(np.frombuffer(b"".join(e[0] for e in examples), np.uint8).reshape(-1, STRETCH), np.array([e[1] for e in examples]))
    return network


def _predict(network) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = network.value
        for batch in batches:
            languages, scores = [], []
            for row, data, offsets in text_blocks(batch["text"]):
                pooled = own.pooled(data, offsets) if own and len(data) else np.zeros((len(offsets) - 1, 1))
                for i, chances in enumerate(pooled, row):
                    sure = own is not None and any(map(str.isalpha, batch["text"][i].as_py() or ""))
                    languages.append(own.languages[int(chances.argmax())] if sure else UNDETERMINED)
                    scores.append(min(1.0, float(chances.max())) if sure else 0.0)
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "held_out", "lang_pred", "score"])
    return predict


def identify_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the mean probability of that language.

    A quarter of the documents, those whose id has a CRC-32 with remainder 2 by 4, is held out from training to measure the
    result.  Predictions read the text only.  A text that is null or has no letter gets ``und`` and 0, as does every text if
    no document has a language.  Rows with a null id are neither trained on nor held out.  Repeated rows stay, an empty table gives an
    empty result, and other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    held_out = F.coalesce(_part("doc_id") == 2, F.lit(False))
    network = documents.sparkSession.sparkContext.broadcast(train(texts.where(_part("doc_id") != 2)))
    return (texts.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
            .mapInArrow(_predict(network), "doc_id long, held_out boolean, lang_pred string, score double"))


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify_languages(load(spark, root, "documents"))
