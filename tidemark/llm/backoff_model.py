"""Probabilities of texts under a word model that is learned from part of the corpus.

The model is a weighted automaton.  Every word and the start of a text are states; a word that followed
a state in training has an arc of its own there, and for all others a failure arc leads to the root, which
knows every word by its frequency.  Weights follow Witten and Bell: the more different words followed a
state, the more probability its failure arc gets.

The model grows with the corpus, so it is never held whole.  Documents are scored in blocks of some
megabytes.  Each block asks for the counts of its own words and word pairs only: keys travel sorted and
compressed to the bucket that counts them in all blocks, and the sums return in the same order, without keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix, text_blocks, word_hashes
from tidemark.scratch import Scratch
from tidemark.sources import load

BLOCK_BYTES = 24 << 20
SLICE_ROWS = 16
BUCKET_TOKENS = 2_000_000
LEAST_BUCKETS = 32
END = np.uint64(0x5EED0E4D)  # stands for the token after the last word, and for the state before the first one
PAIR = np.uint64(0x9E3779B97F4A7C15)


def squeezed(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed by byte position, so that the upper bytes of small ones cost next to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return values.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def restored(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).ravel()


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of a few texts at a time and the number in each text, which closes with ``END``."""
    for _, data, offsets in text_blocks(column):
        words, bounds = word_hashes(data, offsets)
        yield np.insert(words, bounds[1:], END), np.diff(bounds) + 1


def encoded(block: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for a block: its documents' ids and lengths, its distinct words, and its tokens as places among these."""
    texts = pa.Table.from_batches(batches)
    words, lengths = (np.concatenate(parts) for parts in zip(*tokens(texts["text"])))
    distinct, path = np.unique(words, return_inverse=True)
    documents = texts.select(["doc_id", "train"]).append_column("n_tokens", pa.array(lengths)).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(documents)
    return pa.RecordBatch.from_pylist([{
        "block": block, "n_tokens": len(path), "n_trained": int(lengths[texts["train"].to_numpy()].sum()), "documents": sink.getvalue().to_pybytes(),
        "words": squeezed(np.diff(distinct, prepend=np.uint64(0))), "path": squeezed(path)}])


def in_blocks(block_bytes: int):
    """The documents of a task in blocks of about ``block_bytes``, each a row of its own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                waiting.append(batch.slice(start, SLICE_ROWS))
                size += pc.sum(pc.binary_length(waiting[-1]["text"])).as_py() or 0
                if size >= block_bytes:
                    yield encoded(block, waiting)
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield encoded(block, waiting)

    return encode


class Block:
    """The automaton's view of a block: its words, which are also its states, and its distinct arcs in the order of their keys."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.documents = pa.ipc.open_stream(row["documents"]).read_all()
        self.lengths = self.documents["n_tokens"].to_numpy()
        self.trained = np.repeat(self.documents["train"].to_numpy(), self.lengths)
        self.words = np.cumsum(restored(row["words"], np.uint64), dtype=np.uint64)
        self.path = restored(row["path"])
        before = np.concatenate([np.searchsorted(self.words, np.array([END])), self.path[:-1]])
        self.arcs, first, self.arc_path = np.unique(mix(self.words[before] * PAIR + self.words[self.path]), return_index=True, return_inverse=True)
        self.arc_state, self.arc_word = before[first], self.path[first]


def asked(block: int, keys: np.ndarray, values: list[np.ndarray], buckets: int) -> pa.Table:
    """A block's sorted keys with one or more values each, in a row for every bucket; buckets are ranges of keys."""
    cuts = np.append(np.searchsorted(keys, np.array([-(-(i << 64) // buckets) for i in range(buckets)], np.uint64)), len(keys))
    return pa.Table.from_pylist([{
        "bucket": i, "block": block, "keys": squeezed(np.diff(keys[a:b], prepend=np.uint64(0))), "values": squeezed(np.stack([v[a:b] for v in values]))}
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b])


ASKED = "bucket long, block long, keys binary, values binary"


def summed(bucket: pa.Table) -> pa.Table:
    """For each block the sums of its keys' values over all blocks.

    Before them stands a 1 where the block owns the key: it is the first one whose first value is positive.
    """
    keys = [np.cumsum(restored(k, np.uint64), dtype=np.uint64) for k in bucket["keys"].to_pylist()]
    values = np.hstack([restored(v).reshape(-1, len(k)) for k, v in zip(keys, bucket["values"].to_pylist())])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    positive = np.flatnonzero(values[0] > 0)[::-1]
    owner = np.full(len(distinct), -1)
    owner[place[positive]] = positive  # the last one assigned stays, which is the first block
    owned = np.zeros(len(place), np.int64)
    owned[owner[owner >= 0]] = 1
    sums = np.stack([owned, *(np.bincount(place, v).astype(np.int64)[place] for v in values)])
    parts = np.split(sums, np.cumsum([len(k) for k in keys])[:-1], axis=1)
    return pa.table([bucket["bucket"], bucket["block"], pa.array([int(p[0].sum()) for p in parts]), pa.array([squeezed(p) for p in parts], pa.binary())],
                    names=["bucket", "block", "owned", "sums"])


def answered(answers: pa.Table, about: str, rows: int) -> np.ndarray:
    """A block's answers from all buckets in the order of its keys."""
    own = answers.filter(pc.equal(answers["about"], about)).sort_by("bucket")
    return np.hstack([restored(s).reshape(rows, -1) for s in own["sums"].to_pylist()])


def ask_arcs(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                counts = np.bincount(block.arc_path, block.trained).astype(np.int64)
                yield from asked(block.number, block.arcs, [counts], buckets).to_batches()

    return ask


def ask_words(buckets: int):
    """Asks how often each word occurred in training, and how many different words followed it.

    Every arc is counted by the block that owns it, so by one only.
    """

    def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0])
        owned, _ = answered(answers, "arcs", 2)
        seen = np.bincount(block.path, block.trained, len(block.words)).astype(np.int64)
        return asked(block.number, block.words, [seen, np.bincount(block.arc_state, owned, len(block.words)).astype(np.int64)], buckets)

    return ask


def score_block(n_tokens: int, n_distinct: int, state_share: float):
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0])
        _, followed = answered(answers, "arcs", 2)
        _, seen, kinds = answered(answers, "words", 3)
        share = (seen + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))
        root = np.log10(share)
        is_state = (seen > 0) & ((seen >= state_share * n_tokens) | (block.words == END))
        leaving = np.where(is_state, seen + kinds, 1)
        failure = np.log10(np.where(is_state, kinds, 1) / leaving)
        state, word = block.arc_state, block.arc_word
        weights = failure[state] + root[word]
        own = np.flatnonzero((followed > 0) & is_state[state])
        state, word = state[own], word[own]
        weights[own] = np.log10((followed[own] + kinds[state] * share[word]) / leaving[state])
        starts = np.cumsum(block.lengths) - block.lengths

        def by_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, starts))

        return pa.table([block.documents["doc_id"], pc.invert(block.documents["train"]), block.documents["n_tokens"],
                         by_text((seen > 0).astype(np.int64)[block.path]), pa.array(np.full(len(starts), n_tokens, np.int64)),
                         by_text(root[block.path]), by_text(weights[block.arc_path])],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(documents: DataFrame, train: Column, state_share: float = 0.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score all documents by a model of those for which ``train`` holds.

    Words are separated by space and the control characters tab to carriage return; A-Z count as lower case.  All words
    are states; a smaller model has only those that make up at least ``state_share`` of the training tokens.  Output:
    doc_id, held_out, n_tokens (words and one end), n_known (those seen in training), train_tokens, base_score (log10
    probability by frequency alone), score (by the automaton).  A null or empty text is just an end.  A null ``train``
    counts as true.  Repeated rows are scored one by one.  A long text is scored whole, in a block of its own if need be.
    Words are told apart by 64-bit hashes.
    """
    scratch = Scratch(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(train, F.lit(True)).alias("train"), "text")
    blocks = scratch.save(rows.mapInArrow(
        in_blocks(block_bytes), "block long, n_tokens long, n_trained long, documents binary, words binary, path binary"), "blocks")
    n_all, n_tokens = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_trained"))).first()
    buckets = max(LEAST_BUCKETS, n_all // BUCKET_TOKENS)

    def answers(questions: DataFrame, about: str) -> DataFrame:
        sums = questions.groupBy("bucket").applyInArrow(summed, "bucket long, block long, owned long, sums binary")
        return scratch.save(sums.withColumn("about", F.lit(about)), about)

    arcs = answers(blocks.mapInArrow(ask_arcs(buckets), ASKED), "arcs")
    words = answers(blocks.groupBy("block").cogroup(arcs.groupBy("block")).applyInArrow(ask_words(buckets), ASKED), "words")
    n_distinct = words.agg(F.coalesce(F.sum("owned"), F.lit(0))).first()[0]
    return blocks.groupBy("block").cogroup(arcs.unionByName(words).groupBy("block")).applyInArrow(
        score_block(n_tokens, n_distinct, state_share),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_score_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents, scored by a model of the four fifths whose id has no remainder of 1."""
    return score_texts(load(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
