"""Packing of tokenised documents into sequences of fixed capacity by minimum bin slack.

A document longer than the capacity fills sequences of its own; what remains of it,
and every shorter document, is packed whole.  For each sequence the longest remaining
piece is set first.  A subset-sum table over the other lengths, held as the bits of
one integer, then tells how close to the capacity the rest can come, and walking it back gives how many
pieces of each length to take.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import encoder, read_specification, tokenizer_file
from tidemark.scratch import Scratch
from tidemark.sources import load

CAPACITY = 4096
END_OF_TEXT = 2
GROUP_PIECES = 20_000


def best_fill(counts: dict[int, int], lengths: list[int], room: int) -> Counter:
    """How many pieces of each length come closest to ``room`` without passing it; ``lengths`` ascend."""
    reachable, mask, layers = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        left, share = min(counts[length], room // length), 1
        while left:
            share = min(share, left)
            layers.append((length, share, reachable))
            reachable |= (reachable << (length * share)) & mask
            left -= share
            share *= 2
        if reachable >> room:
            break
    at, taken = reachable.bit_length() - 1, Counter()
    for length, share, before in reversed(layers):
        if not before >> at & 1:
            at -= length * share
            taken[length] += share
    return taken


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    waiting = defaultdict(list)
    for i in np.argsort(-np.arange(len(sizes))).tolist():
        waiting[int(sizes[i])].append(i)
    counts = {length: len(rows) for length, rows in waiting.items()}
    lengths = sorted(counts)
    sequence, offset, number = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        taken = best_fill(counts, lengths, capacity - longest)
        counts[longest] += 1
        taken[longest] += 1
        for _ in range(min(counts[length] // n for length, n in taken.items())):
            at = 0
            for length, n in taken.items():
                for _ in range(n):
                    row = waiting[length].pop()
                    sequence[row], offset[row] = number, at
                    at += length
                counts[length] -= n
            number += 1
        lengths = [length for length in lengths if counts[length]] if not all(counts[length] for length in taken) else lengths
    return sequence, offset


def _cut(specification, capacity: int, end_id: int) -> Callable:
    """Pieces of each document, with a checksum of their ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(specification.value)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch["text"]):
                ids = own.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    rows.append(row)
                    pieces.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _pack_group(capacity: int) -> Callable:
    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("ids_crc32", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        group = table["pack_group"].to_numpy()
        return (table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array((group << 32) + sequence))
                .append_column("offset", pa.array(offset)))
    return place


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = END_OF_TEXT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``length``; ``ids_crc32``
    of its little-endian ids; ``doc_tokens`` with the closing ``end_id``; ``sequence_id``;
    ``offset`` in the sequence.  Every id lies in one piece.  A null or empty text is the closing id alone,
    repeated rows are packed each, null ids stay null, and an empty table gives an empty result.
    Other columns are not read.  Pieces are packed in groups of about 20,000, each of which leaves a few
    unfilled sequences at most.
    """
    specification = documents.sparkSession.sparkContext.broadcast(read_specification(tokenizer or tokenizer_file()))
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = Scratch(documents.sparkSession).save(
        documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_cut(specification, capacity, end_id), columns), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("pack_group").applyInArrow(_pack_group(capacity), f"{columns}, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(load(spark, root, "documents"))
