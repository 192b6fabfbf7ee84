"""Removal of byte strings that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts at
another place.  Comparing every such window by a shuffle would move many times
the input, so windows meet through anchors:

1. Each window names one anchor, the gram of 64 bytes in it whose hash is
   smallest.  Equal windows have equal anchors at equal places.  Neighbouring windows
   mostly share theirs, so there is about one anchor per 70 bytes.
2. Anchors are counted over the corpus.  A window whose anchor occurs once is
   unique.
3. For the other anchors, the text around them is sent to one place per anchor
   value, where the windows themselves are compared.  The places of a frequent anchor
   are dealt over several groups, which tell each other the hashes of their windows.

Equal texts are compared once.  A text with a copy loses all its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import BLOCK_BYTES, POWERS, byte_values, mix, text_blocks
from tidemark.scratch import Scratch
from tidemark.sources import load

GRAM = 64
FLUSH = 1_000_000
ANCHOR = np.dtype([("gram", "<u8"), ("text", "<i8"), ("start", "<i8"), ("windows", "<i4"), ("again", "?")])
PLACE = np.dtype([("gram", "<u8"), ("start", "<i8"), ("windows", "<i4"), ("groups", "<i4")])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every substring of ``length`` bytes, by its start."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    up, down = POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(data) * down[:len(data)], out=total[1:])
    return mix((total[length:] - total[:-length]) * up[:len(data) - length + 1])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with equal anchors: first window, number of windows, hash of the anchor, several places.

    The last is true where the anchor occurs at more than one place within the run, as in a ruler or other short
    pattern.  Such text makes one run, however long it is.  Windows do not cross the ``offsets`` between texts.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = window_hashes(data, GRAM)
    least = (grams & ~np.uint64(0x7FFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    starts = len(data) - length + 1
    least = np.minimum(least[:starts], least[width - span:width - span + starts])
    where = (least & np.uint64(0x7FFFFFFF)).astype(np.int64)
    edge = np.zeros(starts + 1, np.int64)
    np.add.at(edge, np.minimum(np.maximum(offsets[1:] - length + 1, offsets[:-1]), starts), 1)
    np.add.at(edge, np.minimum(offsets[1:], starts), -1)
    where[np.cumsum(edge[:-1]) > 0] = -1
    first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
    count = np.diff(np.append(first, starts))
    real = where[first] >= 0
    first, count, gram = first[real], count[real], grams[where[first[real]]]
    if not len(first):
        return first, count, gram, np.zeros(0, bool)
    runs = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1] + count[:-1]) | (gram[1:] != gram[:-1])]))
    return first[runs], np.add.reduceat(count, runs), gram[runs], np.diff(np.append(runs, len(first))) > 1


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts; a text longer than a block comes in pieces that overlap by one window less a byte."""
    for row, data, offsets in text_blocks(column):
        if len(data) <= 2 * BLOCK_BYTES:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, BLOCK_BYTES):
            piece = data[at:at + BLOCK_BYTES + length - 1]
            yield row, at, piece, np.array([0, len(piece)])


def _pack(parts: int, found: np.ndarray) -> pa.RecordBatch:
    part = (found["gram"] % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(p, found[order[a:b]].tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                           ["part", "anchors"])


def _find_anchors(parts: int, length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for row, at, data, offsets in _pieces(batch["text"], length):
                first, windows, grams, again = anchors(data, offsets, length)
                found = np.empty(len(first), ANCHOR)
                own = np.searchsorted(offsets, first, "right") - 1
                found["gram"], found["text"], found["windows"], found["again"] = grams, keys[row + own], windows, again
                found["start"] = first - offsets[own] + at
                held.append(found)
                count += len(found)
                if count >= FLUSH:
                    yield _pack(parts, np.concatenate(held))
                    held, count = [], 0
        if count:
            yield _pack(parts, np.concatenate(held))
    return find


def _repeated_anchors(group_places: int, length: int) -> Callable:
    """Places of the anchors that occur at two places or more, packed by text, with the number of groups that share an anchor.

    A run that holds its anchor several times counts as so many places as its windows would need.
    """
    def select(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(x.as_buffer(), ANCHOR) for x in table["anchors"]])
        found = found[np.lexsort((found["start"], found["text"], found["gram"]))]
        same = found["gram"][1:] == found["gram"][:-1]
        new = np.concatenate([[True], ~same | (found["text"][1:] != found["text"][:-1]) | (found["start"][1:] != found["start"][:-1])])
        found = found[new]
        same = np.concatenate([[False], found["gram"][1:] == found["gram"][:-1], [False]])
        found = found[same[1:] | same[:-1] | found["again"]]
        _, own = np.unique(found["gram"], return_inverse=True)
        count = np.bincount(own, -(-found["windows"] // (length - GRAM + 1))).astype(np.int64)
        order = np.argsort(found["text"], kind="stable")
        found, groups = found[order], -(-count[own] // group_places)[order]
        cuts = np.flatnonzero(np.concatenate([[True], found["text"][1:] != found["text"][:-1]])) if len(found) else np.zeros(0, int)
        places = np.empty(len(found), PLACE)
        for name in ("gram", "start", "windows"):
            places[name] = found[name]
        places["groups"] = groups
        return pa.table([pa.array(found["text"][cuts]), pa.array([places[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(found)])], pa.binary())],
                        ["text_key", "places"])
    return select


def _surroundings(parts: int, length: int) -> Callable:
    """The bytes of the windows around each repeated anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_pylist()
            held: dict[int, list] = {}
            for row, data, offsets in text_blocks(batch["text"]):
                raw = data.tobytes()
                for i, base in enumerate(offsets[:-1].tolist(), row):
                    for places in batch["places"][i].as_py():
                        for gram, start, windows, groups in np.frombuffer(places, PLACE).tolist():
                            text = raw[base + start:base + start + windows + length - 1]
                            held.setdefault((gram % parts, hash((keys[i], start)) % groups, groups > 1), []).append((keys[i], start, text))
            for (part, salt, shared), rows in held.items():
                at = np.array([r[:2] for r in rows], np.int64)
                yield pa.record_batch(
                    [pa.array([part], pa.int32()), pa.array([salt], pa.int32()), pa.array([shared]), pa.array([at.tobytes()], pa.binary()),
                     pa.array([np.array([len(r[2]) for r in rows], np.int64).tobytes()], pa.binary()),
                     pa.array([b"".join(r[2] for r in rows)], pa.binary())], ["part", "salt", "shared", "places", "sizes", "bytes"])
    return cut


def _all_windows(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a group, the hashes of all their windows, and the number of windows at each place."""
    places, hashes, counts = [], [], []
    for place, sizes, text in zip(table["places"], table["sizes"], table["bytes"]):
        places.append(np.frombuffer(place.as_buffer(), np.int64).reshape(-1, 2))
        sizes = np.frombuffer(sizes.as_buffer(), np.int64)
        counts.append(sizes - length + 1)
        column = np.frombuffer(text.as_buffer(), np.uint8)
        ends = np.cumsum(sizes)
        a = 0
        while a < len(sizes):
            base = ends[a] - sizes[a]
            b = max(a + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
            found = window_hashes(column[base:ends[b - 1]], length)
            start = np.repeat(ends[a:b] - sizes[a:b] - base, sizes[a:b] - length + 1)
            run = np.cumsum(counts[-1][a:b]) - counts[-1][a:b]
            hashes.append(found[start + np.arange(len(start)) - np.repeat(run, counts[-1][a:b])])
            a = b
    return np.concatenate(places), np.concatenate(hashes), np.concatenate(counts)


def _distinct_windows(length: int) -> Callable:
    """The hashes that a group holds of windows whose anchor other groups have too."""
    def collect(table: pa.Table) -> pa.Table:
        hashes = np.unique(_all_windows(table, length)[1]).view(np.int64)
        same = pa.array(np.zeros(len(hashes), np.int64))
        return pa.table([table["part"].take(same), table["salt"].take(same), pa.array(hashes)], ["part", "salt", "hash"])
    return collect


def _repeated_windows(length: int) -> Callable:
    """Stretches of each text that repeated windows cover; ``elsewhere`` has the hashes that other groups hold too."""
    def compare(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        places, hashes, counts = _all_windows(table, length)
        order = np.argsort(hashes)
        ranked = hashes[order]
        same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
        repeated = np.empty(len(hashes), bool)
        repeated[order] = same[1:] | same[:-1]
        if len(elsewhere):
            repeated |= np.isin(hashes, elsewhere["hash"].to_numpy().view(np.uint64))
        base = np.cumsum(counts) - counts
        before = np.concatenate([[False], repeated[:-1]])
        before[base] = False
        after = np.concatenate([repeated[1:], [False]])
        after[base[1:] - 1] = False
        begin, end = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        own = np.searchsorted(base, begin, "right") - 1
        return pa.table([pa.array(places[own, 0]), pa.array(places[own, 1] + begin - base[own]),
                         pa.array(places[own, 1] + end - base[own] + length)], ["text_key", "start", "end"])
    return compare


def _remove(length: int) -> Callable:
    """What is left of each text, with the figures of what went."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            copies = batch["copies"].to_pylist()
            for row, data, offsets in text_blocks(batch["text"]):
                raw = data.tobytes()
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), row):
                    spans = sorted((s["start"], s["end"]) for s in batch["spans"][i].as_py() or ())
                    if copies[i] > 1 and b - a >= length:
                        spans = [(0, b - a)]
                    kept, at, removed, runs = [], 0, 0, 0
                    for start, end in spans:
                        runs += start > at or not removed
                        if start > at:
                            kept.append(raw[a + at:a + start])
                        removed += max(0, end - max(at, start))
                        at = max(at, end)
                    kept.append(raw[a + at:b])
                    left = b"".join(kept)
                    out.append((b - a, removed, runs, hashlib.sha256(left).hexdigest(), left))
            columns = list(zip(*out)) or [()] * 5
            yield pa.record_batch([batch["text_key"], *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return remove


def remove_repeated_bytes(documents: DataFrame, length: int = 200, with_text: bool = False, group_places: int = 20_000,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``with_text`` adds ``kept``, the remaining bytes; a cut may fall inside a
    character, so they are binary.  Strings are judged on the input, so all copies of a repeated string go.
    ``length`` is at least 128.  About ``group_places`` places of one anchor are compared in a task; it does not change
    the result.  A null text is an empty one, texts shorter than
    ``length`` stay whole, repeated rows count as copies of each other, and an empty
    table gives an empty result.  Other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = documents.sparkSession
    scratch = Scratch(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = documents.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))

    places = scratch.save(
        texts.select("text_key", "text").mapInArrow(_find_anchors(parts, length), "part int, anchors binary")
        .groupBy("part").applyInArrow(_repeated_anchors(group_places, length), "text_key long, places binary"), "places")
    distinct = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    by_text = places.groupBy("text_key").agg(F.collect_list("places").alias("places"))
    around = scratch.save(
        distinct.join(by_text, "text_key").select("text_key", "text", "places")
        .mapInArrow(_surroundings(parts, length), "part int, salt int, shared boolean, places binary, sizes binary, bytes binary"), "around")
    windows = scratch.save(around.where("shared").groupBy("part", "salt").applyInArrow(
        _distinct_windows(length), "part int, salt int, hash long"), "windows")
    elsewhere = windows.join(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "hash").select("part", "salt", "hash")
    spans = scratch.save(
        around.groupBy("part", "salt").cogroup(elsewhere.groupBy("part", "salt"))
        .applyInArrow(_repeated_windows(length), "text_key long, start long, end long"), "spans")
    scratch.drop("places", "around", "windows")
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cleaned = distinct.join(spans, "text_key", "left").mapInArrow(
        _remove(length), "text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    if not with_text:
        cleaned = cleaned.drop("kept")
    return texts.select("doc_id", "text_key").join(cleaned, "text_key").drop("text_key")


def run_remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Strings of 200 bytes that the ``documents`` table holds more than once, removed."""
    return remove_repeated_bytes(load(spark, root, "documents"))
