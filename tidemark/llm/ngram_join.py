"""Similarity join of documents on their word shingles, by prefix trees of ordered shingle sets.

Two documents link when the Jaccard similarity of their distinct five-word
shingles reaches a threshold.  The join is exact and has these steps:

1. Every text becomes a set of 64-bit shingle hashes.  Documents with equal sets
   are one node from here on, so copies are never expanded into pairs.
2. Shingles get one global order by the number of sets that hold them, rare ones first.  Two similar sets must share
   a shingle within the first ``n - ceil(threshold * n) + 1`` of that order.  Sets that do are put into one family.
   The numbers are exact: most texts have too many shingles of their own to be similar to any other, and stay out,
   however large the corpus is.
3. The sets of a family are stored in a prefix tree.  A probe walks the tree once, towards those sets only that hold
   enough of its own rarest shingles, and carries its overlap down the shared paths.  It leaves a subtree when the
   shingles that remain cannot reach the threshold, or when the subtree is already connected with it.

A family too large for one task is dealt over blocks which share some pivot sets.
That finds its main component.  All other links are then found by shared shingles:
the smaller of two similar sets has one of them within an even shorter prefix, which
leaves out what a template gives to all its pages.  Where many sets still share one
shingle, each task compares two blocks of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingle_sets
from tidemark.scratch import Scratch
from tidemark.sources import load

FLUSH = 1_500_000
RANGE_SHINGLES = 2_000_000
PACKED = "part int, tokens binary, owners binary, sizes binary, sharers binary"


def set_id(hashes: np.ndarray) -> int | None:
    """Identity of a shingle set: equal sets have equal ids, an empty set has none."""
    if not len(hashes):
        return None
    total = mix(hashes).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix(total).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids = [], []
        for _, hashes in shingle_sets(batch["text"]):
            sizes.append(len(hashes))
            ids.append(set_id(hashes))
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                              ["doc_id", "n_shingles", "set_id"])


def _by_range(range_bits: int, values: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per range of ``values``: what each of ``columns`` has there, as packed arrays."""
    part = (values.view(np.uint64) >> np.uint64(64 - range_bits)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange((1 << range_bits) + 1))
    parts = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([column[order[cuts[r]:cuts[r + 1]]].tobytes() for r in parts], pa.binary()) for column in columns]
    packed += [pa.array([b""] * len(parts), pa.binary())] * (4 - len(columns))
    return pa.record_batch([pa.array(parts, pa.int32()), *packed], ["part", "tokens", "owners", "sizes", "sharers"])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])


def _all_shingles(range_bits: int) -> Callable:
    """Every shingle of every text with the id and size of its set, packed by range of shingles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, count, seen = [], [], 0, set()

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(hashes) for hashes in held], np.int32)
            return _by_range(range_bits, tokens := np.concatenate(held), tokens, np.repeat(np.array(owners, np.int64), sizes), np.repeat(sizes, sizes))

        for batch in batches:
            for _, hashes in shingle_sets(batch["text"]):
                own = set_id(hashes)
                if own is None or own in seen:
                    continue
                seen.add(own)
                held.append(hashes)
                owners.append(own)
                count += len(hashes)
                if count >= FLUSH:
                    yield flush()
                    held, owners, count, seen = [], [], 0, set()
        if count:
            yield flush()
    return pack


def _shared_shingles(range_bits: int) -> Callable:
    """For one range of shingles: those that several sets hold, with the number of these sets, packed by range of set ids."""
    def find(table: pa.Table) -> pa.Table:
        tokens, owners, sizes = _unpacked(table, "tokens", np.uint64), _unpacked(table, "owners", np.int64), _unpacked(table, "sizes", np.int32)
        order = np.argsort(tokens)
        same = tokens[order[1:]] == tokens[order[:-1]]
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        order = order[np.lexsort((owners[order], tokens[order]))]
        tokens, owners, sizes = tokens[order], owners[order], sizes[order]
        own = np.insert((tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1]), 0, True)[:len(tokens)]  # without copies of a set
        tokens, owners, sizes = tokens[own], owners[own], sizes[own]
        first = np.flatnonzero(np.insert(tokens[1:] != tokens[:-1], 0, True)[:len(tokens)])
        sharers = np.diff(np.append(first, len(tokens)))
        sharers = np.repeat(sharers, sharers).astype(np.int32)
        many = sharers > 1
        return pa.Table.from_batches([_by_range(range_bits, owners[many], tokens[many], owners[many], sizes[many], sharers[many])])
    return find


def _prefixes(percent: int) -> Callable:
    """For one range of sets: the shingles of each set's prefix that other sets hold too.

    ``lead`` marks those that it must share with a similar set of its size or larger.
    """
    def choose(table: pa.Table) -> pa.Table:
        tokens, owners = _unpacked(table, "tokens", np.uint64), _unpacked(table, "owners", np.int64)
        sizes, sharers = _unpacked(table, "sizes", np.int32), _unpacked(table, "sharers", np.int32)
        order = np.lexsort((tokens, sharers, owners))
        tokens, owners, n = tokens[order], owners[order], sizes[order].astype(np.int64)
        first = np.flatnonzero(np.insert(owners[1:] != owners[:-1], 0, True))
        shared = np.diff(np.append(first, len(owners)))
        # Shingles that no other set holds are the rarest and come before these.
        place = n - np.repeat(shared, shared) + np.arange(len(owners)) - np.repeat(first, shared)
        keep = place <= n + percent * -n // 100
        lead = place <= n + 2 * percent * -n // (100 + percent)
        return pa.table([pa.array(tokens[keep].view(np.int64)), pa.array(owners[keep]), pa.array(lead[keep])], ["key", "set_id", "lead"])
    return choose


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted, keep, data = batch["set_id"].to_pylist(), [], []
        for i, hashes in shingle_sets(batch["text"]):
            if set_id(hashes) == wanted[i]:
                keep.append(i)
                data.append(hashes.tobytes())
        rest = batch.select(["family", "set_id", "size"]).take(pa.array(keep, pa.int64()))
        yield pa.record_batch([*rest.columns, pa.array(data, pa.binary())], [*rest.schema.names, "shingles"])


class PrefixTree:
    """A path-compressed prefix tree over sets sorted in lexicographic order.

    A node covers the sets ``lo`` to ``hi`` and holds the shingles ``start`` to
    ``end`` which all of them have in common after their parent's.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.shared = np.array([_common(a, b) for a, b in zip(sets[:-1], sets[1:])], np.int64)
        self.root = self.node(0, len(sets), 0)

    def node(self, lo: int, hi: int, start: int) -> list:
        end = int(self.shared[lo:hi - 1].min()) if hi - lo > 1 else int(self.sizes[lo])
        return [lo, hi, start, end, None]

    def children(self, node: list) -> tuple[list[list], np.ndarray]:
        """The nodes below ``node``, and the first set of each."""
        lo, hi, _, end, known = node
        if known is None:
            cuts = lo + 1 + np.flatnonzero(self.shared[lo:hi - 1] == end)
            starts = np.insert(cuts, 0, lo)
            known = node[4] = [self.node(a, b, end) for a, b in zip(starts.tolist(), [*cuts.tolist(), hi])], starts
        return known

    def partners(self, probe: int, near: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[int]:
        """Those of the sets ``near`` as similar to ``probe`` as asked, skipping those that have its label when they are reached."""
        own, n = self.sets[probe], len(self.sets[probe])
        stack = [(self.root, near, 0, 0)]
        while stack:
            node, near, overlap, passed = stack.pop()
            near = near[labels[near] != labels[probe]]
            if not len(near):
                continue
            lo, hi, start, end, _ = node
            sizes = self.sizes[near]
            least, most = int(sizes.min()), int(sizes.max())
            needed = -(-percent * (n + least) // (100 + percent))
            if min(n, most) < needed:
                continue
            if end > start:
                edge = self.sets[lo][start:end]
                at = np.searchsorted(own, edge)
                overlap += int((own[np.minimum(at, n - 1)] == edge).sum())
                passed = int(np.searchsorted(own, edge[-1], "right"))
            if overlap + min(n - passed, most - end) < needed:
                continue
            if hi - lo == 1:
                yield lo
            else:
                children, starts = self.children(node)
                child = np.searchsorted(starts, near, "right") - 1
                cuts = np.flatnonzero(np.diff(child)) + 1
                stack.extend((children[c], part, overlap, passed) for c, part in zip(child[np.append(0, cuts)], np.split(near, cuts)))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def by_rarity(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets with their shingles numbered from the rarest to the most frequent among them."""
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return [np.sort(part) for part in np.split(rank[number], np.cumsum([len(s) for s in sets])[:-1])]


class Holders:
    """Which sets hold a shingle; the sets are numbered by rarity."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(shingles, kind="stable")]
        self.ends = np.cumsum(np.bincount(shingles))

    def near(self, probe: int, labels: np.ndarray, percent: int) -> np.ndarray:
        """Earlier sets of other labels that hold enough of the probe's rarer shingles to be similar to it.

        Three quarters of them tell nearly all sets apart, and the last quarter is what most sets hold.
        """
        n = len(self.sets[probe])
        prefix = self.sets[probe][:max(n * 3 // 4, n + percent * -n // 100 + 1)]
        ends = self.ends[prefix]
        counts = ends - np.where(prefix > 0, self.ends[prefix - 1], 0)
        held = self.owners[np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())]
        common, sizes = np.bincount(held, minlength=probe)[:probe], self.sizes[:probe]
        most = common + np.minimum(n - len(prefix), sizes - common)
        return np.flatnonzero((most >= -(-percent * (n + sizes) // (100 + percent))) & (labels[:probe] != labels[probe]))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Components of ``sets`` (distinct) as labels, starting from ``labels``.

    Finds a link for every pair of components that has one between two sets of
    which at least one is a probe.  Pairs within a component are not compared.
    """
    sets = by_rarity(sets)
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets, labels = [sets[i] for i in order], labels[order].copy()
    tree, holders, probes = PrefixTree(sets), Holders(sets), probes[order]
    for i in range(1, len(order)):
        hidden = labels
        if not probes[i]:
            hidden = labels.copy()
            hidden[~probes] = labels[i]
        for j in tree.partners(i, holders.near(i, hidden, percent), hidden, percent):
            if labels[j] != labels[i]:
                old = labels[j]
                labels[labels == old] = labels[i]
                hidden[hidden == old] = labels[i]
    result = np.empty_like(labels)
    result[order] = labels
    return result


def _tiles(keyed: DataFrame, block_sets: int) -> DataFrame:
    """The sets of each task (``key``, ``row``, ``column``), at most about two blocks, for all that share a shingle.

    A new link has a set outside the main component and a leading one.  The fewer of these make the rows, and all sets the columns.
    """
    groups = keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.count_if("outside").alias("n_outside"), F.count_if("lead").alias("n_lead"),
        F.min("label").alias("low"), F.max("label").alias("high")).where("low < high and n_outside > 0 and n_lead > 0")
    rows = F.ceil(F.least("n_outside", "n_lead") / block_sets).cast("int")
    columns = F.ceil(F.col("n") / block_sets).cast("int")
    place = lambda blocks: F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    tile = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    as_column = F.transform(F.sequence(F.lit(0), rows - 1), lambda row: tile(row, place(columns)))
    as_row = F.transform(F.sequence(F.lit(0), columns - 1), lambda column: tile(place(rows), column))
    in_row = F.when(F.col("n_outside") < F.col("n_lead"), F.col("outside")).otherwise(F.col("lead"))
    return keyed.join(groups, "key").select(
        "key", "set_id", "label", F.col("lead").alias("probe"), F.inline(F.when(in_row, F.array_union(as_column, as_row)).otherwise(as_column)))


def _join_block(percent: int) -> Callable:
    def join(table: pa.Table) -> pa.Table:
        ids, rows = np.unique(table["set_id"].to_numpy(), return_index=True)
        column = table["shingles"].combine_chunks()
        sets = [np.frombuffer(column[int(i)].as_buffer(), np.uint64) for i in rows]
        labels = link_sets(sets, table["label"].to_numpy()[rows], table["probe"].to_numpy(zero_copy_only=False)[rows], percent)
        return pa.table([pa.array(ids), pa.array(labels)], ["a", "b"])
    return join


def ngram_jaccard_components(documents: DataFrame, percent: int = 80, block_sets: int = 4000, pivots: int = 64,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at least ``percent``
    per cent similarity, the document's own included.  Null and empty texts, and
    texts of white space only, have no shingles and link with nothing.  Repeated
    rows stay, and an empty table gives an empty result.  Rows with a null id take
    part; a component of such rows only has a null id.  Other columns are not read.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    described = scratch.save(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long"), "described")
    nodes = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    shingles = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    range_bits = max(4, min(16, (shingles // RANGE_SHINGLES).bit_length()))
    prefixes = scratch.save(
        texts.select("text").mapInArrow(_all_shingles(range_bits), PACKED).groupBy("part").applyInArrow(_shared_shingles(range_bits), PACKED)
        .groupBy("part").applyInArrow(_prefixes(percent), "key long, set_id long, lead boolean"), "prefixes")
    leaders = prefixes.groupBy("key").agg(F.min("set_id").alias("leader"))
    sharing = prefixes.join(leaders, "key").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    families = scratch.save(connected_components(sharing, scratch, "families")
                            .select(F.col("node").alias("set_id"), F.col("root").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    wanted = families.join(sizes, "family").join(nodes, "set_id").withColumnRenamed("doc_id", "first_doc")
    members = scratch.save(
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_doc"])).select("family", "set_id", "size", "text")
        .mapInArrow(_sets, "family long, set_id long, size long, shingles binary"), "members")

    blocks = F.ceil(F.col("size") / block_sets)
    every_block = F.sequence(F.lit(0), (blocks - 1).cast("int"))
    own_block = F.array(F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
    joined = "a long, b long"
    is_pivot = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("size")) < pivots
    links = scratch.save(
        members.withColumn("block", F.explode(F.when(is_pivot, every_block).otherwise(own_block)))
        .withColumn("label", F.col("set_id")).withColumn("probe", F.lit(True))
        .groupBy("family", "block").applyInArrow(_join_block(percent), joined), "links")
    components = connected_components(links, scratch, "components")

    large = members.where(F.col("size") > block_sets)
    if large.limit(1).count():
        labelled = large.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "label", F.coalesce("root", "set_id")).drop("root")
        counts = labelled.groupBy("family", "label").agg(F.count("*").alias("n"))
        main = counts.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
        keyed = scratch.save(
            labelled.join(main, "family").select("set_id", "label", (F.col("label") != F.col("main")).alias("outside")).join(prefixes, "set_id"), "keys")
        more = (_tiles(keyed, block_sets).join(large.select("set_id", "shingles"), "set_id")
                .groupBy("key", "row", "column").applyInArrow(_join_block(percent), joined))
        components = connected_components(links.unionByName(more), scratch, "all-components")

    rooted = nodes.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = rooted.join(smallest, "root").select("set_id", "component_id")
    return described.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def run_ngram_jaccard_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return ngram_jaccard_components(load(spark, root, "documents"))
