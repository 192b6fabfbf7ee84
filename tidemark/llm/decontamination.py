"""Search of documents for passages of a benchmark, by item-sized windows and their shingles.

A window of a document has as many words as the benchmark item it is held against.  It matches when the two have
most of their five-word shingles in common, each weighted by how often it occurs.  The steps:

1. Shingles of all documents meet those of the benchmark, and are counted.
2. A window as similar as asked holds so many of an item's shingles that it must hold one of the few rarest.  Only
   these say where windows are compared, so an instruction that many items and documents share proposes none.
3. Around each such place every window is compared, first by a bound, then exactly.  No match is lost.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import let
from tidemark.scratch import Scratch
from tidemark.sources import load

SHINGLE = 5
BROADCAST_SHINGLES = 1_000_000


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of a text in order; none for shorter texts."""
    words = F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), "")
    return let(words, lambda w: F.when(F.size(w) < SHINGLE, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))))


def _common(a: Column, b: Column) -> Column:
    """Number of elements that two arrays share; an element counts as often as both have it."""
    def again(array: Column) -> Column:
        return let(F.array_sort(array), lambda ranked: F.filter(ranked, lambda x, i: (i > 0) & (x == F.get(ranked, i - 1))))

    def times(array: Column, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y == x))
    more = let(again(a), lambda p: let(again(b), lambda q: F.aggregate(
        F.array_intersect(p, q), F.lit(0), lambda total, x: total + F.least(times(p, x), times(q, x)))))
    return F.size(F.array_intersect(a, b)) + more


def _least_common(n: Column, similarity: float) -> Column:
    """How many of the ``n`` shingles of an item a window as similar as asked has at least."""
    return F.ceil(n * similarity - 1e-9).cast("int")


def _best_window(region: Column, item: Column, n_starts: Column, similarity: float) -> Column:
    """Similarity and start, negated, of the most similar window that begins at one of the first ``n_starts`` shingles of a region."""
    def compare(start: Column) -> Column:
        window = F.slice(region, start + 1, F.size(item))
        share = let(_common(window, item), lambda common: common / (F.size(window) + F.size(item) - common))
        return F.struct(share.alias("similarity"), (-start).alias("before"))
    known = F.transform(region, lambda x: F.array_contains(item, x))
    possible = let(known, lambda flags: F.filter(F.sequence(F.lit(0), F.least(n_starts, F.size(region)) - 1), lambda start: F.size(
        F.array_remove(F.slice(flags, start + 1, F.size(item)), False)) >= _least_common(F.size(item), similarity)))
    return F.array_max(F.transform(possible, compare))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``start_word``, ``similarity``, ``text_key``.

    The best window is reported, the first of equal ones.  ``text_key`` is ``xxhash64`` of the document's text.  Letter case
    does not count.  Null texts and texts or items of fewer than five words match nothing, repeated rows give one result, and
    empty tables give an empty result.  Rows with a null id are found too.  Texts are searched whole however long they are; the
    cost of a match grows with the square of the item's length.  Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    items = scratch.save(benchmark.select(F.col(item_col).alias("item_id"), shingles(F.col(item_text_col)).alias("item"))
                         .where(F.size("item") > 0).distinct().withColumn("item_key", F.xxhash64("item_id", "item")), "items")
    few = items.agg(F.sum(F.size("item"))).first()[0] or 0
    sized = F.broadcast if few <= BROADCAST_SHINGLES else lambda frame: frame

    hits = scratch.save(texts.select("doc_id", "text_key", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
                        .join(sized(items.select(F.explode("item").alias("shingle")).distinct()), "shingle"), "hits")
    frequency = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    by_rarity = (items.select("item_key", F.explode("item").alias("shingle")).join(frequency, "shingle", "left").groupBy("item_key")
                 .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle"))).alias("ranked")))
    size = F.size("ranked")
    rare = by_rarity.select("item_key", size.alias("size"), F.explode(F.array_distinct(
        F.slice("ranked", F.lit(1), size - _least_common(size, similarity) + 1))).alias("rare")).select("item_key", "size", "rare.shingle")
    # Stretches as long as the item: the windows that hold a place begin in its stretch or in the one before.
    places = scratch.save(
        hits.join(sized(rare), "shingle").select("doc_id", "text_key", "item_key", "size", F.floor(F.col("at") / F.col("size")).cast("int").alias("stretch"))
        .distinct().select("doc_id", "text_key", F.struct(
            "item_key", F.greatest((F.col("stretch") - 1) * F.col("size") + 1, F.lit(0)).alias("first"),
            ((F.col("stretch") + 1) * F.col("size")).alias("end"), "size").alias("place"))
        .groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places")), "places")

    found = texts.alias("t").join(places.alias("p"), (F.col("t.text_key") == F.col("p.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")))
    regions = found.select("t.doc_id", "t.text_key", F.explode(let(shingles(F.col("text")), lambda own: F.transform("places", lambda p: F.struct(
        p["item_key"].alias("item_key"), p["first"].alias("first"), (p["end"] - p["first"]).alias("n_starts"),
        F.slice(own, p["first"] + 1, p["end"] - p["first"] + p["size"] - 1).alias("region"))))).alias("r")).select("doc_id", "text_key", "r.*")
    matched = (regions.join(sized(items), "item_key")
               .select("doc_id", "text_key", "item_id", "first", _best_window(F.col("region"), F.col("item"), F.col("n_starts"), similarity).alias("best"))
               .where(F.col("best.similarity") >= similarity))
    best = matched.groupBy("doc_id", "item_id", "text_key").agg(
        F.max(F.struct(F.col("best.similarity").alias("similarity"), (F.col("best.before") - F.col("first")).alias("before"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity", "text_key")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a passage of ``benchmark``; rows and columns else stay as they are."""
    found = find_benchmark_passages(documents, benchmark, **options).select(F.col("text_key").alias("__found")).distinct()
    text = options.get("text_col", "text")
    return documents.join(found, F.xxhash64(documents[text]) == found["__found"], "left_anti")


def run_find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return find_benchmark_passages(load(spark, root, "documents"), load(spark, root, "benchmark")).drop("text_key")
