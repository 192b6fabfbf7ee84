"""From raw documents to packed training sequences, in stages that each work on all that the one before kept.

An empty table goes through all stages and gives no sequences.  Columns besides those of the documents stay, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import remove_contaminated
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.ngram_join import ngram_jaccard_components
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_rules import quality_rules
from tidemark.scratch import Scratch
from tidemark.sources import load


def aside(docs: DataFrame, added: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of ``docs``, which adds a column ``added``; a column of that name which ``docs`` has of its own comes through unharmed."""
    own = [c for c in docs.columns if c.lower() == added]
    free = next(name for k in range(len(docs.columns) + 1) if (name := f"own_{added}_{k}") not in map(str.lower, docs.columns))
    return stage(docs.withColumnsRenamed({c: free for c in own})).select(*(F.col(free).alias(c) if c in own else F.col(f"`{c}`") for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return aside(docs, "quality", lambda own: quality_rules(own).where("quality.kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of repeated line runs; a document of which no word is left goes."""
    changed = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    return aside(docs, "removed_lines", lambda own: remove_repeated_lines(own).where(
        (F.col("removed_lines") == 0) | F.col("text").rlike("[^ \\t-\\r]")).withColumn("n_chars", changed.cast("long")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that near-duplicate links connect, the one with the smallest id.  Rows without an id stay."""
    first = ngram_jaccard_components(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
    return aside(kept, "text_key", lambda own: own.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, load(spark, sf_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    scratch, docs, before = Scratch(spark), load(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            scratch.drop(before)
        before = name.replace(" ", "-")
    return docs
