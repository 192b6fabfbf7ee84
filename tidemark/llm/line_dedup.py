"""Removal of repeated runs of lines, by prefix doubling over sequences of line ids.

Of every run of lines that the corpus holds more than once, the first copy stays and later ones go.
Lines that occur once end a run, so only repeated lines take part:

1. Doubling names every run of 1, 2, 4, ... lines: the name of a run is made of the names of its halves.
2. From the longest power down, each line extends its run as long as an equal run starts earlier.  Runs with one
   name are an interval of suffixes with that common prefix, and its first member is the copy to keep.  That member
   stays in the interval as a witness, so that later copies can go on extending against it.
3. Lines covered by a run with enough words go.

Only built-in functions are used.  A document's own lines are ordered by windows within that document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.scratch import Scratch
from tidemark.sources import load


def _lines(texts: DataFrame) -> DataFrame:
    """Every line with a word: its document, its place among such lines, and the place in the text."""
    numbered = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("row"))),
                        lambda x: x["line"].rlike("[^ \\t-\\r]"))
    return texts.select("doc_id", "doc_key", F.posexplode(numbered).alias("seq", "x")).select(
        "doc_id", "doc_key", "seq", "x.row", F.xxhash64("x.line").alias("name0"),
        F.regexp_count(F.col("x.line"), F.lit("[^ \\t-\\r]+")).alias("words0"))


def _doubled(repeated: DataFrame, levels: int) -> DataFrame:
    """Names and word counts of the runs of ``2**level`` lines that start at each line, null where the run breaks off."""
    by_run = Window.partitionBy("doc_key", "run").orderBy("seq")
    for level in range(1, levels):
        half = 1 << (level - 1)
        name, words = f"name{level - 1}", f"words{level - 1}"
        after = F.lead(name, half).over(by_run)
        repeated = repeated.withColumn(f"name{level}", F.when(after.isNotNull(), F.xxhash64(name, after))).withColumn(
            f"words{level}", F.col(words) + F.lead(words, half).over(by_run))
    return repeated


def repeated_lines(texts: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """``doc_key`` and ``row`` of the lines to remove from ``texts`` (``doc_id``, ``doc_key``, ``text``)."""
    lines = _lines(texts)
    often = lines.groupBy("name0").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    in_text = Window.partitionBy("doc_key").orderBy("seq")
    repeated = scratch.save(
        lines.join(often, "name0").dropDuplicates(["doc_key", "seq"]).withColumn("run", F.col("seq") - F.row_number().over(in_text)), "repeated")
    longest = repeated.groupBy("doc_key", "run").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 1
    levels = longest.bit_length()
    names = scratch.save(_doubled(repeated, levels), "names")

    # A witness row keeps the first copy of a run comparable at the run's length, while its own search goes on at a shorter one.
    found = names.select("doc_id", "doc_key", "seq", F.lit(0).alias("length"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("name"),
                         F.lit(False).alias("witness"))
    for level in reversed(range(levels)):
        ahead = names.where(f"name{level} is not null").select(
            "doc_key", (F.col("seq")).alias("at"), F.col(f"name{level}").alias("next"), F.col(f"words{level}").alias("more"))
        longer = (found.withColumn("at", F.col("seq") + F.col("length")).join(ahead, ["doc_key", "at"])
                  .withColumn("next", F.xxhash64("name", "next")))
        place = F.struct("doc_id", "doc_key", "seq")
        first = longer.groupBy("next").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        extended = longer.join(first, "next").select("doc_key", "seq", "length", "next", "more", (place == F.col("first")).alias("leads"))
        if level == 0:
            extended = extended.where("not leads")
        same = F.struct("length", "words", "name", "witness")
        grown = F.struct((F.col("length") + (1 << level)).alias("length"), (F.col("words") + F.col("more")).alias("words"),
                         F.col("next").alias("name"), F.col("leads").alias("witness"))
        found = found.join(extended, ["doc_key", "seq", "length"], "left").select("doc_id", "doc_key", "seq", F.inline(
            F.when(F.col("next").isNull(), F.array(same)).when(F.col("leads"), F.array(same, grown)).otherwise(F.array(grown))))
        found = scratch.save(found, f"found{level}")
        scratch.drop(f"found{level + 1}")
    found = found.where("not witness")
    reach = F.max(F.when(F.col("words") >= min_words, F.col("seq") + F.col("length"))).over(in_text)
    return (found.withColumn("reach", reach).where("seq < reach").select("doc_key", "seq")
            .join(names.select("doc_key", "seq", "row"), ["doc_key", "seq"]).select("doc_key", "row"))


def remove_repeated_lines(documents: DataFrame, min_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from the text, and their number in ``removed_lines``.

    A run counts from ``min_words`` words on.  "Later" goes by the id, then by the place in the text.  Lines are
    equal when all their characters are; lines without words are never removed and do not end a run.  Null and
    empty texts stay as they are.  Repeated rows with one id and text are one document and get the same result.
    Null ids come first, other columns stay, but for one named ``removed_lines``, and an empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession)
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = documents.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), key.alias("doc_key"), F.col(text_col).alias("text"))
    gone = repeated_lines(texts, min_words, scratch).groupBy("doc_key").agg(F.collect_list("row").alias("gone"))

    names = [c for c in documents.columns if c != "removed_lines"]
    lines = F.split(F.col(f"d.{text_col}"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("g.gone"))
    rebuilt = F.when(F.col("g.gone").isNull(), F.col(f"d.{text_col}")).otherwise(
        F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n"))[0])
    return documents.withColumn("__key", key).alias("d").join(gone.alias("g"), F.col("d.__key") == F.col("g.doc_key"), "left").select(
        *(rebuilt.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in names),
        F.coalesce(F.size("g.gone"), F.lit(0)).alias("removed_lines"))


def run_remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The texts of ``documents`` without later copies of repeated line runs."""
    return remove_repeated_lines(load(spark, root, "documents")).select("doc_id", "removed_lines", "text")
