"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Everything is computed by built-in functions within the row, so a document costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import load

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in that is was it for with he be on by at as his had not are but from or have an they which you "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se "
    "el y los del las con no su para al lo como más pero sus").split()


class Rule(NamedTuple):
    """A document passes when ``measure`` lies between ``least`` and ``most``; None leaves a side open."""
    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("chars_per_word", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
)
SHORT = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _count_repeated(words: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more."""
    def in_order(windows: Column) -> Column:
        """Starts of windows with an equal one; equal windows are neighbours once sorted."""
        return let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
                           F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(in_order(h), covered))))


def _measure(text: Column) -> Column:
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(words, lambda w: let(lines, lambda rows: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        _count_repeated(w).cast("long").alias("n_repeat_words"),
        F.size(rows).cast("long").alias("n_lines"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))))


def _passes(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """The threshold table as one condition; a measure without a value passes."""
    passed = F.lit(True)
    for rule in rules:
        for bound, test in ((rule.least, Column.__ge__), (rule.most, Column.__le__)):
            if bound is not None:
                passed &= F.coalesce(test(measures[rule.measure], F.lit(bound)), F.lit(True))
    return passed


def quality_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``documents`` with a struct column ``quality``: counts, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` holds for fewer than 10 words, or when more than a fifth of them lie in
    repeated five-word windows; ``kept`` also asks for all ``rules``.  A null or empty text has no words and
    fails.  The share of stop words is judged from ``SHORT`` words on.  Rows are judged one by one, and repeated rows and other columns stay as they are, but for a column named ``quality``.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")

    def judged(measures: Column) -> Column:
        q = {name: measures[name] for name in names}
        words = F.nullif(q["n_words"], F.lit(0))
        shares = {"chars_per_word": q["word_chars"] / words, "symbols_per_word": q["n_symbols"] / words,
                  "stop_word_share": F.when(words >= SHORT, q["n_stop_words"] / words),
                  "duplicate_line_share": q["n_dup_lines"] / F.nullif(q["n_lines"], F.lit(0))}
        failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
        return F.struct(*(q[name].alias(name) for name in names), failed.alias("base_failed"), (~failed & _passes(rules, shares)).alias("kept"))

    # One expression, so that a filter on the verdict does not compute the measures once for each rule.
    return documents.withColumn("quality", let(_measure(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), judged))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict for every row of ``documents``."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")
    return quality_rules(load(spark, root, "documents")).select("doc_id", *(f"quality.{n}" for n in names))
