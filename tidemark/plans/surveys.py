"""Survey answers joined with what the member did: follow-up lists, retention by score, and word weights."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import is_paid
from tidemark.functions.text import ENGLISH_STOP_WORDS
from tidemark.functions.time import day_end, lit_date
from tidemark.operators.changes import distinct_changes, intervals, state_at
from tidemark.operators.temporal import last_event_until
from tidemark.plans import defaults as D
from tidemark.plans.engagement import console_types
from tidemark.plans.text_mining import words
from tidemark.sources.tables import load

SCORED_TYPES = ("NPS", "Exit")


def without_double_submissions(responses: DataFrame, within_s: int = 60) -> DataFrame:
    """Answers without those that repeat the member's own answer of at most ``within_s`` seconds before.

    A repeat has the same survey type, rating and remarks.  Anonymous answers are never repeats, and they skip the
    window, so they don't gather in one partition.
    """
    known = responses.where(F.col("user_id").isNotNull())
    before = F.lag("submitted").over(Window.partitionBy("user_id", "survey_type", "rating", "remarks").orderBy("submitted", "response_id"))
    near = F.timestamp_diff("MICROSECOND", before, F.col("submitted")) <= within_s * 1_000_000
    first = known.withColumn("_repeat", F.coalesce(near, F.lit(False))).where(~F.col("_repeat")).drop("_repeat")
    return first.unionByName(responses.where(F.col("user_id").isNull()))


def low_score_followup(responses: DataFrame, members: DataFrame, logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """Detractors and passives with their remarks, the equipment last used before the answer, and an address.

    Output: response_id, user_id, submitted, survey_type, rating, tag, remarks, equipment_type, email.
    """
    low = without_double_submissions(responses.where(F.col("survey_type").isin(*SCORED_TYPES))).where(F.col("rating").between(0, 8))
    used = logs.join(console_types(consoles).select("software_number", "equipment_type"), "software_number").select(
        "user_id", "start", F.struct("log_id", "equipment_type").alias("use"))
    last = last_event_until(low.where(F.col("user_id").isNotNull()).select("response_id", "user_id", "submitted"), used, "response_id", "user_id",
                            "submitted", "start", "use")
    email = F.lower(F.trim("email"))
    contact = members.select("user_id", F.when(email != "", email).alias("email"))
    tag = F.when(F.col("rating") <= 6, "detractor").otherwise("passive")
    return low.join(last, "response_id", "left").join(contact, "user_id", "left").select(
        "response_id", "user_id", "submitted", "survey_type", "rating", tag.alias("tag"), "remarks", F.col("use.equipment_type").alias("equipment_type"), "email")


def run_low_score_followup(spark: SparkSession, root: str) -> DataFrame:
    return low_score_followup(*(load(spark, root, t) for t in ("survey_responses", "members", "workout_logs", "consoles")))


def retention_by_survey_score(responses: DataFrame, history: DataFrame, members: DataFrame, as_of=D.AS_OF,
                              days: Iterable[int] = (30, 90, 180, 365)) -> DataFrame:
    """Share of paying promoters, passives and detractors who still pay some days (of 24 hours) after their answer.

    Only answers old enough at the end of ``as_of`` (UTC) count for a number of days, and nothing after it matters.
    Output: tag, days, answers, retained, rate.
    """
    end = day_end(lit_date(as_of))
    secondary = members.where(F.col("is_secondary") == 1).select("user_id")
    answers = without_double_submissions(responses.where((F.col("survey_type") == "NPS") & F.col("user_id").isNotNull() & (F.col("submitted") < end))).where(
        F.col("rating").between(0, 10)).join(secondary, "user_id", "left_anti")
    tag = F.when(F.col("rating") <= 6, "detractor").when(F.col("rating") <= 8, "passive").otherwise("promoter")
    states = intervals(distinct_changes(history.where(F.col("changed_at") < end)))
    pays = is_paid("state_subscription", "state_payment")
    asked = answers.select("user_id", "submitted", tag.alias("tag"))
    counted = state_at(asked, "submitted", states, inclusive=True).where(pays).select(*asked.columns, F.explode(F.array(*map(F.lit, days))).alias("days"))
    later = counted.withColumn("at", F.col("submitted") + F.make_dt_interval(days="days")).where(F.col("at") <= end)
    return state_at(later, "at", states, inclusive=True).groupBy("tag", "days").agg(
        F.count(F.lit(1)).alias("answers"), F.count(F.when(pays, 1)).alias("retained")).withColumn("rate", F.col("retained") / F.col("answers"))


def run_retention_by_survey_score(spark: SparkSession, root: str) -> DataFrame:
    return retention_by_survey_score(*(load(spark, root, t) for t in ("survey_responses", "account_history", "members")))


def word_polarity(responses: DataFrame, prior: float = 100.0, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """How much more often each word occurs in answers with a high rating (9, 10) than with a low one (0 to 6).

    ``weight`` is the logarithm of the ratio of both shares.  ``prior`` answers with the word's overall share are
    added to each side, so rare words stay near 0.  Output: word, high, low, weight.
    """
    rated = without_double_submissions(responses.where(F.col("survey_type").isin(*SCORED_TYPES))).where(
        F.col("rating").between(0, 6) | F.col("rating").isin(9, 10)).withColumn("is_high", F.col("rating") >= 9)
    totals = rated.agg(F.count(F.when(F.col("is_high"), 1)).alias("H"), F.count(F.when(~F.col("is_high"), 1)).alias("L"))
    held = words(rated, stop_words).select("response_id", "word").distinct().join(rated.select("response_id", "is_high"), "response_id")
    counts = held.groupBy("word").agg(F.count(F.when(F.col("is_high"), 1)).alias("high"), F.count(F.when(~F.col("is_high"), 1)).alias("low"))
    n_high, n_low = totals.select("H").scalar(), totals.select("L").scalar()
    share = (F.col("high") + F.col("low")) / (n_high + n_low)

    def smoothed(count: str, total):
        return F.log((F.col(count) + prior * share) / (total + prior))

    return counts.select("word", "high", "low", F.round(smoothed("high", n_high) - smoothed("low", n_low), 6).alias("weight"))


def run_word_polarity(spark: SparkSession, root: str) -> DataFrame:
    return word_polarity(load(spark, root, "survey_responses"))


def strongest_words(weights: DataFrame, n: int = 500) -> dict[str, float]:
    """The ``n`` words with the largest positive and negative weights each: a lexicon for the sentiment jobs."""
    lexicon: dict[str, float] = {}
    for sign in (1, -1):
        top = weights.where(F.col("weight") * sign > 0).orderBy(F.abs("weight").desc(), "word").limit(n)
        lexicon |= {r["word"]: r["weight"] for r in top.collect()}
    return lexicon


def polarity_labels(lexicon: dict[str, float]) -> dict[str, str]:
    """The same lexicon as ``positive`` and ``negative``, for jobs that count words."""
    return {word: "positive" if weight > 0 else "negative" for word, weight in lexicon.items()}
