"""Renewals: failed attempts and what became of them, and how long renewed members stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import is_free, is_paid
from tidemark.functions.time import day_start, lit_date
from tidemark.operators.changes import distinct_changes, intervals, state_at
from tidemark.plans.churn import failure_details
from tidemark.plans.orders import order_records
from tidemark.sources.tables import load

LONG_TERM = ("yearly", "two-year")
WATERFALL_FIRST = dt.date(2020, 6, 18)
WATERFALL_LAST = dt.date(2020, 10, 21)


def failure_episodes(activities: DataFrame, gap_days: int = 14) -> DataFrame:
    """Failed renewals of a user grouped into episodes, which end where no failure follows within ``gap_days``.

    Output: user_id, first_failed_at, last_failed_at, attempts, last_cause, next_failed_at (start of the next episode).
    """
    failed = activities.where(F.col("type") == "renewalFailed").select(
        "user_id", "activity_id", "created", failure_details()[1].alias("cause"))
    w = Window.partitionBy("user_id").orderBy("created", "activity_id")
    before = F.lag("created").over(w)
    opens = before.isNull() | (F.col("created") > before + F.make_dt_interval(days=F.lit(gap_days)))
    numbered = failed.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(w))
    episodes = numbered.groupBy("user_id", "episode").agg(
        F.min("created").alias("first_failed_at"), F.max("created").alias("last_failed_at"), F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("created", "activity_id", "cause")).alias("last"))
    following = F.lead("first_failed_at").over(Window.partitionBy("user_id").orderBy("episode"))
    return episodes.select("user_id", "first_failed_at", "last_failed_at", "attempts", F.col("last.cause").alias("last_cause"),
                           following.alias("next_failed_at"))


def renewal_recovery(activities: DataFrame, purchases: DataFrame, products: DataFrame, history: DataFrame, gap_days: int = 14,
                     recovery_days: int = 30) -> DataFrame:
    """Each episode of failed renewals with its outcome: ``recovered`` by a payment, member ``lost``, or ``open``.

    The outcome is looked for in the ``recovery_days`` after the last failure, which end early where the next episode
    begins.  These follow-up times never overlap, so an order belongs to one episode at most.
    """
    limit = F.col("last_failed_at") + F.make_dt_interval(days=F.lit(recovery_days))
    before_next = F.col("next_failed_at") - F.expr("INTERVAL '0.000001' SECOND")
    episodes = failure_episodes(activities, gap_days).withColumn("until", F.least(limit, before_next)).drop("next_failed_at")
    orders = order_records(purchases, products).where(F.col("order_complete") & (F.col("is_trial") == F.lit(False))).select(
        "user_id", F.struct("order_date", "order_id", "usd").alias("order"))
    inside = (F.col("order.order_date") > F.col("last_failed_at")) & (F.col("order.order_date") <= F.col("until"))
    first = episodes.select("user_id", "first_failed_at", "last_failed_at", "until").join(orders, "user_id").where(inside).groupBy(
        "user_id", "first_failed_at").agg(F.min("order").alias("paid"))
    states = state_at(episodes, "until", intervals(distinct_changes(history)), inclusive=True)
    outcome = (F.when(F.col("paid").isNotNull(), "recovered").when(is_free("state_subscription", "state_payment"), "lost").otherwise("open"))
    return states.join(first, ["user_id", "first_failed_at"], "left").select(
        "user_id", "first_failed_at", "last_failed_at", "attempts", "last_cause", outcome.alias("outcome"),
        F.col("paid.order_date").alias("recovered_at"), F.col("paid.usd").alias("usd"))


def run_renewal_recovery(spark: SparkSession, root: str) -> DataFrame:
    return renewal_recovery(*(load(spark, root, t) for t in ("user_activities", "purchases", "products", "account_history")))


def renewal_day_waterfall(history: DataFrame, first_day=WATERFALL_FIRST, last_day=WATERFALL_LAST) -> DataFrame:
    """Members whose long-term membership expires on a day, and how many of them pay at the end of every day after it.

    The cohort is fixed by each member's state before ``first_day`` (UTC).  After that only days on which a member
    starts or stops paying give a row, +1 or -1, and running sums over the days fill the grid.
    Output: cohort_day, calendar_day, users, retained.
    """
    fields = ("changed_at", "subscription_set_to", "payment_set_to", "expiration_date_set_to")
    state = F.struct(*fields)
    start = day_start(lit_date(first_day))
    base = history.where(F.col("changed_at") < start).groupBy("user_id").agg(F.max(state).alias("s"))
    due = F.to_date("s.expiration_date_set_to")
    cohort = base.where(is_paid("s.subscription_set_to", "s.payment_set_to") & F.col("s.payment_set_to").isin(*LONG_TERM)
                        & due.between(lit_date(first_day), lit_date(last_day))).select("user_id", due.alias("cohort_day"))
    later = history.where((F.col("changed_at") >= start) & (F.to_date("changed_at") <= lit_date(last_day)))
    by_day = later.groupBy("user_id", F.to_date("changed_at").alias("day")).agg(F.max(state).alias("s")).select(
        "user_id", "day", is_paid("s.subscription_set_to", "s.payment_set_to").cast("int").alias("pays"))
    before = F.coalesce(F.lag("pays").over(Window.partitionBy("user_id").orderBy("day")), F.lit(1))  # the cohort pays at first
    moves = by_day.join(cohort, "user_id").select("cohort_day", F.greatest("day", "cohort_day").alias("calendar_day"), (F.col("pays") - before).alias("move"))
    sums = moves.groupBy("cohort_day", "calendar_day").agg(F.sum("move").alias("move"))
    grid = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("users")).select(
        "cohort_day", "users", F.explode(F.sequence("cohort_day", lit_date(last_day))).alias("calendar_day"))
    run = Window.partitionBy("cohort_day").orderBy("calendar_day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(sums, ["cohort_day", "calendar_day"], "left").select(
        "cohort_day", "calendar_day", "users", (F.col("users") + F.coalesce(F.sum("move").over(run), F.lit(0))).alias("retained"))


def run_renewal_day_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return renewal_day_waterfall(load(spark, root, "account_history"))
