"""Subscription state: change timeline, snapshots, intervals, mobility, hierarchy.

The central frame is the *classified change log*: every distinct account change
with the previous state, the account events within 30 seconds of it, and the
derived membership type and user type.  Snapshots take each user's latest
classified change at a cut-off; the daily snapshot turns the change log into
per-day counts with a sweep over day boundaries instead of a user x day grid.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import (
    INTERVAL_RANK, TIER_RANK, TRIAL_EVENTS, is_paid, membership_type, rank_of, user_type,
)
from tidemark.functions.time import as_date, day_end, lit_date, local_date
from tidemark.operators.changes import distinct_changes, latest_before, user_order, with_neighbours
from tidemark.operators.temporal import tolerance_join
from tidemark.plans import defaults as D
from tidemark.session import materialize
from tidemark.sources.sinks import write_day_partitions
from tidemark.sources.tables import load

EVENT_TOLERANCE_S = 30


def secondary_flags(members: DataFrame) -> DataFrame:
    """user_id -> is_secondary boolean (one row per member)."""
    return members.select("user_id", (F.col("is_secondary") == 1).alias("is_secondary"))


def change_events(changes: DataFrame, activities: DataFrame, tolerance_s: float = EVENT_TOLERANCE_S) -> DataFrame:
    """Changes with ``event_types``: sorted distinct activity types within the tolerance."""
    acts = activities.select("user_id", F.col("created").alias("_created"), F.col("type").alias("_type"))
    keys = ["user_id", "changed_at", "subscription", "payment", "expiration_date"]
    joined = tolerance_join(changes.select(*keys), acts, "user_id", "changed_at", "_created",
                            tolerance_s, tolerance_s, how="left")
    return joined.groupBy(*keys).agg(F.array_sort(F.collect_set("_type")).alias("event_types"))


def classify_changes(history: DataFrame, activities: DataFrame, members: DataFrame) -> DataFrame:
    """The classified change log.

    Output: user_id, changed_at, subscription, payment, expiration_date, event_types,
    is_secondary, membership_type, user_type, seq, prev_subscription, prev_payment,
    prev_changed_at, prev_user_type, prev_membership_type, next_changed_at.
    """
    ch = change_events(distinct_changes(history), activities)
    ch = ch.join(secondary_flags(members), "user_id", "left").withColumn(
        "is_secondary", F.coalesce("is_secondary", F.lit(False))
    )
    trial_event = F.exists("event_types", lambda t: t.isin(*TRIAL_EVENTS))
    ch = ch.withColumn("membership_type", membership_type("subscription", "payment", "is_secondary"))
    ch = ch.withColumn("user_type", user_type("membership_type", "is_secondary", trial_event))
    w = user_order()
    return (
        with_neighbours(ch)
        .withColumn("prev_user_type", F.lag("user_type").over(w))
        .withColumn("prev_membership_type", F.lag("membership_type").over(w))
    )


def change_timeline(history: DataFrame, activities: DataFrame, members: DataFrame) -> DataFrame:
    """Every distinct account change with its previous state, nearby events and types."""
    return classify_changes(history, activities, members).select(
        "user_id", "changed_at", "subscription", "payment", "prev_subscription", "prev_payment",
        "event_types", "membership_type", "user_type",
    )


def run_change_timeline(spark: SparkSession, root: str) -> DataFrame:
    return change_timeline(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                           load(spark, root, "members"))


def latest_classified(classified: DataFrame, as_of) -> DataFrame:
    """Each user's latest classified change with Denver local date on or before ``as_of``."""
    fields = ["changed_at", "subscription", "payment", "user_type", "membership_type", "is_secondary"]
    return (
        classified.where(local_date("changed_at") <= lit_date(as_of))
        .groupBy("user_id")
        .agg(F.max(F.struct(*fields)).alias("s"))
        .select("user_id", *[F.col(f"s.{f}").alias(f) for f in fields])
    )


def subscriber_snapshot(history: DataFrame, activities: DataFrame, members: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Accounts by role, user type and membership type at the end of ``as_of`` (Denver)."""
    latest = latest_classified(classify_changes(history, activities, members), as_of)
    role = F.when(F.col("is_secondary"), F.lit("secondary")).otherwise(F.lit("primary"))
    return (
        latest.groupBy(role.alias("account_role"), "user_type", "membership_type")
        .agg(F.countDistinct("user_id").alias("users"))
    )


def workouts_by_member_type(history: DataFrame, activities: DataFrame, members: DataFrame, logs: DataFrame,
                            as_of=D.AS_OF, new_since=D.RANGE_START) -> DataFrame:
    """Members and their workouts by user type, membership type and whether they joined since ``new_since``.

    Types are those at the end of ``as_of``, and workouts are distinct logs up to it (Denver days).  Members
    without a workout count as users with 0; a member without a creation time is ``OLD``.
    Output: user_type, membership_type, joined (NEW or OLD), users, workouts.
    """
    latest = latest_classified(classify_changes(history, activities, members), as_of)
    done = logs.where(local_date("start") <= lit_date(as_of)).select("log_id", "user_id").dropDuplicates(["log_id"]).groupBy(
        "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = F.when(local_date("created") >= lit_date(new_since), F.lit("NEW")).otherwise(F.lit("OLD"))
    who = members.groupBy("user_id").agg(F.min("created").alias("created")).select("user_id", joined.alias("joined"))
    return latest.join(who, "user_id").join(done, "user_id", "left").groupBy("user_type", "membership_type", "joined").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).alias("workouts"))


def run_workouts_by_member_type(spark: SparkSession, root: str) -> DataFrame:
    return workouts_by_member_type(*(load(spark, root, t) for t in (
        "account_history", "user_activities", "members", "workout_logs")))


def run_subscriber_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_snapshot(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                               load(spark, root, "members"))


def mobility_labels(history: DataFrame, activities: DataFrame, members: DataFrame) -> DataFrame:
    """Label each change UPGRADE / DOWNGRADE / STATIC / OTHER against the previous one."""
    c = classify_changes(history, activities, members)
    tier, ptier = rank_of("subscription", TIER_RANK), rank_of("prev_subscription", TIER_RANK)
    ivl, pivl = rank_of("payment", INTERVAL_RANK), rank_of("prev_payment", INTERVAL_RANK)
    tier_up, tier_down = tier > ptier, tier < ptier
    ivl_up, ivl_down = ivl > pivl, ivl < pivl
    same = F.col("subscription").eqNullSafe(F.col("prev_subscription")) & F.col("payment").eqNullSafe(F.col("prev_payment"))
    paid_to_paid = (F.col("prev_user_type") == "Paid") & (F.col("user_type") == "Paid")
    up = F.coalesce(tier_up, F.lit(False)) | (F.coalesce(tier == ptier, F.lit(False)) & F.coalesce(ivl_up, F.lit(False)))
    down = (F.coalesce(tier_down, F.lit(False)) & ~F.coalesce(ivl_up, F.lit(False))) | (
        F.coalesce(ivl_down, F.lit(False)) & ~F.coalesce(tier_up, F.lit(False)))
    mobility = (
        F.when(F.col("seq") == 1, F.lit("STATIC"))
        .when(same, F.lit("STATIC"))
        .when(F.col("prev_user_type").isin("Free", "Trial") & (F.col("user_type") == "Paid"), F.lit("UPGRADE"))
        .when(F.col("prev_user_type").isin("Paid", "Trial") & (F.col("user_type") == "Free"), F.lit("DOWNGRADE"))
        .when(paid_to_paid & up, F.lit("UPGRADE"))
        .when(paid_to_paid & down, F.lit("DOWNGRADE"))
        .otherwise(F.lit("OTHER"))
    )
    return c.select("user_id", "changed_at", "subscription", "payment", "prev_user_type", "user_type",
                    mobility.alias("mobility"))


def run_mobility_labels(spark: SparkSession, root: str) -> DataFrame:
    return mobility_labels(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                           load(spark, root, "members"))


def state_intervals(history: DataFrame, min_duration_s: float = 5.0, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Consecutive state intervals per user (or other keys), dropping changes replaced within ``min_duration_s``.

    At one instant only the greatest (subscription, payment) survives.  A change
    whose successor comes less than ``min_duration_s`` later is a blip; removing
    blips repeatedly until none remain keeps exactly the changes whose next
    instant is at least ``min_duration_s`` away, plus the last one: every change
    with a closer successor goes in the first pass, and removals only move the
    successor of a kept change later, so one pass reaches the fixed point.
    """
    inst = (
        history.groupBy(*by, "changed_at")
        .agg(F.max(F.struct("subscription_set_to", "payment_set_to")).alias("s"))
        .select(*by, "changed_at", F.col("s.subscription_set_to").alias("subscription"),
                F.col("s.payment_set_to").alias("payment"))
    )
    w = Window.partitionBy(*by).orderBy("changed_at")
    nxt = F.lead("changed_at").over(w)
    kept = inst.withColumn("_next", nxt).where(
        F.col("_next").isNull()
        | (F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("_next")) >= F.lit(int(min_duration_s * 1e6)))
    )
    return kept.select(
        *by,
        F.row_number().over(w).alias("seq"),
        F.col("changed_at").alias("start_at"),
        F.lead("changed_at").over(w).alias("end_at"),
        "subscription", "payment",
    )


def run_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    return state_intervals(load(spark, root, "account_history"))


def new_adds_by_type(history: DataFrame, activities: DataFrame, members: DataFrame,
                     start_day=D.RANGE_START, end_day=D.RANGE_END) -> DataFrame:
    """Changes that make a primary account paying, by membership type, in a Denver date range."""
    c = classify_changes(history, activities, members)
    d = local_date("changed_at")
    adds = c.where(
        (F.col("user_type") == "Paid")
        & (F.col("prev_user_type").isNull() | F.col("prev_user_type").isin("Free", "Trial"))
        & d.between(lit_date(start_day), lit_date(end_day))
        & ~F.col("is_secondary")
    )
    return adds.groupBy("membership_type").agg(F.count(F.lit(1)).alias("adds"), F.countDistinct("user_id").alias("users"))


def run_new_adds_by_type(spark: SparkSession, root: str) -> DataFrame:
    return new_adds_by_type(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                            load(spark, root, "members"))


def signups_day_over_day(members: DataFrame, history: DataFrame, activities: DataFrame,
                         first_day=D.RANGE_START, last_day=D.RANGE_END) -> DataFrame:
    """Daily sign-ups by the user type of their first change, with the day-over-day delta.

    Counts are taken from the day before ``first_day`` so the first day has a real
    previous value; every type seen in range appears on every day, zero-filled.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    before = first_day - dt.timedelta(days=1)
    m = members.select("user_id", "created", local_date("created").alias("day")).where(
        F.col("day").between(lit_date(before), lit_date(last_day)))
    c = classify_changes(history, activities, members).select("user_id", "changed_at", "subscription", "payment", "user_type")
    cand = m.join(c, (m["user_id"] == c["user_id"]) & (c["changed_at"] >= m["created"]), "left").select(
        m["user_id"], "day", "changed_at", "subscription", "payment", "user_type")
    first = (
        cand.groupBy("user_id", "day")
        .agg(F.min(F.struct("changed_at", "subscription", "payment", "user_type")).alias("s"))
        .select("user_id", "day", F.coalesce(F.col("s.user_type"), F.lit("Unknown")).alias("signup_type"))
    )
    counts = first.groupBy("day", "signup_type").agg(F.count(F.lit(1)).alias("signups"))
    types = counts.where(F.col("day") >= lit_date(first_day)).select("signup_type").distinct()
    grid = types.select("signup_type", F.explode(F.sequence(lit_date(before), lit_date(last_day))).alias("day"))
    full = grid.join(counts, ["day", "signup_type"], "left").fillna(0, ["signups"])
    w = Window.partitionBy("signup_type").orderBy("day")
    prev = F.coalesce(F.lag("signups").over(w), F.lit(0))
    return full.select("day", "signup_type", "signups", prev.alias("prev_day_signups"),
                       (F.col("signups") - prev).alias("delta")).where(F.col("day") >= lit_date(first_day))


def run_signups_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return signups_day_over_day(load(spark, root, "members"), load(spark, root, "account_history"),
                                load(spark, root, "user_activities"))


def daily_snapshot_counts(classified: DataFrame, first_day, last_day) -> DataFrame:
    """Primary accounts per (snapshot_date, user_type, membership_type) for every day in range.

    Each user's state on a Denver local day is their last change of that day or
    earlier.  A state therefore holds from its day to the day before the user's
    next change day.  Instead of expanding users x days, the job emits +1/-1 at
    those day boundaries per (user_type, membership_type), sums them per day, runs
    a cumulative sum over the few label combinations, and finally expands each
    constant run to its days.  Work grows with changes, not with users x days.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    fd, ld = lit_date(first_day), lit_date(last_day)
    prim = classified.where(~F.col("is_secondary")).withColumn("d", local_date("changed_at"))
    per_day = (
        prim.groupBy("user_id", "d")
        .agg(F.max(F.struct("changed_at", "subscription", "payment", "user_type", "membership_type")).alias("s"))
        .select("user_id", "d", "s.user_type", "s.membership_type")
    )
    w = Window.partitionBy("user_id").orderBy("d")
    spans = per_day.withColumn("until", F.lead("d").over(w)).where(F.col("d") <= ld)
    spans = spans.where(F.col("until").isNull() | (F.col("until") > fd))
    plus = spans.select(F.greatest(F.col("d"), fd).alias("day"), "user_type", "membership_type", F.lit(1).alias("delta"))
    minus = spans.where(F.col("until").isNotNull() & (F.col("until") <= ld)).select(
        F.col("until").alias("day"), "user_type", "membership_type", F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).groupBy("day", "user_type", "membership_type").agg(F.sum("delta").alias("delta"))
    wc = Window.partitionBy("user_type", "membership_type").orderBy("day")
    runs = deltas.select(
        "day", "user_type", "membership_type",
        F.sum("delta").over(wc.rowsBetween(Window.unboundedPreceding, 0)).alias("users"),
        F.coalesce(F.date_sub(F.lead("day").over(wc), 1), ld).alias("run_end"),
    ).where(F.col("users") > 0)
    return runs.select(
        F.explode(F.sequence("day", "run_end")).alias("snapshot_date"), "user_type", "membership_type",
        F.col("users").cast("bigint").alias("users"),
    )


def daily_membership_snapshot(history: DataFrame, activities: DataFrame, members: DataFrame,
                              first_day=D.SNAPSHOT_FIRST, last_day=D.SNAPSHOT_LAST) -> DataFrame:
    """Daily counts of primary accounts by user type and membership type."""
    return daily_snapshot_counts(classify_changes(history, activities, members), first_day, last_day)


def refresh_daily_membership_snapshot(spark: SparkSession, root: str, path: str, first_day, last_day,
                                      run_id: str, chunk_days: int = 31) -> DataFrame:
    """Write the daily snapshot table at ``path``, partitioned by ``snapshot_date``.

    Days are computed and written in chunks; each chunk replaces exactly its days
    (dynamic partition overwrite), so writing a day again never doubles it.  A
    finished chunk leaves a marker under ``run_id``: a run stopped midway and
    started again with the same ``run_id`` skips the finished chunks and ends with
    the same table as one uninterrupted run.  Once a run has finished, the next one
    recomputes and replaces every day of the range.  Returns the table for the requested range.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    classified = materialize(classify_changes(load(spark, root, "account_history"),
                                              load(spark, root, "user_activities"), load(spark, root, "members")))
    marks = os.path.join(path, "_chunks")
    try:
        marked = [r[0] for r in spark.read.parquet(marks).where(F.col("run_id") == run_id).select("chunk").collect()]
    except AnalysisException:
        marked = []
    # Markers count until their run has finished; the next run under the same name computes every day again.
    finished = marked.count("finished")
    done = {chunk.removeprefix(f"{finished}:") for chunk in marked if chunk.startswith(f"{finished}:")}
    mark = lambda chunk: spark.createDataFrame([(run_id, chunk)], "run_id string, chunk string").write.mode("append").parquet(marks)
    start = first_day
    while start <= last_day:
        end = min(start + dt.timedelta(days=chunk_days - 1), last_day)
        chunk = f"{start}_{end}"
        if chunk not in done:
            write_day_partitions(daily_snapshot_counts(classified, start, end), os.path.join(path, "table"),
                                 "snapshot_date")
            mark(f"{finished}:{chunk}")
        start = end + dt.timedelta(days=1)
    mark("finished")
    out = spark.read.parquet(os.path.join(path, "table"))
    return out.where(F.col("snapshot_date").between(lit_date(first_day), lit_date(last_day))).select(
        "snapshot_date", "user_type", "membership_type", "users")


def run_daily_membership_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import input_key, work_dir

    path = work_dir(spark, "daily_membership_snapshot", input_key(root))
    return refresh_daily_membership_snapshot(spark, root, path, D.SNAPSHOT_FIRST, D.SNAPSHOT_LAST,
                                             run_id=input_key(root, D.SNAPSHOT_FIRST, D.SNAPSHOT_LAST))


def snapshot_year_over_year(history: DataFrame, activities: DataFrame, members: DataFrame,
                            first_day=D.SNAPSHOT_FIRST, last_day=D.SNAPSHOT_LAST) -> DataFrame:
    """Each day's counts against the same weekday 52 weeks earlier, missing as zero."""
    first_day, last_day = as_date(first_day), as_date(last_day)
    year = dt.timedelta(days=364)
    classified = classify_changes(history, activities, members)
    this = daily_snapshot_counts(classified, first_day, last_day).withColumnRenamed("users", "this_year")
    last = daily_snapshot_counts(classified, first_day - year, last_day - year).select(
        F.date_add("snapshot_date", 364).alias("snapshot_date"), "user_type", "membership_type",
        F.col("users").alias("last_year"))
    out = this.join(last, ["snapshot_date", "user_type", "membership_type"], "full").fillna(0, ["this_year", "last_year"])
    group = F.when(F.col("user_type").isin("Paid", "Trial"), F.lit("Paid/Trial")).otherwise(F.lit("Free"))
    return out.select("snapshot_date", group.alias("user_group"), "user_type", "membership_type", "this_year", "last_year")


def run_snapshot_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_year_over_year(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                                   load(spark, root, "members"))


def snapshot_reconciliation(history: DataFrame, activities: DataFrame, members: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Snapshot counts computed with and without the trial-event rule, side by side."""
    a = subscriber_snapshot(history, activities, members, as_of).withColumnRenamed("users", "count_a")
    ch = distinct_changes(history).join(secondary_flags(members), "user_id", "left").withColumn(
        "is_secondary", F.coalesce("is_secondary", F.lit(False)))
    ch = ch.withColumn("membership_type", membership_type("subscription", "payment", "is_secondary"))
    ch = ch.withColumn("user_type", user_type("membership_type", "is_secondary", F.lit(False)))
    fields = ["changed_at", "subscription", "payment", "user_type", "membership_type", "is_secondary"]
    latest = (
        ch.where(local_date("changed_at") <= lit_date(as_of)).groupBy("user_id")
        .agg(F.max(F.struct(*fields)).alias("s")).select("user_id", *[F.col(f"s.{f}").alias(f) for f in fields])
    )
    role = F.when(F.col("is_secondary"), F.lit("secondary")).otherwise(F.lit("primary"))
    b = latest.groupBy(role.alias("account_role"), "user_type", "membership_type").agg(
        F.countDistinct("user_id").alias("count_b"))
    keys = ["account_role", "user_type", "membership_type"]
    out = a.join(b, keys, "full").fillna(0, ["count_a", "count_b"])
    return out.select(*keys, "count_a", "count_b", (F.col("count_a") - F.col("count_b")).alias("diff"))


def run_snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_reconciliation(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                                   load(spark, root, "members"))


def paid_users_at(history: DataFrame, as_of) -> DataFrame:
    """user_id of users whose latest distinct change on or before ``as_of`` (end of UTC day) is paid."""
    latest = latest_before(distinct_changes(history), day_end(lit_date(as_of)))
    return latest.where(is_paid("subscription", "payment")).select("user_id")


def account_hierarchy(members: DataFrame, history: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Primaries with their number of secondaries; each account's qualified type."""
    paid = paid_users_at(history, as_of).withColumn("_paid", F.lit(True))
    kids = members.where(F.col("primary_user_id").isNotNull()).groupBy(
        F.col("primary_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_kids"))
    m = members.select("user_id", "is_secondary", "primary_user_id")
    m = m.join(kids, "user_id", "left").join(paid, "user_id", "left")
    parent_paid = paid.select(F.col("user_id").alias("primary_user_id"), F.col("_paid").alias("_parent_paid"))
    m = m.join(parent_paid, "primary_user_id", "left")
    sec = F.col("is_secondary") == 1
    secondaries = F.when(sec, F.lit(0)).otherwise(F.coalesce("_kids", F.lit(0))).cast("bigint")
    qualified = (
        F.when(~sec & F.coalesce("_paid", F.lit(False)), F.lit("PAID PRIMARY"))
        .when(~sec, F.lit("FREE PRIMARY"))
        .when(F.coalesce("_parent_paid", F.lit(False)), F.lit("SECONDARY OF PAID"))
        .otherwise(F.lit("SECONDARY OF NON-PAID"))
    )
    return m.select("user_id", secondaries.alias("secondaries"), (secondaries > 0).alias("has_secondary"),
                    qualified.alias("qualified_type"))


def run_account_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return account_hierarchy(load(spark, root, "members"), load(spark, root, "account_history"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states the same result as the job with its default parameters.
# ---------------------------------------------------------------------------

CLASSIFIED_CHANGES_SQL = """
ch AS (
  SELECT user_id, changed_at, subscription_set_to AS subscription, payment_set_to AS payment,
         max(expiration_date_set_to) AS expiration_date
  FROM account_history GROUP BY ALL
),
ev AS (
  SELECT c.user_id, c.changed_at, c.subscription, c.payment, c.expiration_date,
         coalesce(list_sort(list_distinct(list(a.type))), []) AS event_types
  FROM ch c LEFT JOIN user_activities a
    ON a.user_id = c.user_id
   AND a.created BETWEEN c.changed_at - INTERVAL 30 SECOND AND c.changed_at + INTERVAL 30 SECOND
  GROUP BY ALL
),
cls AS (
  SELECT e.*, coalesce(m.is_secondary = 1, false) AS is_secondary,
    CASE WHEN coalesce(m.is_secondary = 1, false) OR e.subscription = 'free' OR e.payment = 'none' THEN 'FREE NONE'
         WHEN e.subscription IN ('coach-plus', 'premium', 'premium-non-equipment') THEN
           CASE e.subscription WHEN 'coach-plus' THEN 'FAMILY' WHEN 'premium' THEN 'INDIVIDUAL' ELSE 'PREMIUM NON-EQ' END ||
           CASE WHEN e.payment = 'monthly' THEN ' MONTHLY' WHEN e.payment IN ('yearly', 'two-year') THEN ' YEARLY'
                ELSE ' UNKNOWN' END
         ELSE 'OTHER' END AS membership_type
  FROM ev e LEFT JOIN members m USING (user_id)
),
typed AS (
  SELECT *, CASE WHEN is_secondary THEN 'Free'
     WHEN (list_contains(event_types, 'registration') OR list_contains(event_types, 'trialActivated'))
          AND membership_type <> 'FREE NONE' THEN 'Trial'
     WHEN membership_type <> 'FREE NONE' THEN 'Paid' ELSE 'Free' END AS user_type
  FROM cls
),
tl AS (
  SELECT *, lag(subscription) OVER w AS prev_subscription, lag(payment) OVER w AS prev_payment,
         lag(user_type) OVER w AS prev_user_type, row_number() OVER w AS seq
  FROM typed
  WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, subscription ASC NULLS FIRST,
               payment ASC NULLS FIRST)
)
"""

DENVER_DAY = "CAST((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Denver' AS DATE)"

CHANGE_TIMELINE_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL}
SELECT user_id, changed_at, subscription, payment, prev_subscription, prev_payment, event_types,
       membership_type, user_type
FROM tl
"""

SUBSCRIBER_SNAPSHOT_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL},
latest AS (
  SELECT * FROM tl WHERE {DENVER_DAY.format(c='changed_at')} <= DATE '{D.AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, subscription DESC NULLS LAST,
                                                         payment DESC NULLS LAST) = 1
)
SELECT CASE WHEN is_secondary THEN 'secondary' ELSE 'primary' END AS account_role, user_type, membership_type,
       count(DISTINCT user_id) AS users
FROM latest GROUP BY ALL
"""

MOBILITY_LABELS_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL},
r AS (
  SELECT *,
    CASE subscription WHEN 'premium-non-equipment' THEN 1 WHEN 'premium' THEN 2 WHEN 'coach-plus' THEN 3 END AS t,
    CASE prev_subscription WHEN 'premium-non-equipment' THEN 1 WHEN 'premium' THEN 2 WHEN 'coach-plus' THEN 3 END AS pt,
    CASE payment WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 2 WHEN 'two-year' THEN 3 END AS i,
    CASE prev_payment WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 2 WHEN 'two-year' THEN 3 END AS pi
  FROM tl
)
SELECT user_id, changed_at, subscription, payment, prev_user_type, user_type,
  CASE WHEN seq = 1 THEN 'STATIC'
       WHEN subscription IS NOT DISTINCT FROM prev_subscription AND payment IS NOT DISTINCT FROM prev_payment THEN 'STATIC'
       WHEN prev_user_type IN ('Free', 'Trial') AND user_type = 'Paid' THEN 'UPGRADE'
       WHEN prev_user_type IN ('Paid', 'Trial') AND user_type = 'Free' THEN 'DOWNGRADE'
       WHEN prev_user_type = 'Paid' AND user_type = 'Paid'
            AND (coalesce(t > pt, false) OR (coalesce(t = pt, false) AND coalesce(i > pi, false))) THEN 'UPGRADE'
       WHEN prev_user_type = 'Paid' AND user_type = 'Paid'
            AND ((coalesce(t < pt, false) AND NOT coalesce(i > pi, false))
                 OR (coalesce(i < pi, false) AND NOT coalesce(t > pt, false))) THEN 'DOWNGRADE'
       ELSE 'OTHER' END AS mobility
FROM r
"""

STATE_INTERVALS_SQL = """
WITH inst AS (
  SELECT user_id, changed_at, subscription_set_to AS subscription, payment_set_to AS payment
  FROM account_history
  QUALIFY row_number() OVER (PARTITION BY user_id, changed_at
                             ORDER BY subscription_set_to DESC NULLS LAST, payment_set_to DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM inst
  QUALIFY lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) IS NULL
       OR lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) >= changed_at + INTERVAL 5 SECOND
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY changed_at) AS INTEGER) AS seq,
       changed_at AS start_at, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS end_at,
       subscription, payment
FROM kept
"""

NEW_ADDS_BY_TYPE_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL}
SELECT membership_type, count(*) AS adds, count(DISTINCT user_id) AS users
FROM tl
WHERE user_type = 'Paid' AND (prev_user_type IS NULL OR prev_user_type IN ('Free', 'Trial'))
  AND {DENVER_DAY.format(c='changed_at')} BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}'
  AND NOT is_secondary
GROUP BY ALL
"""

ACCOUNT_HIERARCHY_SQL = f"""
WITH ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
  WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
latest AS (
  SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST,
                                                                         p DESC NULLS LAST) = 1
),
paid AS (SELECT user_id FROM latest WHERE s <> 'free' AND p IN ('monthly', 'yearly', 'two-year')),
kids AS (SELECT primary_user_id AS user_id, count(*) AS n FROM members WHERE primary_user_id IS NOT NULL GROUP BY 1)
SELECT m.user_id,
  CAST(CASE WHEN m.is_secondary = 1 THEN 0 ELSE coalesce(k.n, 0) END AS BIGINT) AS secondaries,
  (CASE WHEN m.is_secondary = 1 THEN 0 ELSE coalesce(k.n, 0) END) > 0 AS has_secondary,
  CASE WHEN m.is_secondary <> 1 AND m.user_id IN (SELECT user_id FROM paid) THEN 'PAID PRIMARY'
       WHEN m.is_secondary <> 1 THEN 'FREE PRIMARY'
       WHEN m.primary_user_id IN (SELECT user_id FROM paid) THEN 'SECONDARY OF PAID'
       ELSE 'SECONDARY OF NON-PAID' END AS qualified_type
FROM members m LEFT JOIN kids k USING (user_id)
"""

_DAYS_SQL = "SELECT CAST(unnest(generate_series(DATE '{a}', DATE '{b}', INTERVAL 1 DAY)) AS DATE) AS d"

DAILY_MEMBERSHIP_SNAPSHOT_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL},
days AS ({_DAYS_SQL.format(a=D.SNAPSHOT_FIRST, b=D.SNAPSHOT_LAST)}),
st AS (
  SELECT days.d AS snapshot_date, tl.* FROM days JOIN tl
    ON {DENVER_DAY.format(c='tl.changed_at')} <= days.d AND NOT tl.is_secondary
  QUALIFY row_number() OVER (PARTITION BY days.d, tl.user_id
                             ORDER BY changed_at DESC, subscription DESC NULLS LAST, payment DESC NULLS LAST) = 1
)
SELECT snapshot_date, user_type, membership_type, count(*) AS users FROM st GROUP BY ALL
"""

SNAPSHOT_YEAR_OVER_YEAR_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL},
days AS ({_DAYS_SQL.format(a=D.SNAPSHOT_FIRST - dt.timedelta(days=364), b=D.SNAPSHOT_LAST)}),
st AS (
  SELECT days.d AS snapshot_date, tl.* FROM days JOIN tl
    ON {DENVER_DAY.format(c='tl.changed_at')} <= days.d AND NOT tl.is_secondary
  QUALIFY row_number() OVER (PARTITION BY days.d, tl.user_id
                             ORDER BY changed_at DESC, subscription DESC NULLS LAST, payment DESC NULLS LAST) = 1
),
snap AS (SELECT snapshot_date, user_type, membership_type, count(*) AS users FROM st GROUP BY ALL),
a AS (SELECT * FROM snap WHERE snapshot_date BETWEEN DATE '{D.SNAPSHOT_FIRST}' AND DATE '{D.SNAPSHOT_LAST}'),
b AS (SELECT CAST(snapshot_date + INTERVAL 364 DAY AS DATE) AS snapshot_date, user_type, membership_type, users
      FROM snap WHERE snapshot_date + INTERVAL 364 DAY BETWEEN DATE '{D.SNAPSHOT_FIRST}' AND DATE '{D.SNAPSHOT_LAST}')
SELECT coalesce(a.snapshot_date, b.snapshot_date) AS snapshot_date,
       CASE WHEN coalesce(a.user_type, b.user_type) IN ('Paid', 'Trial') THEN 'Paid/Trial' ELSE 'Free' END AS user_group,
       coalesce(a.user_type, b.user_type) AS user_type, coalesce(a.membership_type, b.membership_type) AS membership_type,
       coalesce(a.users, 0) AS this_year, coalesce(b.users, 0) AS last_year
FROM a FULL JOIN b ON a.snapshot_date = b.snapshot_date AND a.user_type = b.user_type
                  AND a.membership_type = b.membership_type
"""

SIGNUPS_DAY_OVER_DAY_SQL = f"""
WITH {CLASSIFIED_CHANGES_SQL},
m AS (
  SELECT user_id, created, {DENVER_DAY.format(c='created')} AS day FROM members
  WHERE {DENVER_DAY.format(c='created')} BETWEEN DATE '{D.RANGE_START}' - INTERVAL 1 DAY AND DATE '{D.RANGE_END}'
),
f AS (
  SELECT m.user_id, m.day, coalesce(t.user_type, 'Unknown') AS signup_type
  FROM m LEFT JOIN tl t ON t.user_id = m.user_id AND t.changed_at >= m.created
  QUALIFY row_number() OVER (PARTITION BY m.user_id
          ORDER BY t.changed_at ASC NULLS LAST, t.subscription ASC NULLS FIRST, t.payment ASC NULLS FIRST) = 1
),
c AS (SELECT day, signup_type, count(*) AS n FROM f GROUP BY ALL),
types AS (SELECT DISTINCT signup_type FROM c WHERE day >= DATE '{D.RANGE_START}'),
days AS ({_DAYS_SQL.format(a=D.RANGE_START, b=D.RANGE_END)})
SELECT days.d AS day, types.signup_type, coalesce(c1.n, 0) AS signups, coalesce(c0.n, 0) AS prev_day_signups,
       coalesce(c1.n, 0) - coalesce(c0.n, 0) AS delta
FROM days CROSS JOIN types
LEFT JOIN c c1 ON c1.day = days.d AND c1.signup_type = types.signup_type
LEFT JOIN c c0 ON c0.day = days.d - INTERVAL 1 DAY AND c0.signup_type = types.signup_type
"""
