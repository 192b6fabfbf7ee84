"""Workout engagement: labels, totals, rankings, segments, equipment use.

Workout logs are the largest table and one shared studio account can hold a
large share of them.  Jobs therefore aggregate with partial (map-side)
aggregation - counts, sums, ``min``/``max`` of structs - rather than per-user
windows, and count distinct ``log_id`` (a high-cardinality key that spreads
evenly) instead of relying on per-user ordering.  Repeated log rows are exact
copies, so ``dropDuplicates(["log_id"])`` removes them before any sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import clean_country, is_free
from tidemark.functions.time import (
    HOME_ZONE, as_date, as_timestamp, day_end, lit_date, lit_ts, local_date, local_day_range, local_ts, monday,
    valid_zone_names,
)
from tidemark.operators.temporal import first_event_from
from tidemark.plans import defaults as D
from tidemark.plans.subscription import paid_users_at
from tidemark.sources.tables import load

METERS_PER_MILE = 1609.34
MS_PER_MINUTE = 60000.0


def unique_logs(logs: DataFrame) -> DataFrame:
    """One row per log_id (repeated rows are exact copies)."""
    return logs.dropDuplicates(["log_id"])


def id_frame(spark: SparkSession, ids, name: str) -> DataFrame:
    """A list parameter as a one-column frame (a DataFrame passes through)."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(name)).distinct()
    return spark.createDataFrame([(str(i),) for i in ids], f"{name} string")


def workout_type(order: str = "video_first") -> Column:
    """LIVE / VIDEO / MAP / MANUAL / OTHER over a log joined (left) with its workout.

    Expects columns workout_context, workout_id, duration and the workout's
    ``w_video_id``, ``w_total_distance``, ``w_target_value``.
    """
    live = F.coalesce(F.lower("workout_context") == "live", F.lit(False))
    video = F.col("w_video_id").isNotNull()
    mapped = F.coalesce(F.col("w_total_distance") > 0, F.lit(False))
    manual = (F.col("workout_id").isNull() | F.col("w_target_value").isNull()) & F.coalesce(F.col("duration") > 0, F.lit(False))
    first, second = ((video, "VIDEO"), (mapped, "MAP")) if order == "video_first" else ((mapped, "MAP"), (video, "VIDEO"))
    return (
        F.when(live, F.lit("LIVE")).when(first[0], F.lit(first[1])).when(second[0], F.lit(second[1]))
        .when(manual, F.lit("MANUAL")).otherwise(F.lit("OTHER"))
    )


def with_workout(logs: DataFrame, workouts: DataFrame) -> DataFrame:
    w = workouts.select("workout_id", F.col("video_id").alias("w_video_id"),
                        F.col("total_distance").alias("w_total_distance"),
                        F.col("target_value").alias("w_target_value"),
                        F.col("equipment_type").alias("w_equipment_type"), F.col("title").alias("w_title"))
    return logs.join(w, "workout_id", "left")


def labelled_logs(logs: DataFrame, workouts: DataFrame, order: str = "video_first") -> DataFrame:
    return with_workout(unique_logs(logs), workouts).withColumn("workout_type", workout_type(order))


def workout_type_labels(logs: DataFrame, workouts: DataFrame, order: str = "video_first") -> DataFrame:
    """Each distinct log labelled LIVE, VIDEO, MAP, MANUAL or OTHER."""
    return labelled_logs(logs, workouts, order).select("log_id", "user_id", "workout_type")


def run_workout_type_labels(spark: SparkSession, root: str) -> DataFrame:
    return workout_type_labels(load(spark, root, "workout_logs"), load(spark, root, "workouts"))


def modality_sets(logs: DataFrame, workouts: DataFrame, start_day=D.RANGE_START, end_day=D.RANGE_END) -> DataFrame:
    """The sorted set of modalities per user in a UTC date range, with a label."""
    l = labelled_logs(logs.where(F.to_date("start").between(lit_date(start_day), lit_date(end_day))), workouts)
    g = l.groupBy("user_id").agg(F.array_sort(F.collect_set("workout_type")).alias("modalities"))
    label = F.when(F.size("modalities") == 1, F.concat(F.col("modalities")[0], F.lit(" only"))).otherwise(
        F.array_join("modalities", "+"))
    return g.select("user_id", "modalities", label.alias("label"))


def run_modality_sets(spark: SparkSession, root: str) -> DataFrame:
    return modality_sets(load(spark, root, "workout_logs"), load(spark, root, "workouts"))


def distance_minutes_totals(logs: DataFrame, start_at=dt.datetime(2021, 1, 1), end_at=dt.datetime(2021, 7, 1)) -> DataFrame:
    """Workouts, miles and minutes per user over a half-open period."""
    l = unique_logs(logs.where((F.col("start") >= lit_ts(start_at)) & (F.col("start") < lit_ts(end_at))
                               & (F.col("duration") > 0)))
    return l.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workouts"),
        (F.sum(F.coalesce("total_meters", F.lit(0.0))) / METERS_PER_MILE).alias("miles"),
        (F.sum("duration") / MS_PER_MINUTE).alias("minutes"))


def run_distance_minutes_totals(spark: SparkSession, root: str) -> DataFrame:
    return distance_minutes_totals(load(spark, root, "workout_logs"))


def staff_members(members: DataFrame, staff_domain: str = D.STAFF_DOMAIN) -> DataFrame:
    """user_id of members whose normalised e-mail is on the staff domain."""
    return members.where(F.lower(F.trim("email")).endswith("@" + staff_domain.lower())).select("user_id")


def member_zone(members: DataFrame, fallback: str = HOME_ZONE) -> DataFrame:
    """user_id -> zone: the member's tz when it is a valid zone name as written, else ``fallback``."""
    zones = valid_zone_names(members.sparkSession).withColumnRenamed("zone", "tz")
    valid = members.select("user_id", "tz").join(zones.withColumn("_ok", F.lit(True)), "tz", "left")
    return valid.select("user_id", F.when(F.col("_ok"), F.col("tz")).otherwise(F.lit(fallback)).alias("zone"))


def working_hours_minutes(logs: DataFrame, members: DataFrame, user_ids, start_day=D.RANGE_START,
                          end_day=D.RANGE_END, first_hour: int = 8, last_hour: int = 17) -> DataFrame:
    """Minutes and workouts of listed users inside working hours of their own zone."""
    listed = id_frame(logs.sparkSession, user_ids, "user_id")
    # Local days lie within the UTC days around them, and these bounds reach the scan.
    day = dt.timedelta(days=1)
    near = F.to_date("start").between(lit_date(as_date(start_day) - day), lit_date(as_date(end_day) + day))
    l = unique_logs(logs.where((F.col("duration") > 0) & near).join(listed, "user_id", "left_semi"))
    l = l.join(member_zone(members), "user_id", "left").withColumn(
        "_local", local_ts("start", F.coalesce(F.col("zone"), F.lit(HOME_ZONE))))
    l = l.where(F.to_date("_local").between(lit_date(start_day), lit_date(end_day))
                & (F.hour("_local") >= first_hour) & (F.hour("_local") < last_hour))
    return l.groupBy("user_id").agg(F.count(F.lit(1)).alias("workouts"), (F.sum("duration") / MS_PER_MINUTE).alias("minutes"))


def run_working_hours_minutes(spark: SparkSession, root: str) -> DataFrame:
    members = load(spark, root, "members")
    return working_hours_minutes(load(spark, root, "workout_logs"), members, staff_members(members))


def series_workouts(programs: DataFrame) -> DataFrame:
    """Distinct (series, workout_id) pairs of programmes with a series."""
    return programs.where(F.col("series").isNotNull()).select(
        "series", F.explode("workout_ids").alias("workout_id")).distinct()


def top_series(logs: DataFrame, programs: DataFrame, year: int = 2020, k: int = 20) -> DataFrame:
    """Top ``k`` programme series of a year by minutes, with users and hours per user."""
    l = unique_logs(logs.where((F.col("start") >= lit_ts(dt.datetime(year, 1, 1))) & (F.col("start") < lit_ts(dt.datetime(year + 1, 1, 1)))
                            & (F.col("duration") > 0)))
    j = l.select("log_id", "user_id", "workout_id", "duration").join(series_workouts(programs), "workout_id")
    g = j.groupBy("series").agg(F.round(F.sum("duration") / MS_PER_MINUTE, 2).alias("_m"), F.countDistinct("user_id").alias("users"))
    top = g.orderBy(F.col("_m").desc(), F.col("series").asc()).limit(k)
    w = Window.orderBy(F.col("_m").desc(), F.col("series").asc())
    return top.select(F.row_number().over(w).alias("rank"), "series", F.col("_m").alias("minutes"), "users",
                      F.round(F.col("_m") / 60 / F.col("users"), 2).alias("hours_per_user"))


def run_top_series(spark: SparkSession, root: str) -> DataFrame:
    return top_series(load(spark, root, "workout_logs"), load(spark, root, "programs"))


def weekly_trending_workouts(logs: DataFrame, workouts: DataFrame, first_week=dt.date(2021, 5, 3),
                             last_week=dt.date(2021, 6, 28), n: int = 2) -> DataFrame:
    """The ``n`` most-started workouts per week and equipment type."""
    in_span = F.to_date("start").between(lit_date(first_week), lit_date(as_date(last_week) + dt.timedelta(days=6)))
    l = unique_logs(logs.where(F.col("workout_id").isNotNull() & in_span)).withColumn("week_start", monday(F.to_date("start")))
    l = l.where(F.col("week_start").between(lit_date(first_week), lit_date(last_week)))
    w = workouts.select("workout_id", "equipment_type", "title")
    c = l.join(w, "workout_id").groupBy("week_start", "equipment_type", "workout_id", "title").agg(
        F.count(F.lit(1)).alias("starts"))
    win = Window.partitionBy("week_start", "equipment_type").orderBy(F.col("starts").desc(), F.col("workout_id").asc())
    return c.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= n).select(
        "week_start", "equipment_type", "rank", "workout_id", "title", "starts")


def run_weekly_trending_workouts(spark: SparkSession, root: str) -> DataFrame:
    return weekly_trending_workouts(load(spark, root, "workout_logs"), load(spark, root, "workouts"))


def weekly_average_workouts(logs: DataFrame, as_of=D.AS_OF, n: float = 3, weeks: int = 26) -> DataFrame:
    """Users averaging at least ``n`` workouts per week over the last ``weeks`` weeks."""
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=7 * weeks)
    l = logs.where((F.to_date("start") > lit_date(lo)) & (F.to_date("start") <= lit_date(as_of)) & (F.col("duration") > 0))
    g = l.groupBy("user_id").agg(F.countDistinct("log_id").alias("workouts"))
    return g.select("user_id", "workouts", (F.col("workouts") / F.lit(float(weeks))).alias("avg_per_week")).where(
        F.col("avg_per_week") >= n)


def run_weekly_average_workouts(spark: SparkSession, root: str) -> DataFrame:
    return weekly_average_workouts(load(spark, root, "workout_logs"))


DEFAULT_EDGES = (("1-5", 1, 5), ("6-10", 6, 10), ("11-19", 11, 19), ("20+", 20, None))


def bucket(col: Column, edges, zero_label: str | None = None) -> Column:
    """Label a count by ranges ``(label, lo, hi)`` (``hi`` None = open)."""
    expr = F.when(col == 0, F.lit(zero_label)) if zero_label is not None else None
    for label, lo, hi in edges:
        cond = col >= lo if hi is None else col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def engagement_segments(members: DataFrame, logs: DataFrame, as_of=D.AS_OF, edges=DEFAULT_EDGES) -> DataFrame:
    """Members by number of workouts in the 90 days to ``as_of``, trial members flagged."""
    as_of_d = as_date(as_of)
    l = logs.where((F.to_date("start") > lit_date(as_of_d - dt.timedelta(days=90)))
                   & (F.to_date("start") <= lit_date(as_of)))
    c = l.groupBy("user_id").agg(F.countDistinct("log_id").alias("workouts_90d"))
    m = members.where(F.to_date("created") <= lit_date(as_of)).select("user_id", "trial_membership")
    j = m.join(c, "user_id", "left").fillna(0, ["workouts_90d"])
    return j.select("user_id", "workouts_90d", bucket(F.col("workouts_90d"), edges, "none").alias("segment"),
                    (F.col("trial_membership") == 1).alias("trial"))


def run_engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    return engagement_segments(load(spark, root, "members"), load(spark, root, "workout_logs"))


def inactive_since_signup(members: DataFrame, logs: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Members without a workout since signing up, by days since sign-up."""
    m = members.where(F.to_date("created") <= lit_date(as_of)).select("user_id", "created")
    # A member worked out since sign-up iff their latest start is at or after it; reducing the
    # logs to one row per member first keeps a busy account from landing in one join task.
    last = logs.where(F.col("start") < day_end(lit_date(as_of))).groupBy("user_id").agg(F.max("start").alias("_s"))
    active = m.join(last, "user_id").where(F.col("_s") >= F.col("created")).select("user_id")
    days = F.datediff(lit_date(as_of), F.to_date("created"))
    b = bucket(days, (("0-29", 0, 29), ("30-59", 30, 59), ("60-89", 60, 89), ("90+", 90, None)))
    return m.join(active, "user_id", "left_anti").select("user_id", days.alias("days_since_signup"), b.alias("bucket"))


def run_inactive_since_signup(spark: SparkSession, root: str) -> DataFrame:
    return inactive_since_signup(load(spark, root, "members"), load(spark, root, "workout_logs"))


def first_week_activity(members: DataFrame, logs: DataFrame) -> DataFrame:
    """Per sign-up week: sign-ups, members active in their first 7 days, and their workouts."""
    m = members.select("user_id", "created", monday(F.to_date("created")).alias("signup_week"))
    l = unique_logs(logs).select("user_id", F.col("start").alias("_s"), F.to_date("start").alias("_d"))
    # Joined on member and day, so that a busy account's logs spread over the tasks by day.
    joined = F.to_date("created")
    days = m.select("user_id", "created", F.explode(F.sequence(joined, F.date_add(joined, 7))).alias("_d"))
    # Eight rows a member are more than their estimated size tells, so they are never sent whole to every task.
    j = l.join(days.hint("merge"), ["user_id", "_d"]).where(
        (F.col("_s") >= F.col("created")) & (F.col("_s") < F.col("created") + F.expr("INTERVAL 7 DAYS")))
    counts = j.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = m.join(counts, "user_id", "left").select("user_id", "signup_week", F.coalesce("n", F.lit(0)).alias("n"))
    g = per_user.groupBy("signup_week").agg(
        F.count(F.lit(1)).alias("signups"), F.count(F.when(F.col("n") > 0, 1)).alias("active_users"),
        F.sum("n").alias("workouts"))
    return g.select("signup_week", "signups", "active_users", "workouts",
                    F.when(F.col("active_users") > 0, F.col("workouts") / F.col("active_users")).alias("avg_workouts_active"))


def run_first_week_activity(spark: SparkSession, root: str) -> DataFrame:
    return first_week_activity(load(spark, root, "members"), load(spark, root, "workout_logs"))


def console_types(consoles: DataFrame) -> DataFrame:
    return consoles.select("software_number", "equipment_type", "product_line")


def buyers_without_workouts(purchases: DataFrame, products: DataFrame, consoles: DataFrame, logs: DataFrame) -> DataFrame:
    """Equipment buyers per type: purchase time, first workout on that type since, or none."""
    eq = products.where(F.col("category") == "equipment").select(F.col("sku_id").alias("sku"), "software_number").join(
        console_types(consoles).select("software_number", "equipment_type"), "software_number")
    buys = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull()).select(
        "user_id", "order_date", F.explode(F.array_distinct("skus")).alias("sku")).join(eq, "sku")
    pairs = buys.groupBy("user_id", "equipment_type").agg(F.min("order_date").alias("purchase_at"))
    l = logs.join(console_types(consoles).select("software_number", F.col("equipment_type").alias("_t")),
                  "software_number").select("user_id", F.col("_t").alias("equipment_type"), "start")
    first = first_event_from(pairs, l, ["user_id", "equipment_type"], "purchase_at", "start", "first_workout_at")
    g = pairs.join(first, ["user_id", "equipment_type"], "left")
    return g.select("user_id", "equipment_type", "purchase_at", "first_workout_at",
                    F.datediff(F.to_date("first_workout_at"), F.to_date("purchase_at")).alias("days_to_first"),
                    F.col("first_workout_at").isNull().alias("no_workout"))


def run_buyers_without_workouts(spark: SparkSession, root: str) -> DataFrame:
    return buyers_without_workouts(load(spark, root, "purchases"), load(spark, root, "products"),
                                   load(spark, root, "consoles"), load(spark, root, "workout_logs"))


def resolved_country() -> Column:
    """First non-null of personal, shipping and billing country, cleaned."""
    return clean_country(F.coalesce("personal_country", "shipping_country", "billing_country"))


def highly_active_abroad(members: DataFrame, history: DataFrame, logs: DataFrame, as_of=D.AS_OF,
                         excluded_countries: Iterable[str] = ("US", "CA"), min_workouts: int = 20,
                         days: int = 30) -> DataFrame:
    """Paid members outside the excluded countries with at least ``min_workouts`` recent workouts."""
    as_of = as_date(as_of)
    m = members.select("user_id", resolved_country().alias("country"))
    m = m.where(F.col("country").isNull() | ~F.col("country").isin(*excluded_countries))
    l = logs.where((F.to_date("start") > lit_date(as_of - dt.timedelta(days=days)))
                   & (F.to_date("start") <= lit_date(as_of)))
    c = l.groupBy("user_id").agg(F.countDistinct("log_id").alias("workouts")).where(F.col("workouts") >= min_workouts)
    return m.join(paid_users_at(history, as_of), "user_id", "left_semi").join(c, "user_id").select(
        "user_id", "country", "workouts")


def run_highly_active_abroad(spark: SparkSession, root: str) -> DataFrame:
    return highly_active_abroad(load(spark, root, "members"), load(spark, root, "account_history"),
                                load(spark, root, "workout_logs"))


def age_years(as_of) -> Column:
    """Calendar-year age; null for missing or placeholder birthdays (before 1910)."""
    return F.when(F.col("birthday") >= F.lit(dt.date(1910, 1, 1)),
                  F.year(lit_date(as_of)) - F.year("birthday")).cast("int")


def listed_workout_viewers(logs: DataFrame, members: DataFrame, workout_ids, start_day=D.RANGE_START,
                           end_day=D.RANGE_END, as_of=D.AS_OF) -> DataFrame:
    """Distinct users who started any listed workout in a UTC date range, with their age."""
    listed = id_frame(logs.sparkSession, workout_ids, "workout_id")
    l = logs.where(F.to_date("start").between(lit_date(start_day), lit_date(end_day))).join(listed, "workout_id", "left_semi")
    c = l.groupBy("user_id").agg(F.countDistinct("log_id").alias("starts"))
    return c.join(members.select("user_id", "birthday"), "user_id", "left").select(
        "user_id", "starts", age_years(as_of).alias("age"))


def run_listed_workout_viewers(spark: SparkSession, root: str) -> DataFrame:
    workouts = load(spark, root, "workouts")
    video = workouts.where(F.col("video_id").isNotNull()).select("workout_id")
    return listed_workout_viewers(load(spark, root, "workout_logs"), load(spark, root, "members"), video)


def internal_leaderboard(members: DataFrame, logs: DataFrame, workouts: DataFrame, week_start=dt.date(2021, 6, 21),
                         staff_domain: str = D.STAFF_DOMAIN, min_share: float = 0.80) -> DataFrame:
    """Staff ranked by workouts finished to ``min_share`` of target in a Denver week (dense rank)."""
    ws = as_date(week_start)
    l = logs.where(local_day_range("start", ws, ws + dt.timedelta(days=6)))
    l = l.join(workouts.select("workout_id", "target_value"), "workout_id").where(
        (F.col("target_value") > 0) & (F.col("duration") / 1000 / F.col("target_value") >= min_share))
    # Counted per member before staff are singled out: a busy account reaches that join as one row.
    c = l.where(F.col("log_id").isNotNull()).select("log_id", "user_id").dropDuplicates(["log_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("counted")).join(staff_members(members, staff_domain), "user_id", "left_semi")
    # Dense rank over the distinct counts only (a handful of values), joined back.
    ranks = c.select("counted").distinct().select(
        "counted", F.dense_rank().over(Window.orderBy(F.col("counted").desc())).alias("rank"))
    return c.join(ranks, "counted").select("user_id", "counted", F.col("rank").cast("int"))


def run_internal_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return internal_leaderboard(load(spark, root, "members"), load(spark, root, "workout_logs"), load(spark, root, "workouts"))


def live_workout_users(logs: DataFrame, members: DataFrame, history: DataFrame, start_day=D.RANGE_START,
                       end_day=D.RANGE_END, n: int = 1, as_of=D.AS_OF) -> DataFrame:
    """Users with at least ``n`` live workouts who pay, or whose primary account pays."""
    l = logs.where(F.to_date("start").between(lit_date(start_day), lit_date(end_day))
                   & (F.lower("workout_context") == "live"))
    c = l.groupBy("user_id").agg(F.countDistinct("log_id").alias("live_workouts")).where(F.col("live_workouts") >= n)
    paid = paid_users_at(history, as_of)
    m = members.select("user_id", "is_secondary", "primary_user_id")
    j = c.join(m, "user_id", "left")
    sec = F.coalesce(F.col("is_secondary") == 1, F.lit(False))
    self_paid = j.join(paid.withColumn("_p", F.lit(True)), "user_id", "left")
    both = self_paid.join(paid.select(F.col("user_id").alias("primary_user_id"), F.lit(True).alias("_pp")),
                          "primary_user_id", "left")
    ok = (~sec & F.coalesce("_p", F.lit(False))) | (sec & F.coalesce("_pp", F.lit(False)))
    return both.where(ok).select("user_id", "live_workouts",
                                 F.when(sec, F.lit("secondary")).otherwise(F.lit("primary")).alias("account_role"))


def run_live_workout_users(spark: SparkSession, root: str) -> DataFrame:
    return live_workout_users(load(spark, root, "workout_logs"), load(spark, root, "members"),
                              load(spark, root, "account_history"))


def month_over_month_persistence(logs: DataFrame, month1=dt.date(2021, 5, 1), min_count: int = 12) -> DataFrame:
    """Users with at least ``min_count`` workouts in a Denver month and in the next."""
    m1 = as_date(month1)
    d = local_date("start")
    m = F.trunc(d, "month")
    last = dt.date(m1.year + (m1.month + 1) // 12, (m1.month + 1) % 12 + 1, 1) - dt.timedelta(days=1)
    l = logs.where((F.col("duration") > 0) & local_day_range("start", m1, last))
    g = l.groupBy("user_id").agg(
        F.countDistinct(F.when(m == lit_date(m1), F.col("log_id"))).alias("first_month_workouts"),
        F.countDistinct(F.when(m == F.add_months(lit_date(m1), 1), F.col("log_id"))).alias("second_month_workouts"))
    return g.where((F.col("first_month_workouts") >= min_count) & (F.col("second_month_workouts") >= min_count))


def run_month_over_month_persistence(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month_persistence(load(spark, root, "workout_logs"))


def video_usage(logs: DataFrame, workouts: DataFrame, consoles: DataFrame, n: int = 5) -> DataFrame:
    """Weekly video use per product line: users, distinct videos, users with at least ``n`` videos."""
    vids = workouts.where(F.col("video_id").isNotNull()).select("workout_id")
    l = logs.join(vids, "workout_id", "left_semi").join(
        console_types(consoles).select("software_number", "product_line"), "software_number", "left")
    l = l.select("user_id", "workout_id", monday(F.to_date("start")).alias("week_start"),
                 F.coalesce("product_line", F.lit("UNKNOWN")).alias("product_line"))
    per_user = l.groupBy("week_start", "product_line", "user_id").agg(F.countDistinct("workout_id").alias("_v"))
    videos = l.groupBy("week_start", "product_line").agg(F.countDistinct("workout_id").alias("videos"))
    users = per_user.groupBy("week_start", "product_line").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("_v") >= n, 1)).alias("heavy_users"))
    return users.join(videos, ["week_start", "product_line"]).select(
        "week_start", "product_line", "users", "videos", "heavy_users")


def run_video_usage(spark: SparkSession, root: str) -> DataFrame:
    return video_usage(load(spark, root, "workout_logs"), load(spark, root, "workouts"), load(spark, root, "consoles"))


def household_activity(members: DataFrame, logs: DataFrame) -> DataFrame:
    """Monthly workouts, minutes and active members per household, with its tenure category."""
    hh = members.select("user_id", F.when((F.col("is_secondary") == 1) & F.col("primary_user_id").isNotNull(),
                                          F.col("primary_user_id")).otherwise(F.col("user_id")).alias("household_id"))
    l = unique_logs(logs.where("duration > 0")).join(hh, "user_id", "left").withColumn(
        "household_id", F.coalesce("household_id", "user_id")).withColumn("month", F.trunc(F.to_date("start"), "month"))
    g = l.groupBy("household_id", "month").agg(
        F.count("*").alias("workouts"), (F.sum("duration") / MS_PER_MINUTE).alias("minutes"),
        F.countDistinct("user_id").alias("active_members"))
    prim = members.select(F.col("user_id").alias("household_id"), F.col("created").alias("_created"))
    j = g.join(prim, "household_id", "left")
    years = F.floor(F.months_between(F.col("month"), F.to_date("_created")) / 12)
    cat = (F.when(years.isNull(), F.lit(None)).when(years < 1, F.lit("<1")).when(years == 1, F.lit("1"))
           .when(years == 2, F.lit("2")).otherwise(F.lit("3+")))
    return j.select("household_id", "month", "workouts", "minutes", "active_members", cat.alias("anniversary_category"))


def run_household_activity(spark: SparkSession, root: str) -> DataFrame:
    return household_activity(load(spark, root, "members"), load(spark, root, "workout_logs"))


def control_change_per_workout(controls: DataFrame, workouts: DataFrame,
                               control_types: Iterable[str] = ("incline", "decline")) -> DataFrame:
    """Gross scripted change per workout over the chosen control types.

    Per (workout, control type) in index order, each non-null value adds its
    absolute difference from the last non-null value before it.
    """
    c = controls.where(F.col("controls_type").isin(*control_types)).dropDuplicates(["workout_id", "controls_index"])
    w = Window.partitionBy("workout_id", "controls_type").orderBy("controls_index").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("controls_value", ignorenulls=True).over(w)
    c = c.withColumn("_d", F.abs(F.col("controls_value") - prev))
    return c.groupBy("workout_id").agg(
        F.count(F.lit(1)).alias("steps"), F.coalesce(F.sum("_d"), F.lit(0.0)).alias("gross_change"),
        F.max("controls_value").alias("max_value"))


def run_control_change_per_workout(spark: SparkSession, root: str) -> DataFrame:
    return control_change_per_workout(load(spark, root, "workout_controls"), load(spark, root, "workouts"))


def approximate_daily_active_users(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per UTC day and per month (HyperLogLog++).

    With relative standard deviation ``rsd`` = 1 %, an estimate lies within 5 %
    of the exact count with far more than 95 % probability, and the sketch per
    group stays a few kilobytes however many users there are.
    """
    d = logs.select("user_id", F.to_date("start").alias("d"))
    day = d.groupBy("d").agg(F.approx_count_distinct("user_id", rsd).alias("n")).select(
        F.lit("day").alias("period"), F.col("d").alias("period_start"), F.col("n").cast("double").alias("active_users"))
    month = d.groupBy(F.trunc("d", "month").alias("m")).agg(F.approx_count_distinct("user_id", rsd).alias("n")).select(
        F.lit("month").alias("period"), F.col("m").alias("period_start"), F.col("n").cast("double").alias("active_users"))
    return day.unionByName(month)


def run_approximate_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approximate_daily_active_users(load(spark, root, "workout_logs"))


def most_recent_equipment(logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """Each user's most recently used console, its type and line, and consoles used."""
    l = logs.join(console_types(consoles), "software_number")
    g = l.groupBy("user_id").agg(
        F.max(F.struct("start", "log_id", "software_number", "equipment_type", "product_line")).alias("x"),
        F.countDistinct("software_number").alias("consoles_used"))
    return g.select("user_id", F.col("x.software_number").alias("software_number"),
                    F.col("x.equipment_type").alias("equipment_type"), F.col("x.product_line").alias("product_line"),
                    F.col("x.start").alias("last_used"), "consoles_used")


def run_most_recent_equipment(spark: SparkSession, root: str) -> DataFrame:
    return most_recent_equipment(load(spark, root, "workout_logs"), load(spark, root, "consoles"))


def first_second_equipment(logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """First and second distinct equipment type per user by first use, with days between."""
    l = logs.join(console_types(consoles).select("software_number", "equipment_type"), "software_number")
    firsts = l.groupBy("user_id", "equipment_type").agg(F.min("start").alias("first_used"))
    # At most one row per equipment type per user: a small, bounded window.
    w = Window.partitionBy("user_id").orderBy("first_used", "equipment_type")
    r = firsts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    g = r.groupBy("user_id").agg(
        F.min(F.when(F.col("_r") == 1, F.struct("first_used", "equipment_type"))).alias("a"),
        F.min(F.when(F.col("_r") == 2, F.struct("first_used", "equipment_type"))).alias("b"))
    g = g.where(F.col("b").isNotNull())
    return g.select("user_id", F.col("a.equipment_type").alias("first_equipment"), F.col("a.first_used").alias("first_at"),
                    F.col("b.equipment_type").alias("second_equipment"), F.col("b.first_used").alias("second_at"),
                    F.datediff(F.to_date("b.first_used"), F.to_date("a.first_used")).alias("days_between"))


def run_first_second_equipment(spark: SparkSession, root: str) -> DataFrame:
    return first_second_equipment(load(spark, root, "workout_logs"), load(spark, root, "consoles"))


def app_first_equipment_buyers(logs: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Users whose first workout was app-only and who later bought equipment, by days between."""
    first = logs.groupBy("user_id").agg(F.min(F.struct("start", "log_id", "software_number")).alias("f")).where(
        F.col("f.software_number").isNull()).select("user_id", F.col("f.start").alias("first_workout_at"))
    eq = products.where(F.col("category") == "equipment").select(F.col("sku_id").alias("sku"))
    orders = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull()).select(
        "user_id", "order_date", F.explode("skus").alias("sku")).join(eq, "sku", "left_semi")
    j = first.join(orders, (first["user_id"] == orders["user_id"]) & (orders["order_date"] > first["first_workout_at"]))
    g = j.groupBy(first["user_id"], "first_workout_at").agg(F.min("order_date").alias("equipment_order_at"))
    days = F.datediff(F.to_date("equipment_order_at"), F.to_date("first_workout_at"))
    return g.select("user_id", "first_workout_at", "equipment_order_at", days.alias("days"),
                    bucket(days, (("0-29", 0, 29), ("30-59", 30, 59), ("60+", 60, None))).alias("bucket"))


def run_app_first_equipment_buyers(spark: SparkSession, root: str) -> DataFrame:
    return app_first_equipment_buyers(load(spark, root, "workout_logs"), load(spark, root, "purchases"),
                                      load(spark, root, "products"))


def new_vs_existing_engagement(members: DataFrame, logs: DataFrame, as_of=D.AS_OF, new_days: int = 30,
                               window_start=dt.date(2021, 3, 1), window_end=dt.date(2021, 4, 15)) -> DataFrame:
    """Users and workouts of new members (joined in the last ``new_days``) against existing ones.

    New members count every workout up to the end of ``as_of``, zero included;
    existing members count workouts on Denver local days in ``[window_start,
    window_end]`` and appear only with at least one.  Rows per (user_group,
    subscription_type, trial_membership).  Logs are counted per user before the
    join, so a busy account reaches the join as one row.
    """
    as_of = as_date(as_of)
    cut = day_end(lit_date(as_of))
    first_new = lit_date(as_of - dt.timedelta(days=new_days))
    ul = unique_logs(logs.where(F.col("start") < cut))
    new_counts = ul.groupBy("user_id").agg(F.count(F.lit(1)).alias("workouts"))
    old_counts = ul.where(local_day_range("start", window_start, window_end)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workouts"))
    m = members.select("user_id", "created", "subscription_type", "trial_membership")
    new = m.where((F.col("created") >= first_new) & (F.col("created") < cut)).join(new_counts, "user_id", "left")
    old = m.where(F.col("created") < first_new).join(old_counts, "user_id")
    both = (new.withColumn("user_group", F.lit("new"))
            .unionByName(old.withColumn("user_group", F.lit("existing"))))
    return both.groupBy("user_group", "subscription_type", "trial_membership").agg(
        F.countDistinct("user_id").alias("users"), F.coalesce(F.sum("workouts"), F.lit(0)).alias("workouts"))


def run_new_vs_existing_engagement(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_existing_engagement(load(spark, root, "members"), load(spark, root, "workout_logs"))


def live_user_profile(members: DataFrame, logs: DataFrame, consoles: DataFrame, since=dt.date(2021, 5, 11),
                      as_of=D.AS_OF) -> DataFrame:
    """Profile of members who took live workouts since ``since``, per console model they used.

    Output: user_id, email, zone (tz without the ``America/`` prefix), age, gender,
    equipment_name, subscription_type, payment_type, tenure_months (calendar
    months from sign-up to ``as_of``), live_workouts.
    """
    live = unique_logs(logs.where((F.to_date("start") >= lit_date(since))
                                  & (F.lower("workout_context") == "live")))
    per = live.join(consoles.select("software_number", F.col("name").alias("equipment_name")), "software_number").groupBy(
        "user_id", "equipment_name").agg(F.count(F.lit(1)).alias("live_workouts"))
    a = lit_date(as_of)
    m = members.select(
        "user_id", F.lower(F.trim("email")).alias("email"),
        F.regexp_replace("tz", "^America/", "").alias("zone"), age_years(as_of).alias("age"), "gender",
        "subscription_type", "payment_type",
        (12 * (F.year(a) - F.year("created")) + F.month(a) - F.month("created")).alias("tenure_months"))
    return per.join(m, "user_id", "left").select(
        "user_id", "email", "zone", "age", "gender", "equipment_name", "subscription_type", "payment_type",
        "tenure_months", "live_workouts")


def run_live_user_profile(spark: SparkSession, root: str) -> DataFrame:
    return live_user_profile(load(spark, root, "members"), load(spark, root, "workout_logs"),
                             load(spark, root, "consoles"))


PUSH_EQUIPMENT = ("treadmill", "bike", "elliptical", "rower")


def push_base_table(members: DataFrame, history: DataFrame, logs: DataFrame, consoles: DataFrame, as_of=D.AS_OF,
                    days: int = 90, equipment_types: Iterable[str] = PUSH_EQUIPMENT) -> DataFrame:
    """Base table for notification segments: recent non-free sign-ups with state, flags and machine use.

    Members on a non-free plan who signed up (Denver day) at most ``days`` before
    ``as_of``; their latest change before the end of ``as_of`` that is not free
    (any change for a secondary account); whether they ever took a live workout;
    whether a coach-plus account has secondary accounts; and workouts in the last
    ``days`` per equipment type (one row per type used, one row with nulls if none).
    """
    from tidemark.operators.changes import distinct_changes

    as_of = as_date(as_of)
    cut = day_end(lit_date(as_of))
    num_days = F.datediff(lit_date(as_of), local_date("created"))
    m = members.where((F.lower(F.trim("subscription_type")) != "free") & num_days.between(0, days)).select(
        "user_id", "created", "subscription_type", (F.col("is_secondary") == 1).alias("is_secondary"),
        num_days.alias("num_days"))
    ch = distinct_changes(history.where(F.col("changed_at") < cut)).join(m.select("user_id", "is_secondary"), "user_id")
    ch = ch.where(~is_free("subscription", "payment") | F.col("is_secondary"))
    latest = ch.groupBy("user_id").agg(F.max(F.struct("changed_at", "subscription", "payment")).alias("s")).select(
        "user_id", F.col("s.subscription").alias("subscription"))
    before = logs.where(F.col("start") < cut)
    live = before.where(F.lower("workout_context") == "live").select("user_id").distinct().withColumn(
        "completed_live", F.lit(True))
    kids = members.where(F.col("primary_user_id").isNotNull()).select(
        F.col("primary_user_id").alias("user_id")).distinct().withColumn("_kids", F.lit(True))
    eq = unique_logs(before.where(F.col("start") >= cut - F.expr(f"INTERVAL {days} DAYS"))).join(
        consoles.where(F.col("equipment_type").isin(*equipment_types)).select("software_number", "equipment_type"),
        "software_number").groupBy("user_id", "equipment_type").agg(F.count(F.lit(1)).alias("workouts_90d"))
    j = m.join(latest, "user_id").join(live, "user_id", "left").join(kids, "user_id", "left").join(eq, "user_id", "left")
    return j.select(
        "user_id", "created", "subscription", "is_secondary",
        F.coalesce("completed_live", F.lit(False)).alias("completed_live"),
        (F.coalesce("_kids", F.lit(False)) & (F.lower(F.trim("subscription_type")) == "coach-plus")).alias(
            "has_secondary"),
        "equipment_type", "workouts_90d", "num_days")


def run_push_base_table(spark: SparkSession, root: str) -> DataFrame:
    return push_base_table(load(spark, root, "members"), load(spark, root, "account_history"),
                           load(spark, root, "workout_logs"), load(spark, root, "consoles"))


def equipment_by_signup_week(members: DataFrame, logs: DataFrame, consoles: DataFrame, first_day=dt.date(2020, 10, 1),
                             last_day=dt.date(2020, 12, 31)) -> DataFrame:
    """Console models used by members who signed up in ``[first_day, last_day]``, with their sign-up week.

    Distinct (user_id, week_start, equipment_name); members without a console
    workout keep one row with a null model.  Logs are reduced to distinct
    (user, console) pairs before the join.
    """
    cohort = members.where(F.to_date("created").between(lit_date(first_day), lit_date(last_day))).select(
        "user_id", monday(F.to_date("created")).alias("week_start"))
    used = logs.select("user_id", "software_number").where(F.col("software_number").isNotNull()).distinct().join(
        consoles.select("software_number", F.col("name").alias("equipment_name")), "software_number")
    return cohort.join(used, "user_id", "left").select("user_id", "week_start", "equipment_name").distinct()


def run_equipment_by_signup_week(spark: SparkSession, root: str) -> DataFrame:
    return equipment_by_signup_week(load(spark, root, "members"), load(spark, root, "workout_logs"),
                                    load(spark, root, "consoles"))


def weekly_workout_check(logs: DataFrame, workouts: DataFrame, since=dt.date(2020, 10, 12), user_ids=None) -> DataFrame:
    """Live, map and video workouts per member and Denver week since ``since`` (manual and other left out).

    ``user_ids`` narrows the check to listed members; by default every member.
    """
    l = logs.where(local_day_range("start", since))
    if user_ids is not None:
        l = l.join(id_frame(logs.sparkSession, user_ids, "user_id"), "user_id", "left_semi")
    t = labelled_logs(l, workouts, order="map_first").where(F.col("workout_type").isin("LIVE", "MAP", "VIDEO"))
    return t.groupBy("user_id", monday(local_date("start")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("workouts"))


def run_weekly_workout_check(spark: SparkSession, root: str) -> DataFrame:
    return weekly_workout_check(load(spark, root, "workout_logs"), load(spark, root, "workouts"))


def respondent_machines(responses: DataFrame, logs: DataFrame, consoles: DataFrame, segments=None) -> DataFrame:
    """Console models used by survey respondents, each labelled with a segment.

    ``segments`` maps a label to console software numbers; unlisted consoles take
    their product line, or ``other``.  Output: distinct user_id, software_number,
    equipment_name, segment.
    """
    spark = logs.sparkSession
    who = responses.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    used = logs.select("user_id", "software_number").where(F.col("software_number").isNotNull()).distinct().join(
        who, "user_id", "left_semi")
    c = consoles.select("software_number", F.col("name").alias("equipment_name"), "product_line")
    if segments:
        lab = spark.createDataFrame([(str(n), k) for k, ns in segments.items() for n in ns],
                                    "software_number string, _label string")
        c = c.join(lab, "software_number", "left")
    else:
        c = c.withColumn("_label", F.lit(None).cast("string"))
    return used.join(c, "software_number").select(
        "user_id", "software_number", "equipment_name",
        F.coalesce("_label", "product_line", F.lit("other")).alias("segment"))


def run_respondent_machines(spark: SparkSession, root: str) -> DataFrame:
    return respondent_machines(load(spark, root, "survey_responses"), load(spark, root, "workout_logs"),
                               load(spark, root, "consoles"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_DENVER_DAY = "CAST((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Denver' AS DATE)"
_UL = "(SELECT DISTINCT ON (log_id) * FROM workout_logs)"
_STAFF = f"(SELECT user_id FROM members WHERE lower(trim(email)) LIKE '%@{D.STAFF_DOMAIN}')"
_PAID_USERS = f"""(
  SELECT user_id FROM (
    SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
    WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST, p DESC NULLS LAST) = 1
     AND s <> 'free' AND p IN ('monthly', 'yearly', 'two-year'))"""


def _type_sql(order: str = "video_first") -> str:
    first, second = ("w.video_id IS NOT NULL", "VIDEO"), ("coalesce(w.total_distance > 0, false)", "MAP")
    if order != "video_first":
        first, second = second, first
    return f"""CASE WHEN coalesce(lower(l.workout_context) = 'live', false) THEN 'LIVE'
     WHEN {first[0]} THEN '{first[1]}' WHEN {second[0]} THEN '{second[1]}'
     WHEN (l.workout_id IS NULL OR w.target_value IS NULL) AND coalesce(l.duration > 0, false) THEN 'MANUAL'
     ELSE 'OTHER' END"""


_LABELLED = f"(SELECT l.*, {_type_sql()} AS workout_type FROM {_UL} l LEFT JOIN workouts w USING (workout_id))"

WORKOUT_TYPE_LABELS_SQL = f"SELECT log_id, user_id, workout_type FROM {_LABELLED}"

MODALITY_SETS_SQL = f"""
WITH g AS (
  SELECT user_id, list_sort(list_distinct(list(workout_type))) AS modalities FROM {_LABELLED}
  WHERE CAST(start AS DATE) BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}' GROUP BY 1
)
SELECT user_id, modalities,
  CASE WHEN len(modalities) = 1 THEN modalities[1] || ' only' ELSE array_to_string(modalities, '+') END AS label
FROM g
"""

DISTANCE_MINUTES_TOTALS_SQL = f"""
SELECT user_id, count(*) AS workouts, sum(coalesce(total_meters, 0)) / {METERS_PER_MILE} AS miles,
       sum(duration) / 60000.0 AS minutes
FROM {_UL} WHERE start >= TIMESTAMP '2021-01-01' AND start < TIMESTAMP '2021-07-01' AND duration > 0
GROUP BY 1
"""


def _zone_sql() -> str:
    import zoneinfo

    names = ", ".join(f"'{z}'" for z in sorted(zoneinfo.available_timezones()))
    return f"CASE WHEN m.tz IN ({names}) THEN m.tz ELSE 'America/Denver' END"


WORKING_HOURS_MINUTES_SQL = f"""
WITH l AS (
  SELECT l.*, ((l.start AT TIME ZONE 'UTC') AT TIME ZONE ({_zone_sql()})) AS lt
  FROM {_UL} l LEFT JOIN members m USING (user_id)
  WHERE l.user_id IN {_STAFF} AND l.duration > 0
)
SELECT user_id, count(*) AS workouts, sum(duration) / 60000.0 AS minutes FROM l
WHERE CAST(lt AS DATE) BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}' AND hour(lt) >= 8 AND hour(lt) < 17
GROUP BY 1
"""

TOP_SERIES_SQL = f"""
WITH sw AS (SELECT DISTINCT series, unnest(workout_ids) AS workout_id FROM programs WHERE series IS NOT NULL),
g AS (
  SELECT series, round(sum(duration) / 60000.0, 2) AS m, count(DISTINCT user_id) AS users
  FROM {_UL} l JOIN sw USING (workout_id) WHERE year(start) = 2020 AND duration > 0 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY m DESC, series) AS INTEGER) AS rank, series, m AS minutes, users,
       round(m / 60 / users, 2) AS hours_per_user
FROM g ORDER BY m DESC, series LIMIT 20
"""

WEEKLY_TRENDING_WORKOUTS_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('week', CAST(l.start AS DATE)) AS DATE) AS week_start, w.equipment_type, l.workout_id, w.title,
         count(*) AS starts
  FROM {_UL} l JOIN workouts w USING (workout_id)
  WHERE CAST(date_trunc('week', CAST(l.start AS DATE)) AS DATE) BETWEEN DATE '2021-05-03' AND DATE '2021-06-28'
  GROUP BY ALL
)
SELECT week_start, equipment_type, rank, workout_id, title, starts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start, equipment_type ORDER BY starts DESC, workout_id) AS INTEGER)
         AS rank FROM c) WHERE rank <= 2
"""

WEEKLY_AVERAGE_WORKOUTS_SQL = f"""
SELECT user_id, count(DISTINCT log_id) AS workouts, count(DISTINCT log_id) / 26.0 AS avg_per_week
FROM workout_logs
WHERE CAST(start AS DATE) > DATE '{D.AS_OF}' - INTERVAL 182 DAY AND CAST(start AS DATE) <= DATE '{D.AS_OF}'
  AND duration > 0
GROUP BY 1 HAVING count(DISTINCT log_id) / 26.0 >= 3
"""

ENGAGEMENT_SEGMENTS_SQL = f"""
WITH c AS (
  SELECT user_id, count(DISTINCT log_id) AS n FROM workout_logs
  WHERE CAST(start AS DATE) > DATE '{D.AS_OF}' - INTERVAL 90 DAY AND CAST(start AS DATE) <= DATE '{D.AS_OF}' GROUP BY 1
)
SELECT m.user_id, coalesce(c.n, 0) AS workouts_90d,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'none' WHEN c.n <= 5 THEN '1-5' WHEN c.n <= 10 THEN '6-10'
       WHEN c.n <= 19 THEN '11-19' ELSE '20+' END AS segment,
  m.trial_membership = 1 AS trial
FROM members m LEFT JOIN c USING (user_id) WHERE CAST(m.created AS DATE) <= DATE '{D.AS_OF}'
"""

INACTIVE_SINCE_SIGNUP_SQL = f"""
SELECT user_id, DATE '{D.AS_OF}' - CAST(created AS DATE) AS days_since_signup,
  CASE WHEN DATE '{D.AS_OF}' - CAST(created AS DATE) < 30 THEN '0-29'
       WHEN DATE '{D.AS_OF}' - CAST(created AS DATE) < 60 THEN '30-59'
       WHEN DATE '{D.AS_OF}' - CAST(created AS DATE) < 90 THEN '60-89' ELSE '90+' END AS bucket
FROM members m
WHERE CAST(created AS DATE) <= DATE '{D.AS_OF}'
  AND NOT EXISTS (SELECT 1 FROM workout_logs l WHERE l.user_id = m.user_id AND l.start >= m.created
                  AND l.start < DATE '{D.AS_OF}' + INTERVAL 1 DAY)
"""

FIRST_WEEK_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT m.user_id, CAST(date_trunc('week', CAST(m.created AS DATE)) AS DATE) AS signup_week, count(l.log_id) AS n
  FROM members m LEFT JOIN {_UL} l ON l.user_id = m.user_id AND l.start >= m.created
       AND l.start < m.created + INTERVAL 7 DAY
  GROUP BY 1, 2
)
SELECT signup_week, count(*) AS signups, count(*) FILTER (WHERE n > 0) AS active_users, sum(n) AS workouts,
       CASE WHEN count(*) FILTER (WHERE n > 0) > 0 THEN sum(n) / count(*) FILTER (WHERE n > 0) END
         AS avg_workouts_active
FROM u GROUP BY 1
"""

BUYERS_WITHOUT_WORKOUTS_SQL = """
WITH eq AS (
  SELECT p.sku_id, c.equipment_type FROM products p JOIN consoles c USING (software_number)
  WHERE p.category = 'equipment'
),
pairs AS (
  SELECT o.user_id, eq.equipment_type, min(o.order_date) AS purchase_at
  FROM (SELECT user_id, order_date, unnest(list_distinct(skus)) AS sku_id FROM purchases
        WHERE order_complete AND user_id IS NOT NULL) o JOIN eq USING (sku_id)
  GROUP BY 1, 2
),
f AS (
  SELECT p.user_id, p.equipment_type, p.purchase_at, min(l.start) AS first_workout_at
  FROM pairs p LEFT JOIN (SELECT l.user_id, l.start, c.equipment_type FROM workout_logs l
                          JOIN consoles c USING (software_number)) l
    ON l.user_id = p.user_id AND l.equipment_type = p.equipment_type AND l.start >= p.purchase_at
  GROUP BY 1, 2, 3
)
SELECT *, CAST(CAST(first_workout_at AS DATE) - CAST(purchase_at AS DATE) AS INTEGER) AS days_to_first,
       first_workout_at IS NULL AS no_workout
FROM f
"""

_COUNTRY = """CASE WHEN upper(trim(coalesce(personal_country, shipping_country, billing_country))) = 'UNITED STATES'
  THEN 'US' ELSE upper(trim(coalesce(personal_country, shipping_country, billing_country))) END"""

HIGHLY_ACTIVE_ABROAD_SQL = f"""
WITH c AS (
  SELECT user_id, count(DISTINCT log_id) AS workouts FROM workout_logs
  WHERE CAST(start AS DATE) > DATE '{D.AS_OF}' - INTERVAL 30 DAY AND CAST(start AS DATE) <= DATE '{D.AS_OF}' GROUP BY 1
),
m AS (SELECT user_id, {_COUNTRY} AS country FROM members)
SELECT m.user_id, m.country, c.workouts FROM m JOIN c USING (user_id)
WHERE (m.country IS NULL OR m.country NOT IN ('US', 'CA')) AND c.workouts >= 20
  AND m.user_id IN {_PAID_USERS}
"""

LISTED_WORKOUT_VIEWERS_SQL = f"""
WITH c AS (
  SELECT user_id, count(DISTINCT log_id) AS starts FROM workout_logs
  WHERE workout_id IN (SELECT workout_id FROM workouts WHERE video_id IS NOT NULL)
    AND CAST(start AS DATE) BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}'
  GROUP BY 1
)
SELECT c.user_id, c.starts,
  CAST(CASE WHEN m.birthday >= DATE '1910-01-01' THEN year(DATE '{D.AS_OF}') - year(m.birthday) END AS INTEGER) AS age
FROM c LEFT JOIN members m USING (user_id)
"""

INTERNAL_LEADERBOARD_SQL = f"""
WITH c AS (
  SELECT l.user_id, count(DISTINCT l.log_id) AS counted
  FROM workout_logs l JOIN workouts w USING (workout_id)
  WHERE l.user_id IN {_STAFF}
    AND {_DENVER_DAY.format(c='l.start')} BETWEEN DATE '2021-06-21' AND DATE '2021-06-27'
    AND w.target_value > 0 AND l.duration / 1000 / w.target_value >= 0.80
  GROUP BY 1
)
SELECT user_id, counted, CAST(dense_rank() OVER (ORDER BY counted DESC) AS INTEGER) AS rank FROM c
"""

LIVE_WORKOUT_USERS_SQL = f"""
WITH c AS (
  SELECT user_id, count(DISTINCT log_id) AS live_workouts FROM workout_logs
  WHERE lower(workout_context) = 'live' AND CAST(start AS DATE) BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}'
  GROUP BY 1
),
paid AS {_PAID_USERS}
SELECT c.user_id, c.live_workouts,
  CASE WHEN coalesce(m.is_secondary = 1, false) THEN 'secondary' ELSE 'primary' END AS account_role
FROM c LEFT JOIN members m USING (user_id)
WHERE (NOT coalesce(m.is_secondary = 1, false) AND c.user_id IN (SELECT user_id FROM paid))
   OR (coalesce(m.is_secondary = 1, false) AND m.primary_user_id IN (SELECT user_id FROM paid))
"""

MONTH_OVER_MONTH_PERSISTENCE_SQL = f"""
WITH l AS (SELECT user_id, log_id, date_trunc('month', {_DENVER_DAY.format(c='start')}) AS m FROM workout_logs
           WHERE duration > 0)
SELECT user_id, count(DISTINCT log_id) FILTER (WHERE m = DATE '2021-05-01') AS first_month_workouts,
       count(DISTINCT log_id) FILTER (WHERE m = DATE '2021-06-01') AS second_month_workouts
FROM l GROUP BY 1
HAVING count(DISTINCT log_id) FILTER (WHERE m = DATE '2021-05-01') >= 12
   AND count(DISTINCT log_id) FILTER (WHERE m = DATE '2021-06-01') >= 12
"""

VIDEO_USAGE_SQL = """
WITH l AS (
  SELECT l.user_id, l.workout_id, CAST(date_trunc('week', CAST(l.start AS DATE)) AS DATE) AS week_start,
         coalesce(c.product_line, 'UNKNOWN') AS product_line
  FROM workout_logs l LEFT JOIN consoles c USING (software_number)
  WHERE l.workout_id IN (SELECT workout_id FROM workouts WHERE video_id IS NOT NULL)
),
u AS (SELECT week_start, product_line, user_id, count(DISTINCT workout_id) AS v FROM l GROUP BY ALL)
SELECT week_start, product_line, count(*) AS users,
       (SELECT count(DISTINCT workout_id) FROM l WHERE l.week_start = u.week_start AND l.product_line = u.product_line)
         AS videos,
       count(*) FILTER (WHERE v >= 5) AS heavy_users
FROM u GROUP BY ALL
"""

HOUSEHOLD_ACTIVITY_SQL = f"""
WITH l AS (
  SELECT l.*, coalesce(CASE WHEN m.is_secondary = 1 AND m.primary_user_id IS NOT NULL THEN m.primary_user_id
                            ELSE m.user_id END, l.user_id) AS household_id,
         date_trunc('month', CAST(l.start AS DATE)) AS month
  FROM {_UL} l LEFT JOIN members m USING (user_id)
),
g AS (
  SELECT household_id, CAST(month AS DATE) AS month, count(*) AS workouts, sum(duration) / 60000.0 AS minutes,
         count(DISTINCT user_id) AS active_members
  FROM l WHERE duration > 0 GROUP BY 1, 2
)
SELECT g.*, CASE WHEN p.created IS NULL THEN NULL
  WHEN floor(datediff('month', CAST(p.created AS DATE), g.month)
             - CASE WHEN day(CAST(p.created AS DATE)) > 1 THEN 1 ELSE 0 END) / 12 < 1 THEN '<1'
  WHEN floor(datediff('month', CAST(p.created AS DATE), g.month)
             - CASE WHEN day(CAST(p.created AS DATE)) > 1 THEN 1 ELSE 0 END) / 12 < 2 THEN '1'
  WHEN floor(datediff('month', CAST(p.created AS DATE), g.month)
             - CASE WHEN day(CAST(p.created AS DATE)) > 1 THEN 1 ELSE 0 END) / 12 < 3 THEN '2'
  ELSE '3+' END AS anniversary_category
FROM g LEFT JOIN members p ON p.user_id = g.household_id
"""

CONTROL_CHANGE_PER_WORKOUT_SQL = """
WITH c AS (SELECT DISTINCT ON (workout_id, controls_index) * FROM workout_controls
           WHERE controls_type IN ('incline', 'decline')),
d AS (
  SELECT *, abs(controls_value - last_value(controls_value IGNORE NULLS) OVER (
      PARTITION BY workout_id, controls_type ORDER BY controls_index
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS dv
  FROM c
)
SELECT workout_id, count(*) AS steps, coalesce(sum(dv), 0.0) AS gross_change, max(controls_value) AS max_value
FROM d GROUP BY 1
"""

MOST_RECENT_EQUIPMENT_SQL = """
WITH l AS (SELECT l.*, c.equipment_type, c.product_line FROM workout_logs l JOIN consoles c USING (software_number)),
n AS (SELECT user_id, count(DISTINCT software_number) AS consoles_used FROM l GROUP BY 1)
SELECT l.user_id, l.software_number, l.equipment_type, l.product_line, l.start AS last_used, n.consoles_used
FROM l JOIN n USING (user_id)
QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY l.start DESC, l.log_id DESC) = 1
"""

FIRST_SECOND_EQUIPMENT_SQL = """
WITH f AS (
  SELECT l.user_id, c.equipment_type, min(l.start) AS first_used FROM workout_logs l JOIN consoles c USING (software_number)
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_used, equipment_type) AS rn FROM f)
SELECT a.user_id, a.equipment_type AS first_equipment, a.first_used AS first_at, b.equipment_type AS second_equipment,
       b.first_used AS second_at, CAST(CAST(b.first_used AS DATE) - CAST(a.first_used AS DATE) AS INTEGER) AS days_between
FROM r a JOIN r b ON a.user_id = b.user_id AND a.rn = 1 AND b.rn = 2
"""

APP_FIRST_EQUIPMENT_BUYERS_SQL = """
WITH f AS (
  SELECT user_id, start AS first_workout_at, software_number FROM workout_logs
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start, log_id, software_number NULLS FIRST) = 1
),
o AS (
  SELECT DISTINCT o.user_id, o.order_date FROM (SELECT user_id, order_date, unnest(skus) AS sku FROM purchases
        WHERE order_complete AND user_id IS NOT NULL) o
  JOIN products p ON p.sku_id = o.sku WHERE p.category = 'equipment'
),
g AS (
  SELECT f.user_id, f.first_workout_at, min(o.order_date) AS equipment_order_at
  FROM f JOIN o ON o.user_id = f.user_id AND o.order_date > f.first_workout_at
  WHERE f.software_number IS NULL GROUP BY 1, 2
)
SELECT *, CAST(CAST(equipment_order_at AS DATE) - CAST(first_workout_at AS DATE) AS INTEGER) AS days,
  CASE WHEN CAST(equipment_order_at AS DATE) - CAST(first_workout_at AS DATE) < 30 THEN '0-29'
       WHEN CAST(equipment_order_at AS DATE) - CAST(first_workout_at AS DATE) < 60 THEN '30-59' ELSE '60+' END AS bucket
FROM g
"""

NEW_VS_EXISTING_ENGAGEMENT_SQL = f"""
WITH ul AS (SELECT * FROM {_UL} WHERE start < DATE '{D.AS_OF}' + INTERVAL 1 DAY),
nc AS (SELECT user_id, count(*) AS workouts FROM ul GROUP BY 1),
oc AS (SELECT user_id, count(*) AS workouts FROM ul
       WHERE {_DENVER_DAY.format(c='start')} BETWEEN DATE '2021-03-01' AND DATE '2021-04-15' GROUP BY 1),
x AS (
  SELECT 'new' AS user_group, m.user_id, m.subscription_type, m.trial_membership, nc.workouts
  FROM members m LEFT JOIN nc USING (user_id)
  WHERE m.created >= DATE '{D.AS_OF}' - INTERVAL 30 DAY AND m.created < DATE '{D.AS_OF}' + INTERVAL 1 DAY
  UNION ALL
  SELECT 'existing', m.user_id, m.subscription_type, m.trial_membership, oc.workouts
  FROM members m JOIN oc USING (user_id) WHERE m.created < DATE '{D.AS_OF}' - INTERVAL 30 DAY
)
SELECT user_group, subscription_type, trial_membership, count(DISTINCT user_id) AS users,
       coalesce(sum(workouts), 0) AS workouts
FROM x GROUP BY 1, 2, 3
"""

LIVE_USER_PROFILE_SQL = f"""
WITH per AS (
  SELECT l.user_id, c.name AS equipment_name, count(*) AS live_workouts
  FROM {_UL} l JOIN consoles c USING (software_number)
  WHERE CAST(l.start AS DATE) >= DATE '2021-05-11' AND lower(l.workout_context) = 'live'
  GROUP BY 1, 2
)
SELECT p.user_id, lower(trim(m.email)) AS email, regexp_replace(m.tz, '^America/', '') AS zone,
       CASE WHEN m.birthday >= DATE '1910-01-01' THEN year(DATE '{D.AS_OF}') - year(m.birthday) END AS age,
       m.gender, p.equipment_name, m.subscription_type, m.payment_type,
       12 * (year(DATE '{D.AS_OF}') - year(m.created)) + month(DATE '{D.AS_OF}') - month(m.created) AS tenure_months,
       p.live_workouts
FROM per p LEFT JOIN members m USING (user_id)
"""

PUSH_BASE_TABLE_SQL = f"""
WITH m AS (
  SELECT user_id, created, subscription_type, is_secondary = 1 AS is_secondary,
         datediff('day', {_DENVER_DAY.format(c='created')}, DATE '{D.AS_OF}') AS num_days
  FROM members
  WHERE lower(trim(subscription_type)) <> 'free'
    AND datediff('day', {_DENVER_DAY.format(c='created')}, DATE '{D.AS_OF}') BETWEEN 0 AND 90
),
ch AS (
  SELECT DISTINCT h.user_id, h.changed_at, h.subscription_set_to AS s, h.payment_set_to AS p, m.is_secondary
  FROM account_history h JOIN m USING (user_id)
  WHERE h.changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
latest AS (
  SELECT user_id, s AS subscription FROM ch
  WHERE NOT (coalesce(s = 'free', false) OR coalesce(p = 'none', false)) OR is_secondary
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST, p DESC NULLS LAST) = 1
),
ul AS (SELECT * FROM {_UL} WHERE start < DATE '{D.AS_OF}' + INTERVAL 1 DAY),
live AS (SELECT DISTINCT user_id FROM ul WHERE lower(workout_context) = 'live'),
kids AS (SELECT DISTINCT primary_user_id AS user_id FROM members WHERE primary_user_id IS NOT NULL),
eq AS (
  SELECT ul.user_id, c.equipment_type, count(*) AS workouts_90d
  FROM ul JOIN consoles c USING (software_number)
  WHERE c.equipment_type IN ('treadmill', 'bike', 'elliptical', 'rower')
    AND ul.start >= DATE '{D.AS_OF}' + INTERVAL 1 DAY - INTERVAL 90 DAY
  GROUP BY 1, 2
)
SELECT m.user_id, m.created, latest.subscription, m.is_secondary, live.user_id IS NOT NULL AS completed_live,
       kids.user_id IS NOT NULL AND lower(trim(m.subscription_type)) = 'coach-plus' AS has_secondary,
       eq.equipment_type, eq.workouts_90d, m.num_days
FROM m JOIN latest USING (user_id) LEFT JOIN live USING (user_id) LEFT JOIN kids USING (user_id)
LEFT JOIN eq USING (user_id)
"""

EQUIPMENT_BY_SIGNUP_WEEK_SQL = """
WITH cohort AS (
  SELECT user_id, CAST(date_trunc('week', CAST(created AS DATE)) AS DATE) AS week_start FROM members
  WHERE CAST(created AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-12-31'
),
used AS (
  SELECT DISTINCT l.user_id, c.name AS equipment_name
  FROM workout_logs l JOIN consoles c USING (software_number)
)
SELECT DISTINCT cohort.user_id, week_start, equipment_name FROM cohort LEFT JOIN used USING (user_id)
"""

WEEKLY_WORKOUT_CHECK_SQL = f"""
WITH t AS (SELECT l.*, {_type_sql("map_first")} AS workout_type FROM {_UL} l LEFT JOIN workouts w USING (workout_id)
           WHERE {_DENVER_DAY.format(c='l.start')} >= DATE '2020-10-12')
SELECT user_id, CAST(date_trunc('week', {_DENVER_DAY.format(c='start')}) AS DATE) AS week_start, count(*) AS workouts
FROM t WHERE workout_type IN ('LIVE', 'MAP', 'VIDEO') GROUP BY 1, 2
"""

RESPONDENT_MACHINES_SQL = """
SELECT DISTINCT l.user_id, l.software_number, c.name AS equipment_name, coalesce(c.product_line, 'other') AS segment
FROM workout_logs l JOIN consoles c USING (software_number)
WHERE l.user_id IN (SELECT user_id FROM survey_responses WHERE user_id IS NOT NULL)
"""
