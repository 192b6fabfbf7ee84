"""Workout challenges: completion, tiers, finishing week, flash rounds, streaks,
missed finishers and programme consolidation.

A challenge is a set of programmes (each a list of workouts) and a window of
America/Denver local dates.  A log *counts* for a programme when its workout is in
the programme, it starts inside the window and - unless the share test is off -
it was finished to at least ``min_share`` of the workout's target duration.
Programmes are a small catalogue; logs are the big, skewed side, so every step
is a join to the catalogue followed by partially aggregated counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import (
    HOME_ZONE, as_date, lit_date, local_date, local_day_range, monday, month_start, valid_zone_names,
)
from tidemark.plans.engagement import console_types, id_frame, labelled_logs, unique_logs
from tidemark.sources.tables import load

WINDOW_START = dt.date(2021, 1, 1)
WINDOW_END = dt.date(2021, 1, 31)
CHALLENGE_SERIES = "Fresh Start Series"
DEFAULT_TIERS = (("Bronze", 4), ("Silver", 8), ("Gold", 12))


def challenge_programs(programs: DataFrame, program_ids=None) -> DataFrame:
    """(program_id, workout_id, required) of the challenge programmes."""
    p = programs
    if program_ids is not None:
        p = p.join(id_frame(programs.sparkSession, program_ids, "program_id"), "program_id", "left_semi")
    return p.select("program_id", F.size(F.array_distinct("workout_ids")).alias("required"),
                    F.explode(F.array_distinct("workout_ids")).alias("workout_id"))


def counted_logs(logs: DataFrame, workouts: DataFrame, programs: DataFrame, window_start=WINDOW_START,
                 window_end=WINDOW_END, program_ids=None, min_share: float | None = 0.70,
                 target_override: Mapping[str, float] | None = None) -> DataFrame:
    """(log_id, user_id, start, workout_id, program_id, required) for each log counting for a programme."""
    spark = logs.sparkSession
    l = unique_logs(logs.where(local_day_range("start", window_start, window_end)))
    l = l.select("log_id", "user_id", "start", "workout_id", "duration").join(
        challenge_programs(programs, program_ids), "workout_id")
    if min_share is not None:
        t = workouts.select("workout_id", "target_value")
        if target_override:
            ov = spark.createDataFrame([(k, float(v)) for k, v in target_override.items()],
                                       "workout_id string, _override double")
            t = t.join(ov, "workout_id", "full").select(
                "workout_id", F.coalesce("_override", "target_value").alias("target_value"))
        l = l.join(t, "workout_id", "left").where(
            (F.col("target_value") > 0)
            & (F.round(F.col("duration") / 1000 / F.col("target_value"), 2) >= F.lit(min_share)))
    return l.select("log_id", "user_id", "start", "workout_id", "program_id", "required")


def challenge_completion(logs: DataFrame, workouts: DataFrame, programs: DataFrame, window_start=WINDOW_START,
                         window_end=WINDOW_END, program_ids=None, required: Mapping[str, int] | None = None,
                         min_share: float | None = 0.70, target_override: Mapping[str, float] | None = None) -> DataFrame:
    """Counted logs per (user, programme) and whether the programme's requirement is met."""
    c = counted_logs(logs, workouts, programs, window_start, window_end, program_ids, min_share, target_override)
    g = c.groupBy("user_id", "program_id", "required").agg(F.countDistinct("log_id").alias("counted"))
    if required:
        req = logs.sparkSession.createDataFrame([(k, int(v)) for k, v in required.items()],
                                                "program_id string, _req int")
        g = g.join(req, "program_id", "left").withColumn("required", F.coalesce("_req", "required"))
    return g.select("user_id", "program_id", "counted", (F.col("counted") >= F.col("required")).alias("completed"))


def _series_programs(programs: DataFrame, series: str = CHALLENGE_SERIES) -> DataFrame:
    return programs.where(F.col("series") == series).select("program_id")


def run_challenge_completion(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return challenge_completion(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                                program_ids=_series_programs(programs))


def challenge_tiers(completion: DataFrame, tiers: Iterable[tuple[str, int]] = DEFAULT_TIERS) -> DataFrame:
    """Highest tier per participant from their total counted logs, and programmes completed."""
    g = completion.groupBy("user_id").agg(F.sum("counted").alias("total"),
                                          F.count(F.when(F.col("completed"), 1)).alias("programmes_completed"))
    tier = F.lit("None")
    for name, min_count in sorted(tiers, key=lambda t: t[1]):
        tier = F.when(F.col("total") >= min_count, F.lit(name)).otherwise(tier)
    return g.where(F.col("total") > 0).select("user_id", "total", tier.alias("tier"), "programmes_completed")


def run_challenge_tiers(spark: SparkSession, root: str) -> DataFrame:
    return challenge_tiers(run_challenge_completion(spark, root))


def nth_workout_in_week(logs: DataFrame, workouts: DataFrame, programs: DataFrame, n: int = 2,
                        week_start=dt.date(2021, 1, 11), window_start=WINDOW_START, window_end=WINDOW_END,
                        program_ids=None, min_share: float | None = 0.70) -> DataFrame:
    """Users whose ``n``-th counted log falls in the Denver week starting ``week_start``.

    Counts before and inside the week are plain aggregates, so no user's full
    history is ordered; only the qualifying users' logs of that one week are
    numbered to find the exact ``n``-th start.
    """
    ws = as_date(week_start)
    we = ws + dt.timedelta(days=6)
    c = counted_logs(logs, workouts, programs, window_start, window_end, program_ids, min_share).select(
        "log_id", "user_id", "start").distinct().withColumn("_d", local_date("start"))
    per_user = c.groupBy("user_id").agg(
        F.count(F.when(F.col("_d") < lit_date(ws), 1)).alias("_before"),
        F.count(F.when(F.col("_d").between(lit_date(ws), lit_date(we)), 1)).alias("_in"))
    hit = per_user.where((F.col("_before") < n) & (F.col("_before") + F.col("_in") >= n))
    week = c.where(F.col("_d").between(lit_date(ws), lit_date(we))).join(hit, "user_id")
    w = Window.partitionBy("user_id").orderBy("start", "log_id")
    return week.withColumn("_k", F.row_number().over(w) + F.col("_before")).where(F.col("_k") == n).select(
        "user_id", F.col("start").alias("completed_at"))


def run_nth_workout_in_week(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return nth_workout_in_week(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                               program_ids=_series_programs(programs))


def flash_challenge(logs: DataFrame, consoles: DataFrame, programs: DataFrame,
                    flash_start=dt.datetime(2021, 2, 1), flash_end=dt.datetime(2021, 2, 8), min_count: int = 3,
                    excluded_program_ids=()) -> DataFrame:
    """Users with ``min_count`` workouts on one equipment type in a flash window, main-challenge users removed."""
    from tidemark.functions.time import lit_ts

    inwin = logs.where((F.col("start") >= lit_ts(flash_start)) & (F.col("start") < lit_ts(flash_end)))
    l = inwin.where(F.col("duration") > 0).join(console_types(consoles).select("software_number", "equipment_type"),
                                               "software_number")
    g = l.groupBy("user_id", "equipment_type").agg(F.countDistinct("log_id").alias("workouts")).where(
        F.col("workouts") >= min_count)
    excl_workouts = challenge_programs(programs, excluded_program_ids).select("workout_id").distinct()
    excluded_users = inwin.join(excl_workouts, "workout_id", "left_semi").select("user_id").distinct()
    return g.join(excluded_users, "user_id", "left_anti")


def run_flash_challenge(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return flash_challenge(load(spark, root, "workout_logs"), load(spark, root, "consoles"), programs,
                           excluded_program_ids=_series_programs(programs))


def weekly_streak(logs: DataFrame, workouts: DataFrame, required_weeks: Iterable, excused_week=None,
                  min_per_week: int = 3, zone: str = "America/Denver") -> DataFrame:
    """Users meeting ``min_per_week`` non-manual workouts in every required week (one excused week allowed)."""
    spark = logs.sparkSession
    weeks = sorted({as_date(w) for w in required_weeks})
    excused = as_date(excused_week) if excused_week is not None else None
    need = [w for w in weeks if w != excused]
    req = spark.createDataFrame([(w,) for w in weeks], "week date")
    in_weeks = local_day_range("start", weeks[0], weeks[-1] + dt.timedelta(days=6), zone) if weeks else F.lit(False)
    l = labelled_logs(logs.where(in_weeks), workouts).where(F.col("workout_type") != "MANUAL").select(
        "user_id", "log_id", monday(local_date("start", zone)).alias("week"))
    per_week = l.join(req, "week", "left_semi").groupBy("user_id", "week").agg(F.countDistinct("log_id").alias("n"))
    met = F.when(F.col("n") >= min_per_week, F.col("week"))
    g = per_week.groupBy("user_id").agg(F.collect_set(met).alias("_met"))
    need_arr = F.array(*[F.lit(w) for w in need]) if need else F.array().cast("array<date>")
    qualified = F.size(F.array_except(need_arr, F.col("_met"))) == 0
    return g.select("user_id", F.size("_met").cast("int").alias("weeks_met"), qualified.alias("qualified"))


STREAK_WEEKS = (dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 18), dt.date(2021, 1, 25))
STREAK_EXCUSED = dt.date(2021, 1, 25)


def run_weekly_streak(spark: SparkSession, root: str) -> DataFrame:
    return weekly_streak(load(spark, root, "workout_logs"), load(spark, root, "workouts"), STREAK_WEEKS, STREAK_EXCUSED)


def missed_finishers(logs: DataFrame, workouts: DataFrame, programs: DataFrame, required_equipment: int = 3,
                     window_start=WINDOW_START, window_end=WINDOW_END, program_ids=None,
                     min_share: float | None = 0.70, required: Mapping[str, int] | None = None,
                     target_override: Mapping[str, float] | None = None) -> DataFrame:
    """Users full by workouts on one equipment type but with no completed programme.

    ``required`` and ``target_override`` are those of :func:`challenge_completion`.
    """
    c = counted_logs(logs, workouts, programs, window_start, window_end, None, min_share, target_override).where(
        F.col("user_id").isNotNull())
    by_eq = c.join(workouts.select("workout_id", "equipment_type"), "workout_id").groupBy(
        "user_id", "equipment_type").agg(F.countDistinct("log_id").alias("counted")).where(
        F.col("counted") >= required_equipment)
    done = challenge_completion(logs, workouts, programs, window_start, window_end, program_ids, required, min_share,
                                target_override).where(F.col("completed")).select("user_id").distinct()
    return by_eq.join(done, "user_id", "left_anti")


def run_missed_finishers(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return missed_finishers(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                            program_ids=_series_programs(programs))


def program_consolidation(programs: DataFrame, workouts: DataFrame) -> DataFrame:
    """Collapse programmes sharing a title and workouts sharing a title within each group."""
    key = F.lower(F.trim("title"))
    p = programs.withColumn("_key", key)
    grp = p.groupBy("_key").agg(
        F.min(F.struct("program_id", "title")).alias("_c"),
        F.min(F.when(F.col("series").isNotNull(), F.struct("program_id", "series"))).alias("_s"))
    grp = grp.select("_key", F.col("_c.program_id").alias("canonical_program_id"), F.col("_c.title").alias("title"),
                     F.col("_s.series").alias("series"))
    members = p.select("_key", F.explode("workout_ids").alias("workout_id")).distinct().join(grp, "_key")
    w = workouts.select("workout_id", F.col("title").alias("_wt"), "target_value")
    j = members.join(w, "workout_id", "left").withColumn("_wkey", F.coalesce(F.col("_wt"), F.col("workout_id")))
    win = Window.partitionBy("canonical_program_id", "_wkey").orderBy(F.col("target_value").desc_nulls_last(),
                                                                        F.col("workout_id").asc())
    return j.withColumn("_r", F.row_number().over(win)).where(F.col("_r") == 1).select(
        "canonical_program_id", "workout_id", "title", "series")


def run_program_consolidation(spark: SparkSession, root: str) -> DataFrame:
    return program_consolidation(load(spark, root, "programs"), load(spark, root, "workouts"))


def any_program_finishers(logs: DataFrame, workouts: DataFrame, programs: DataFrame, members: DataFrame,
                          program_ids=None, min_share: float = 0.70) -> DataFrame:
    """Members who finished at least one workout of any listed programme to ``min_share`` of its target.

    No date window: any time counts.  The programme workouts are a small
    catalogue, so the logs are filtered by a join to it and reduced to distinct
    users before meeting the member table.  Output: user_id, email.
    """
    wk = challenge_programs(programs, program_ids).select("workout_id").distinct().join(
        workouts.select("workout_id", "target_value"), "workout_id")
    done = logs.select("user_id", "workout_id", "duration").join(wk, "workout_id").where(
        (F.col("target_value") > 0) & (F.round(F.col("duration") / 1000 / F.col("target_value"), 2) >= F.lit(min_share)))
    users = done.select("user_id").distinct()
    return users.join(members.select("user_id", F.lower(F.trim("email")).alias("email")), "user_id", "left")


def run_any_program_finishers(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return any_program_finishers(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                                 load(spark, root, "members"), program_ids=_series_programs(programs))


def new_completions_since_mid_month(logs: DataFrame, workouts: DataFrame, programs: DataFrame,
                                    window_start=WINDOW_START, mid_day=dt.date(2021, 1, 15), window_end=WINDOW_END,
                                    program_ids=None, required: Mapping[str, int] | None = None) -> DataFrame:
    """Programme completions reached by the end of the window but not yet at the mid-window pull.

    Output: user_id, program_id, counted, and ``finished_other_by_mid`` - the member
    had already completed a different programme at the mid-window pull.
    """
    whole = challenge_completion(logs, workouts, programs, window_start, window_end, program_ids, required).where(
        "completed")
    mid = challenge_completion(logs, workouts, programs, window_start, mid_day, program_ids, required).where(
        "completed").select(
        "user_id", "program_id")
    new = whole.join(mid, ["user_id", "program_id"], "left_anti")
    mid_users = mid.select("user_id").distinct().withColumn("_mid", F.lit(True))
    return new.join(mid_users, "user_id", "left").select(
        "user_id", "program_id", "counted", F.coalesce("_mid", F.lit(False)).alias("finished_other_by_mid"))


def run_new_completions_since_mid_month(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return new_completions_since_mid_month(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                                           program_ids=_series_programs(programs))


def single_program_finishers(logs: DataFrame, workouts: DataFrame, programs: DataFrame, window_start=WINDOW_START,
                             window_end=WINDOW_END, program_ids=None) -> DataFrame:
    """Members whose counted workouts in the window all belong to one programme of the challenge.

    Output: user_id, program_id, workouts.  Two aggregations (per member and
    programme, then per member) - no per-member ordering.
    """
    c = counted_logs(logs, workouts, programs, window_start, window_end, program_ids)
    per = c.groupBy("user_id", "program_id").agg(F.countDistinct("log_id").alias("workouts"))
    one = per.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("program_id", "workouts")).alias("_p"))
    return one.where(F.col("_n") == 1).select("user_id", F.col("_p.program_id").alias("program_id"),
                                              F.col("_p.workouts").alias("workouts"))


def run_single_program_finishers(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return single_program_finishers(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                                    program_ids=_series_programs(programs))


def completion_buckets(logs: DataFrame, workouts: DataFrame, programs: DataFrame, window_start=WINDOW_START,
                       window_end=WINDOW_END, program_ids=None) -> DataFrame:
    """Participants per programme by how their counted workouts compare with its requirement ``r``.

    Buckets: ``1-(r-1)`` below it, ``r`` exactly, ``(r+1)-(r+2)`` just above, ``>(r+2)``
    beyond.  Output: program_id, bucket, users, workouts.
    """
    c = counted_logs(logs, workouts, programs, window_start, window_end, program_ids)
    per = c.groupBy("user_id", "program_id", "required").agg(F.countDistinct("log_id").alias("n"))
    r, n = F.col("required"), F.col("n")
    bucket = (F.when(n < r, F.concat(F.lit("1-"), (r - 1).cast("string")))
              .when(n == r, r.cast("string"))
              .when(n <= r + 2, F.concat((r + 1).cast("string"), F.lit("-"), (r + 2).cast("string")))
              .otherwise(F.concat(F.lit(">"), (r + 2).cast("string"))))
    return per.groupBy("program_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("users"),
                                                                 F.sum("n").alias("workouts"))


def run_completion_buckets(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return completion_buckets(load(spark, root, "workout_logs"), load(spark, root, "workouts"), programs,
                              program_ids=_series_programs(programs))


def average_workouts_by_group(members: DataFrame, logs: DataFrame, workouts: DataFrame, programs: DataFrame,
                              window_start=WINDOW_START, window_end=WINDOW_END, program_ids=None) -> DataFrame:
    """Average workouts per member in a challenge window for three groups.

    ``all``: members with a workout on a Denver day of the window, their workouts;
    ``new``: those of them who signed up (Denver day) inside the window;
    ``participants``: members with a counted challenge workout, their counted workouts.
    Output: user_group, users, workouts, avg_workouts.
    """
    inwin = unique_logs(logs.where(local_day_range("start", window_start, window_end)))
    per = inwin.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = members.select("user_id", local_date("created").alias("_joined"))
    new = per.join(joined.where(F.col("_joined").between(lit_date(window_start), lit_date(window_end))), "user_id",
                   "left_semi")
    counted = counted_logs(logs, workouts, programs, window_start, window_end, program_ids).groupBy("user_id").agg(
        F.countDistinct("log_id").alias("n"))
    groups = (per.withColumn("user_group", F.lit("all"))
              .unionByName(new.withColumn("user_group", F.lit("new")))
              .unionByName(counted.withColumn("user_group", F.lit("participants"))))
    return groups.groupBy("user_group").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("workouts"),
                                            F.avg("n").alias("avg_workouts"))


def run_average_workouts_by_group(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return average_workouts_by_group(load(spark, root, "members"), load(spark, root, "workout_logs"),
                                     load(spark, root, "workouts"), programs, program_ids=_series_programs(programs))


FUNNEL_STAGES = ("signed_up", "active_before", "active_in_window", "first_workout_in_window",
                 "first_series_workout_in_window")


def signup_funnel(signups: DataFrame, logs: DataFrame, programs: DataFrame, window_start=WINDOW_START,
                  window_end=WINDOW_END, program_ids=None) -> DataFrame:
    """How far a sign-up list got: members per funnel stage around a challenge window (Denver days).

    Stages: signed_up (the list), active_before (a workout before the window),
    active_in_window, first_workout_in_window (their first workout ever falls in
    it), first_series_workout_in_window (their first workout of a challenge
    programme falls in it).  ``signups`` has a ``user_id`` column.  Logs are reduced
    to one row per member before they meet the list, and the stages are counted in one more aggregation.
    Output: stage, users.
    """
    ws, we = lit_date(window_start), lit_date(window_end)
    listed = signups.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    series = challenge_programs(programs, program_ids).select("workout_id").distinct().withColumn("_series", F.lit(True))
    d = local_date("start")
    l = logs.where(local_day_range("start", None, window_end)).join(series, "workout_id", "left")
    per = l.groupBy("user_id").agg(
        F.max(d < ws).alias("before"), F.max(d.between(ws, we)).alias("inside"), F.min("start").alias("_first"),
        F.min(F.when(F.col("_series"), F.col("start"))).alias("_first_series"))
    def in_window(c):
        return local_date(c).between(ws, we)

    flags = listed.join(per, "user_id", "left").select(
        "before", "inside", in_window("_first").alias("first"), in_window("_first_series").alias("first_series"))
    both = flags.agg(F.count(F.lit(1)).alias("signed_up"),
                     *[F.count(F.when(F.col(c), 1)).alias(c) for c in ("before", "inside", "first", "first_series")])
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(col).alias("users"))
        for name, col in zip(FUNNEL_STAGES, ("signed_up", "before", "inside", "first", "first_series"))
    ])).alias("s")).select("s.stage", "s.users")


def new_member_signups(members: DataFrame, window_start=WINDOW_START, days: int = 90) -> DataFrame:
    """Members who joined (Denver day) in the ``days`` before ``window_start``: a sign-up list built from the tables."""
    ws = as_date(window_start)
    return members.where(local_date("created").between(lit_date(ws - dt.timedelta(days=days)),
                                                       lit_date(ws - dt.timedelta(days=1)))).select("user_id")


def run_signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    programs = load(spark, root, "programs")
    return signup_funnel(new_member_signups(load(spark, root, "members")), load(spark, root, "workout_logs"), programs,
                         program_ids=_series_programs(programs))


def challenge_season_report(logs: DataFrame, programs: DataFrame, members: DataFrame) -> DataFrame:
    """Every programme as a challenge of every calendar month: participants, finishers and those who had finished before.

    A log counts for each programme that holds its workout, in the month of its start in the member's own zone.  A
    finisher has as many counted logs as the programme has workouts, less two.  Logs are counted per member, workout and
    month before they meet the programmes, so a busy account is small by then.
    Output: month, program_id, required, participants, finishers, repeat_finishers, workouts.
    """
    listed = programs.select("program_id", F.array_distinct("workout_ids").alias("ids")).select(
        "program_id", F.greatest(F.size("ids") - 2, F.lit(1)).alias("required"), F.explode("ids").alias("workout_id"))
    zones = members.join(F.broadcast(valid_zone_names(members.sparkSession)), F.col("tz") == F.col("zone")).select("user_id", "zone")
    own = unique_logs(logs.where(F.col("workout_id").isNotNull())).select("user_id", "workout_id", "start")
    month = month_start(local_date("start", F.coalesce("zone", F.lit(HOME_ZONE))))
    counts = own.join(zones, "user_id", "left").groupBy("user_id", "workout_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n")).join(
        listed, "workout_id").groupBy("month", "program_id", "required", "user_id").agg(F.sum("n").alias("n")).withColumn("finished", F.col("n") >= F.col("required"))
    first = counts.where("finished").groupBy("user_id").agg(F.min("month").alias("first_finished"))
    return counts.join(first, "user_id", "left").groupBy("month", "program_id", "required").agg(
        F.count(F.lit(1)).alias("participants"), F.count(F.when(F.col("finished"), 1)).alias("finishers"),
        F.count(F.when(F.col("finished") & (F.col("first_finished") < F.col("month")), 1)).alias("repeat_finishers"), F.sum("n").alias("workouts"))


def run_challenge_season_report(spark: SparkSession, root: str) -> DataFrame:
    return challenge_season_report(*(load(spark, root, t) for t in ("workout_logs", "programs", "members")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_DENVER_DAY = "CAST((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Denver' AS DATE)"

_COUNTED_CTE = f"""
cp AS (
  SELECT program_id, len(list_distinct(workout_ids)) AS required, unnest(list_distinct(workout_ids)) AS workout_id
  FROM programs WHERE series = '{CHALLENGE_SERIES}'
),
cl AS (
  SELECT l.log_id, l.user_id, l.start, l.workout_id, cp.program_id, cp.required
  FROM (SELECT DISTINCT ON (log_id) * FROM workout_logs) l JOIN cp USING (workout_id)
  LEFT JOIN workouts w USING (workout_id)
  WHERE {_DENVER_DAY.format(c='l.start')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}'
    AND w.target_value > 0 AND round(l.duration / 1000 / w.target_value, 2) >= 0.70
),
cc AS (
  SELECT user_id, program_id, count(DISTINCT log_id) AS counted, count(DISTINCT log_id) >= max(required) AS completed
  FROM cl GROUP BY 1, 2
)
"""

CHALLENGE_COMPLETION_SQL = f"WITH {_COUNTED_CTE} SELECT * FROM cc"

CHALLENGE_TIERS_SQL = f"""
WITH {_COUNTED_CTE}
SELECT user_id, sum(counted) AS total,
  CASE WHEN sum(counted) >= 12 THEN 'Gold' WHEN sum(counted) >= 8 THEN 'Silver' WHEN sum(counted) >= 4 THEN 'Bronze'
       ELSE 'None' END AS tier,
  count(*) FILTER (WHERE completed) AS programmes_completed
FROM cc GROUP BY 1 HAVING sum(counted) > 0
"""

NTH_WORKOUT_IN_WEEK_SQL = f"""
WITH {_COUNTED_CTE},
u AS (SELECT DISTINCT log_id, user_id, start FROM cl),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start, log_id) AS k FROM u)
SELECT user_id, start AS completed_at FROM r
WHERE k = 2 AND {_DENVER_DAY.format(c='start')} BETWEEN DATE '2021-01-11' AND DATE '2021-01-17'
"""

FLASH_CHALLENGE_SQL = f"""
WITH w AS (SELECT * FROM workout_logs WHERE start >= TIMESTAMP '2021-02-01' AND start < TIMESTAMP '2021-02-08'),
g AS (
  SELECT w.user_id, c.equipment_type, count(DISTINCT w.log_id) AS workouts
  FROM w JOIN consoles c USING (software_number) WHERE w.duration > 0 GROUP BY 1, 2 HAVING count(DISTINCT w.log_id) >= 3
)
SELECT * FROM g WHERE user_id NOT IN (
  SELECT user_id FROM w WHERE workout_id IN (
    SELECT unnest(workout_ids) FROM programs WHERE series = '{CHALLENGE_SERIES}'))
"""

WEEKLY_STREAK_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (l.log_id) l.user_id, l.log_id,
         CAST(date_trunc('week', {_DENVER_DAY.format(c='l.start')}) AS DATE) AS week,
         CASE WHEN coalesce(lower(l.workout_context) = 'live', false) THEN 'LIVE'
              WHEN w.video_id IS NOT NULL THEN 'VIDEO' WHEN coalesce(w.total_distance > 0, false) THEN 'MAP'
              WHEN (l.workout_id IS NULL OR w.target_value IS NULL) AND coalesce(l.duration > 0, false) THEN 'MANUAL'
              ELSE 'OTHER' END AS t
  FROM workout_logs l LEFT JOIN workouts w USING (workout_id)
),
pw AS (
  SELECT user_id, week, count(DISTINCT log_id) AS n FROM l
  WHERE t <> 'MANUAL' AND week IN {tuple(str(w) for w in STREAK_WEEKS)} GROUP BY 1, 2
)
SELECT user_id, CAST(count(*) FILTER (WHERE n >= 3) AS INTEGER) AS weeks_met,
  count(*) FILTER (WHERE n >= 3 AND week <> DATE '{STREAK_EXCUSED}') = {len(STREAK_WEEKS) - 1} AS qualified
FROM pw GROUP BY 1
"""

MISSED_FINISHERS_SQL = f"""
WITH {_COUNTED_CTE},
ap AS (SELECT DISTINCT unnest(workout_ids) AS workout_id FROM programs),
al AS (
  SELECT DISTINCT l.log_id, l.user_id, w.equipment_type
  FROM (SELECT DISTINCT ON (log_id) * FROM workout_logs) l JOIN ap USING (workout_id) JOIN workouts w USING (workout_id)
  WHERE {_DENVER_DAY.format(c='l.start')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}'
    AND w.target_value > 0 AND round(l.duration / 1000 / w.target_value, 2) >= 0.70 AND l.user_id IS NOT NULL
)
SELECT user_id, equipment_type, count(DISTINCT log_id) AS counted FROM al
WHERE user_id NOT IN (SELECT user_id FROM cc WHERE completed)
GROUP BY 1, 2 HAVING count(DISTINCT log_id) >= 3
"""

PROGRAM_CONSOLIDATION_SQL = """
WITH p AS (SELECT *, lower(trim(title)) AS k FROM programs),
g AS (
  SELECT k, min(program_id) AS canonical_program_id,
         arg_min(title, program_id) AS title,
         arg_min(series, program_id) FILTER (WHERE series IS NOT NULL) AS series
  FROM p GROUP BY 1
),
m AS (SELECT DISTINCT k, unnest(workout_ids) AS workout_id FROM p),
j AS (
  SELECT g.canonical_program_id, m.workout_id, g.title, g.series, coalesce(w.title, m.workout_id) AS wk, w.target_value
  FROM m JOIN g USING (k) LEFT JOIN workouts w USING (workout_id)
)
SELECT canonical_program_id, workout_id, title, series FROM j
QUALIFY row_number() OVER (PARTITION BY canonical_program_id, wk ORDER BY target_value DESC NULLS LAST, workout_id) = 1
"""

ANY_PROGRAM_FINISHERS_SQL = f"""
WITH wk AS (
  SELECT DISTINCT unnest(workout_ids) AS workout_id FROM programs WHERE series = '{CHALLENGE_SERIES}'
),
u AS (
  SELECT DISTINCT l.user_id
  FROM (SELECT DISTINCT ON (log_id) * FROM workout_logs) l JOIN wk USING (workout_id) JOIN workouts w USING (workout_id)
  WHERE w.target_value > 0 AND round(l.duration / 1000 / w.target_value, 2) >= 0.70
)
SELECT u.user_id, lower(trim(m.email)) AS email FROM u LEFT JOIN members m USING (user_id)
"""

NEW_COMPLETIONS_SINCE_MID_MONTH_SQL = f"""
WITH {_COUNTED_CTE},
mid AS (
  SELECT user_id, program_id FROM cl WHERE {_DENVER_DAY.format(c='start')} <= DATE '2021-01-15'
  GROUP BY 1, 2 HAVING count(DISTINCT log_id) >= max(required)
),
new AS (
  SELECT cc.* FROM cc WHERE completed
    AND NOT EXISTS (SELECT 1 FROM mid WHERE mid.user_id = cc.user_id AND mid.program_id = cc.program_id)
)
SELECT user_id, program_id, counted, user_id IN (SELECT user_id FROM mid) AS finished_other_by_mid FROM new
"""

SINGLE_PROGRAM_FINISHERS_SQL = f"""
WITH {_COUNTED_CTE},
per AS (SELECT user_id, program_id, count(DISTINCT log_id) AS workouts FROM cl GROUP BY 1, 2)
SELECT user_id, min(program_id) AS program_id, arg_min(workouts, program_id) AS workouts
FROM per GROUP BY 1 HAVING count(*) = 1
"""

COMPLETION_BUCKETS_SQL = f"""
WITH {_COUNTED_CTE},
per AS (SELECT user_id, program_id, max(required) AS r, count(DISTINCT log_id) AS n FROM cl GROUP BY 1, 2)
SELECT program_id,
       CASE WHEN n < r THEN '1-' || CAST(r - 1 AS VARCHAR) WHEN n = r THEN CAST(r AS VARCHAR)
            WHEN n <= r + 2 THEN CAST(r + 1 AS VARCHAR) || '-' || CAST(r + 2 AS VARCHAR)
            ELSE '>' || CAST(r + 2 AS VARCHAR) END AS bucket,
       count(*) AS users, sum(n) AS workouts
FROM per GROUP BY 1, 2
"""

AVERAGE_WORKOUTS_BY_GROUP_SQL = f"""
WITH {_COUNTED_CTE},
per AS (
  SELECT user_id, count(*) AS n FROM (SELECT DISTINCT ON (log_id) * FROM workout_logs)
  WHERE {_DENVER_DAY.format(c='start')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}' GROUP BY 1
),
new AS (
  SELECT * FROM per WHERE user_id IN (
    SELECT user_id FROM members
    WHERE {_DENVER_DAY.format(c='created')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}')
),
part AS (SELECT user_id, count(DISTINCT log_id) AS n FROM cl GROUP BY 1),
g AS (SELECT 'all' AS user_group, n FROM per UNION ALL SELECT 'new', n FROM new
      UNION ALL SELECT 'participants', n FROM part)
SELECT user_group, count(*) AS users, sum(n) AS workouts, avg(n) AS avg_workouts FROM g GROUP BY 1
"""

SIGNUP_FUNNEL_SQL = f"""
WITH listed AS (
  SELECT DISTINCT user_id FROM members
  WHERE {_DENVER_DAY.format(c='created')} BETWEEN DATE '{WINDOW_START}' - INTERVAL 90 DAY
                                              AND DATE '{WINDOW_START}' - INTERVAL 1 DAY
),
series AS (SELECT DISTINCT unnest(workout_ids) AS workout_id FROM programs WHERE series = '{CHALLENGE_SERIES}'),
l AS (
  SELECT w.user_id, w.start, {_DENVER_DAY.format(c='w.start')} AS d, s.workout_id IS NOT NULL AS in_series
  FROM workout_logs w LEFT JOIN series s USING (workout_id)
  WHERE w.start IS NOT NULL AND w.user_id IN (SELECT user_id FROM listed)
),
per AS (
  SELECT user_id, bool_or(d < DATE '{WINDOW_START}') AS before,
         bool_or(d BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}') AS inside,
         min(start) AS first_at, min(start) FILTER (WHERE in_series) AS first_series_at
  FROM l GROUP BY 1
),
f AS (
  SELECT before, inside,
         coalesce({_DENVER_DAY.format(c='first_at')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}', false) AS first,
         coalesce({_DENVER_DAY.format(c='first_series_at')} BETWEEN DATE '{WINDOW_START}' AND DATE '{WINDOW_END}', false)
           AS first_series
  FROM per
)
SELECT 'signed_up' AS stage, (SELECT count(*) FROM listed) AS users
UNION ALL SELECT 'active_before', count(*) FILTER (WHERE before) FROM f
UNION ALL SELECT 'active_in_window', count(*) FILTER (WHERE inside) FROM f
UNION ALL SELECT 'first_workout_in_window', count(*) FILTER (WHERE first) FROM f
UNION ALL SELECT 'first_series_workout_in_window', count(*) FILTER (WHERE first_series) FROM f
"""
