"""Jobs on tiny hand-built tables with the edge cases the analytics must get right."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import challenges, churn, retention, segments, subscription
from tidemark.plans.engagement import labelled_logs

HIST = ("user_id string, changed_at timestamp_ntz, subscription_set_to string, payment_set_to string, "
        "expiration_date_set_to timestamp_ntz, synced_at timestamp_ntz")
LOGS = ("log_id long, user_id string, workout_id string, software_number string, start timestamp_ntz, "
        "duration long, total_meters double, workout_context string, live_workout_schedule_id string, "
        "synced_at timestamp_ntz")
WORKOUTS = ("workout_id string, title string, equipment_type string, target_value double, total_distance double, "
            "video_id string, created timestamp_ntz")


def d(*a):
    return dt.datetime(*a)


def hist(spark, rows):
    return spark.createDataFrame([(u, t, s, p, None, t) for u, t, s, p in rows], HIST)


def members(spark, rows):
    return spark.createDataFrame(rows, "user_id string, is_secondary int")


def test_churn_events_exclude_secondaries_and_null_states(spark):
    h = hist(spark, [
        ("a", d(2021, 1, 1), "premium", "monthly"), ("a", d(2021, 2, 1), "free", "none"),
        ("b", d(2021, 1, 1), "premium", "yearly"), ("b", d(2021, 2, 1), "free", "none"),
        ("c", d(2021, 1, 1), None, None), ("c", d(2021, 2, 1), "free", "none"),
        ("e", d(2021, 1, 1), "premium", "monthly"), ("e", d(2021, 2, 1), "free", "none"),
        ("e", d(2021, 3, 1), "premium", "monthly"),
    ])
    m = members(spark, [("a", 0), ("b", 1), ("c", 0), (None, 1)])
    out = {(r.user_id, r.still_churned) for r in churn.churn_events(h, m, dt.date(2021, 1, 1), dt.date(2021, 6, 30)).collect()}
    assert out == {("a", True), ("e", False)}


def test_churn_reasons_sum_to_churns(spark):
    h = hist(spark, [("a", d(2021, 1, 1), "premium", "monthly"), ("a", d(2021, 2, 1), "free", "none"),
                     ("b", d(2021, 1, 1), "premium", "monthly"), ("b", d(2021, 2, 1), "free", "none")])
    acts = spark.createDataFrame([
        (1, "a", d(2021, 1, 25), "autoDowngrade", "Membership auto downgraded: card expired"),
        (2, "a", d(2021, 1, 25), "cancelRequested", None),
        (3, "b", d(2021, 2, 2, 1), "renewalFailed", "x")],
        "activity_id long, user_id string, created timestamp_ntz, type string, readable string")
    out = {r.user_id: r.reason for r in churn.churn_reasons(h, acts, members(spark, []), dt.date(2021, 1, 1),
                                                            dt.date(2021, 12, 31)).collect()}
    assert out == {"a": "VOL", "b": "INV"}


def test_daily_snapshot_sweep_equals_per_day_brute_force(spark):
    rows = [("a", d(2021, 5, 20), "premium", "monthly"), ("a", d(2021, 6, 3, 7), "free", "none"),
            ("a", d(2021, 6, 3, 9), "premium", "yearly"), ("b", d(2021, 6, 10), "coach-plus", "monthly"),
            ("c", d(2021, 6, 2, 3), "premium", "monthly")]
    h = hist(spark, rows)
    acts = spark.createDataFrame([], "activity_id long, user_id string, created timestamp_ntz, type string, readable string")
    m = members(spark, [("a", 0), ("b", 0), ("c", 1)])
    got = {(r.snapshot_date, r.membership_type): r.users for r in
           subscription.daily_membership_snapshot(h, acts, m, dt.date(2021, 6, 1), dt.date(2021, 6, 12)).collect()}
    c = subscription.classify_changes(h, acts, m)
    want = {}
    for i in range(12):
        day = dt.date(2021, 6, 1) + dt.timedelta(days=i)
        for r in subscription.latest_classified(c.where(~F.col("is_secondary")), day).collect():
            want[(day, r.membership_type)] = want.get((day, r.membership_type), 0) + 1
    assert got == want
    # 3 June at 07:00 UTC is still 2 June in Denver; the change at 09:00 is on 3 June.
    assert got[(dt.date(2021, 6, 2), "INDIVIDUAL MONTHLY")] == 1


def test_year_over_year_zero_fills_both_sides(spark):
    h = hist(spark, [("a", d(2020, 5, 20, 12), "premium", "monthly"), ("a", d(2020, 6, 10, 12), "free", "none"),
                     ("b", d(2021, 6, 1, 12), "coach-plus", "yearly")])
    acts = spark.createDataFrame([], "activity_id long, user_id string, created timestamp_ntz, type string, readable string")
    out = subscription.snapshot_year_over_year(h, acts, members(spark, []), dt.date(2021, 6, 1), dt.date(2021, 6, 1))
    got = {(r.membership_type, r.this_year, r.last_year) for r in out.collect()}
    assert got == {("FAMILY YEARLY", 1, 0), ("FREE NONE", 1, 0), ("INDIVIDUAL MONTHLY", 0, 1)}


def test_waterfall_member_lost_and_back(spark):
    h = hist(spark, [("a", d(2021, 1, 10), "premium", "monthly"), ("a", d(2021, 2, 15), "free", "none"),
                     ("a", d(2021, 4, 1), "premium", "monthly")])
    acts = spark.createDataFrame([], "activity_id long, user_id string, created timestamp_ntz, type string, readable string")
    logs = spark.createDataFrame([], LOGS)
    out = retention.retention_waterfall(h, acts, members(spark, [("a", 0)]), logs, today=dt.date(2021, 5, 15))
    got = {r.period_month: r.retained for r in out.collect()}
    assert got == {dt.date(2021, 1, 1): 1, dt.date(2021, 2, 1): 1, dt.date(2021, 3, 1): 0, dt.date(2021, 4, 1): 1,
                   dt.date(2021, 5, 1): 1}


def test_weekly_streak_required_excused_and_missing(spark):
    # Made-up workout logs for the test: a user per pattern of weeks.
    w = spark.createDataFrame([("w1", "t", "bike", 600.0, 0.0, "v1", d(2020, 1, 1))], WORKOUTS)
    rows, i = [], 0
    weeks = [dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 18)]
    pattern = {"all": [0, 1, 2], "skip_excused": [0, 1], "missing": [0, 2]}
    for user, idx in pattern.items():
        for k in idx:
            for j in range(3):
                i += 1
                start = dt.datetime.combine(weeks[k], dt.time(18)) + dt.timedelta(days=j)
                rows.append((i, user, "w1", None, start, 600000, None, None, None, start))
    rows.append((i, "all", "w1", None, rows[0][4], 600000, None, None, None, rows[0][4]))  # repeated row
    logs = spark.createDataFrame(rows, LOGS)
    out = {r.user_id: (r.weeks_met, r.qualified) for r in
           challenges.weekly_streak(logs, w, weeks, excused_week=weeks[2]).collect()}
    assert out == {"all": (3, True), "skip_excused": (2, True), "missing": (2, False)}


def test_challenge_targets_null_zero_and_override(spark):
    w = spark.createDataFrame([("w1", "a", "bike", None, 0.0, None, d(2020, 1, 1)),
                               ("w2", "b", "bike", 0.0, 0.0, None, d(2020, 1, 1)),
                               ("w3", "c", "bike", 1000.0, 0.0, None, d(2020, 1, 1))], WORKOUTS)
    p = spark.createDataFrame([("p1", "P", None, ["w1", "w2", "w3"])],
                              "program_id string, title string, series string, workout_ids array<string>")
    t = d(2021, 1, 5, 18)
    logs = spark.createDataFrame([(1, "u", "w1", None, t, 700000, None, None, None, t),
                                  (2, "u", "w2", None, t, 700000, None, None, None, t),
                                  (3, "u", "w3", None, t, 695000, None, None, None, t),
                                  (4, "u", "w3", None, t, 694000, None, None, None, t)], LOGS)
    base = challenges.challenge_completion(logs, w, p, dt.date(2021, 1, 1), dt.date(2021, 1, 31)).collect()
    assert [(r.counted, r.completed) for r in base] == [(1, False)]
    over = challenges.challenge_completion(logs, w, p, dt.date(2021, 1, 1), dt.date(2021, 1, 31), required={"p1": 2},
                                           target_override={"w1": 1000.0}).collect()
    assert [(r.counted, r.completed) for r in over] == [(2, True)]


def test_workout_type_order(spark):
    w = spark.createDataFrame([("w1", "a", "bike", 600.0, 100.0, "v", d(2020, 1, 1))], WORKOUTS)
    t = d(2021, 1, 1)
    logs = spark.createDataFrame([(1, "u", "w1", None, t, 10, None, "LIVE", None, t),
                                  (2, "u", "w1", None, t, 10, None, None, None, t),
                                  (3, "u", None, None, t, 10, None, None, None, t),
                                  (4, "u", None, None, t, 0, None, None, None, t),
                                  (5, "u", "missing", None, t, 10, None, None, None, t)], LOGS)
    vf = {r.log_id: r.workout_type for r in labelled_logs(logs, w).collect()}
    mf = {r.log_id: r.workout_type for r in labelled_logs(logs, w, "map_first").collect()}
    assert vf == {1: "LIVE", 2: "VIDEO", 3: "MANUAL", 4: "OTHER", 5: "MANUAL"}
    assert mf[2] == "MAP"


def test_samples_are_repeatable_and_stable(spark):
    m = spark.createDataFrame([(f"u{i:03d}", 0, dt.date(1980 + i % 40, 1, 1)) for i in range(300)],
                              "user_id string, is_secondary int, birthday date")
    a = [r.user_id for r in segments.random_user_sample(m, 20, seed=7).orderBy("draw_rank").collect()]
    b = [r.user_id for r in segments.random_user_sample(m, 20, seed=7).orderBy("draw_rank").collect()]
    assert a == b and len(set(a)) == 20
    dropped = m.where(F.col("user_id") != a[5])
    c = [r.user_id for r in segments.random_user_sample(dropped, 19, seed=7).orderBy("draw_rank").collect()]
    assert c == a[:5] + a[6:]
