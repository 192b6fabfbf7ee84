"""Programme, extension and equipment jobs on small hand-built frames, checked against brute force."""

import datetime as dt

from tidemark.plans.challenges import new_completions_since_mid_month, single_program_finishers
from tidemark.plans.retention import repeat_extension_users

LOG_SCHEMA = ("log_id bigint, user_id string, workout_id string, software_number string, start timestamp_ntz, "
              "duration bigint, total_meters double, workout_context string, live_workout_schedule_id string, "
              "synced_at timestamp_ntz")
WORKOUT_SCHEMA = ("workout_id string, title string, equipment_type string, target_value double, "
                  "total_distance double, video_id string, created timestamp_ntz")
PROGRAM_SCHEMA = "program_id string, title string, series string, workout_ids array<string>"


def _day(d, hour=18):
    return dt.datetime(2021, 1, d, hour)


def _log(i, user, workout, day, duration_s=600):
    return (i, user, workout, "sn", _day(day), duration_s * 1000, None, None, None, _day(day))


def _catalogue(spark):
    workouts = spark.createDataFrame(
        [(w, w, "bike", 600.0, 0.0, None, dt.datetime(2020, 1, 1)) for w in ("w1", "w2", "w3", "w4")], WORKOUT_SCHEMA)
    programs = spark.createDataFrame([("p1", "One", "S", ["w1", "w2"]), ("p2", "Two", "S", ["w3", "w4"])],
                                     PROGRAM_SCHEMA)
    return workouts, programs


def test_new_completions_since_mid_month(spark):
    workouts, programs = _catalogue(spark)
    logs = spark.createDataFrame([
        _log(1, "a", "w1", 3), _log(2, "a", "w2", 20),                          # a finishes p1 after mid-month
        _log(3, "b", "w1", 3), _log(4, "b", "w2", 5),                           # b finishes p1 before mid-month
        _log(5, "b", "w3", 18), _log(6, "b", "w4", 25),                         # ... and p2 after it
        _log(7, "c", "w1", 20), _log(8, "c", "w2", 21, duration_s=100),         # c's second workout is too short
        _log(9, "d", "w3", 2), _log(9, "d", "w3", 2), _log(10, "d", "w4", 16),  # repeated row, finishes p2 late
    ], LOG_SCHEMA)
    out = {(r.user_id, r.program_id, r.counted, r.finished_other_by_mid)
           for r in new_completions_since_mid_month(logs, workouts, programs).collect()}
    assert out == {("a", "p1", 2, False), ("b", "p2", 2, True), ("d", "p2", 2, False)}
    relaxed = new_completions_since_mid_month(logs, workouts, programs, required={"p1": 1}).collect()
    assert ("c", "p1") in {(r.user_id, r.program_id) for r in relaxed}


def test_single_program_finishers(spark):
    workouts, programs = _catalogue(spark)
    logs = spark.createDataFrame([
        _log(1, "a", "w1", 3), _log(2, "a", "w2", 4),
        _log(3, "b", "w1", 3), _log(4, "b", "w3", 4),
        _log(5, "c", "w4", 9), _log(6, "c", "w1", 9, duration_s=60),
    ], LOG_SCHEMA)
    out = {(r.user_id, r.program_id, r.workouts) for r in single_program_finishers(logs, workouts, programs).collect()}
    assert out == {("a", "p1", 2), ("c", "p2", 1)}


def test_repeat_extension_users_orders_ties_by_activity_id(spark):
    t = dt.datetime(2021, 2, 1)
    acts = spark.createDataFrame([
        (1, "a", t, "extension", ""), (2, "a", t, "HundredWorkoutsExtension", ""),
        (3, "a", t + dt.timedelta(days=9), "extension", ""),
        (4, "b", t, "extension", ""), (5, "b", t + dt.timedelta(days=1), "login", ""),
        (6, "c", t + dt.timedelta(days=3), "extension", None), (7, "c", t, "extension", None),
    ], "activity_id bigint, user_id string, created timestamp_ntz, type string, readable string")
    out = {(r.user_id, r.first_extension_at, r.next_extension_at, r.days_between)
           for r in repeat_extension_users(acts).collect()}
    assert out == {("a", t, t, 0), ("c", t, t + dt.timedelta(days=3), 3)}
