"""Restart, rerun and late-row behaviour of the incremental loaders, the snapshot table and the stream."""

import datetime as dt
import os

import pytest

from tidemark.plans import ingest, subscription

HIST = ("user_id string, changed_at timestamp_ntz, subscription_set_to string, payment_set_to string, "
        "expiration_date_set_to timestamp_ntz, synced_at timestamp_ntz")
LOGS = ("log_id long, user_id string, workout_id string, software_number string, start timestamp_ntz, "
        "duration long, total_meters double, workout_context string, live_workout_schedule_id string, "
        "synced_at timestamp_ntz")


def d(*a):
    return dt.datetime(*a)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def raw_history(spark):
    return spark.createDataFrame([
        ("a", d(2020, 1, 1), "premium", "monthly", None, d(2020, 1, 1, 0, 5)),
        ("a", d(2020, 1, 1), "premium", "monthly", None, d(2020, 1, 1, 0, 5)),   # exact repeat
        ("b", d(2020, 3, 1), " Premium ", "YEARLY", None, d(2020, 3, 1, 1)),     # needs canonical form
        ("b", d(2020, 3, 1), "premium", "yearly", None, d(2020, 3, 1, 1)),       # same row once canonical
        ("c", d(2020, 2, 1), "gold", "monthly", None, d(2020, 2, 1)),            # invalid subscription
        ("c", d(2020, 2, 2), None, None, None, d(2020, 2, 2)),                   # invalid both
        ("a", d(2020, 1, 15), "free", "none", None, d(2021, 2, 1)),              # arrives a year late
    ], HIST)


def test_account_history_restart_rerun_and_late_rows(spark, tmp_path):
    raw = raw_history(spark)
    full_df = ingest.load_account_history(spark, raw, str(tmp_path / "one"), months_per_batch=6)
    full = rows(full_df)
    assert len(full) == 3 and full_df.distinct().count() == 3
    assert {r.is_late for r in full_df.collect() if r.user_id == "a" and r.subscription_set_to == "free"} == {True}
    q = spark.read.parquet(str(tmp_path / "one" / "quarantine"))
    assert sorted(r.reason for r in q.collect()) == ["invalid_subscription", "invalid_subscription_and_payment"]
    # A run that stopped after its first batches, then resumed, ends with the same table.
    early = raw.where("synced_at < '2020-07-01'")
    ingest.load_account_history(spark, early, str(tmp_path / "two"), months_per_batch=6)
    resumed = rows(ingest.load_account_history(spark, raw, str(tmp_path / "two"), months_per_batch=6))
    assert resumed == full
    # Rerunning from scratch over the same folder changes nothing and doubles nothing.
    again = ingest.load_account_history(spark, raw, str(tmp_path / "two"), months_per_batch=6, resume=False)
    assert rows(again) == full


def test_workout_logs_dedupe_quarantine_and_upsert(spark, tmp_path):
    t = d(2021, 1, 4, 18)
    raw = spark.createDataFrame([
        (1, "u", "w", None, t, 600000, 10.0, None, None, t),
        (1, "u", "w", None, t, 600000, 10.0, None, None, t),                        # copy
        (2, "u", "w", None, t, None, None, None, None, t),                          # null duration
        (3, "u", "w", None, t, -5, None, None, None, t),                            # negative duration
        (4, "u", "w", None, d(2009, 12, 31), 1000, None, None, None, t),            # bad start
        (5, "v", "w", None, t, 120000, None, "live", None, d(2021, 8, 1)),          # late arrival
    ], LOGS)
    out = rows(ingest.load_workout_logs(spark, raw, str(tmp_path / "logs"), months_per_batch=3))
    assert sorted(r[0] for r in out) == [1, 5]
    q = spark.read.parquet(str(tmp_path / "logs" / "quarantine"))
    assert sorted(r.reason for r in q.collect()) == ["bad_start", "non_positive_duration", "null_duration"]
    again = ingest.load_workout_logs(spark, raw, str(tmp_path / "logs"), months_per_batch=3, resume=False)
    assert rows(again) == out


def test_rows_that_arrive_in_a_loaded_slice_are_merged(spark, tmp_path):
    log = lambda i, month: (i, "u", "w", None, d(2021, month, 4), 600000, 10.0, None, None, d(2021, month, 5))
    path = str(tmp_path / "logs")
    assert ingest.load_workout_logs(spark, spark.createDataFrame([], LOGS), path).select("minutes", "start_day").collect() == []
    ingest.load_workout_logs(spark, spark.createDataFrame([log(1, 1), log(2, 3)], LOGS), path)
    more = spark.createDataFrame([log(1, 1), log(2, 3), log(3, 5)], LOGS)
    assert sorted(r.log_id for r in ingest.load_workout_logs(spark, more, path).collect()) == [1, 2, 3]
    raw = raw_history(spark)
    path = str(tmp_path / "history")
    assert ingest.load_account_history(spark, raw.limit(0), path).collect() == []
    ingest.load_account_history(spark, raw.where("user_id = 'a'"), path)
    assert {r.user_id for r in ingest.load_account_history(spark, raw, path).collect()} == {"a", "b"}


def test_a_load_reads_the_raw_table_once_for_each_batch(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    log = lambda i, month, length=60000: (i, "u", "w", None, d(2021, month, 4), length, 10.0, None, None, d(2021, month, 5))
    logs = spark.createDataFrame([log(1, 1), log(2, 3), log(3, 3, -1), log(4, 5)], LOGS).mapInArrow(counted, LOGS)
    assert len(rows(ingest.load_workout_logs(spark, logs, str(tmp_path / "logs"), months_per_batch=2))) == 3
    assert read.value == 4 * (1 + 3)  # once to name the batches, then once for each of the three
    before = read.value
    history = raw_history(spark).mapInArrow(counted, HIST)
    assert len(rows(ingest.load_account_history(spark, history, str(tmp_path / "history"), months_per_batch=6))) == 3
    assert read.value - before == 7 * (1 + 2)


def test_workout_logs_without_id_or_start_and_logs_that_moved_to_another_day(spark, tmp_path):
    log = lambda i, start, synced: (i, "u", "w", None, start, 60000, 10.0, None, None, synced)
    raw = spark.createDataFrame([
        log(1, d(2021, 1, 4), d(2021, 1, 5)), log(2, d(2021, 1, 4), d(2021, 1, 5)), log(3, d(2021, 1, 6), d(2021, 1, 7)),
        log(1, d(2021, 1, 5), d(2021, 3, 5)),                                                   # corrected start
        log(None, d(2021, 1, 4), d(2021, 1, 5)), log(None, d(2021, 1, 4), d(2021, 1, 6)),       # replaced, as their day is written again
        log(None, d(2021, 3, 4), d(2021, 3, 5)),                                                # the newest without an id
        log(5, None, d(2021, 1, 5)), log(6, None, d(2021, 3, 5)),                               # the last batch replaces those without a day
        log(7, d(2021, 1, 4), None),                                                            # in no batch
    ], LOGS)
    out = ingest.load_workout_logs(spark, raw, str(tmp_path / "logs"), months_per_batch=1)
    day = dt.date
    assert rows(out.select("log_id", "start_day")) == sorted([
        (1, day(2021, 1, 5)), (2, day(2021, 1, 4)), (3, day(2021, 1, 6)), (None, day(2021, 3, 4)), (6, None)], key=repr)


def test_batches_are_named_by_range_and_content(spark):
    raw = spark.createDataFrame([(1, d(2020, 11, 30)), (2, d(2020, 12, 1)), (3, d(2021, 1, 31, 23)), (4, d(2021, 7, 1)), (5, None)],
                                "k long, synced_at timestamp_ntz")
    total = lambda where: int(raw.where(where).selectExpr("sum(cast(xxhash64(k, synced_at) as decimal(20,0)))").first()[0])
    assert ingest.named_batches(raw, 3) == [
        (f"2020-11_2021-02_3_{total('k < 4')}", d(2020, 11, 1), d(2021, 2, 1)), (f"2021-05_2021-08_1_{total('k = 4')}", d(2021, 5, 1), d(2021, 8, 1))]


def test_daily_snapshot_sees_changed_data_on_a_rerun(spark, tmp_path):
    day = dt.date(2021, 5, 1)
    members = spark.createDataFrame([(u, 0, None, d(2020, 1, 1)) for u in "ab"],
                                    "user_id string, is_secondary int, primary_user_id string, created timestamp_ntz")
    acts = spark.createDataFrame([], "activity_id long, user_id string, created timestamp_ntz, type string, readable string")
    counts = []
    for users in ("a", "ab"):
        history = spark.createDataFrame([(u, d(2021, 1, 1), "premium", "monthly", None, d(2021, 1, 1)) for u in users], HIST)
        for name, table in (("members", members), ("user_activities", acts), ("account_history", history)):
            table.write.mode("overwrite").parquet(str(tmp_path / "in" / name))
        got = subscription.refresh_daily_membership_snapshot(spark, str(tmp_path / "in"), str(tmp_path / "out"), day, day, run_id="r")
        counts.append(sum(r.users for r in got.collect()))
    assert counts == [1, 2]


def test_daily_snapshot_restart_equals_one_run(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first, last = dt.date(2021, 5, 1), dt.date(2021, 6, 30)
    one = rows(subscription.refresh_daily_membership_snapshot(spark, root, str(tmp_path / "a"), first, last,
                                                              run_id="r1", chunk_days=20))
    subscription.refresh_daily_membership_snapshot(spark, root, str(tmp_path / "b"), first, dt.date(2021, 5, 20),
                                                   run_id="r1", chunk_days=20)
    resumed = subscription.refresh_daily_membership_snapshot(spark, root, str(tmp_path / "b"), first, last, run_id="r1",
                                                             chunk_days=20)
    assert rows(resumed) == one
    rerun = subscription.refresh_daily_membership_snapshot(spark, root, str(tmp_path / "b"), first, last, run_id="r2",
                                                           chunk_days=20)
    assert rows(rerun) == one


def test_merge_writes_files_in_proportion_to_each_day(spark, tmp_path):
    import glob

    from tidemark.plans.ingest import merge_partitions

    rows = [(i, "2021-01-01") for i in range(7)] + [(100, "2021-01-02")]
    df = spark.createDataFrame(rows, "k bigint, day string")
    path = str(tmp_path / "t")
    # Small data would be coalesced into one write task; turn that off to see the split itself.
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        merge_partitions(spark, df, path, "day", lambda x: x.distinct(), rows_per_file=3)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)

    def files(day):
        return glob.glob(os.path.join(path, f"day={day}", "*.parquet"))

    assert len(files("2021-01-01")) == 3 and len(files("2021-01-02")) == 1
    merge_partitions(spark, df, path, "day", lambda x: x.distinct(), rows_per_file=3)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == sorted(k for k, _ in rows)
