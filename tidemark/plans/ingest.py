"""Incremental, restart-safe ingestion of the raw change log and workout logs.

Both loaders work the same way:

* rows are validated; invalid rows go to a quarantine table with a reason;
* valid rows are merged into a clean table partitioned by a date column.  A
  merge reads only the partitions the batch touches, unions the batch, removes
  repeats (whole rows for the change log, ``log_id`` for workout logs, newest
  ``synced_at`` winning), cuts the lineage with a reliable checkpoint, and
  rewrites exactly those partitions (dynamic partition overwrite);
* batches are slices of ``synced_at``, each read from the raw table once and kept
  on the executors' disks while it is merged.  A batch that finished leaves a marker,
  so a restarted load skips it; a batch that stopped midway is simply run again,
  and because every merge is idempotent the table ends the same as after one
  uninterrupted run.  Rows arriving late land in a later batch and are merged,
  never doubled.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.states import PAYMENTS, SUBSCRIPTIONS
from tidemark.functions.time import lit_ts
from tidemark.session import materialize
from tidemark.sources.tables import load

LATE_AFTER_DAYS = 1


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table committed at ``path``, if there is one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        from tidemark.session import work_dir

        work_dir(spark)


def _done_batches(spark: SparkSession, path: str) -> set[str]:
    marks = _stored(spark, os.path.join(path, "_batches"))
    return set() if marks is None else {r[0] for r in marks.select("batch").distinct().collect()}


def _mark_done(spark: SparkSession, path: str, batch: str) -> None:
    spark.createDataFrame([(batch, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "batch string, finished_at timestamp_ntz").write.mode("append").parquet(
        os.path.join(path, "_batches"))


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, part_col: str, dedupe,
                     rows_per_file: int = 2_000_000, key: str | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` (partitioned by ``part_col``) with ``dedupe``.

    ``dedupe`` maps the union of existing and new rows of the touched partitions
    to the rows to keep.  With ``key``, partitions that hold an older version of a
    row in the batch are touched too.  The touched values are listed first, so the
    stored table is read only in their folders.  Each partition value is written as
    ``ceil(rows / rows_per_file)`` files: rows are counted per value on the
    materialised merge (one small row per partition value), and a hash salt
    spreads a large day over that many write tasks, so no task writes a whole
    busy day while small days stay one file.
    """
    _ensure_checkpoint_dir(spark)
    stored = _stored(spark, path)
    if stored is None:
        merged = dedupe(batch)
    else:
        values = batch.select(part_col)
        if key:
            values = values.union(stored.join(batch, key, "left_semi").select(part_col))
        touched = [r[0] for r in values.where(F.col(part_col).isNotNull()).distinct().collect()]
        merged = dedupe(stored.where(F.col(part_col).isin(touched)).select(*batch.columns).unionByName(batch))
    cols = merged.columns
    # The merge reads the partitions it rewrites, so it is materialised before the write.
    merged = materialize(merged)
    sizes = merged.groupBy(F.col(part_col).alias("_p")).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("long").alias("_files"))
    sized = merged.join(sizes, merged[part_col].eqNullSafe(F.col("_p")), "left")
    salt = F.pmod(F.xxhash64(*[merged[c] for c in cols]), F.coalesce(F.col("_files"), F.lit(1)))
    out = sized.repartition(merged[part_col], salt).select(*[merged[c] for c in cols])
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path))


def synced_batches(first, last, months: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open ``synced_at`` slices of ``months`` months covering [first, last]."""
    start = dt.datetime(first.year, first.month, 1)
    out = []
    while start <= last:
        m = start.month - 1 + months
        end = dt.datetime(start.year + m // 12, m % 12 + 1, 1)
        out.append((start, end))
        start = end
    return out


def named_batches(raw: DataFrame, months: int) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """``synced_at`` slices with rows in ``raw``, each named by its range and content.

    A slice that has gained rows since it was loaded has another name, so it is merged again.
    """
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)"))
    by_month = {dt.datetime(year, month, 1): (rows, int(total)) for year, month, rows, total in raw.where("synced_at is not null").groupBy(
        F.year("synced_at"), F.month("synced_at")).agg(F.count("*"), content).collect()}
    if not by_month:
        return []
    out = []
    for start, end in synced_batches(min(by_month), max(by_month), months):
        found = [v for month, v in by_month.items() if start <= month < end]
        if found:
            rows, total = map(sum, zip(*found))
            out.append((f"{start:%Y-%m}_{end:%Y-%m}_{rows}_{total}", start, end))
    return out


@contextmanager
def kept_slice(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> Iterator[DataFrame]:
    """The rows of ``raw`` synced in ``[start, end)``, on the executors' disks as long as the context lasts.

    A merge goes over its batch several times.  The copy saves reading all of the
    raw table each time, and takes no memory from the merge.
    """
    part = raw.where((F.col("synced_at") >= lit_ts(start)) & (F.col("synced_at") < lit_ts(end))).persist(StorageLevel.DISK_ONLY)
    try:
        yield part
    finally:
        part.unpersist()


# -- account history ---------------------------------------------------------

def validate_account_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): canonical valid rows with is_late, and invalid rows with a reason."""
    sub = F.lower(F.trim("subscription_set_to"))
    pay = F.lower(F.trim("payment_set_to"))
    ok_sub = F.coalesce(sub.isin(*SUBSCRIPTIONS), F.lit(False))
    ok_pay = F.coalesce(pay.isin(*PAYMENTS), F.lit(False))
    reason = (F.when(~ok_sub & ~ok_pay, F.lit("invalid_subscription_and_payment"))
              .when(~ok_sub, F.lit("invalid_subscription")).when(~ok_pay, F.lit("invalid_payment")))
    r = raw.withColumn("_reason", reason)
    clean = r.where(F.col("_reason").isNull()).select(
        "user_id", "changed_at", sub.alias("subscription_set_to"), pay.alias("payment_set_to"),
        "expiration_date_set_to", "synced_at",
        (F.col("synced_at") > F.col("changed_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")).alias("is_late"),
        F.date_format("changed_at", "yyyy-MM").alias("change_month"))
    quarantine = r.where(F.col("_reason").isNotNull()).select(
        "user_id", "changed_at", "subscription_set_to", "payment_set_to", "expiration_date_set_to", "synced_at",
        F.col("_reason").alias("reason"), F.date_format("synced_at", "yyyy-MM").alias("sync_month"))
    return clean, quarantine


def load_account_history(spark: SparkSession, raw: DataFrame, path: str, months_per_batch: int = 12,
                         resume: bool = True) -> DataFrame:
    """Load the raw change log into ``path/clean`` and ``path/quarantine`` batch by batch; return the clean table."""
    clean_path, q_path = os.path.join(path, "clean"), os.path.join(path, "quarantine")
    done = _done_batches(spark, path) if resume else set()
    for name, start, end in named_batches(raw, months_per_batch):
        if name in done:
            continue
        with kept_slice(raw, start, end) as part:
            clean, quarantine = validate_account_history(part)
            merge_partitions(spark, clean, clean_path, "change_month", lambda d: d.distinct())
            merge_partitions(spark, quarantine, q_path, "sync_month", lambda d: d.distinct())
        _mark_done(spark, path, name)
    stored = _stored(spark, clean_path)
    return (validate_account_history(raw.limit(0))[0] if stored is None else stored).drop("change_month")


def run_load_account_history(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import input_key, work_dir

    return load_account_history(spark, load(spark, root, "account_history"),
                                work_dir(spark, "account_history_load", input_key(root)))


# -- workout logs ------------------------------------------------------------

MIN_START = dt.datetime(2010, 1, 1)


def validate_workout_logs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): valid logs with minutes and start_day, invalid logs with a reason."""
    reason = (F.when(F.col("duration").isNull(), F.lit("null_duration"))
              .when(F.col("duration") <= 0, F.lit("non_positive_duration"))
              .when(F.col("start") < lit_ts(MIN_START), F.lit("bad_start")))
    r = raw.withColumn("_reason", reason)
    clean = r.where(F.col("_reason").isNull()).select(
        "log_id", "user_id", "workout_id", "software_number", "start", "duration",
        (F.col("duration") / 60000.0).alias("minutes"), "total_meters", "workout_context", "live_workout_schedule_id",
        "synced_at", F.to_date("start").alias("start_day"))
    quarantine = r.where(F.col("_reason").isNotNull()).select(
        *raw.columns, F.col("_reason").alias("reason"), F.date_format("synced_at", "yyyy-MM").alias("sync_month"))
    return clean, quarantine


def _latest_per_log(d: DataFrame) -> DataFrame:
    """One row per log_id: the newest synced version (ties broken on the whole row)."""
    cols = [c for c in d.columns]
    best = d.groupBy("log_id").agg(F.max(F.struct("synced_at", *[c for c in cols if c not in ("log_id", "synced_at")])
                                         ).alias("r"))
    return best.select("log_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "log_id"]).select(*cols)


def load_workout_logs(spark: SparkSession, raw: DataFrame, path: str, months_per_batch: int = 12,
                      resume: bool = True) -> DataFrame:
    """Load workout logs into ``path/clean`` (by start_day) and ``path/quarantine``; return the clean table.

    A log already stored under another day (its start was corrected in a later
    row) is removed from that day as well, so each log_id lives in one partition.
    """
    clean_path, q_path = os.path.join(path, "clean"), os.path.join(path, "quarantine")
    done = _done_batches(spark, path) if resume else set()
    for name, start, end in named_batches(raw, months_per_batch):
        if name in done:
            continue
        with kept_slice(raw, start, end) as part:
            clean, quarantine = validate_workout_logs(part)
            merge_partitions(spark, clean, clean_path, "start_day", _latest_per_log, key="log_id")
            merge_partitions(spark, quarantine, q_path, "sync_month", lambda d: d.distinct())
        _mark_done(spark, path, name)
    stored = _stored(spark, clean_path)
    return validate_workout_logs(raw.limit(0))[0] if stored is None else stored


def run_load_workout_logs(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import input_key, work_dir

    out = load_workout_logs(spark, load(spark, root, "workout_logs"), work_dir(spark, "workout_logs_load", input_key(root)))
    return out.select("log_id", "user_id", "workout_id", "software_number", "start", "start_day", "duration", "minutes",
                      "total_meters", "workout_context", "live_workout_schedule_id")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): the clean tables the loaders converge to.
# ---------------------------------------------------------------------------

LOAD_ACCOUNT_HISTORY_SQL = """
SELECT DISTINCT user_id, changed_at, lower(trim(subscription_set_to)) AS subscription_set_to,
       lower(trim(payment_set_to)) AS payment_set_to, expiration_date_set_to, synced_at,
       synced_at > changed_at + INTERVAL 1 DAY AS is_late
FROM account_history
WHERE lower(trim(subscription_set_to)) IN ('premium', 'coach-plus', 'premium-non-equipment', 'free')
  AND lower(trim(payment_set_to)) IN ('monthly', 'yearly', 'two-year', 'none')
"""

LOAD_WORKOUT_LOGS_SQL = """
SELECT log_id, user_id, workout_id, software_number, start, CAST(start AS DATE) AS start_day, duration,
       duration / 60000.0 AS minutes, total_meters, workout_context, live_workout_schedule_id
FROM (SELECT DISTINCT ON (log_id) * FROM workout_logs ORDER BY log_id, synced_at DESC)
WHERE duration IS NOT NULL AND duration > 0 AND start >= TIMESTAMP '2010-01-01'
"""
