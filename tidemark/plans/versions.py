"""Account states as a stored history: every version of a state that was ever believed, load by load.

Raw changes arrive in daily loads, some of them weeks late.  A late change splits or ends an interval that an
earlier load had written, so the stored table keeps both what holds now and what was replaced, with flags.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import as_date, lit_date
from tidemark.plans.subscription import state_intervals
from tidemark.scratch import Scratch
from tidemark.sources.tables import load

CHANGE = ("user_id", "changed_at", "subscription_set_to", "payment_set_to")
FIRST_LOAD = dt.date(2020, 12, 31)


def state_versions(changes: DataFrame) -> DataFrame:
    """All versions of the users' state intervals, from their distinct changes with the ``load_day`` that first brought each.

    The intervals are worked out anew only for loads that brought a change of the user, a handful per user.
    Output: user_id, start_at, end_at, subscription, payment, is_current, is_deleted, loaded_day, updated_day.
    """
    per_user = Window.partitionBy("user_id").orderBy("load_day")
    loads = changes.select("user_id", "load_day").distinct().select(
        "user_id", F.col("load_day").alias("after_load"), F.row_number().over(per_user).alias("load_no"), F.lead("load_day").over(per_user).alias("next_load"))
    known = changes.join(loads, "user_id").where("load_day <= after_load")
    live = state_intervals(known, by=("user_id", "after_load", "load_no", "next_load"))
    key = ("user_id", "start_at", "subscription", "payment")
    w = Window.partitionBy(*key).orderBy("load_no")
    seen_before, end_before = F.lag("load_no").over(w), F.lag("end_at").over(w)
    changed = seen_before.isNotNull() & ((seen_before < F.col("load_no") - 1) | ~end_before.eqNullSafe(F.col("end_at")))
    versions = live.withColumn("changed_in", F.when(changed, F.col("after_load"))).groupBy(*key).agg(
        F.min("after_load").alias("loaded_day"), F.max("changed_in").alias("changed_in"), F.max(F.struct("load_no", "end_at", "next_load")).alias("last"))
    gone = F.col("last.next_load")  # the load after which the interval was no longer there
    return versions.select(
        "user_id", "start_at", F.col("last.end_at").alias("end_at"), "subscription", "payment",
        (gone.isNull() & F.col("last.end_at").isNull()).alias("is_current"), gone.isNotNull().alias("is_deleted"), "loaded_day",
        F.greatest("loaded_day", "changed_in", gone).alias("updated_day"))


class StateVersionTable:
    """The versions stored under ``path``; each merge adds a part with the complete versions of the users it touched.

    A reader takes a user's versions from the newest part that has the user.  A part counts once its changes are
    stored, which happens last, so a merge that was cut off is simply run again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def parts(self) -> list[int]:
        """Numbers of the finished parts."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "changes", "part=*", "_SUCCESS"))
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(int(status.getPath().getParent().getName().removeprefix("part=")) for status in found)

    def _read(self, kind: str) -> DataFrame:
        folder = os.path.join(self.path, kind)
        return self.spark.read.option("basePath", folder).parquet(*(os.path.join(folder, f"part={n}") for n in self.parts()))

    def merge(self, rows: DataFrame) -> bool:
        """Take in raw changes with their ``load_day``; False if all of them were there already."""
        new = known = rows.groupBy(*CHANGE).agg(F.min("load_day").alias("load_day"))
        done = self.parts()
        if done:
            users = new.select("user_id").distinct()
            stored = self._read("changes").drop("part").join(users, "user_id", "left_semi").withColumn("is_new", F.lit(0))
            both = new.withColumn("is_new", F.lit(1)).unionByName(stored).groupBy(*CHANGE).agg(
                F.min("load_day").alias("load_day"), F.min("is_new").alias("is_new"))
            new = both.where("is_new = 1").drop("is_new")
            known = both.drop("is_new").join(new.select("user_id").distinct(), "user_id", "left_semi")
        if new.isEmpty():
            return False
        part = f"part={done[-1] + 1 if done else 0}"
        state_versions(known).write.mode("overwrite").parquet(os.path.join(self.path, "versions", part))
        new.write.mode("overwrite").parquet(os.path.join(self.path, "changes", part))
        return True

    def versions(self) -> DataFrame:
        table = self._read("versions")
        newest = table.groupBy("user_id").agg(F.max("part").alias("part"))
        return table.join(newest, ["user_id", "part"], "left_semi").drop("part")


def with_load_day(history: DataFrame, first_load=FIRST_LOAD) -> DataFrame:
    """Raw changes with the UTC day of their load; all up to ``first_load`` count as one load of that day."""
    return history.select(*CHANGE, F.greatest(F.to_date("synced_at"), lit_date(first_load)).alias("load_day"))


def run_account_state_versions(spark: SparkSession, root: str) -> DataFrame:
    """The first load, then the daily ones in two merges, the second of which is sent twice."""
    rows = with_load_day(load(spark, root, "account_history"))
    table = StateVersionTable(spark, Scratch(spark).path("state_versions"))
    middle = as_date(FIRST_LOAD) + dt.timedelta(days=90)
    later = rows.where(F.col("load_day") > lit_date(middle))
    table.merge(rows.where(F.col("load_day") == lit_date(FIRST_LOAD)))
    table.merge(rows.where((F.col("load_day") > lit_date(FIRST_LOAD)) & (F.col("load_day") <= lit_date(middle))))
    table.merge(later)
    table.merge(later)
    return table.versions()
