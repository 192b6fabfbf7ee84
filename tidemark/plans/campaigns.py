"""Lists and tables behind campaigns: who to reach about what, and who may leave."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import as_date, day_end, lit_date, local_date, local_day_range, monday
from tidemark.plans import defaults as D
from tidemark.plans.churn_model import churn_model
from tidemark.plans.engagement import console_types, most_recent_equipment, resolved_country
from tidemark.plans.orders import order_records
from tidemark.plans.subscription import classify_changes, latest_classified, state_intervals
from tidemark.sources.tables import load

EQUIPMENT_PRIORITY = ("treadmill", "bike", "elliptical", "rower")


def priority_equipment(members: DataFrame, logs: DataFrame, consoles: DataFrame, as_of=D.AS_OF, joined_days: int = 90,
                       priority: Iterable[str] = EQUIPMENT_PRIORITY) -> DataFrame:
    """Recently joined paying members in the US with the first equipment type of ``priority`` that they ever used.

    Each member gets one type, so a campaign per type reaches everyone once.  Days are Denver days.
    Output: user_id, email, first_name, last_name, membership, equipment_type.
    """
    as_of, order = as_date(as_of), list(priority)
    email = F.lower(F.trim("email"))
    joined = members.where(
        local_day_range("created", as_of - dt.timedelta(days=joined_days), as_of) & (F.col("subscription_type") != "free")
        & (F.col("payment_type") != "none") & resolved_country().isin("US", "USA"))
    types = console_types(consoles).where(F.col("equipment_type").isin(order)).select(
        "software_number", F.array_position(F.array(*map(F.lit, order)), F.col("equipment_type")).alias("place"))
    used = logs.where(local_day_range("start", last=as_of)).join(types, "software_number").groupBy("user_id").agg(F.min("place").alias("place"))
    return joined.join(used, "user_id").select(
        "user_id", F.when(email != "", email).alias("email"), "first_name", "last_name",
        F.concat_ws("-", "subscription_type", "payment_type").alias("membership"),
        F.element_at(F.array(*map(F.lit, order)), F.col("place").cast("int")).alias("equipment_type"))


def run_priority_equipment(spark: SparkSession, root: str) -> DataFrame:
    return priority_equipment(*(load(spark, root, t) for t in ("members", "workout_logs", "consoles")))


def workouts_by_member_status(logs: DataFrame, members: DataFrame, history: DataFrame, activities: DataFrame, first_day=dt.date(2019, 3, 3),
                              last_day=dt.date(2019, 4, 17), new_since=dt.date(2019, 3, 1), as_of=dt.date(2019, 4, 16)) -> DataFrame:
    """Members active in a period and their workouts, by their types at ``as_of`` and by whether they joined since ``new_since``.

    Days are Denver days.  Output: user_type, membership_type, member_status (New or Old), users, workouts.
    """
    done = logs.where(local_day_range("start", first_day, last_day)).dropDuplicates(["log_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    status = F.when(local_date("created") >= lit_date(new_since), "New").otherwise("Old")
    types = latest_classified(classify_changes(history, activities, members), as_of).select("user_id", "user_type", "membership_type")
    return done.join(members.select("user_id", status.alias("member_status")), "user_id").join(types, "user_id").groupBy(
        "user_type", "membership_type", "member_status").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("workouts"))


def run_workouts_by_member_status(spark: SparkSession, root: str) -> DataFrame:
    return workouts_by_member_status(*(load(spark, root, t) for t in ("workout_logs", "members", "account_history", "user_activities")))


def campaign_segments(users: DataFrame, activations: DataFrame, purchases: DataFrame, products: DataFrame, activities: DataFrame, as_of,
                      promo_code: str = "EMBED30", trial_days: int = 30) -> DataFrame:
    """``users`` with a ``segment``: marketplace, gym, promo, brand, trial or paid, the first that fits at the end of ``as_of`` (UTC).

    A partner membership counts from its activation until it ends.
    """
    cut = day_end(lit_date(as_of))
    running = activations.where((F.col("activated") < cut) & (F.col("ended").isNull() | (F.col("ended") >= cut))).groupBy("user_id").agg(
        F.collect_set(F.lower(F.trim("partner"))).alias("partners"))
    complete = purchases.where(F.col("order_complete") & (F.col("order_date") < cut))
    promo = complete.where(F.upper(F.trim("promo_code")) == promo_code).select("user_id").distinct().withColumn("promo", F.lit(True))
    since = cut - F.make_dt_interval(days=F.lit(trial_days))
    trial = activities.where((F.col("type") == "trialActivated") & (F.col("created") >= since) & (F.col("created") < cut)).groupBy("user_id").agg(
        F.max("created").alias("trial_at"))
    bought = order_records(complete.where(F.col("order_date") >= since), products).where(F.col("is_trial") == F.lit(False)).groupBy("user_id").agg(
        F.max("order_date").alias("bought_at"))

    def partner(name: str):
        return F.array_contains("partners", name)

    segment = (F.when(partner("marketplace"), "marketplace").when(partner("gym"), "gym").when(F.col("promo"), "promo").when(partner("brand"), "brand")
               .when(F.col("trial_at").isNotNull() & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("trial_at"))), "trial").otherwise("paid"))
    joined = users
    for part in (running, promo, trial, bought):
        joined = joined.join(part, "user_id", "left")
    return joined.select(*users.columns, segment.alias("segment"))


def churn_scores_by_segment(members: DataFrame, history: DataFrame, activities: DataFrame, logs: DataFrame, purchases: DataFrame, products: DataFrame,
                            consoles: DataFrame, activations: DataFrame, as_of=dt.date(2021, 5, 31)) -> DataFrame:
    """Mean probability to churn within 30 days, per campaign segment and last used equipment type.

    Scored are paying members that are no secondaries.  Rows dated after ``as_of`` (UTC) are left out at the start, so
    neither the model nor the segments can know the future.  Output: segment, equipment_type, members, mean_probability.
    """
    cut = day_end(lit_date(as_of))
    members, history, activities, logs, purchases = (df.where(F.col(at) < cut) for df, at in (
        (members, "created"), (history, "changed_at"), (activities, "created"), (logs, "start"), (purchases, "order_date")))
    secondary = members.where(F.col("is_secondary") == 1).select("user_id")
    scores = churn_model(members, history, activities, logs, purchases, consoles, as_of).join(secondary, "user_id", "left_anti").select(
        "user_id", "churn_probability")
    equipment = most_recent_equipment(logs, consoles).select("user_id", "equipment_type")
    return campaign_segments(scores, activations, purchases, products, activities, as_of).join(equipment, "user_id", "left").groupBy(
        "segment", F.coalesce("equipment_type", F.lit("unknown")).alias("equipment_type")).agg(
        F.count(F.lit(1)).alias("members"), F.avg("churn_probability").alias("mean_probability"))


def run_churn_scores_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return churn_scores_by_segment(*(load(spark, root, t) for t in (
        "members", "account_history", "user_activities", "workout_logs", "purchases", "products", "consoles", "partner_activations")))


def new_member_table(members: DataFrame, logs: DataFrame, history: DataFrame, activities: DataFrame, consoles: DataFrame,
                     first_day=dt.date(2020, 3, 1)) -> DataFrame:
    """Members who joined since ``first_day`` (Denver): first workouts, first two memberships, equipment, trial and whether they left.

    ``workouts`` are those of the week (from Monday) in which the member joined.
    """
    created = local_date("created")
    new = members.where(local_day_range("created", first=first_day)).select(
        "user_id", created.alias("created_day"), monday(created).alias("week_start"),
        F.when(F.col("subscription_type").isNotNull() & F.col("payment_type").isNotNull(), F.concat_ws(" ", "subscription_type", "payment_type")).alias("membership"),
        (F.col("subscription_type") == "free").alias("has_left"))
    ids = new.select("user_id")
    own = logs.join(ids, "user_id", "left_semi")
    week = own.dropDuplicates(["log_id"]).groupBy("user_id", monday(local_date("start")).alias("week_start")).agg(F.count(F.lit(1)).alias("workouts"))
    names = own.join(consoles.select("software_number", "name"), "software_number").groupBy("user_id").agg(F.array_sort(F.collect_set("name")).alias("equipment"))
    past = history.join(ids, "user_id", "left_semi")
    plan = F.when(F.col("subscription").isNotNull() & F.col("payment").isNotNull(), F.concat_ws(" ", "subscription", "payment"))
    first_two = state_intervals(past).where("seq <= 2").withColumn("plan", plan).groupBy("user_id").agg(*(
        F.max(F.when(F.col("seq") == n, F.col(c))).alias(f"{place}_{label}") for n, place in ((1, "first"), (2, "second")) for c, label in (("plan", "membership"), ("start_at", "start"))))
    trial = classify_changes(past, activities, members).groupBy("user_id").agg(F.max(F.col("user_type") == "Trial").alias("was_trial"))
    joined = new.join(week, ["user_id", "week_start"], "left").join(first_two, "user_id", "left").join(names, "user_id", "left").join(trial, "user_id", "left")
    return joined.select(
        "user_id", "created_day", "week_start", "membership", F.coalesce("workouts", F.lit(0)).alias("workouts"), "first_membership", "first_start",
        "second_membership", "second_start", F.coalesce("equipment", F.array().cast("array<string>")).alias("equipment"),
        F.coalesce("was_trial", F.lit(False)).alias("was_trial"), "has_left")


def run_new_member_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the table, save it in place of the last run's, and return it."""
    from tidemark.session import input_key, work_dir

    table = new_member_table(*(load(spark, root, t) for t in ("members", "workout_logs", "account_history", "user_activities", "consoles")))
    path = work_dir(spark, "new_member_table", input_key(root))
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
