"""Churn modelling: a per-member feature table at a snapshot day and a classifier.

The feature table describes every member who pays at the end of a snapshot day, or has churned by then,
by state, mobility, past churn reasons, engagement, equipment, origin, household
and orders - all computed from data up to that day - plus the label: whether the
member churned (paid to free) within the following ``horizon_days``.

The model is a Spark ML pipeline (index + one-hot for categories, assembled
numeric features, logistic regression) trained on several past snapshots whose
labels are complete, then applied to the latest snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.states import billing_channel, is_free, is_paid, membership_type
from tidemark.functions.time import as_date, day_end, lit_date
from tidemark.operators.changes import distinct_changes, with_neighbours
from tidemark.plans import defaults as D
from tidemark.plans.churn import classify_reasons
from tidemark.plans.engagement import console_types, unique_logs
from tidemark.sources.tables import load

CATEGORICAL = ("subscription", "payment", "membership_type", "last_mobility", "last_churn_reason", "origin")
NUMERIC = ("tenure_days", "days_since_change", "churns_before", "workouts_30d", "workouts_90d", "minutes_90d",
           "days_since_workout", "equipment_types_90d", "live_share_90d", "household_size", "orders_total",
           "usd_total", "renewal_failures_90d", "downgrade_requests_90d", "is_secondary_num")
LABEL = "churned_next"


def _mobility(nb: DataFrame) -> DataFrame:
    """Coarse mobility of a change against the previous one."""
    up = is_paid("subscription", "payment") & ~is_paid("prev_subscription", "prev_payment")
    down = is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
    same = F.col("subscription").eqNullSafe(F.col("prev_subscription")) & F.col("payment").eqNullSafe(F.col("prev_payment"))
    return nb.withColumn("mobility", F.when(F.col("prev_changed_at").isNull() | same, F.lit("STATIC"))
                         .when(up, F.lit("UPGRADE")).when(down, F.lit("DOWNGRADE")).otherwise(F.lit("OTHER")))


def daily_log_facts(logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """Distinct logs reduced to (user_id, day, equipment_type): workouts, positive milliseconds, live workouts.

    Every engagement feature is counted in whole UTC days, so these facts answer
    them exactly for any snapshot day, and a busy account shrinks to one row per
    day and machine type before any per-member work.
    """
    wl = unique_logs(logs).join(console_types(consoles).select("software_number", "equipment_type"), "software_number",
                                "left")
    return wl.groupBy("user_id", F.to_date("start").alias("day"), "equipment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("duration") > 0, F.col("duration"))), F.lit(0)).alias("ms"),
        F.count(F.when(F.lower("workout_context") == "live", 1)).alias("live"))


def change_log(history: DataFrame) -> DataFrame:
    """Distinct changes with neighbours and mobility, the change-side input of every snapshot."""
    return _mobility(with_neighbours(distinct_changes(history)))


def churn_feature_table(members: DataFrame, history: DataFrame, activities: DataFrame, logs: DataFrame,
                        purchases: DataFrame, consoles: DataFrame, snapshot_day=D.AS_OF,
                        horizon_days: int = 30) -> DataFrame:
    """Features at the end of ``snapshot_day`` for members paying then (``ACTIVE``) and for those who churned (``CHURNED``).

    A churned member is on the free plan after a paid one and is described by the last paid plan.  The label
    says whether an active member churns within ``horizon_days``; churned members have none.
    """
    return snapshot_features(members, change_log(history), activities, daily_log_facts(logs, consoles), purchases,
                             snapshot_day, horizon_days, with_churned=True)


def snapshot_features(members: DataFrame, nb: DataFrame, activities: DataFrame, facts: DataFrame,
                      purchases: DataFrame, snapshot_day=D.AS_OF, horizon_days: int = 30,
                      with_churned: bool = False) -> DataFrame:
    """The feature table of one snapshot from the change log and the daily log facts; paying members only by default.

    ``snapshot_day`` may also be a list of days.  Every input is then grouped by member once for all of them.
    """
    days = [as_date(d) for d in (snapshot_day if isinstance(snapshot_day, (list, tuple)) else [snapshot_day])]
    cuts = [day_end(lit_date(s)) for s in days]

    def by_member(rows: DataFrame, name: str, fields, *keys: str) -> DataFrame:
        """One row per member with a struct of aggregates for each snapshot; ``fields`` takes the snapshot's index."""
        return rows.groupBy("user_id", *keys).agg(*(F.struct(*fields(i)).alias(f"{name}_{i}") for i in range(len(days))))

    def since(i: int, n: int):
        return lit_date(days[i] - dt.timedelta(days=n))

    paid = is_paid("subscription", "payment")
    left = is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
    state = F.struct("changed_at", "subscription", "payment", "expiration_date", "mobility")

    def change_fields(i: int):
        past = F.col("changed_at") < cuts[i]
        soon = ~past & (F.col("changed_at") < day_end(lit_date(days[i] + dt.timedelta(days=horizon_days))))
        return (F.max(F.when(past, state)).alias("newest"), F.max(F.when(past & paid, state)).alias("last_paid"),
                F.min(F.when(past & paid, F.col("changed_at"))).alias("_fp"), F.max(F.when(soon & left, True)).alias(LABEL))

    churn_rows = nb.where(left).select("user_id", F.col("changed_at").alias("churned_at"), F.explode(
        F.filter(F.array(*cuts), lambda c: c > F.col("changed_at"))).alias("known_until"))

    def reason_fields(i: int):
        known = F.col("known_until") == cuts[i]
        return (F.count(F.when(known, 1)).alias("churns_before"), F.max(F.when(known, F.struct("churned_at", "reason"))).alias("_lr"))

    def type_fields(i: int):
        past = F.col("day") <= lit_date(days[i])
        recent = past & (F.col("day") > since(i, 90))
        return (F.sum(F.when(past & (F.col("day") > since(i, 30)), F.col("n"))).alias("n30"), F.sum(F.when(recent, F.col("n"))).alias("n90"),
                F.sum(F.when(recent, F.col("ms"))).alias("ms"), F.sum(F.when(recent, F.col("live"))).alias("live"),
                F.max(F.when(past, F.col("day"))).alias("last"))

    def workout_fields(i: int):
        t = F.col(f"type_{i}")
        return (F.sum(t["n30"]).alias("workouts_30d"), F.sum(t["n90"]).alias("workouts_90d"), (F.sum(t["ms"]) / 60000.0).alias("minutes_90d"),
                F.max(t["last"]).alias("_last_workout"), F.sum(t["live"]).alias("_live90"),
                F.count(F.when(t["n90"].isNotNull(), F.col("equipment_type"))).alias("equipment_types_90d"))

    def activity_fields(i: int):
        recent = (F.col("created") < cuts[i]) & (F.to_date("created") > since(i, 90))
        return (F.count(F.when(recent & (F.col("type") == "renewalFailed"), 1)).alias("renewal_failures_90d"),
                F.count(F.when(recent & F.col("type").isin("downgradeRequested", "cancelRequested"), 1)).alias("downgrade_requests_90d"))

    def order_fields(i: int):
        past = F.col("order_date") < cuts[i]
        return F.count(F.when(past, 1)).alias("orders_total"), F.sum(F.when(past, F.col("usd_total"))).alias("usd_total")

    parts = {
        "changes": by_member(nb, "changes", change_fields),
        "reasons": by_member(classify_reasons(churn_rows, activities, "known_until"), "reasons", reason_fields),
        "workouts": by_member(by_member(facts, "type", type_fields, "equipment_type"), "workouts", workout_fields),
        "activities": by_member(activities.where(F.col("type").isin("renewalFailed", "downgradeRequested", "cancelRequested")),
                                "activities", activity_fields),
        "orders": by_member(purchases.where("order_complete"), "orders", order_fields),
    }
    kids = members.where(F.col("primary_user_id").isNotNull()).groupBy(F.col("primary_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_kids"))
    j = parts["changes"].join(members.select("user_id", "is_secondary", "account_source"), "user_id", "left").join(kids, "user_id", "left")
    for name in list(parts)[1:]:
        j = j.join(parts[name], "user_id", "left")
    j = j.select("user_id", "is_secondary", "account_source", "_kids", F.explode(F.array(*(
        F.struct(lit_date(s).alias("snapshot_day"), *(F.col(f"{name}_{i}").alias(name) for name in parts))
        for i, s in enumerate(days)))).alias("s")).select("user_id", "is_secondary", "account_source", "_kids", "s.*").select(
        "user_id", "is_secondary", "account_source", "_kids", "snapshot_day", *(f"{name}.*" for name in parts))
    newest = F.col("newest")
    churned = is_free("newest.subscription", "newest.payment") & F.col("last_paid").isNotNull() & F.lit(with_churned)
    j = j.withColumn("state", F.when(is_paid("newest.subscription", "newest.payment"), "ACTIVE").when(churned, "CHURNED")).where(
        "state is not null").withColumns({"subscription": F.col("last_paid.subscription"), "payment": F.col("last_paid.payment"),
                                          "changed_at": newest["changed_at"], "mobility": newest["mobility"]})
    sd = F.col("snapshot_day")
    return j.select(
        "user_id", "snapshot_day", "state", "subscription", "payment",
        membership_type("subscription", "payment", F.col("is_secondary") == 1).alias("membership_type"),
        F.col("mobility").alias("last_mobility"),
        F.coalesce(F.col("_lr.reason"), F.lit("NONE")).alias("last_churn_reason"),
        billing_channel("account_source").alias("origin"),
        F.coalesce(F.datediff(sd, F.to_date("_fp")), F.lit(0)).alias("tenure_days"),
        F.datediff(sd, F.to_date("changed_at")).alias("days_since_change"),
        F.coalesce("churns_before", F.lit(0)).alias("churns_before"),
        F.coalesce("workouts_30d", F.lit(0)).alias("workouts_30d"),
        F.coalesce("workouts_90d", F.lit(0)).alias("workouts_90d"),
        F.coalesce("minutes_90d", F.lit(0.0)).alias("minutes_90d"),
        F.coalesce(F.datediff(sd, F.to_date("_last_workout")), F.lit(9999)).alias("days_since_workout"),
        F.coalesce("equipment_types_90d", F.lit(0)).alias("equipment_types_90d"),
        F.when(F.col("workouts_90d") > 0, F.col("_live90") / F.col("workouts_90d")).otherwise(F.lit(0.0)).alias(
            "live_share_90d"),
        (F.coalesce("_kids", F.lit(0)) + 1).alias("household_size"),
        F.coalesce("orders_total", F.lit(0)).alias("orders_total"),
        F.coalesce("usd_total", F.lit(0.0)).alias("usd_total"),
        F.coalesce("renewal_failures_90d", F.lit(0)).alias("renewal_failures_90d"),
        F.coalesce("downgrade_requests_90d", F.lit(0)).alias("downgrade_requests_90d"),
        F.coalesce((F.col("is_secondary") == 1).cast("int"), F.lit(0)).alias("is_secondary_num"),
        F.when(F.col("state") == "ACTIVE", F.coalesce(F.col(LABEL), F.lit(False))).alias(LABEL),
    )


def run_churn_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return churn_feature_table(*_tables(spark, root), snapshot_day=D.AS_OF - dt.timedelta(days=30))


def _tables(spark: SparkSession, root: str):
    return (load(spark, root, "members"), load(spark, root, "account_history"), load(spark, root, "user_activities"),
            load(spark, root, "workout_logs"), load(spark, root, "purchases"), load(spark, root, "consoles"))


def shared_inputs(tables):
    """(members, change log, activities, daily log facts, purchases), the two derived ones checkpointed.

    Several snapshots read the same change log and log facts; a reliable
    checkpoint computes each once and cuts their lineage.
    """
    from tidemark.session import materialize, work_dir

    members, history, activities, logs, purchases, consoles = tables
    work_dir(members.sparkSession)
    return (members, materialize(change_log(history)), activities, materialize(daily_log_facts(logs, consoles)),
            purchases)


def training_frame(tables, as_of=D.AS_OF, snapshots: int = 6, horizon_days: int = 30, shared=None) -> DataFrame:
    """Feature rows of ``snapshots`` monthly snapshots whose labels are complete by ``as_of``."""
    as_of = as_date(as_of)
    shared = shared or shared_inputs(tables)
    days = [as_of - dt.timedelta(days=horizon_days * (i + 1)) for i in range(snapshots)]
    return snapshot_features(*shared, snapshot_day=days, horizon_days=horizon_days)


def churn_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, asm, scale, lr])


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit_churn_model(train: DataFrame):
    """Fit the pipeline on labelled feature rows (cached once: the optimiser passes over it many times)."""
    data = _labelled(train).persist()
    try:
        return churn_pipeline().fit(data)
    finally:
        data.unpersist()


def score(model, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """user_id, snapshot_day, churn_probability, predicted_churn."""
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array(F.col("probability"))[1]
    return model.transform(_labelled(features)).select(
        "user_id", "snapshot_day", p.alias("churn_probability"), (p >= threshold).alias("predicted_churn"))


def churn_model(members: DataFrame, history: DataFrame, activities: DataFrame, logs: DataFrame, purchases: DataFrame,
                consoles: DataFrame, as_of=D.AS_OF, snapshots: int = 6, horizon_days: int = 30) -> DataFrame:
    """Train on past snapshots, score members paying at ``as_of`` for churn within ``horizon_days``."""
    from tidemark.session import materialize

    as_of = as_date(as_of)
    shared = shared_inputs((members, history, activities, logs, purchases, consoles))
    days = [as_of - dt.timedelta(days=horizon_days * i) for i in range(snapshots + 1)]
    features = materialize(snapshot_features(*shared, snapshot_day=days, horizon_days=horizon_days))
    model = fit_churn_model(features.where(F.col("snapshot_day") < lit_date(as_of)))
    return score(model, features.where(F.col("snapshot_day") == lit_date(as_of)))


def holdout_auc(tables, as_of=D.AS_OF, snapshots: int = 6, horizon_days: int = 30) -> float:
    """Area under ROC on the newest complete snapshot for a model trained on the older ones."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    as_of = as_date(as_of)
    shared = shared_inputs(tables)
    test = snapshot_features(*shared, snapshot_day=as_of - dt.timedelta(days=horizon_days), horizon_days=horizon_days)
    train = training_frame(tables, as_of - dt.timedelta(days=horizon_days), snapshots, horizon_days, shared=shared)
    model = fit_churn_model(train)
    pred = model.transform(_labelled(test))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(pred)


def run_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return churn_model(*_tables(spark, root))
