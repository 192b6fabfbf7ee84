"""Churn: paid-to-free events, their reasons, reconciliation and related lists.

A churn is a distinct account change to a free state whose previous change of
the user was paid.  Reasons come from the account events around the churn,
joined with a time-bucketed tolerance join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.states import TRIAL_EVENTS, is_free, is_paid
from tidemark.functions.time import as_date, day_end, lit_date, local_date, local_day_range
from tidemark.operators.changes import distinct_changes, latest_before, with_neighbours
from tidemark.operators.temporal import tolerance_join, with_event_before
from tidemark.plans import defaults as D
from tidemark.plans.engagement import resolved_country
from tidemark.sources.sinks import read_csv_extract, write_csv
from tidemark.sources.tables import load

DAY_S = 86400.0
REASON_EVENT_TYPES = ("autoDowngrade", "downgradeRequested", "cancelRequested", "adminDowngrade", "renewalFailed")
VOLUNTARY_EVENT_TYPES = ("downgradeRequested", "cancelRequested", "adminDowngrade")


def churns(history: DataFrame, members: DataFrame, start_day=None, end_day=None) -> DataFrame:
    """Paid-to-free changes of non-secondary accounts, Denver local date in range (bounds optional).

    Output: user_id, churned_at, prev_subscription, prev_payment, still_churned.
    """
    ch = with_neighbours(distinct_changes(history))
    d = local_date("changed_at")
    cond = is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
    if start_day is not None:
        cond = cond & (d >= lit_date(start_day))
    if end_day is not None:
        cond = cond & (d <= lit_date(end_day))
    secondary = members.where(F.col("is_secondary") == 1).select("user_id")
    return (
        ch.where(cond).join(secondary, "user_id", "left_anti")
        .select("user_id", F.col("changed_at").alias("churned_at"), "prev_subscription", "prev_payment",
                F.col("next_changed_at").isNull().alias("still_churned"))
    )


def churn_events(history: DataFrame, members: DataFrame, start_day=D.RANGE_START, end_day=D.RANGE_END) -> DataFrame:
    """Every paid-to-free change of a primary account in a Denver date range."""
    return churns(history, members, start_day, end_day)


def run_churn_events(spark: SparkSession, root: str) -> DataFrame:
    return churn_events(load(spark, root, "account_history"), load(spark, root, "members"))


def classify_reasons(churn_rows: DataFrame, activities: DataFrame, known_until: str | None = None) -> DataFrame:
    """Attach the latest reason event (13 days before to 1 day after) and the reason label.

    ``known_until`` names a time column of ``churn_rows``; only events before it count.
    """
    acts = activities.where(F.col("type").isin(*REASON_EVENT_TYPES)).select(
        "user_id", F.col("created").alias("_created"), F.col("activity_id").alias("_aid"),
        F.col("type").alias("_type"), F.col("readable").alias("_readable"))
    j = tolerance_join(churn_rows, acts, "user_id", "churned_at", "_created", 13 * DAY_S, 1 * DAY_S, how="left")
    keys = [c for c in churn_rows.columns]
    event = F.struct("_created", "_aid", "_type", "_readable")
    if known_until:
        event = F.when(F.col("_created") < F.col(known_until), event)
    best = j.groupBy(*keys).agg(F.max(event).alias("e"))
    text = F.lower(F.col("e._readable"))
    auto = (
        F.when(text.contains("request"), F.lit("VOL"))
        .when(text.contains("expire"), F.lit("INV"))
        .when(text.contains("promo"), F.lit("PROMO"))
        .when(text.contains("fraud"), F.lit("FRAUD"))
        .otherwise(F.lit("OTHER"))
    )
    t = F.col("e._type")
    reason = (
        F.when(t == "autoDowngrade", auto)
        .when(t.isin(*VOLUNTARY_EVENT_TYPES), F.lit("VOL"))
        .otherwise(F.lit("INV"))
    )
    return best.select(*keys, reason.alias("reason"), t.alias("activity_type"))


def churn_reasons(history: DataFrame, activities: DataFrame, members: DataFrame,
                  start_day=D.RANGE_START, end_day=D.RANGE_END) -> DataFrame:
    """Each churn in range with reason VOL / INV / FRAUD / PROMO / OTHER."""
    c = churns(history, members, start_day, end_day).select("user_id", "churned_at")
    return classify_reasons(c, activities)


def run_churn_reasons(spark: SparkSession, root: str) -> DataFrame:
    return churn_reasons(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                         load(spark, root, "members"))


def recency_bucket(days) -> F.Column:
    return (
        F.when(days <= 90, F.lit("0-90"))
        .when(days <= 180, F.lit("91-180"))
        .when(days <= 360, F.lit("181-360"))
        .otherwise(F.lit("360+"))
    )


def churn_reconciliation(history: DataFrame, activities: DataFrame, members: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Churns and churned users by (reason, recency), with ALL totals per recency bucket."""
    c = churns(history, members, None, as_of).select("user_id", "churned_at")
    r = classify_reasons(c, activities).withColumn(
        "recency", recency_bucket(F.datediff(lit_date(as_of), local_date("churned_at"))))
    by_reason = r.groupBy("reason", "recency").agg(F.count(F.lit(1)).alias("churns"),
                                                   F.countDistinct("user_id").alias("users"))
    total = r.groupBy("recency").agg(F.count(F.lit(1)).alias("churns"), F.countDistinct("user_id").alias("users"))
    return by_reason.unionByName(total.select(F.lit("ALL").alias("reason"), "recency", "churns", "users"))


def run_churn_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return churn_reconciliation(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                                load(spark, root, "members"))


def current_churned_contacts(history: DataFrame, members: DataFrame, start_day=D.RANGE_START, end_day=D.RANGE_END,
                             staff_domain: str = D.STAFF_DOMAIN) -> DataFrame:
    """Contact rows for primaries whose latest change is a churn in range, one per e-mail."""
    ch = with_neighbours(distinct_changes(history)).where(F.col("next_changed_at").isNull())
    d = local_date("changed_at")
    latest = ch.where(
        is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
        & d.between(lit_date(start_day), lit_date(end_day))
    )
    email = F.lower(F.trim("email"))
    m = members.where(F.col("is_secondary") != 1).select(
        "user_id", email.alias("email"), "first_name", "last_name").where(
        F.col("email").isNotNull() & ~F.col("email").endswith("@" + staff_domain.lower()))
    j = latest.join(m, "user_id").select(
        "email", "user_id", "first_name", "last_name", F.col("changed_at").alias("churned_at"),
        "prev_subscription", "prev_payment")
    fields = ["user_id", "first_name", "last_name", "churned_at", "prev_subscription", "prev_payment"]
    return j.groupBy("email").agg(F.min(F.struct(*fields)).alias("s")).select(
        "email", *[F.col(f"s.{f}").alias(f) for f in fields])


def run_current_churned_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Build the contact list, deliver it as a CSV extract, and return it."""
    from tidemark.session import input_key, work_dir

    out = current_churned_contacts(load(spark, root, "account_history"), load(spark, root, "members"))
    path = work_dir(spark, "current_churned_contacts", input_key(root, D.RANGE_START, D.RANGE_END))
    write_csv(out, path)
    return read_csv_extract(spark, path, out.schema)


def churned_sales_list(history: DataFrame, members: DataFrame, logs: DataFrame, purchases: DataFrame, products: DataFrame,
                       as_of=D.AS_OF, lag_days: int = 14, span_days: int = 14,
                       staff_domain: str = D.STAFF_DOMAIN) -> DataFrame:
    """Churned members for a sales call, with what the caller should know about them.

    Lists the contacts of :func:`current_churned_contacts` whose churn lies ``lag_days`` before ``as_of`` or up to
    ``span_days`` - 1 days earlier; a span of 1 is one exact day.  Adds the time zone, the distinct workouts so
    far, and the latest completed equipment order (nulls if there is none).  Rows dated after ``as_of`` (Denver)
    are ignored, so a rerun for a past day gives the same list.
    """
    history, logs, purchases = (df.where(local_day_range(at, last=as_of)) for df, at in (
        (history, "changed_at"), (logs, "start"), (purchases, "order_date")))
    last = as_date(as_of) - dt.timedelta(days=lag_days)
    who = current_churned_contacts(history, members, last - dt.timedelta(days=span_days - 1), last, staff_domain)
    workouts = logs.select("log_id", "user_id").dropDuplicates(["log_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workouts"))
    equipment = products.where(F.col("category") == "equipment").select(F.col("sku_id").alias("sku"))
    bought = purchases.where(F.col("order_complete")).select("user_id", "order_date", F.explode("skus").alias("sku")).join(
        equipment, "sku", "left_semi").groupBy("user_id").agg(F.max(F.struct("order_date", "sku")).alias("b"))
    zones = members.select("user_id", "tz").dropDuplicates(["user_id"])
    return who.join(zones, "user_id", "left").join(workouts, "user_id", "left").join(bought, "user_id", "left").select(
        "user_id", "email", "first_name", "last_name", "churned_at", "prev_subscription", "prev_payment", "tz",
        F.coalesce("workouts", F.lit(0)).alias("workouts"), F.col("b.sku").alias("equipment_sku"),
        F.col("b.order_date").alias("equipment_ordered_at"))


def run_churned_sales_list(spark: SparkSession, root: str) -> DataFrame:
    return churned_sales_list(*(load(spark, root, t) for t in (
        "account_history", "members", "workout_logs", "purchases", "products")))


def churned_sales_leads(history: DataFrame, members: DataFrame, logs: DataFrame, purchases: DataFrame, products: DataFrame,
                        first_day=D.RANGE_START, last_day=D.RANGE_END, lag_days: int = 14, membership: tuple[str, str] = ("coach-plus", "yearly"),
                        country: str = "US", workouts_since=dt.date(2020, 3, 1)) -> DataFrame:
    """The call list of every run day: members who left ``membership`` exactly ``lag_days`` earlier and stayed away.

    Nothing after a run day alters its list, so a past day can be run again.  Days are Denver days.  Workouts are
    counted per day before they meet the list, so a busy account costs one row a day.
    Output: run_day, user_id, churned_day, email, first_name, last_name, tz, workouts, equipment_day, equipment_sku.
    """
    run_day = F.date_add(local_date("changed_at"), lag_days)
    stayed = F.col("next_changed_at").isNull() | (local_date("next_changed_at") > run_day)
    left = with_neighbours(distinct_changes(history)).where(
        is_free("subscription", "payment") & (F.col("prev_subscription") == membership[0]) & (F.col("prev_payment") == membership[1])
        & is_paid("prev_subscription", "prev_payment") & run_day.between(lit_date(first_day), lit_date(last_day)) & stayed)
    email = F.lower(F.trim("email"))
    who = members.where((F.col("is_secondary") != 1) & (resolved_country() == country) & (email != "")).select(
        "user_id", email.alias("email"), "first_name", "last_name", "tz")
    leads = left.select("user_id", run_day.alias("run_day"), local_date("changed_at").alias("churned_day")).join(who, "user_id")
    keys = leads.select("user_id", "run_day")

    done = logs.where(local_day_range("start", workouts_since, last_day)).join(keys, "user_id", "left_semi").dropDuplicates(["log_id"]).groupBy(
        "user_id", local_date("start").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    workouts = keys.join(done, "user_id").where("day <= run_day").groupBy("user_id", "run_day").agg(F.sum("n").alias("workouts"))
    equipment = products.where(F.col("category") == "equipment").select(F.col("sku_id").alias("sku"))
    bought = purchases.where("order_complete").select("user_id", "order_id", "order_date", F.explode("skus").alias("sku")).join(
        equipment, "sku", "left_semi").groupBy("user_id", "order_id", "order_date").agg(F.min("sku").alias("sku"))
    latest = keys.join(bought, "user_id").where(local_date("order_date") <= F.col("run_day")).groupBy("user_id", "run_day").agg(
        F.max(F.struct("order_date", "order_id", "sku")).alias("o"))
    return leads.join(workouts, ["user_id", "run_day"], "left").join(latest, ["user_id", "run_day"], "left").select(
        "run_day", "user_id", "churned_day", "email", "first_name", "last_name", "tz", F.coalesce("workouts", F.lit(0)).alias("workouts"),
        local_date("o.order_date").alias("equipment_day"), F.col("o.sku").alias("equipment_sku"))


def run_churned_sales_leads(spark: SparkSession, root: str) -> DataFrame:
    return churned_sales_leads(*(load(spark, root, t) for t in ("account_history", "members", "workout_logs", "purchases", "products")))


CANCEL_EVENT_TYPES = ("downgradeRequested", "cancelRequested")


def churn_and_cancellation_totals(history: DataFrame, activities: DataFrame, members: DataFrame, as_of=D.AS_OF,
                                  near_s: float = 300.0) -> DataFrame:
    """Members who lapsed in the last 360 days by recency and market: cancelled on request, or churned otherwise.

    One aggregation gives the markets and their total (``ALL``), so the parts always add up.  A member cancelled if
    a request lies within ``near_s`` seconds of the churn, before or after; several requests count once.  Changes
    after ``as_of`` (Denver) are ignored.  Output: recency, market, cancelled, churned, total.
    """
    past = history.where(local_day_range("changed_at", last=as_of))
    days = F.datediff(lit_date(as_of), local_date("churned_at"))
    lapsed = churns(past, members).where(F.col("still_churned") & (days <= 360)).select("user_id", "churned_at")
    request = F.col("type").isin(*CANCEL_EVENT_TYPES) | ((F.col("type") == "autoDowngrade") & F.lower("readable").contains("request"))
    requests = activities.where(request).select("user_id", F.col("created").alias("requested_at"))
    each = tolerance_join(lapsed, requests, "user_id", "churned_at", "requested_at", near_s, near_s, how="left").groupBy(
        "user_id", "churned_at").agg(F.max(F.col("requested_at").isNotNull()).alias("cancelled"))
    home = members.select("user_id", (~resolved_country().isin("US", "USA")).alias("abroad"))
    rows = each.join(home, "user_id", "left").select(
        recency_bucket(days).alias("recency"), F.when(F.col("abroad"), "FOREIGN").otherwise("DOMESTIC").alias("market"), "cancelled")
    return rows.groupingSets([["recency", "market"], ["recency"]], "recency", "market").agg(
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"), F.count(F.when(~F.col("cancelled"), 1)).alias("churned"),
        F.count(F.lit(1)).alias("total")).withColumn("market", F.coalesce("market", F.lit("ALL")))


def run_churn_and_cancellation_totals(spark: SparkSession, root: str) -> DataFrame:
    return churn_and_cancellation_totals(*(load(spark, root, t) for t in ("account_history", "user_activities", "members")))


def failure_details(readable: str = "readable") -> tuple[Column, Column]:
    """Attempt number and cause in the text of a failed renewal; null where the text states none."""
    text = F.col(readable)
    has = text.rlike(r"Renewal attempt \d+") & text.contains(": ")
    attempt = F.when(has, F.regexp_extract(text, r"Renewal attempt (\d+)", 1).cast("int"))
    return attempt, F.when(has, F.trim(text.substr(F.instr(text, ": ") + 2, F.length(text))))


def renewal_failure_attempts(activities: DataFrame) -> DataFrame:
    """Failed renewals with the attempt number and cause read from the event text."""
    rf = activities.where(F.col("type") == "renewalFailed")
    attempt, cause = failure_details()
    per_user = rf.groupBy("user_id").agg(F.count(F.lit(1)).alias("failures_total"),
                                         F.max("created").alias("last_failed_at"))
    return rf.select("activity_id", "user_id", "created", attempt.alias("attempt"), cause.alias("cause")).join(
        per_user, "user_id", "left").select("activity_id", "user_id", "created", "attempt", "cause",
                                            "failures_total", "last_failed_at")


def run_renewal_failure_attempts(spark: SparkSession, root: str) -> DataFrame:
    return renewal_failure_attempts(load(spark, root, "user_activities"))


def downgrade_reason_tokens(activities: DataFrame) -> DataFrame:
    """Words of stated downgrade reasons: uses, requests containing them, first use."""
    dr = activities.where((F.col("type") == "downgradeRequested") & (F.size(F.split("readable", '"')) >= 3))
    reason = F.split("readable", '"').getItem(1)
    tokens = dr.select("activity_id", "created", F.explode(F.split(reason, " ")).alias("token")).where(
        F.col("token") != "")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses"),
                                       F.countDistinct("activity_id").alias("requests"),
                                       F.min("created").alias("first_used"))


def run_downgrade_reason_tokens(spark: SparkSession, root: str) -> DataFrame:
    return downgrade_reason_tokens(load(spark, root, "user_activities"))


def paid_not_expiring(history: DataFrame, members: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Paid established members, flagged when their membership expires within 90 days."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=90)
    ch = distinct_changes(history)
    latest = latest_before(ch, day_end(lit_date(as_of))).where(is_paid("subscription", "payment"))
    nb = with_neighbours(ch)
    recent_churn = nb.where(
        is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
        & F.to_date("changed_at").between(lit_date(start), lit_date(as_of))
    ).select("user_id").distinct()
    new = members.where(F.to_date("created").between(lit_date(start), lit_date(as_of))).select("user_id")
    kept = latest.join(recent_churn, "user_id", "left_anti").join(new, "user_id", "left_anti")
    exp = F.to_date("expiration_date")
    within = F.coalesce(exp.between(lit_date(as_of), lit_date(as_of + dt.timedelta(days=90))), F.lit(False))
    return kept.select("user_id", "expiration_date", within.alias("expires_within_90"))


def run_paid_not_expiring(spark: SparkSession, root: str) -> DataFrame:
    return paid_not_expiring(load(spark, root, "account_history"), load(spark, root, "members"))


def onboarding_week(members: DataFrame, history: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Recent sign-ups in onboarding weeks 1-8, flagged when already churned."""
    days = F.datediff(lit_date(as_of), F.to_date("created"))
    m = members.select("user_id", days.alias("days")).where((F.col("days") >= 0) & (F.col("days") < 56))
    ch = distinct_changes(history).where(F.col("changed_at") < day_end(lit_date(as_of)))
    latest = latest_before(ch, day_end(lit_date(as_of))).select(
        "user_id", is_free("subscription", "payment").alias("_free"), F.col("changed_at").alias("_at"))
    ever_paid = ch.where(is_paid("subscription", "payment")).groupBy("user_id").agg(
        F.min("changed_at").alias("_first_paid"))
    j = m.join(latest, "user_id", "left").join(ever_paid, "user_id", "left")
    churned = F.coalesce(F.col("_free") & (F.col("_first_paid") <= F.col("_at")), F.lit(False))
    return j.select("user_id", (F.floor(F.col("days") / 7) + 1).cast("int").alias("onboarding_week"),
                    churned.alias("churned"))


def run_onboarding_week(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_week(load(spark, root, "members"), load(spark, root, "account_history"))


def never_paid_trials(history: DataFrame, activities: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Trial accounts whose trial went straight to free and who never bought a paid membership."""
    from tidemark.plans.subscription import change_events

    ch = change_events(distinct_changes(history), activities.where(F.col("type").isin(*TRIAL_EVENTS)))
    nb = with_neighbours(ch)
    trial = F.size("event_types") > 0
    ended = nb.where(
        trial & F.coalesce(F.col("payment") != "none", F.lit(False))
        & F.col("next_changed_at").isNotNull() & is_free("next_subscription", "next_payment")
    )
    paid_sku = products.where((F.col("category") == "membership") & (F.col("trial_membership") == 0)).select(
        F.col("sku_id").alias("sku"))
    buyers = (
        purchases.where(F.col("order_complete") & F.col("user_id").isNotNull())
        .select("user_id", F.explode("skus").alias("sku"))
        .join(paid_sku, "sku", "left_semi").select("user_id").distinct()
    )
    first = ended.join(buyers, "user_id", "left_anti").groupBy("user_id").agg(
        F.min(F.struct("changed_at", "subscription", "payment", "next_changed_at")).alias("s"))
    return first.select("user_id", F.col("s.changed_at").alias("trial_at"), F.col("s.next_changed_at").alias("ended_at"))


def run_never_paid_trials(spark: SparkSession, root: str) -> DataFrame:
    return never_paid_trials(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                             load(spark, root, "purchases"), load(spark, root, "products"))


# Ordered causes of a billing downgrade; the first matching one wins.
BILLING_LADDER = ("TOKEN MIGRATION", "NO ENGAGEMENT", "EARLY FRAUD", "VOLUNTARY", "NO BILLING INFO",
                  "FAILED AUTHORISATION", "OTHER")


def billing_failure_ladder(activities: DataFrame, history: DataFrame, logs: DataFrame,
                           lookback_days: int = 30, early_days: int = 90) -> DataFrame:
    """One cause per automatic (billing) downgrade, from an ordered ladder.

    For each ``autoDowngrade`` event, over the ``lookback_days`` before it:
    TOKEN MIGRATION if a tokenMigration event occurred; NO ENGAGEMENT if the user
    logged no workout; EARLY FRAUD if fraud was flagged (fraudReview event or the
    downgrade text) within ``early_days`` of the user's first paid change;
    VOLUNTARY if the user asked to downgrade or cancel (or the text says request);
    NO BILLING INFO if a renewal failed for missing billing info; FAILED
    AUTHORISATION if a renewal failed otherwise or the text reports a declined or
    expired card; else OTHER.
    """
    look = lookback_days * DAY_S
    down = activities.where(F.col("type") == "autoDowngrade").select(
        "activity_id", "user_id", F.col("created").alias("downgraded_at"), F.lower("readable").alias("text"))
    ctx = activities.where(F.col("type").isin(
        "tokenMigration", "fraudReview", "downgradeRequested", "cancelRequested", "renewalFailed")).select(
        "user_id", F.col("created").alias("_at"), F.col("type").alias("_type"), F.lower("readable").alias("_text"))
    j = tolerance_join(down, ctx, "user_id", "downgraded_at", "_at", look, 0.0, how="left",
                       bucket_s=look)
    flags = j.groupBy("activity_id", "user_id", "downgraded_at", "text").agg(
        F.max(F.col("_type") == "tokenMigration").alias("token"),
        F.max(F.col("_type") == "fraudReview").alias("fraud_event"),
        F.max(F.col("_type").isin("downgradeRequested", "cancelRequested")).alias("requested"),
        F.max((F.col("_type") == "renewalFailed") & F.col("_text").contains("no billing info")).alias("no_billing"),
        F.max((F.col("_type") == "renewalFailed") & ~F.coalesce(F.col("_text").contains("no billing info"),
                                                                 F.lit(False))).alias("auth_failed"),
    )
    active = with_event_before(down.select("activity_id", "user_id", "downgraded_at"), logs, "user_id",
                               "downgraded_at", "start", look, "_engaged").where("_engaged").select("activity_id")
    first_paid = distinct_changes(history).where(is_paid("subscription", "payment")).groupBy("user_id").agg(
        F.min("changed_at").alias("first_paid_at"))
    f = (flags.join(active.withColumn("engaged", F.lit(True)), "activity_id", "left")
         .join(first_paid, "user_id", "left"))
    early = F.coalesce(F.datediff("downgraded_at", "first_paid_at").between(0, early_days), F.lit(False))
    fraud = F.coalesce(F.col("fraud_event"), F.lit(False)) | F.coalesce(F.col("text").contains("fraud"), F.lit(False))
    tx = F.coalesce(F.col("text"), F.lit(""))
    cause = (
        F.when(F.coalesce("token", F.lit(False)), F.lit(BILLING_LADDER[0]))
        .when(F.col("engaged").isNull(), F.lit(BILLING_LADDER[1]))
        .when(fraud & early, F.lit(BILLING_LADDER[2]))
        .when(F.coalesce("requested", F.lit(False)) | tx.contains("request"), F.lit(BILLING_LADDER[3]))
        .when(F.coalesce("no_billing", F.lit(False)), F.lit(BILLING_LADDER[4]))
        .when(F.coalesce("auth_failed", F.lit(False)) | tx.contains("declined") | tx.contains("expired"),
              F.lit(BILLING_LADDER[5]))
        .otherwise(F.lit(BILLING_LADDER[6]))
    )
    return f.select("activity_id", "user_id", "downgraded_at", cause.alias("cause"))


def run_billing_failure_ladder(spark: SparkSession, root: str) -> DataFrame:
    return billing_failure_ladder(load(spark, root, "user_activities"), load(spark, root, "account_history"),
                                  load(spark, root, "workout_logs"))


def recent_billing_causes(ladder: DataFrame) -> DataFrame:
    """Each member's latest billing downgrade cause and the one before it (null when there is none).

    Latest by (downgraded_at, activity_id).  Two aggregates - the latest, then the
    latest before it - so a member with many downgrades is reduced before any
    shuffle.  Output: user_id, last_downgraded_at, last_cause, previous_downgraded_at,
    previous_cause.
    """
    k = ladder.select("user_id", F.struct("downgraded_at", "activity_id", "cause").alias("k"))
    last = k.groupBy("user_id").agg(F.max("k").alias("last"))
    prev = k.join(last, "user_id").where(F.struct(F.col("k.downgraded_at"), F.col("k.activity_id"))
                                         < F.struct(F.col("last.downgraded_at"), F.col("last.activity_id"))).groupBy(
        "user_id").agg(F.max("k").alias("prev"))
    return last.join(prev, "user_id", "left").select(
        "user_id", F.col("last.downgraded_at").alias("last_downgraded_at"), F.col("last.cause").alias("last_cause"),
        F.col("prev.downgraded_at").alias("previous_downgraded_at"), F.col("prev.cause").alias("previous_cause"))


def run_recent_billing_causes(spark: SparkSession, root: str) -> DataFrame:
    return recent_billing_causes(run_billing_failure_ladder(spark, root))


def recent_churn_transitions(history: DataFrame, as_of=D.AS_OF, days: int = 30) -> DataFrame:
    """Members whose latest change up to ``as_of`` moved them to the free plan from another plan, in the last ``days``.

    The latest change is taken in change order (ties settled by state) among changes
    before the end of ``as_of``; its Denver day must fall after ``as_of - days``.
    Output: user_id, churned_at, old_subscription, old_payment, new_payment.
    """
    as_of = as_date(as_of)
    nb = with_neighbours(distinct_changes(history.where(F.col("changed_at") < day_end(lit_date(as_of)))))
    latest = nb.where(F.col("next_changed_at").isNull())
    keep = ((F.col("subscription") == "free") & F.col("prev_subscription").isNotNull()
            & (F.col("prev_subscription") != "free")
            & (local_date("changed_at") > lit_date(as_of - dt.timedelta(days=days))))
    return latest.where(keep).select("user_id", F.col("changed_at").alias("churned_at"),
                                     F.col("prev_subscription").alias("old_subscription"),
                                     F.col("prev_payment").alias("old_payment"), F.col("payment").alias("new_payment"))


def run_recent_churn_transitions(spark: SparkSession, root: str) -> DataFrame:
    return recent_churn_transitions(load(spark, root, "account_history"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_DENVER_DAY = "CAST((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Denver' AS DATE)"
_PAID = "({s} <> 'free' AND {p} IN ('monthly', 'yearly', 'two-year'))"
_FREE = "(coalesce({s} = 'free', false) OR coalesce({p} = 'none', false))"

_NEIGHBOURS_SQL = """
ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp, lead(changed_at) OVER w AS next_at
  FROM ch WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
)
"""


def _churns_sql(start, end) -> str:
    lo = f"AND {_DENVER_DAY.format(c='changed_at')} >= DATE '{start}'" if start else ""
    return f"""
{_NEIGHBOURS_SQL},
churn AS (
  SELECT user_id, changed_at AS churned_at, ps AS prev_subscription, pp AS prev_payment, next_at IS NULL AS still_churned
  FROM nb
  WHERE {_FREE.format(s='s', p='p')} AND coalesce({_PAID.format(s='ps', p='pp')}, false)
    {lo} AND {_DENVER_DAY.format(c='changed_at')} <= DATE '{end}'
    AND user_id NOT IN (SELECT user_id FROM members WHERE is_secondary = 1)
)
"""


CHURN_EVENTS_SQL = f"WITH {_churns_sql(D.RANGE_START, D.RANGE_END)} SELECT * FROM churn"


def _reasons_sql(start, end) -> str:
    return f"""
{_churns_sql(start, end)},
ev AS (
  SELECT c.user_id, c.churned_at, a.type, a.readable
  FROM churn c LEFT JOIN user_activities a
    ON a.user_id = c.user_id AND a.type IN {REASON_EVENT_TYPES}
   AND a.created BETWEEN c.churned_at - INTERVAL 13 DAY AND c.churned_at + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY c.user_id, c.churned_at
                             ORDER BY a.created DESC NULLS LAST, a.activity_id DESC NULLS LAST) = 1
),
reasons AS (
  SELECT user_id, churned_at,
    CASE WHEN type = 'autoDowngrade' THEN
           CASE WHEN lower(readable) LIKE '%request%' THEN 'VOL' WHEN lower(readable) LIKE '%expire%' THEN 'INV'
                WHEN lower(readable) LIKE '%promo%' THEN 'PROMO' WHEN lower(readable) LIKE '%fraud%' THEN 'FRAUD'
                ELSE 'OTHER' END
         WHEN type IN {VOLUNTARY_EVENT_TYPES} THEN 'VOL'
         ELSE 'INV' END AS reason,
    type AS activity_type
  FROM ev
)
"""


CHURN_REASONS_SQL = f"WITH {_reasons_sql(D.RANGE_START, D.RANGE_END)} SELECT * FROM reasons"

CHURN_RECONCILIATION_SQL = f"""
WITH {_reasons_sql(None, D.AS_OF)},
r AS (
  SELECT *, CASE WHEN d <= 90 THEN '0-90' WHEN d <= 180 THEN '91-180' WHEN d <= 360 THEN '181-360' ELSE '360+' END AS recency
  FROM (SELECT *, DATE '{D.AS_OF}' - {_DENVER_DAY.format(c='churned_at')} AS d FROM reasons)
)
SELECT reason, recency, count(*) AS churns, count(DISTINCT user_id) AS users FROM r GROUP BY ALL
UNION ALL
SELECT 'ALL', recency, count(*), count(DISTINCT user_id) FROM r GROUP BY ALL
"""

CURRENT_CHURNED_CONTACTS_SQL = f"""
WITH {_NEIGHBOURS_SQL},
last AS (
  SELECT * FROM nb WHERE next_at IS NULL AND {_FREE.format(s='s', p='p')} AND coalesce({_PAID.format(s='ps', p='pp')}, false)
    AND {_DENVER_DAY.format(c='changed_at')} BETWEEN DATE '{D.RANGE_START}' AND DATE '{D.RANGE_END}'
),
j AS (
  SELECT lower(trim(m.email)) AS email, l.user_id, m.first_name, m.last_name, l.changed_at AS churned_at,
         l.ps AS prev_subscription, l.pp AS prev_payment
  FROM last l JOIN members m USING (user_id)
  WHERE m.is_secondary <> 1 AND m.email IS NOT NULL AND NOT lower(trim(m.email)) LIKE '%@{D.STAFF_DOMAIN}'
)
SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY email ORDER BY user_id) = 1
"""

RENEWAL_FAILURE_ATTEMPTS_SQL = """
WITH rf AS (SELECT * FROM user_activities WHERE type = 'renewalFailed'),
u AS (SELECT user_id, count(*) AS failures_total, max(created) AS last_failed_at FROM rf GROUP BY 1)
SELECT activity_id, rf.user_id, created,
  CASE WHEN regexp_matches(readable, 'Renewal attempt [0-9]+') AND contains(readable, ': ')
       THEN CAST(regexp_extract(readable, 'Renewal attempt ([0-9]+)', 1) AS INTEGER) END AS attempt,
  CASE WHEN regexp_matches(readable, 'Renewal attempt [0-9]+') AND contains(readable, ': ')
       THEN trim(substr(readable, instr(readable, ': ') + 2)) END AS cause,
  failures_total, last_failed_at
FROM rf JOIN u USING (user_id)
"""

DOWNGRADE_REASON_TOKENS_SQL = """
WITH dr AS (
  SELECT activity_id, created, split_part(readable, '"', 2) AS reason FROM user_activities
  WHERE type = 'downgradeRequested' AND len(string_split(readable, '"')) >= 3
),
t AS (SELECT activity_id, created, unnest(string_split(reason, ' ')) AS token FROM dr)
SELECT token, count(*) AS uses, count(DISTINCT activity_id) AS requests, min(created) AS first_used
FROM t WHERE token <> '' GROUP BY 1
"""

PAID_NOT_EXPIRING_SQL = f"""
WITH ch AS (
  SELECT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p, max(expiration_date_set_to) AS e
  FROM account_history GROUP BY ALL
),
latest AS (
  SELECT * FROM ch WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST, p DESC NULLS LAST) = 1
),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp FROM ch
  WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
),
rc AS (
  SELECT DISTINCT user_id FROM nb WHERE {_FREE.format(s='s', p='p')} AND coalesce({_PAID.format(s='ps', p='pp')}, false)
    AND CAST(changed_at AS DATE) BETWEEN DATE '{D.AS_OF}' - INTERVAL 90 DAY AND DATE '{D.AS_OF}'
)
SELECT user_id, e AS expiration_date,
  coalesce(CAST(e AS DATE) BETWEEN DATE '{D.AS_OF}' AND DATE '{D.AS_OF}' + INTERVAL 90 DAY, false) AS expires_within_90
FROM latest
WHERE {_PAID.format(s='s', p='p')}
  AND user_id NOT IN (SELECT user_id FROM rc)
  AND user_id NOT IN (SELECT user_id FROM members
                      WHERE CAST(created AS DATE) BETWEEN DATE '{D.AS_OF}' - INTERVAL 90 DAY AND DATE '{D.AS_OF}')
"""

ONBOARDING_WEEK_SQL = f"""
WITH ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
  WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
latest AS (
  SELECT * FROM ch
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST, p DESC NULLS LAST) = 1
),
fp AS (SELECT user_id, min(changed_at) AS first_paid FROM ch WHERE {_PAID.format(s='s', p='p')} GROUP BY 1),
m AS (SELECT user_id, DATE '{D.AS_OF}' - CAST(created AS DATE) AS days FROM members)
SELECT m.user_id, CAST(days // 7 + 1 AS INTEGER) AS onboarding_week,
       coalesce({_FREE.format(s='l.s', p='l.p')} AND fp.first_paid <= l.changed_at, false) AS churned
FROM m LEFT JOIN latest l USING (user_id) LEFT JOIN fp USING (user_id)
WHERE days >= 0 AND days < 56
"""

NEVER_PAID_TRIALS_SQL = f"""
WITH ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
),
nb AS (
  SELECT *, lead(changed_at) OVER w AS next_at, lead(s) OVER w AS ns, lead(p) OVER w AS np
  FROM ch WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
),
trial AS (
  SELECT * FROM nb WHERE coalesce(p <> 'none', false) AND next_at IS NOT NULL AND {_FREE.format(s='ns', p='np')}
    AND EXISTS (SELECT 1 FROM user_activities a WHERE a.user_id = nb.user_id
                AND a.type IN ('registration', 'trialActivated')
                AND a.created BETWEEN nb.changed_at - INTERVAL 30 SECOND AND nb.changed_at + INTERVAL 30 SECOND)
),
buyers AS (
  SELECT DISTINCT o.user_id FROM (SELECT user_id, unnest(skus) AS sku FROM purchases
                                  WHERE order_complete AND user_id IS NOT NULL) o
  JOIN products pr ON pr.sku_id = o.sku WHERE pr.category = 'membership' AND pr.trial_membership = 0
)
SELECT user_id, changed_at AS trial_at, next_at AS ended_at FROM trial
WHERE user_id NOT IN (SELECT user_id FROM buyers)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at, s NULLS FIRST, p NULLS FIRST) = 1
"""

RECENT_CHURN_TRANSITIONS_SQL = f"""
WITH ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
  WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp, lead(changed_at) OVER w AS next_at
  FROM ch WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
)
SELECT user_id, changed_at AS churned_at, ps AS old_subscription, pp AS old_payment, p AS new_payment
FROM nb
WHERE next_at IS NULL AND s = 'free' AND ps IS NOT NULL AND ps <> 'free'
  AND {_DENVER_DAY.format(c='changed_at')} > DATE '{D.AS_OF}' - INTERVAL 30 DAY
"""
