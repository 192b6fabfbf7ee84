"""Member segments, samples, survey statistics and per-member feature tables."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import billing_channel, clean_country, is_free, is_paid, membership_type
from tidemark.functions.time import as_date, day_end, lit_date
from tidemark.operators.changes import distinct_changes, latest_before, with_neighbours
from tidemark.plans import defaults as D
from tidemark.plans.engagement import resolved_country, unique_logs
from tidemark.plans.surveys import without_double_submissions
from tidemark.sources.tables import load

AGE_BUCKETS = (("<25", None, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64),
               ("65+", 65, None))


def age_bucket(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("UNKNOWN"))
    for label, lo, hi in AGE_BUCKETS:
        cond = age <= hi if lo is None else (age >= lo if hi is None else age.between(lo, hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def member_profile(members: DataFrame, as_of=D.AS_OF, staff_domain: str = D.STAFF_DOMAIN) -> DataFrame:
    """Age and tenure by calendar years, their buckets, resolved country and market, staff flag."""
    age = F.when(F.col("birthday") >= F.lit(dt.date(1910, 1, 1)),
                 F.year(lit_date(as_of)) - F.year("birthday")).cast("int")
    country = resolved_country()
    market = (F.when(country.isNull(), F.lit("UNKNOWN")).when(country == "US", F.lit("DOMESTIC"))
              .otherwise(F.lit("FOREIGN")))
    email = F.lower(F.trim("email"))
    return members.select(
        "user_id", age.alias("age"), age_bucket(age).alias("age_bucket"),
        (F.year(lit_date(as_of)) - F.year("created")).cast("int").alias("tenure_years"),
        country.alias("country"), market.alias("market"), email.alias("email_norm"),
        F.coalesce(email.endswith("@" + staff_domain.lower()), F.lit(False)).alias("is_staff"))


def run_member_profile(spark: SparkSession, root: str) -> DataFrame:
    return member_profile(load(spark, root, "members"))


def draw_key(seed) -> Column:
    """Repeatable pseudo-random order key: md5 of the seed, ':' and the user id (hex)."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("user_id")))


def random_user_sample(members: DataFrame, n: int = 100, seed: int = 42, member_filter: Column | None = None) -> DataFrame:
    """``n`` members drawn in md5(seed:user_id) order; a distributed top-n, not a full sort."""
    m = members if member_filter is None else members.where(member_filter)
    top = m.select("user_id", draw_key(seed).alias("_k")).orderBy("_k", "user_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("_k", "user_id")).cast("int").alias("draw_rank"), "user_id")


def run_random_user_sample(spark: SparkSession, root: str) -> DataFrame:
    return random_user_sample(load(spark, root, "members"))


DEFAULT_QUOTAS = {"<25": 20, "25-34": 20, "35-44": 20, "45-54": 20, "55-64": 20, "65+": 20, "UNKNOWN": 20}


def stratified_user_sample(members: DataFrame, quotas: Mapping[str, int] = DEFAULT_QUOTAS, seed: int = 42,
                           as_of=D.AS_OF) -> DataFrame:
    """Members drawn per age-bucket stratum up to its quota, in md5(seed:user_id) order.

    The row-number filter uses the largest quota as a literal bound first, which
    lets the optimizer cut each stratum to that many rows per task before the
    shuffle (a window group limit), so a large stratum never lands whole in one
    task; the exact per-stratum quota is applied after.
    """
    spark = members.sparkSession
    prof = member_profile(members, as_of).select("user_id", F.col("age_bucket").alias("stratum"))
    q = spark.createDataFrame(list(quotas.items()), "stratum string, _quota int")
    w = Window.partitionBy("stratum").orderBy("_k", "user_id")
    top = max(quotas.values()) if quotas else 0
    ranked = prof.withColumn("_k", draw_key(seed)).withColumn("draw_rank", F.row_number().over(w)).where(
        F.col("draw_rank") <= top)
    return ranked.join(q, "stratum").where(F.col("draw_rank") <= F.col("_quota")).select(
        "stratum", F.col("draw_rank").cast("int"), "user_id")


def run_stratified_user_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_user_sample(load(spark, root, "members"))


def survey_rating_stats(responses: DataFrame, duplicate_window_s: int = 60) -> DataFrame:
    """Mean rating per survey type with NPS shares; double submissions counted once."""
    r = without_double_submissions(responses.where(F.col("rating").isNotNull()), duplicate_window_s)
    nps_type = F.col("survey_type").isin("NPS", "Exit")
    g = r.groupBy("survey_type").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") >= 9, 1)).alias("_p"),
        F.count(F.when(F.col("rating").between(7, 8), 1)).alias("_pa"),
        F.count(F.when(F.col("rating") <= 6, 1)).alias("_d"))
    return g.select("survey_type", "responses", "mean_rating",
                    F.when(nps_type, F.col("_p")).alias("promoters"), F.when(nps_type, F.col("_pa")).alias("passives"),
                    F.when(nps_type, F.col("_d")).alias("detractors"),
                    F.when(nps_type, 100.0 * (F.col("_p") - F.col("_d")) / F.col("responses")).alias("nps"))


def run_survey_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return survey_rating_stats(load(spark, root, "survey_responses"))


def low_score_responses(responses: DataFrame) -> DataFrame:
    """The low-score subset of NPS/Exit responses tagged DETRACTOR (0-6) or PASSIVE (7-8); double submissions once."""
    r = without_double_submissions(responses.where(F.col("survey_type").isin("NPS", "Exit") & (F.col("rating") <= 8)))
    tag = F.when(F.col("rating") <= 6, F.lit("DETRACTOR")).otherwise(F.lit("PASSIVE"))
    return r.select("response_id", "user_id", "survey_type", "rating", tag.alias("tag"), "remarks")


def run_low_score_responses(spark: SparkSession, root: str) -> DataFrame:
    return low_score_responses(load(spark, root, "survey_responses"))


def survey_target_list(members: DataFrame, history: DataFrame, logs: DataFrame, activities: DataFrame,
                       as_of=D.AS_OF, expiring_days: int = 30, churned_days: int = 90, quiet_days: int = 30,
                       staff_domain: str = D.STAFF_DOMAIN) -> DataFrame:
    """Survey recipients: expiring or recently churned members with no recent activity.

    EXPIRING: latest state at ``as_of`` is paid and expires within
    ``expiring_days``.  CHURNED: latest change is a paid-to-free churn within the
    last ``churned_days``.  Both need zero workouts in the last ``quiet_days`` and a
    usable, non-staff e-mail.  Contact fields are cleaned; ever_paid, ever_trial
    and ever_extended come from the full history.
    """
    as_of = as_date(as_of)
    ch = distinct_changes(history).where(F.col("changed_at") < day_end(lit_date(as_of)))
    nb = with_neighbours(ch).where(F.col("next_changed_at").isNull())
    exp = F.to_date("expiration_date")
    expiring = nb.where(is_paid("subscription", "payment") & (exp > lit_date(as_of))
                        & (exp <= lit_date(as_of + dt.timedelta(days=expiring_days))))
    churned = nb.where(is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
                       & (F.to_date("changed_at") > lit_date(as_of - dt.timedelta(days=churned_days))))
    targets = expiring.select("user_id", F.lit("EXPIRING").alias("segment")).unionByName(
        churned.select("user_id", F.lit("CHURNED").alias("segment")))
    quiet_from = lit_date(as_of - dt.timedelta(days=quiet_days))
    # Distinct members first: partial aggregation turns a busy account into one row per task.
    active = logs.where((F.to_date("start") > quiet_from) & (F.to_date("start") <= lit_date(as_of))).select(
        "user_id").distinct()
    targets = targets.join(active, "user_id", "left_anti")
    paid_ever = ch.where(is_paid("subscription", "payment")).select("user_id").distinct().withColumn("ever_paid", F.lit(True))
    flags = activities.groupBy("user_id").agg(
        F.max(F.col("type") == "trialActivated").alias("ever_trial"),
        F.max(F.col("type").isin("extension", "HundredWorkoutsExtension")).alias("ever_extended"))
    email = F.lower(F.trim("email"))
    m = members.select("user_id", email.alias("email"), F.initcap(F.trim("first_name")).alias("first_name"),
                       F.initcap(F.trim("last_name")).alias("last_name"), resolved_country().alias("country")).where(
        F.col("email").isNotNull() & (F.col("email") != "") & ~F.col("email").endswith("@" + staff_domain.lower()))
    out = targets.join(m, "user_id").join(paid_ever, "user_id", "left").join(flags, "user_id", "left")
    return out.select("user_id", "segment", "email", "first_name", "last_name", "country",
                      F.coalesce("ever_paid", F.lit(False)).alias("ever_paid"),
                      F.coalesce("ever_trial", F.lit(False)).alias("ever_trial"),
                      F.coalesce("ever_extended", F.lit(False)).alias("ever_extended"))


def run_survey_target_list(spark: SparkSession, root: str) -> DataFrame:
    return survey_target_list(load(spark, root, "members"), load(spark, root, "account_history"),
                              load(spark, root, "workout_logs"), load(spark, root, "user_activities"))


def payment_processor() -> Column:
    """Processor from stored billing fields: app stores by source, card customer, or none."""
    app = F.col("app_billing_token").isNotNull()
    return (F.when(app & (F.col("account_source") == "app-ios"), F.lit("APPLE"))
            .when(app & (F.col("account_source") == "app-android"), F.lit("GOOGLE"))
            .when(app & (F.col("account_source") == "amazon"), F.lit("AMAZON"))
            .when(app, F.lit("APP STORE"))
            .when(F.col("payment_customer_ref").isNotNull(), F.lit("CARD"))
            .otherwise(F.lit("NONE")))


def user_360_table(members: DataFrame, history: DataFrame, purchases: DataFrame, logs: DataFrame,
                   as_of=D.AS_OF, churn_days: int = 90) -> DataFrame:
    """One profile row per member: dependents, seniority, tenure, processor, churn flags, workout and order totals."""
    as_of = as_date(as_of)
    deps = members.where(F.col("primary_user_id").isNotNull()).groupBy(F.col("primary_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("dependents"))
    prof = member_profile(members, as_of).select("user_id", "age", "tenure_years", "country", "market")
    ch = distinct_changes(history).where(F.col("changed_at") < day_end(lit_date(as_of)))
    latest = latest_before(ch, day_end(lit_date(as_of))).select(
        "user_id", membership_type("subscription", "payment").alias("membership_type"),
        is_paid("subscription", "payment").alias("is_paying"))
    nb = with_neighbours(ch)
    churns = nb.where(is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")).groupBy(
        "user_id").agg(F.count(F.lit(1)).alias("churns_total"), F.max("changed_at").alias("_last_churn"))
    wl = unique_logs(logs.where(F.col("start") < day_end(lit_date(as_of)))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workouts_total"),
        (F.coalesce(F.sum(F.when(F.col("duration") > 0, F.col("duration"))), F.lit(0)) / 60000.0).alias("minutes_total"),
        F.max("start").alias("last_workout_at"))
    od = purchases.where(F.col("order_complete") & (F.to_date("order_date") <= lit_date(as_of))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_total"), F.coalesce(F.sum("usd_total"), F.lit(0.0)).alias("usd_total"))
    base = members.select("user_id", "is_secondary", "account_source", "app_billing_token", "payment_customer_ref")
    j = (base.join(prof, "user_id").join(deps, "user_id", "left").join(latest, "user_id", "left")
         .join(churns, "user_id", "left").join(wl, "user_id", "left").join(od, "user_id", "left"))
    recent = F.coalesce(F.to_date("_last_churn") > lit_date(as_of - dt.timedelta(days=churn_days)), F.lit(False))
    return j.select(
        "user_id", (F.col("is_secondary") == 1).alias("is_secondary"),
        F.coalesce("dependents", F.lit(0)).alias("dependents"), "age",
        F.coalesce(F.col("age") >= 65, F.lit(False)).alias("is_senior"), "tenure_years", "country", "market",
        payment_processor().alias("payment_processor"), F.coalesce("membership_type", F.lit("NONE")).alias("membership_type"),
        F.coalesce("is_paying", F.lit(False)).alias("is_paying"), F.coalesce("churns_total", F.lit(0)).alias("churns_total"),
        recent.alias("on_recent_churn_list"), F.coalesce("workouts_total", F.lit(0)).alias("workouts_total"),
        F.coalesce("minutes_total", F.lit(0.0)).alias("minutes_total"), "last_workout_at",
        F.coalesce("orders_total", F.lit(0)).alias("orders_total"), F.coalesce("usd_total", F.lit(0.0)).alias("usd_total"))


def run_user_360_table(spark: SparkSession, root: str) -> DataFrame:
    return user_360_table(load(spark, root, "members"), load(spark, root, "account_history"),
                          load(spark, root, "purchases"), load(spark, root, "workout_logs"))


def recent_buyers(purchases: DataFrame, as_of=D.AS_OF, days: int = 30) -> DataFrame:
    """Members with a completed order in the ``days`` UTC days up to ``as_of``: a campaign base built from orders."""
    as_of = as_date(as_of)
    d = F.to_date("order_date")
    return purchases.where(F.col("order_complete") & F.col("user_id").isNotNull()
                           & (d > lit_date(as_of - dt.timedelta(days=days))) & (d <= lit_date(as_of))).select(
        "user_id").distinct()


def marketing_segments(base: DataFrame, members: DataFrame, purchases: DataFrame, history: DataFrame,
                       activities: DataFrame, as_of=D.AS_OF, promo_code: str = "EMBED30", trial_days: int = 30,
                       churn_days: int = 30) -> DataFrame:
    """Campaign segment of each member of ``base``, first matching rung wins, with churn and billing flags.

    Rungs: the promo code itself when the member redeemed it (completed order,
    code compared upper-cased and trimmed); ``Activate Trial`` when their first
    trial activation lies in the ``trial_days`` up to ``as_of`` and no paid change
    followed it; ``Paid`` when their plan is not free; else ``Other``.  ``churned``:
    a paid-to-free change on a UTC day in the ``churn_days`` up to ``as_of``.
    ``has_billing``: a usable card at the end of the month of ``as_of``.
    Output: user_id, segment, churned, has_billing, subscription_type, payment_type.
    """
    from tidemark.plans.orders import valid_billing_flag

    as_of = as_date(as_of)
    cut = day_end(lit_date(as_of))
    code = promo_code.strip().upper()
    ids = base.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    promo = purchases.where(F.col("order_complete") & (F.upper(F.trim("promo_code")) == code)
                            & (F.col("order_date") < cut)).select("user_id").distinct().withColumn("_promo", F.lit(True))
    trial = activities.where((F.col("type") == "trialActivated") & (F.col("created") < cut)).groupBy("user_id").agg(
        F.min("created").alias("_trial_at"))
    ch = distinct_changes(history.where(F.col("changed_at") < cut))
    converted = ch.where(is_paid("subscription", "payment")).join(trial, "user_id").where(
        F.col("changed_at") > F.col("_trial_at")).select("user_id").distinct().withColumn("_converted", F.lit(True))
    d = F.to_date("changed_at")
    churned = with_neighbours(ch).where(
        is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")
        & (d > lit_date(as_of - dt.timedelta(days=churn_days)))).select("user_id").distinct().withColumn(
        "_churned", F.lit(True))
    month_end = dt.date(as_of.year, as_of.month, calendar.monthrange(as_of.year, as_of.month)[1])
    billing = valid_billing_flag(members, month_end)
    m = members.select("user_id", "subscription_type", "payment_type")
    j = (ids.join(m, "user_id", "left").join(promo, "user_id", "left").join(trial, "user_id", "left")
         .join(converted, "user_id", "left").join(churned, "user_id", "left").join(billing, "user_id", "left"))
    activating = (F.to_date("_trial_at") > lit_date(as_of - dt.timedelta(days=trial_days))) & F.col("_converted").isNull()
    segment = (F.when(F.col("_promo"), F.lit(code)).when(F.coalesce(activating, F.lit(False)), F.lit("Activate Trial"))
               .when(F.coalesce(F.lower(F.trim("subscription_type")) != "free", F.lit(False)), F.lit("Paid"))
               .otherwise(F.lit("Other")))
    return j.select("user_id", segment.alias("segment"), F.coalesce("_churned", F.lit(False)).alias("churned"),
                    F.coalesce("valid_billing", F.lit(False)).alias("has_billing"), "subscription_type", "payment_type")


def run_marketing_segments(spark: SparkSession, root: str) -> DataFrame:
    purchases = load(spark, root, "purchases")
    return marketing_segments(recent_buyers(purchases), load(spark, root, "members"), purchases,
                              load(spark, root, "account_history"), load(spark, root, "user_activities"))


def segment_equipment_counts(segments: DataFrame, logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """Members per campaign segment, plan and the equipment type they used last (``none`` without a console workout).

    ``segments`` is the output of :func:`marketing_segments`.  Logs are reduced to one
    latest console per member before the join.  Output: segment, subscription_type, payment_type, equipment_type, members.
    """
    from tidemark.plans.engagement import most_recent_equipment

    last = most_recent_equipment(logs, consoles).select("user_id", "equipment_type")
    j = segments.join(last, "user_id", "left")
    return j.groupBy("segment", "subscription_type", "payment_type",
                     F.coalesce("equipment_type", F.lit("none")).alias("equipment_type")).agg(
        F.count(F.lit(1)).alias("members"))


def run_segment_equipment_counts(spark: SparkSession, root: str) -> DataFrame:
    return segment_equipment_counts(run_marketing_segments(spark, root), load(spark, root, "workout_logs"),
                                    load(spark, root, "consoles"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_COUNTRY_SQL = """CASE WHEN upper(trim(coalesce(personal_country, shipping_country, billing_country))) = 'UNITED STATES'
  THEN 'US' ELSE upper(trim(coalesce(personal_country, shipping_country, billing_country))) END"""
_AGE_SQL = f"CASE WHEN birthday >= DATE '1910-01-01' THEN year(DATE '{D.AS_OF}') - year(birthday) END"
_BUCKET_SQL = f"""CASE WHEN ({_AGE_SQL}) IS NULL THEN 'UNKNOWN' WHEN ({_AGE_SQL}) <= 24 THEN '<25'
  WHEN ({_AGE_SQL}) <= 34 THEN '25-34' WHEN ({_AGE_SQL}) <= 44 THEN '35-44' WHEN ({_AGE_SQL}) <= 54 THEN '45-54'
  WHEN ({_AGE_SQL}) <= 64 THEN '55-64' ELSE '65+' END"""

MEMBER_PROFILE_SQL = f"""
SELECT user_id, CAST({_AGE_SQL} AS INTEGER) AS age, {_BUCKET_SQL} AS age_bucket,
  CAST(year(DATE '{D.AS_OF}') - year(created) AS INTEGER) AS tenure_years, {_COUNTRY_SQL} AS country,
  CASE WHEN ({_COUNTRY_SQL}) IS NULL THEN 'UNKNOWN' WHEN ({_COUNTRY_SQL}) = 'US' THEN 'DOMESTIC' ELSE 'FOREIGN' END AS market,
  lower(trim(email)) AS email_norm, coalesce(lower(trim(email)) LIKE '%@{D.STAFF_DOMAIN}', false) AS is_staff
FROM members
"""

RANDOM_USER_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS INTEGER) AS draw_rank, user_id
FROM members ORDER BY md5('42:' || user_id), user_id LIMIT 100
"""

STRATIFIED_USER_SAMPLE_SQL = f"""
SELECT stratum, draw_rank, user_id FROM (
  SELECT {_BUCKET_SQL} AS stratum, user_id,
         CAST(row_number() OVER (PARTITION BY {_BUCKET_SQL} ORDER BY md5('42:' || user_id), user_id) AS INTEGER)
           AS draw_rank
  FROM members)
WHERE draw_rank <= 20
"""

SURVEY_RATING_STATS_SQL = """
WITH r AS (
  SELECT *, lag(submitted) OVER (PARTITION BY user_id, survey_type, rating, remarks
                                 ORDER BY submitted, response_id) AS prev
  FROM survey_responses WHERE rating IS NOT NULL
),
k AS (SELECT * FROM r WHERE NOT (user_id IS NOT NULL AND prev IS NOT NULL AND submitted - prev <= INTERVAL 60 SECOND))
SELECT survey_type, count(*) AS responses, avg(rating) AS mean_rating,
  CASE WHEN survey_type IN ('NPS', 'Exit') THEN count(*) FILTER (WHERE rating >= 9) END AS promoters,
  CASE WHEN survey_type IN ('NPS', 'Exit') THEN count(*) FILTER (WHERE rating BETWEEN 7 AND 8) END AS passives,
  CASE WHEN survey_type IN ('NPS', 'Exit') THEN count(*) FILTER (WHERE rating <= 6) END AS detractors,
  CASE WHEN survey_type IN ('NPS', 'Exit')
       THEN 100.0 * (count(*) FILTER (WHERE rating >= 9) - count(*) FILTER (WHERE rating <= 6)) / count(*) END AS nps
FROM k GROUP BY survey_type
"""

MARKETING_SEGMENTS_SQL = f"""
WITH base AS (
  SELECT DISTINCT user_id FROM purchases
  WHERE order_complete AND user_id IS NOT NULL
    AND CAST(order_date AS DATE) > DATE '{D.AS_OF}' - INTERVAL 30 DAY AND CAST(order_date AS DATE) <= DATE '{D.AS_OF}'
),
promo AS (
  SELECT DISTINCT user_id FROM purchases
  WHERE order_complete AND upper(trim(promo_code)) = 'EMBED30' AND order_date < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
trial AS (
  SELECT user_id, min(created) AS trial_at FROM user_activities
  WHERE type = 'trialActivated' AND created < DATE '{D.AS_OF}' + INTERVAL 1 DAY GROUP BY 1
),
ch AS (
  SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history
  WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY
),
conv AS (
  SELECT DISTINCT ch.user_id FROM ch JOIN trial USING (user_id)
  WHERE ch.changed_at > trial.trial_at AND coalesce(ch.s <> 'free' AND ch.p IN ('monthly', 'yearly', 'two-year'), false)
),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp FROM ch
  WINDOW w AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, s NULLS FIRST, p NULLS FIRST)
),
churned AS (
  SELECT DISTINCT user_id FROM nb
  WHERE (coalesce(s = 'free', false) OR coalesce(p = 'none', false))
    AND coalesce(ps <> 'free' AND pp IN ('monthly', 'yearly', 'two-year'), false)
    AND CAST(changed_at AS DATE) > DATE '{D.AS_OF}' - INTERVAL 30 DAY
),
bill AS (
  SELECT user_id,
         coalesce(card_type IS NOT NULL AND billing_year IS NOT NULL AND billing_month IS NOT NULL
                  AND (payment_customer_ref IS NOT NULL OR app_billing_token IS NOT NULL)
                  AND try_cast(trim(billing_year) AS INT) BETWEEN 1 AND 9999
                  AND try_cast(trim(billing_month) AS INT) BETWEEN 1 AND 12
                  AND last_day(make_date(try_cast(trim(billing_year) AS INT), try_cast(trim(billing_month) AS INT), 1))
                      >= last_day(DATE '{D.AS_OF}'), false) AS ok
  FROM members
)
SELECT b.user_id,
       CASE WHEN promo.user_id IS NOT NULL THEN 'EMBED30'
            WHEN CAST(trial.trial_at AS DATE) > DATE '{D.AS_OF}' - INTERVAL 30 DAY AND conv.user_id IS NULL
              THEN 'Activate Trial'
            WHEN coalesce(lower(trim(m.subscription_type)) <> 'free', false) THEN 'Paid'
            ELSE 'Other' END AS segment,
       churned.user_id IS NOT NULL AS churned, coalesce(bill.ok, false) AS has_billing,
       m.subscription_type, m.payment_type
FROM base b LEFT JOIN members m USING (user_id) LEFT JOIN promo USING (user_id) LEFT JOIN trial USING (user_id)
LEFT JOIN conv USING (user_id) LEFT JOIN churned USING (user_id) LEFT JOIN bill USING (user_id)
"""

SEGMENT_EQUIPMENT_COUNTS_SQL = f"""
WITH seg AS ({MARKETING_SEGMENTS_SQL}),
last AS (
  SELECT l.user_id, c.equipment_type FROM workout_logs l JOIN consoles c USING (software_number)
  WHERE l.user_id IN (SELECT user_id FROM seg)
  QUALIFY row_number() OVER (PARTITION BY l.user_id
                             ORDER BY l.start DESC NULLS LAST, l.log_id DESC NULLS LAST, l.software_number DESC) = 1
)
SELECT seg.segment, seg.subscription_type, seg.payment_type, coalesce(last.equipment_type, 'none') AS equipment_type,
       count(*) AS members
FROM seg LEFT JOIN last USING (user_id) GROUP BY 1, 2, 3, 4
"""
