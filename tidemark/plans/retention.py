"""Retention and cohorts: anniversary retention, reactivations, waterfalls.

A cohort member joins at their first paid change.  State checks "at the end of
day d" are point lookups into the per-user validity intervals of the change log
(an equi-join on user plus a range condition; intervals of a user are disjoint,
so each lookup matches at most one interval and nothing fans out).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.states import is_free, is_paid
from tidemark.functions.time import as_date, day_end, lit_date
from tidemark.operators.changes import distinct_changes, intervals, state_at, with_neighbours
from tidemark.operators.temporal import first_event_from
from tidemark.plans import defaults as D
from tidemark.sources.tables import load

ANNIVERSARY_DAYS = 395
EXTENDED_ANNIVERSARY_DAYS = 425
BASE_CHECK_DAYS = 30
EXTENSION_TYPES = ("extension", "HundredWorkoutsExtension")
TODAY = dt.date(2021, 7, 1)


def first_paid(changes: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """user_id, first_paid_at (earliest paid change); primaries only when ``members`` is given."""
    fp = changes.where(is_paid("subscription", "payment")).groupBy("user_id").agg(F.min("changed_at").alias("first_paid_at"))
    if members is not None:
        fp = fp.join(members.where(F.col("is_secondary") == 1).select("user_id"), "user_id", "left_anti")
    return fp


def paid_at_day_end(points: DataFrame, day_col: str, iv: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: the state at the end of ``day_col`` is paid (no state = not paid)."""
    p = points.withColumn("_at", day_end(F.col(day_col)))
    s = state_at(p, "_at", iv)
    return s.select(*points.columns, is_paid("state_subscription", "state_payment").alias(name))


def cohort_base(history: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(base, intervals): base users paid 30 days after their cohort date, with cohort_date and cohort_month."""
    ch = distinct_changes(history)
    iv = intervals(ch)
    fp = first_paid(ch, members).select("user_id", "first_paid_at", F.to_date("first_paid_at").alias("cohort_date"))
    fp = fp.withColumn("_check", F.date_add("cohort_date", BASE_CHECK_DAYS))
    base = paid_at_day_end(fp, "_check", iv, "_base").where("_base").select(
        "user_id", "first_paid_at", "cohort_date", F.trunc("cohort_date", "month").alias("cohort_month"))
    return base, iv


def cohort_anniversary_retention(history: DataFrame, members: DataFrame) -> DataFrame:
    """Per cohort month: base users and those still paying on the anniversary reporting day."""
    base, iv = cohort_base(history, members)
    b = base.withColumn("reporting_day", F.date_add("cohort_date", ANNIVERSARY_DAYS))
    r = paid_at_day_end(b, "reporting_day", iv, "retained")
    g = r.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"),
                                      F.count(F.when(F.col("retained"), 1)).alias("retained"))
    return g.select("cohort_month", "cohort_users", "retained", (F.col("retained") / F.col("cohort_users")).alias("rate"))


def run_cohort_anniversary_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_anniversary_retention(load(spark, root, "account_history"), load(spark, root, "members"))


def reactivations_after_anniversary(history: DataFrame, members: DataFrame) -> DataFrame:
    """Lapsed cohort members counted by the month of their first reactivation after the anniversary."""
    base, iv = cohort_base(history, members)
    b = base.withColumn("reporting_day", F.date_add("cohort_date", ANNIVERSARY_DAYS))
    lapsed = paid_at_day_end(b, "reporting_day", iv, "_paid").where(~F.col("_paid"))
    nb = with_neighbours(distinct_changes(history))
    react = nb.where(is_paid("subscription", "payment") & ~is_paid("prev_subscription", "prev_payment")).select(
        "user_id", "changed_at")
    j = lapsed.join(react, (lapsed["user_id"] == react["user_id"])
                    & (react["changed_at"] >= day_end(lapsed["reporting_day"])))
    first = j.groupBy(lapsed["user_id"], "cohort_month").agg(F.min("changed_at").alias("_r"))
    return first.groupBy("cohort_month", F.trunc(F.to_date("_r"), "month").alias("reactivation_month")).agg(
        F.count(F.lit(1)).alias("users"))


def run_reactivations_after_anniversary(spark: SparkSession, root: str) -> DataFrame:
    return reactivations_after_anniversary(load(spark, root, "account_history"), load(spark, root, "members"))


def extension_adjusted_anniversary(history: DataFrame, activities: DataFrame, members: DataFrame) -> DataFrame:
    """Per base user: extension flags, the adjusted reporting day and retention on it."""
    base, iv = cohort_base(history, members)
    ext = activities.where(F.col("type").isin(*EXTENSION_TYPES)).select(
        "user_id", F.to_date("created").alias("_d"), "activity_id")
    j = base.join(ext, (base["user_id"] == ext["user_id"]) & ext["_d"].between(
        base["cohort_date"], F.date_add(base["cohort_date"], ANNIVERSARY_DAYS)), "left")
    g = j.groupBy(base["user_id"], "cohort_date").agg(F.count("activity_id").alias("_n"))
    g = g.select("user_id", "cohort_date", (F.col("_n") >= 1).alias("extended"),
                 (F.col("_n") >= 2).alias("repeat_extender"))
    g = g.withColumn("reporting_day", F.when(F.col("extended"), F.date_add("cohort_date", EXTENDED_ANNIVERSARY_DAYS))
                     .otherwise(F.date_add("cohort_date", ANNIVERSARY_DAYS)))
    return paid_at_day_end(g, "reporting_day", iv, "retained")


def run_extension_adjusted_anniversary(spark: SparkSession, root: str) -> DataFrame:
    return extension_adjusted_anniversary(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                                          load(spark, root, "members"))


def retention_waterfall(history: DataFrame, activities: DataFrame, members: DataFrame, logs: DataFrame,
                        today=TODAY, segments: DataFrame | None = None) -> DataFrame:
    """Long-form waterfall per (cohort month, period month, starting membership type).

    Each cohort member is expanded to the month starts from their cohort month
    up to ``today`` (the cohort x calendar expansion, linear in members); the
    state at each period start is a point lookup and workouts are pre-aggregated
    per (user, month) before they are joined.  ``segments`` (user_id, segment)
    adds a leading ``segment`` key; members without one count as ``none``.
    """
    from tidemark.plans.subscription import classify_changes

    c = classify_changes(history, activities, members)
    first = c.where(is_paid("subscription", "payment")).groupBy("user_id").agg(
        F.min(F.struct("changed_at", "subscription", "payment", "membership_type")).alias("f"))
    coh = first.select("user_id", F.col("f.changed_at").alias("cohort_at"),
                       F.trunc(F.to_date("f.changed_at"), "month").alias("cohort_month"),
                       F.col("f.membership_type").alias("membership_type"))
    keys = ["cohort_month", "period_month", "membership_type"]
    if segments is not None:
        coh = coh.join(segments.select("user_id", "segment"), "user_id", "left").withColumn(
            "segment", F.coalesce("segment", F.lit("none")))
        keys = ["segment", *keys]
    last_period = F.trunc(F.date_sub(lit_date(today), 1), "month")
    per = coh.where(F.col("cohort_month") < lit_date(today)).withColumn(
        "period_month", F.explode(F.sequence("cohort_month", last_period, F.expr("INTERVAL 1 MONTH"))))
    per = per.withColumn("_at", F.greatest(F.col("cohort_at"), F.to_timestamp_ntz(F.col("period_month").cast("string"))))
    st = state_at(per, "_at", intervals(distinct_changes(history)), inclusive=True)
    st = st.withColumn("_ret", F.col("state_subscription").isNotNull() & F.col("state_payment").isNotNull()
                       & ~is_free("state_subscription", "state_payment"))
    wl = logs.select("user_id", "log_id", F.trunc(F.to_date("start"), "month").alias("period_month")).groupBy(
        "user_id", "period_month").agg(F.countDistinct("log_id").alias("_w"))
    j = st.join(wl, ["user_id", "period_month"], "left")
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("_ret"), 1)).alias("retained"),
        F.coalesce(F.sum("_w"), F.lit(0)).alias("workouts"))


def run_retention_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return retention_waterfall(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                               load(spark, root, "members"), load(spark, root, "workout_logs"))


def equipment_groups(logs: DataFrame, consoles: DataFrame) -> DataFrame:
    """user_id, segment: ``multiple`` for members who worked out on two or more equipment types, else ``single``.

    Logs are reduced to distinct (member, equipment type) pairs before counting.
    """
    used = logs.select("user_id", "software_number").join(
        consoles.select("software_number", "equipment_type"), "software_number").select(
        "user_id", "equipment_type").distinct()
    return used.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "user_id", F.when(F.col("_n") >= 2, F.lit("multiple")).otherwise(F.lit("single")).alias("segment"))


def multi_equipment_retention(history: DataFrame, activities: DataFrame, members: DataFrame, logs: DataFrame,
                              consoles: DataFrame, today=TODAY) -> DataFrame:
    """The retention waterfall split by equipment group: multiple types, a single type, or none used."""
    return retention_waterfall(history, activities, members, logs, today, segments=equipment_groups(logs, consoles))


def run_multi_equipment_retention(spark: SparkSession, root: str) -> DataFrame:
    return multi_equipment_retention(load(spark, root, "account_history"), load(spark, root, "user_activities"),
                                     load(spark, root, "members"), load(spark, root, "workout_logs"),
                                     load(spark, root, "consoles"))


MONTH_OFFSETS = tuple(round(30.385 * k) for k in range(1, 14))


def retention_waterfall_wide(history: DataFrame, members: DataFrame, today=TODAY) -> DataFrame:
    """Per joining month: members, and for k = 1..13 those paying ``round(30.385 k)`` days after joining."""
    ch = distinct_changes(history)
    iv = intervals(ch)
    fp = first_paid(ch, members).select("user_id", F.to_date("first_paid_at").alias("joining_day"))
    ks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(off).alias("off")) for k, off in enumerate(MONTH_OFFSETS, 1)])
    pts = fp.select("user_id", "joining_day", F.explode(ks).alias("_k")).select(
        "user_id", "joining_day", F.col("_k.k").alias("k"), F.date_add("joining_day", F.col("_k.off")).alias("_check"))
    pts = pts.where(F.col("_check") <= lit_date(today))
    paid = paid_at_day_end(pts, "_check", iv, "_paid").where("_paid")
    counts = paid.groupBy(F.trunc("joining_day", "month").alias("joining_month")).pivot(
        "k", list(range(1, 14))).agg(F.countDistinct("user_id"))
    m0 = fp.groupBy(F.trunc("joining_day", "month").alias("joining_month")).agg(F.countDistinct("user_id").alias("month_0"))
    out = m0.join(counts, "joining_month", "left")
    return out.select("joining_month", "month_0",
                      *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"month_{k}") for k in range(1, 14)])


def run_retention_waterfall_wide(spark: SparkSession, root: str) -> DataFrame:
    return retention_waterfall_wide(load(spark, root, "account_history"), load(spark, root, "members"))


def reactivations_by_day(history: DataFrame) -> DataFrame:
    """Daily free-to-paid returns of users who paid before, by month of first payment."""
    nb = with_neighbours(distinct_changes(history))
    fp = first_paid(distinct_changes(history))
    r = nb.where(is_paid("subscription", "payment") & is_free("prev_subscription", "prev_payment")).join(fp, "user_id")
    r = r.where(F.col("first_paid_at") < F.col("changed_at"))
    return r.groupBy(F.to_date("changed_at").alias("reactivation_day"),
                     F.trunc(F.to_date("first_paid_at"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("reactivations"), F.countDistinct("user_id").alias("users"))


def run_reactivations_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reactivations_by_day(load(spark, root, "account_history"))


def effective_cohort_date(history: DataFrame, purchases: DataFrame, products: DataFrame, logs: DataFrame,
                          near_days: int = 30) -> DataFrame:
    """Cohort date of each equipment buyer from an ordered rule ladder.

    purchase_at is the buyer's first completed equipment order.  Rules, first
    match wins: FIRST PAID - the first paid change lies within ``near_days`` of the
    purchase; NEXT PAID STATE - the first change after the purchase is paid (its
    date); FIRST ACTIVITY - the first workout on or after the purchase; PURCHASE -
    the purchase date itself.
    """
    eq = products.where(F.col("category") == "equipment").select(F.col("sku_id").alias("sku"))
    buys = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull()).select(
        "user_id", "order_date", F.explode("skus").alias("sku")).join(eq, "sku", "left_semi")
    buyer = buys.groupBy("user_id").agg(F.min("order_date").alias("purchase_at"))
    ch = distinct_changes(history)
    fp = first_paid(ch)
    after = ch.join(buyer, "user_id").where(F.col("changed_at") > F.col("purchase_at")).groupBy("user_id").agg(
        F.min(F.struct("changed_at", "subscription", "payment")).alias("n"))
    act = first_event_from(buyer, logs, ["user_id"], "purchase_at", "start", "first_activity_at")
    j = buyer.join(fp, "user_id", "left").join(after, "user_id", "left").join(act, "user_id", "left")
    near = F.abs(F.datediff(F.to_date("first_paid_at"), F.to_date("purchase_at"))) <= near_days
    next_paid = is_paid("n.subscription", "n.payment")
    rule = (F.when(F.coalesce(near, F.lit(False)), F.lit("FIRST PAID"))
            .when(F.col("n").isNotNull() & next_paid, F.lit("NEXT PAID STATE"))
            .when(F.col("first_activity_at").isNotNull(), F.lit("FIRST ACTIVITY"))
            .otherwise(F.lit("PURCHASE")))
    date = (F.when(rule == "FIRST PAID", F.to_date("first_paid_at"))
            .when(rule == "NEXT PAID STATE", F.to_date("n.changed_at"))
            .when(rule == "FIRST ACTIVITY", F.to_date("first_activity_at"))
            .otherwise(F.to_date("purchase_at")))
    return j.select("user_id", "purchase_at", date.alias("cohort_date"), rule.alias("rule"))


def run_effective_cohort_date(spark: SparkSession, root: str) -> DataFrame:
    return effective_cohort_date(load(spark, root, "account_history"), load(spark, root, "purchases"),
                                 load(spark, root, "products"), load(spark, root, "workout_logs"))


def thirteen_month_report(history: DataFrame, members: DataFrame, subscription: str = "coach-plus",
                          payment: str = "yearly", as_of=D.AS_OF) -> DataFrame:
    """13-month outcome of one membership price point's cohorts, by cohort month.

    Cohort: primaries whose first paid change set ``subscription``/``payment``.
    At the end of the day 13 months after joining a member is RETAINED (paid, no
    paid-to-free change in between), REACTIVATED (paid after such a churn) or LOST.
    Only cohorts whose 13-month day is on or before ``as_of`` are reported.
    """
    ch = distinct_changes(history)
    iv = intervals(ch)
    firsts = ch.where(is_paid("subscription", "payment")).groupBy("user_id").agg(
        F.min(F.struct("changed_at", "subscription", "payment")).alias("f"))
    firsts = firsts.join(members.where(F.col("is_secondary") == 1).select("user_id"), "user_id", "left_anti")
    coh = firsts.where((F.col("f.subscription") == subscription) & (F.col("f.payment") == payment)).select(
        "user_id", F.col("f.changed_at").alias("joined_at"), F.to_date("f.changed_at").alias("joining_day"))
    coh = coh.withColumn("check_day", F.add_months("joining_day", 13)).where(F.col("check_day") <= lit_date(as_of))
    paid = paid_at_day_end(coh, "check_day", iv, "paid_13")
    nb = with_neighbours(ch)
    churn = nb.where(is_free("subscription", "payment") & is_paid("prev_subscription", "prev_payment")).select(
        "user_id", F.col("changed_at").alias("_c"))
    j = paid.join(churn, (paid["user_id"] == churn["user_id"]) & (churn["_c"] > paid["joined_at"])
                  & (churn["_c"] < day_end(paid["check_day"])), "left")
    g = j.groupBy(paid["user_id"], "joining_day", "paid_13").agg(F.count("_c").alias("_churns"))
    outcome = (F.when(F.col("paid_13") & (F.col("_churns") == 0), F.lit("RETAINED"))
               .when(F.col("paid_13"), F.lit("REACTIVATED")).otherwise(F.lit("LOST")))
    g = g.withColumn("outcome", outcome)
    return g.groupBy(F.trunc("joining_day", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.count(F.when(F.col("outcome") == "RETAINED", 1)).alias("retained"),
        F.count(F.when(F.col("outcome") == "REACTIVATED", 1)).alias("reactivated"),
        F.count(F.when(F.col("outcome") == "LOST", 1)).alias("lost"))


def run_thirteen_month_report(spark: SparkSession, root: str) -> DataFrame:
    return thirteen_month_report(load(spark, root, "account_history"), load(spark, root, "members"))


def cohort_size_by_reporting_month(history: DataFrame, members: DataFrame, first_day=dt.date(2019, 6, 1),
                                   today=TODAY) -> DataFrame:
    """Base cohort users counted by the month of their anniversary reporting day (cohort date + 395 days).

    Only reporting days in ``[first_day, today)`` are counted: the report shows how
    many anniversaries fall due in each month, before any retention test.
    """
    base, _ = cohort_base(history, members)
    rep = base.select(F.date_add("cohort_date", ANNIVERSARY_DAYS).alias("reporting_day")).where(
        (F.col("reporting_day") >= lit_date(first_day)) & (F.col("reporting_day") < lit_date(today)))
    return rep.groupBy(F.trunc("reporting_day", "month").alias("reporting_month")).agg(
        F.count(F.lit(1)).alias("cohort_users"))


def run_cohort_size_by_reporting_month(spark: SparkSession, root: str) -> DataFrame:
    return cohort_size_by_reporting_month(load(spark, root, "account_history"), load(spark, root, "members"))


def repeat_extension_users(activities: DataFrame, extension_types=EXTENSION_TYPES) -> DataFrame:
    """Members whose first membership extension was followed by another one.

    The first extension is the earliest by (created, activity_id); the next is the
    earliest after it in that order.  Both are aggregates with partial aggregation,
    so a member with very many events costs one row per task before the shuffle.
    Output: user_id, first_extension_at, next_extension_at, days_between.
    """
    ext = activities.where(F.col("type").isin(*extension_types)).select(
        "user_id", F.struct("created", "activity_id").alias("k"))
    first = ext.groupBy("user_id").agg(F.min("k").alias("first"))
    nxt = ext.join(first, "user_id").where(F.col("k") > F.col("first")).groupBy("user_id", "first").agg(
        F.min("k").alias("next"))
    return nxt.select("user_id", F.col("first.created").alias("first_extension_at"),
                      F.col("next.created").alias("next_extension_at"),
                      F.datediff(F.to_date("next.created"), F.to_date("first.created")).alias("days_between"))


def run_repeat_extension_users(spark: SparkSession, root: str) -> DataFrame:
    return repeat_extension_users(load(spark, root, "user_activities"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_PAID = "({s} <> 'free' AND {p} IN ('monthly', 'yearly', 'two-year'))"
_FREE = "(coalesce({s} = 'free', false) OR coalesce({p} = 'none', false))"


def _state_sql(points: str, at: str, cols: str, inclusive: bool = False) -> str:
    """Latest distinct change per point row: changed_at before (or at) ``at``."""
    op = "<=" if inclusive else "<"
    return f"""(
  SELECT {cols}, ch.s AS st_s, ch.p AS st_p, ch.changed_at AS st_at
  FROM {points} pt LEFT JOIN ch ON ch.user_id = pt.user_id AND ch.changed_at {op} {at}
  QUALIFY row_number() OVER (PARTITION BY {cols.replace('pt.', 'pt.')}
                             ORDER BY ch.changed_at DESC NULLS LAST, ch.s DESC NULLS LAST, ch.p DESC NULLS LAST) = 1
)"""


_BASE_CTE = f"""
ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
fp AS (
  SELECT user_id, min(changed_at) AS first_paid_at, CAST(min(changed_at) AS DATE) AS cohort_date FROM ch
  WHERE {_PAID.format(s='s', p='p')} AND user_id NOT IN (SELECT user_id FROM members WHERE is_secondary = 1)
  GROUP BY 1
),
b30 AS {_state_sql('fp', "pt.cohort_date + INTERVAL 31 DAY", 'pt.user_id, pt.first_paid_at, pt.cohort_date')},
base AS (
  SELECT user_id, first_paid_at, cohort_date, CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month
  FROM b30 WHERE coalesce({_PAID.format(s='st_s', p='st_p')}, false)
)
"""

COHORT_ANNIVERSARY_RETENTION_SQL = f"""
WITH {_BASE_CTE},
rep AS {_state_sql('base', "pt.cohort_date + INTERVAL 396 DAY", 'pt.user_id, pt.cohort_month')}
SELECT cohort_month, count(*) AS cohort_users,
       count(*) FILTER (WHERE coalesce({_PAID.format(s='st_s', p='st_p')}, false)) AS retained,
       count(*) FILTER (WHERE coalesce({_PAID.format(s='st_s', p='st_p')}, false)) / count(*) AS rate
FROM rep GROUP BY 1
"""

REACTIVATIONS_AFTER_ANNIVERSARY_SQL = f"""
WITH {_BASE_CTE},
rep AS {_state_sql('base', "pt.cohort_date + INTERVAL 396 DAY", 'pt.user_id, pt.cohort_month, pt.cohort_date')},
lapsed AS (SELECT * FROM rep WHERE NOT coalesce({_PAID.format(s='st_s', p='st_p')}, false)),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp FROM ch
  WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
),
re AS (SELECT user_id, changed_at FROM nb WHERE {_PAID.format(s='s', p='p')}
       AND NOT coalesce({_PAID.format(s='ps', p='pp')}, false)),
f AS (
  SELECT l.user_id, l.cohort_month, min(re.changed_at) AS r FROM lapsed l
  JOIN re ON re.user_id = l.user_id AND re.changed_at >= l.cohort_date + INTERVAL 396 DAY GROUP BY 1, 2
)
SELECT cohort_month, CAST(date_trunc('month', CAST(r AS DATE)) AS DATE) AS reactivation_month, count(*) AS users
FROM f GROUP BY ALL
"""

EXTENSION_ADJUSTED_ANNIVERSARY_SQL = f"""
WITH {_BASE_CTE},
e AS (
  SELECT b.user_id, b.cohort_date, count(a.activity_id) AS n FROM base b LEFT JOIN user_activities a
    ON a.user_id = b.user_id AND a.type IN {EXTENSION_TYPES}
   AND CAST(a.created AS DATE) BETWEEN b.cohort_date AND b.cohort_date + INTERVAL 395 DAY
  GROUP BY 1, 2
),
r AS (SELECT user_id, cohort_date, n >= 1 AS extended, n >= 2 AS repeat_extender,
             CAST(cohort_date + CASE WHEN n >= 1 THEN INTERVAL 425 DAY ELSE INTERVAL 395 DAY END AS DATE) AS reporting_day
      FROM e),
s AS {_state_sql('r', "pt.reporting_day + INTERVAL 1 DAY",
                 'pt.user_id, pt.cohort_date, pt.extended, pt.repeat_extender, pt.reporting_day')}
SELECT user_id, cohort_date, extended, repeat_extender, reporting_day,
       coalesce({_PAID.format(s='st_s', p='st_p')}, false) AS retained
FROM s
"""

RETENTION_WATERFALL_WIDE_SQL = f"""
WITH ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
fp AS (
  SELECT user_id, CAST(min(changed_at) AS DATE) AS joining_day FROM ch
  WHERE {_PAID.format(s='s', p='p')} AND user_id NOT IN (SELECT user_id FROM members WHERE is_secondary = 1)
  GROUP BY 1
),
ks AS (SELECT unnest(range(1, 14)) AS k, unnest({list(MONTH_OFFSETS)}) AS off),
pts AS (SELECT fp.user_id, fp.joining_day, ks.k, CAST(fp.joining_day + ks.off * INTERVAL 1 DAY AS DATE) AS chk
        FROM fp CROSS JOIN ks WHERE fp.joining_day + ks.off * INTERVAL 1 DAY <= DATE '{TODAY}'),
st AS {_state_sql('pts', "pt.chk + INTERVAL 1 DAY", 'pt.user_id, pt.joining_day, pt.k')},
paid AS (SELECT * FROM st WHERE coalesce({_PAID.format(s='st_s', p='st_p')}, false)),
m0 AS (SELECT CAST(date_trunc('month', joining_day) AS DATE) AS joining_month, count(DISTINCT user_id) AS month_0
       FROM fp GROUP BY 1)
SELECT m0.joining_month, m0.month_0,
  {", ".join(f"(SELECT count(DISTINCT user_id) FROM paid WHERE k = {k} AND date_trunc('month', joining_day) = m0.joining_month) AS month_{k}" for k in range(1, 14))}
FROM m0
"""

REACTIVATIONS_BY_DAY_SQL = f"""
WITH ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
nb AS (
  SELECT *, lag(s) OVER w AS ps, lag(p) OVER w AS pp FROM ch
  WINDOW w AS (PARTITION BY user_id ORDER BY changed_at ASC NULLS FIRST, s ASC NULLS FIRST, p ASC NULLS FIRST)
),
fp AS (SELECT user_id, min(changed_at) AS f FROM ch WHERE {_PAID.format(s='s', p='p')} GROUP BY 1)
SELECT CAST(nb.changed_at AS DATE) AS reactivation_day, CAST(date_trunc('month', CAST(fp.f AS DATE)) AS DATE) AS cohort_month,
       count(*) AS reactivations, count(DISTINCT nb.user_id) AS users
FROM nb JOIN fp USING (user_id)
WHERE {_PAID.format(s='nb.s', p='nb.p')} AND {_FREE.format(s='nb.ps', p='nb.pp')} AND fp.f < nb.changed_at
GROUP BY ALL
"""

def _waterfall_sql(by_equipment: bool = False) -> str:
    seg_cte = """seg AS (
  SELECT user_id, CASE WHEN count(DISTINCT c.equipment_type) >= 2 THEN 'multiple' ELSE 'single' END AS segment
  FROM workout_logs l JOIN consoles c USING (software_number) GROUP BY 1
),
""" if by_equipment else ""
    seg_col = ", coalesce(seg.segment, 'none') AS segment" if by_equipment else ""
    seg_join = " LEFT JOIN seg USING (user_id)" if by_equipment else ""
    seg_key = ", pt.segment" if by_equipment else ""
    seg_out = "st.segment, " if by_equipment else ""
    groups = "1, 2, 3, 4" if by_equipment else "1, 2, 3"
    return f"""
WITH {seg_cte}ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
ev AS (
  SELECT c.user_id, c.changed_at, c.s, c.p FROM ch c
  WHERE {_PAID.format(s='c.s', p='c.p')}
  QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.changed_at, c.s NULLS FIRST, c.p NULLS FIRST) = 1
),
coh AS (
  SELECT e.user_id, e.changed_at AS cohort_at, CAST(date_trunc('month', CAST(e.changed_at AS DATE)) AS DATE) AS cohort_month,
    CASE WHEN coalesce(m.is_secondary = 1, false) THEN 'FREE NONE'
         ELSE CASE e.s WHEN 'coach-plus' THEN 'FAMILY' WHEN 'premium' THEN 'INDIVIDUAL' WHEN 'premium-non-equipment'
                       THEN 'PREMIUM NON-EQ' END ||
              CASE WHEN e.p = 'monthly' THEN ' MONTHLY' ELSE ' YEARLY' END END AS mt0, e.s
  FROM ev e LEFT JOIN members m USING (user_id)
),
coh2 AS (SELECT user_id, cohort_at, cohort_month, coalesce(mt0, 'OTHER') AS membership_type{seg_col}
         FROM coh{seg_join} WHERE cohort_month < DATE '{TODAY}'),
per AS (
  SELECT c.*, CAST(unnest(generate_series(c.cohort_month, CAST(date_trunc('month', DATE '{TODAY}' - INTERVAL 1 DAY) AS DATE),
                                          INTERVAL 1 MONTH)) AS DATE) AS period_month
  FROM coh2 c
),
st AS {_state_sql('per', "greatest(pt.cohort_at, CAST(pt.period_month AS TIMESTAMP))",
                  'pt.user_id, pt.cohort_month, pt.period_month, pt.membership_type' + seg_key, inclusive=True)},
wl AS (SELECT user_id, CAST(date_trunc('month', CAST(start AS DATE)) AS DATE) AS period_month,
              count(DISTINCT log_id) AS w FROM workout_logs GROUP BY 1, 2)
SELECT {seg_out}st.cohort_month, st.period_month, st.membership_type, count(*) AS users,
       count(*) FILTER (WHERE st_s IS NOT NULL AND st_p IS NOT NULL AND NOT {_FREE.format(s='st_s', p='st_p')}) AS retained,
       coalesce(sum(wl.w), 0) AS workouts
FROM st LEFT JOIN wl USING (user_id, period_month)
GROUP BY {groups}
"""


RETENTION_WATERFALL_SQL = _waterfall_sql()

MULTI_EQUIPMENT_RETENTION_SQL = _waterfall_sql(by_equipment=True)

COHORT_SIZE_BY_REPORTING_MONTH_SQL = f"""
WITH {_BASE_CTE},
rep AS (SELECT CAST(cohort_date + INTERVAL 395 DAY AS DATE) AS reporting_day FROM base)
SELECT CAST(date_trunc('month', reporting_day) AS DATE) AS reporting_month, count(*) AS cohort_users
FROM rep WHERE reporting_day >= DATE '2019-06-01' AND reporting_day < DATE '2021-07-01'
GROUP BY 1
"""

REPEAT_EXTENSION_USERS_SQL = """
WITH ext AS (
  SELECT user_id, created, activity_id,
         row_number() OVER (PARTITION BY user_id ORDER BY created, activity_id) AS k
  FROM user_activities WHERE type IN ('extension', 'HundredWorkoutsExtension')
)
SELECT a.user_id, a.created AS first_extension_at, b.created AS next_extension_at,
       datediff('day', CAST(a.created AS DATE), CAST(b.created AS DATE)) AS days_between
FROM ext a JOIN ext b ON a.user_id = b.user_id AND a.k = 1 AND b.k = 2
"""
