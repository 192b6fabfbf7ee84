"""Orders and memberships bought: order records, new vs renewal, conversions,
state around orders, renewal mode, billing flags and promo tracking.

The product catalogue is a small dimension; joins against it are left to the
optimizer, whose broadcast threshold checks its actual size at run time and
falls back to a shuffled join when it is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import billing_channel, clean_country, is_paid
from tidemark.functions.time import as_date, day_end, fiscal_days, lit_date, lit_ts, local_date, local_day_range
from tidemark.operators.changes import distinct_changes, intervals, latest_before, state_at
from tidemark.operators.temporal import tolerance_join
from tidemark.plans import defaults as D
from tidemark.sources.tables import load

MEMBERSHIP_FIELDS = ("account_type", "account_payment_type", "trial_membership", "auto_renewal")


def order_usd() -> Column:
    """US dollars of an order: as converted by the shop, else its total if that is in dollars."""
    return F.coalesce(F.col("usd_total"), F.when(F.upper(F.trim("currency_code")) == "USD", F.col("item_total")))


def order_records(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One normalised row per order: Denver order day, sorted sku list, membership sku facts, USD.

    Skus are exploded and matched to the catalogue, then folded back per order in
    the same aggregation, so the orders table is shuffled once.
    """
    cols = ["order_id", "user_id", "order_date", "order_complete", "promo_code", "currency_code", "usd_total",
            "item_total", "skus"]
    prod = products.select(F.col("sku_id").alias("sku"), "category", *MEMBERSHIP_FIELDS)
    ex = purchases.select(*cols, F.explode_outer(F.array_distinct("skus")).alias("sku")).join(prod, "sku", "left")
    memb = F.when(F.col("category") == "membership", F.struct("sku", *MEMBERSHIP_FIELDS))
    g = ex.groupBy(*cols).agg(F.min(memb).alias("m"))
    skus = F.array_sort(F.array_distinct("skus"))
    currency = F.upper(F.trim("currency_code"))
    return g.select(
        "order_id", "user_id", local_date("order_date").alias("order_day"), skus.alias("skus"),
        F.array_join(skus, ",").alias("sku_list"), F.col("m.sku").alias("membership_sku"),
        F.col("m.account_type").alias("account_type"), F.col("m.account_payment_type").alias("account_payment_type"),
        F.when(F.col("m.sku").isNotNull(), F.col("m.trial_membership") == 1).alias("is_trial"),
        currency.alias("currency"), order_usd().alias("usd"),
        # carried for downstream jobs, dropped by the order_records job
        "order_date", "order_complete", "promo_code", F.col("m.auto_renewal").alias("auto_renewal"),
    )


ORDER_RECORD_COLUMNS = ("order_id", "user_id", "order_day", "skus", "sku_list", "membership_sku", "account_type",
                        "account_payment_type", "is_trial", "currency", "usd")


def run_order_records(spark: SparkSession, root: str) -> DataFrame:
    return order_records(load(spark, root, "purchases"), load(spark, root, "products")).select(*ORDER_RECORD_COLUMNS)


def first_paid_date(history: DataFrame, activities: DataFrame, as_of=D.AS_OF,
                    promo_start=D.PROMO_START, promo_end=D.PROMO_END) -> DataFrame:
    """Membership start per user: first paid change outside the promo window and off the trial day."""
    trial_day = activities.where(F.col("type") == "trialActivated").groupBy("user_id").agg(
        F.to_date(F.min("created")).alias("_trial_day"))
    paid = history.where(is_paid("subscription_set_to", "payment_set_to")).select("user_id", "changed_at")
    paid = paid.where((F.col("changed_at") < lit_ts(promo_start)) | (F.col("changed_at") >= lit_ts(promo_end)))
    paid = paid.join(trial_day, "user_id", "left").where(
        F.col("_trial_day").isNull() | (F.to_date("changed_at") != F.col("_trial_day")))
    first = paid.groupBy("user_id").agg(F.min("changed_at").alias("first_paid_at"))
    return first.where(F.to_date("first_paid_at").between(F.lit(dt.date(2010, 6, 1)), lit_date(as_of)))


def run_first_paid_date(spark: SparkSession, root: str) -> DataFrame:
    return first_paid_date(load(spark, root, "account_history"), load(spark, root, "user_activities"))


def new_vs_renewal_orders(purchases: DataFrame, products: DataFrame, history: DataFrame, activities: DataFrame,
                          as_of=D.AS_OF, promo_start=D.PROMO_START, promo_end=D.PROMO_END) -> DataFrame:
    """Daily membership orders split into New and Renewal against the buyer's first paid date."""
    o = order_records(purchases, products).where(
        F.col("membership_sku").isNotNull() & ~F.col("is_trial") & F.col("order_complete")
        & (F.col("order_day") <= lit_date(as_of)))
    fp = first_paid_date(history, activities, as_of, promo_start, promo_end)
    j = o.join(fp, "user_id", "left")
    kind = F.when(F.datediff("order_day", F.to_date("first_paid_at")) > 0, F.lit("Renewal")).otherwise(F.lit("New"))
    return j.groupBy("order_day", "account_type", "account_payment_type", kind.alias("kind")).agg(
        F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd"))


def run_new_vs_renewal_orders(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_renewal_orders(load(spark, root, "purchases"), load(spark, root, "products"),
                                 load(spark, root, "account_history"), load(spark, root, "user_activities"))


def daily_orders_revenue(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Completed orders, revenue and buyers per UTC day and payment group."""
    src = members.select("user_id", "account_source")
    o = purchases.where(F.col("order_complete")).join(src, "user_id", "left")
    return o.groupBy(F.to_date("order_date").alias("order_day"), billing_channel("account_source").alias("payment_group")).agg(
        F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("usd_total"), F.lit(0.0)).alias("usd"),
        F.countDistinct("user_id").alias("buyers"))


def run_daily_orders_revenue(spark: SparkSession, root: str) -> DataFrame:
    return daily_orders_revenue(load(spark, root, "purchases"), load(spark, root, "members"))


def _membership_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, user_id, order_date, sku_id, product fields) per distinct membership sku of completed orders."""
    prod = products.where(F.col("category") == "membership").select(
        F.col("sku_id"), *MEMBERSHIP_FIELDS)
    lines = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "order_date", F.explode(F.array_distinct("skus")).alias("sku_id"))
    return lines.join(prod, "sku_id")


def trial_conversions(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """First paid membership order after a trial order, counted per Denver day and kind."""
    lines = _membership_lines(purchases, products)
    first_trial = lines.where(F.col("trial_membership") == 1).groupBy("user_id").agg(
        F.min("order_date").alias("_trial_at"))
    paid = lines.where(F.col("trial_membership") == 0).join(first_trial, "user_id").where(
        F.col("order_date") > F.col("_trial_at"))
    conv = paid.groupBy("user_id").agg(
        F.min(F.struct("order_date", "order_id", "sku_id", "account_type", "account_payment_type")).alias("c"))
    return conv.groupBy(
        local_date("c.order_date").alias("conversion_day"), F.col("c.account_type").alias("account_type"),
        F.col("c.account_payment_type").alias("account_payment_type"),
    ).agg(F.countDistinct("user_id").alias("users"))


def run_trial_conversions(spark: SparkSession, root: str) -> DataFrame:
    return trial_conversions(load(spark, root, "purchases"), load(spark, root, "products"))


def membership_before_order(purchases: DataFrame, products: DataFrame, history: DataFrame,
                            gap_s: int = 60) -> DataFrame:
    """Buyer's state more than ``gap_s`` seconds before each membership order, per sku and Denver day."""
    lines = _membership_lines(purchases, products).withColumn(
        "_at", F.col("order_date") - F.expr(f"INTERVAL {int(gap_s)} SECONDS"))
    st = state_at(lines, "_at", intervals(distinct_changes(history)), inclusive=False)
    prior = F.when(F.col("state_changed_at").isNull(), F.lit("NONE")).otherwise(
        F.concat(F.coalesce("state_subscription", F.lit("null")), F.lit("/"),
                 F.coalesce("state_payment", F.lit("null"))))
    return st.groupBy("sku_id", local_date("order_date").alias("order_day"), prior.alias("prior_membership")).agg(
        F.countDistinct("order_id").alias("orders"))


def run_membership_before_order(spark: SparkSession, root: str) -> DataFrame:
    return membership_before_order(load(spark, root, "purchases"), load(spark, root, "products"),
                                   load(spark, root, "account_history"))


def status_at_order(purchases: DataFrame, products: DataFrame, history: DataFrame, window_s: int = 120) -> DataFrame:
    """Trial / Paid / Unknown status of each order from the account change nearest to it."""
    rec = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull())
    trial_lines = _membership_lines(purchases, products).where(F.col("trial_membership") == 1).select(
        "order_id").distinct().withColumn("_has_trial", F.lit(True))
    # Repeated order rows need no step of their own: one row per order is picked at the end.
    o = rec.select("order_id", "user_id", "order_date").join(trial_lines, "order_id", "left")
    ch = distinct_changes(history).select("user_id", F.col("changed_at").alias("_at"),
                                          F.col("subscription").alias("_s"), F.col("payment").alias("_p"))
    j = tolerance_join(o, ch, "user_id", "order_date", "_at", window_s, window_s, how="left")
    dist = F.abs(F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("_at")))
    w = Window.partitionBy("order_id").orderBy(dist.asc_nulls_last(), F.col("_at").asc(),
                                               F.col("_s").desc_nulls_last(), F.col("_p").desc_nulls_last())
    best = j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    near_paid = F.coalesce((F.col("_s") != "free") & (F.col("_p") != "none"), F.lit(False))
    status = (
        F.when(F.coalesce("_has_trial", F.lit(False)) & F.col("_at").isNotNull(), F.lit("Trial"))
        .when(near_paid, F.lit("Paid"))
        .otherwise(F.lit("Unknown"))
    )
    return best.select("order_id", "user_id", "order_date", F.col("_at").alias("near_change_at"), status.alias("status"))


def run_status_at_order(spark: SparkSession, root: str) -> DataFrame:
    return status_at_order(load(spark, root, "purchases"), load(spark, root, "products"),
                           load(spark, root, "account_history"))


def renewal_mode(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """AUTO / MANUAL / UNKNOWN renewal by each user's latest membership order."""
    rec = order_records(purchases, products).where(
        F.col("order_complete") & F.col("user_id").isNotNull() & F.col("membership_sku").isNotNull())
    last = rec.groupBy("user_id").agg(F.max(F.struct("order_date", "order_id", "auto_renewal")).alias("o"))
    mode = (F.when(F.col("o.auto_renewal").isNull(), F.lit("UNKNOWN"))
            .when(F.col("o.auto_renewal"), F.lit("AUTO")).otherwise(F.lit("MANUAL")))
    return last.select("user_id", F.col("o.order_id").alias("last_membership_order_id"), mode.alias("renewal_mode"))


def run_renewal_mode(spark: SparkSession, root: str) -> DataFrame:
    return renewal_mode(load(spark, root, "purchases"), load(spark, root, "products"))


def renewals_without_workouts(history: DataFrame, purchases: DataFrame, products: DataFrame, logs: DataFrame,
                              as_of=D.AS_OF, ahead_days: int = 14, back_days: int = 30) -> DataFrame:
    """Paid auto-renewing members expiring within ``ahead_days`` with no workout in ``back_days``."""
    as_of = as_date(as_of)
    latest = latest_before(distinct_changes(history), day_end(lit_date(as_of))).where(is_paid("subscription", "payment"))
    exp = F.to_date("expiration_date")
    due = latest.where((exp > lit_date(as_of)) & (exp <= lit_date(as_of + dt.timedelta(days=ahead_days))))
    auto = renewal_mode(purchases, products).where(F.col("renewal_mode") == "AUTO").select("user_id")
    # Distinct members first: partial aggregation turns a busy account into one row per task.
    active = logs.where(F.to_date("start").between(lit_date(as_of - dt.timedelta(days=back_days)), lit_date(as_of))
                        ).select("user_id").distinct()
    return due.join(auto, "user_id", "left_semi").join(active, "user_id", "left_anti").select("user_id", "expiration_date")


def run_renewals_without_workouts(spark: SparkSession, root: str) -> DataFrame:
    return renewals_without_workouts(load(spark, root, "account_history"), load(spark, root, "purchases"),
                                     load(spark, root, "products"), load(spark, root, "workout_logs"))


def active_paying_members(history: DataFrame, members: DataFrame, purchases: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Paying primaries at ``as_of`` by billing channel and country, promo buyers left out."""
    paid = latest_before(distinct_changes(history), day_end(lit_date(as_of))).where(
        is_paid("subscription", "payment")).select("user_id")
    promo = purchases.where(F.col("order_complete") & F.col("promo_code").isNotNull() & F.col("user_id").isNotNull()
                            ).select("user_id")
    m = members.select("user_id", "is_secondary", "account_source", "billing_country")
    j = paid.join(promo, "user_id", "left_anti").join(m, "user_id", "left").where(
        F.coalesce(F.col("is_secondary"), F.lit(0)) != 1)
    country = F.coalesce(clean_country("billing_country"), F.lit("UNKNOWN"))
    return j.groupBy(billing_channel("account_source").alias("channel"), country.alias("country")).agg(
        F.countDistinct("user_id").alias("members"))


def run_active_paying_members(spark: SparkSession, root: str) -> DataFrame:
    return active_paying_members(load(spark, root, "account_history"), load(spark, root, "members"),
                                 load(spark, root, "purchases"))


def valid_billing_flag(members: DataFrame, month_end=D.AS_OF) -> DataFrame:
    """Whether each member's stored card is present and unexpired at ``month_end``."""
    y = F.expr("try_cast(trim(billing_year) AS INT)")
    mo = F.expr("try_cast(trim(billing_month) AS INT)")
    ok = (
        F.col("card_type").isNotNull() & F.col("billing_year").isNotNull() & F.col("billing_month").isNotNull()
        & (F.col("payment_customer_ref").isNotNull() | F.col("app_billing_token").isNotNull())
        & y.between(1, 9999) & mo.between(1, 12)
    )
    card_end = F.last_day(F.make_date(F.when(ok, y).otherwise(F.lit(1)), F.when(ok, mo).otherwise(F.lit(1)), F.lit(1)))
    valid = F.coalesce(ok & (card_end >= lit_date(month_end)), F.lit(False))
    return members.select("user_id", valid.alias("valid_billing"))


def run_valid_billing_flag(spark: SparkSession, root: str) -> DataFrame:
    return valid_billing_flag(load(spark, root, "members"))


def promo_redemption_tracker(purchases: DataFrame, history: DataFrame, calendar: DataFrame,
                             default_promo_days: int = 30, as_of=D.AS_OF) -> DataFrame:
    """Promo redeemers by fiscal month of redemption and their state after the promo expires.

    A redemption is a completed order with a promo code (upper-cased, trimmed).
    The promo expires at the expiration written by the account change in effect
    at the order, or ``default_promo_days`` after the order when none is written.
    The status after expiry is the state one day after it: PAID, FREE or UNKNOWN
    (no state), or NOT EXPIRED when that moment lies after the day ``as_of``.  The fiscal month is the one of ``calendar``
    that holds the order's Denver day; ``fiscal_month`` is its first day.  Later orders are left out, and orders from
    before the calendar have no month.
    Output per (fiscal_year, fiscal_month, promo_code, status_after): redeemers
    (distinct users) and redemptions (orders).
    """
    red = purchases.where(F.col("order_complete") & F.col("user_id").isNotNull() & F.col("promo_code").isNotNull()
                          ).select("order_id", "user_id", "order_date",
                                   F.upper(F.trim("promo_code")).alias("promo_code"))
    iv = intervals(distinct_changes(history))
    at = state_at(red, "order_date", iv, inclusive=True, keep=("subscription", "payment", "expiration_date"))
    expires = F.coalesce(
        F.when(F.col("state_expiration_date") > F.col("order_date"), F.col("state_expiration_date")),
        F.col("order_date") + F.expr(f"INTERVAL {int(default_promo_days)} DAYS"))
    at = at.select("order_id", "user_id", "order_date", "promo_code", expires.alias("promo_expires_at"))
    after = state_at(at.withColumn("_check", F.col("promo_expires_at") + F.expr("INTERVAL 1 DAYS")), "_check", iv,
                     inclusive=True)
    status = (F.when(F.col("_check") >= day_end(lit_date(as_of)), F.lit("NOT EXPIRED"))
              .when(F.col("state_changed_at").isNull(), F.lit("UNKNOWN"))
              .when(is_paid("state_subscription", "state_payment"), F.lit("PAID")).otherwise(F.lit("FREE")))
    months = fiscal_days(calendar, as_of).select("day", "fiscal_year", F.col("month_start").alias("fiscal_month"))
    return after.where(local_day_range("order_date", last=as_of)).withColumn("day", local_date("order_date")).join(months, "day", "left").groupBy(
        "fiscal_year", "fiscal_month", "promo_code", status.alias("status_after")).agg(
        F.countDistinct("user_id").alias("redeemers"), F.countDistinct("order_id").alias("redemptions"))


def run_promo_redemption_tracker(spark: SparkSession, root: str) -> DataFrame:
    return promo_redemption_tracker(*(load(spark, root, t) for t in ("purchases", "account_history", "fiscal_calendar")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above with their default parameters.
# ---------------------------------------------------------------------------

_DENVER_DAY = "CAST((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Denver' AS DATE)"
_PAID = "({s} <> 'free' AND {p} IN ('monthly', 'yearly', 'two-year'))"

_ORDER_RECORDS_CTE = f"""
ex AS (
  SELECT o.order_id, unnest(list_distinct(o.skus)) AS sku FROM purchases o
),
mem AS (
  SELECT ex.order_id, ex.sku, p.account_type, p.account_payment_type, p.trial_membership, p.auto_renewal
  FROM ex JOIN products p ON p.sku_id = ex.sku WHERE p.category = 'membership'
  QUALIFY row_number() OVER (PARTITION BY ex.order_id ORDER BY ex.sku) = 1
),
rec AS (
  SELECT o.order_id, o.user_id, {_DENVER_DAY.format(c='o.order_date')} AS order_day,
         list_sort(list_distinct(o.skus)) AS skus, array_to_string(list_sort(list_distinct(o.skus)), ',') AS sku_list,
         mem.sku AS membership_sku, mem.account_type, mem.account_payment_type,
         CASE WHEN mem.sku IS NOT NULL THEN mem.trial_membership = 1 END AS is_trial,
         upper(trim(o.currency_code)) AS currency,
         coalesce(o.usd_total, CASE WHEN upper(trim(o.currency_code)) = 'USD' THEN o.item_total END) AS usd,
         o.order_date, o.order_complete, mem.auto_renewal
  FROM purchases o LEFT JOIN mem USING (order_id)
)
"""

ORDER_RECORDS_SQL = f"""
WITH {_ORDER_RECORDS_CTE}
SELECT order_id, user_id, order_day, skus, sku_list, membership_sku, account_type, account_payment_type, is_trial,
       currency, usd FROM rec
"""

_FIRST_PAID_CTE = f"""
td AS (SELECT user_id, CAST(min(created) AS DATE) AS trial_day FROM user_activities
       WHERE type = 'trialActivated' GROUP BY 1),
fp AS (
  SELECT h.user_id, min(h.changed_at) AS first_paid_at FROM account_history h LEFT JOIN td USING (user_id)
  WHERE {_PAID.format(s='h.subscription_set_to', p='h.payment_set_to')}
    AND (h.changed_at < TIMESTAMP '{D.PROMO_START}' OR h.changed_at >= TIMESTAMP '{D.PROMO_END}')
    AND (td.trial_day IS NULL OR CAST(h.changed_at AS DATE) <> td.trial_day)
  GROUP BY 1
  HAVING CAST(min(h.changed_at) AS DATE) BETWEEN DATE '2010-06-01' AND DATE '{D.AS_OF}'
)
"""

FIRST_PAID_DATE_SQL = f"WITH {_FIRST_PAID_CTE} SELECT * FROM fp"

NEW_VS_RENEWAL_ORDERS_SQL = f"""
WITH {_ORDER_RECORDS_CTE}, {_FIRST_PAID_CTE}
SELECT order_day, account_type, account_payment_type,
       CASE WHEN order_day - CAST(fp.first_paid_at AS DATE) > 0 THEN 'Renewal' ELSE 'New' END AS kind,
       count(DISTINCT order_id) AS orders, coalesce(sum(usd), 0.0) AS usd
FROM rec LEFT JOIN fp USING (user_id)
WHERE membership_sku IS NOT NULL AND NOT is_trial AND order_complete AND order_day <= DATE '{D.AS_OF}'
GROUP BY ALL
"""

DAILY_ORDERS_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_day,
  CASE WHEN m.account_source IS NULL THEN 'UNKNOWN' WHEN m.account_source = 'app-ios' THEN 'APPLE'
       WHEN m.account_source = 'app-android' THEN 'GOOGLE' WHEN m.account_source = 'amazon' THEN 'AMAZON'
       ELSE 'DIRECT' END AS payment_group,
  count(DISTINCT o.order_id) AS orders, coalesce(sum(o.usd_total), 0.0) AS usd, count(DISTINCT o.user_id) AS buyers
FROM purchases o LEFT JOIN members m USING (user_id)
WHERE o.order_complete
GROUP BY ALL
"""

_LINES_CTE = """
lines AS (
  SELECT l.*, p.account_type, p.account_payment_type, p.trial_membership, p.auto_renewal
  FROM (SELECT order_id, user_id, order_date, unnest(list_distinct(skus)) AS sku_id FROM purchases
        WHERE order_complete AND user_id IS NOT NULL) l
  JOIN products p USING (sku_id) WHERE p.category = 'membership'
)
"""

TRIAL_CONVERSIONS_SQL = f"""
WITH {_LINES_CTE},
ft AS (SELECT user_id, min(order_date) AS t FROM lines WHERE trial_membership = 1 GROUP BY 1),
conv AS (
  SELECT l.* FROM lines l JOIN ft USING (user_id) WHERE l.trial_membership = 0 AND l.order_date > ft.t
  QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY l.order_date, l.order_id, l.sku_id) = 1
)
SELECT {_DENVER_DAY.format(c='order_date')} AS conversion_day, account_type, account_payment_type,
       count(DISTINCT user_id) AS users
FROM conv GROUP BY ALL
"""

MEMBERSHIP_BEFORE_ORDER_SQL = f"""
WITH {_LINES_CTE},
ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
prior AS (
  SELECT l.order_id, l.sku_id, l.order_date, ch.changed_at, ch.s, ch.p
  FROM lines l LEFT JOIN ch ON ch.user_id = l.user_id AND ch.changed_at < l.order_date - INTERVAL 60 SECOND
  QUALIFY row_number() OVER (PARTITION BY l.order_id, l.sku_id
                             ORDER BY ch.changed_at DESC NULLS LAST, ch.s DESC NULLS LAST, ch.p DESC NULLS LAST) = 1
)
SELECT sku_id, {_DENVER_DAY.format(c='order_date')} AS order_day,
       CASE WHEN changed_at IS NULL THEN 'NONE' ELSE coalesce(s, 'null') || '/' || coalesce(p, 'null') END
         AS prior_membership,
       count(DISTINCT order_id) AS orders
FROM prior GROUP BY ALL
"""

STATUS_AT_ORDER_SQL = f"""
WITH {_LINES_CTE},
tr AS (SELECT DISTINCT order_id FROM lines WHERE trial_membership = 1),
ch AS (SELECT DISTINCT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p FROM account_history),
o AS (SELECT order_id, user_id, order_date FROM purchases WHERE order_complete AND user_id IS NOT NULL),
near AS (
  SELECT o.*, ch.changed_at, ch.s, ch.p FROM o LEFT JOIN ch ON ch.user_id = o.user_id
     AND ch.changed_at BETWEEN o.order_date - INTERVAL 120 SECOND AND o.order_date + INTERVAL 120 SECOND
  QUALIFY row_number() OVER (PARTITION BY o.order_id
     ORDER BY abs(epoch_us(ch.changed_at) - epoch_us(o.order_date)) NULLS LAST, ch.changed_at,
              ch.s DESC NULLS LAST, ch.p DESC NULLS LAST) = 1
)
SELECT order_id, user_id, order_date, changed_at AS near_change_at,
  CASE WHEN order_id IN (SELECT order_id FROM tr) AND changed_at IS NOT NULL THEN 'Trial'
       WHEN coalesce(s <> 'free' AND p <> 'none', false) THEN 'Paid' ELSE 'Unknown' END AS status
FROM near
"""

RENEWAL_MODE_SQL = f"""
WITH {_ORDER_RECORDS_CTE}
SELECT user_id, order_id AS last_membership_order_id,
  CASE WHEN auto_renewal IS NULL THEN 'UNKNOWN' WHEN auto_renewal THEN 'AUTO' ELSE 'MANUAL' END AS renewal_mode
FROM rec WHERE order_complete AND user_id IS NOT NULL AND membership_sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) = 1
"""

_LATEST_SQL = f"""
latest AS (
  SELECT * FROM (
    SELECT user_id, changed_at, subscription_set_to AS s, payment_set_to AS p, max(expiration_date_set_to) AS e
    FROM account_history WHERE changed_at < DATE '{D.AS_OF}' + INTERVAL 1 DAY GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, s DESC NULLS LAST, p DESC NULLS LAST) = 1
)
"""

RENEWALS_WITHOUT_WORKOUTS_SQL = f"""
WITH {_ORDER_RECORDS_CTE}, {_LATEST_SQL},
auto AS (
  SELECT user_id FROM rec WHERE order_complete AND user_id IS NOT NULL AND membership_sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) = 1 AND auto_renewal
)
SELECT user_id, e AS expiration_date FROM latest
WHERE {_PAID.format(s='s', p='p')}
  AND CAST(e AS DATE) > DATE '{D.AS_OF}' AND CAST(e AS DATE) <= DATE '{D.AS_OF}' + INTERVAL 14 DAY
  AND user_id IN (SELECT user_id FROM auto)
  AND user_id NOT IN (SELECT user_id FROM workout_logs
                      WHERE CAST(start AS DATE) BETWEEN DATE '{D.AS_OF}' - INTERVAL 30 DAY AND DATE '{D.AS_OF}')
"""

ACTIVE_PAYING_MEMBERS_SQL = f"""
WITH {_LATEST_SQL}
SELECT CASE WHEN m.account_source IS NULL THEN 'UNKNOWN' WHEN m.account_source = 'app-ios' THEN 'APPLE'
            WHEN m.account_source = 'app-android' THEN 'GOOGLE' WHEN m.account_source = 'amazon' THEN 'AMAZON'
            ELSE 'DIRECT' END AS channel,
       coalesce(CASE WHEN upper(trim(m.billing_country)) = 'UNITED STATES' THEN 'US'
                     ELSE upper(trim(m.billing_country)) END, 'UNKNOWN') AS country,
       count(DISTINCT l.user_id) AS members
FROM latest l LEFT JOIN members m USING (user_id)
WHERE {_PAID.format(s='l.s', p='l.p')} AND coalesce(m.is_secondary, 0) <> 1
  AND l.user_id NOT IN (SELECT user_id FROM purchases
                        WHERE order_complete AND promo_code IS NOT NULL AND user_id IS NOT NULL)
GROUP BY ALL
"""

VALID_BILLING_FLAG_SQL = f"""
SELECT user_id, coalesce(
  card_type IS NOT NULL AND billing_year IS NOT NULL AND billing_month IS NOT NULL
  AND (payment_customer_ref IS NOT NULL OR app_billing_token IS NOT NULL)
  AND TRY_CAST(trim(billing_year) AS INTEGER) BETWEEN 1 AND 9999
  AND TRY_CAST(trim(billing_month) AS INTEGER) BETWEEN 1 AND 12
  AND last_day(make_date(TRY_CAST(trim(billing_year) AS INTEGER), TRY_CAST(trim(billing_month) AS INTEGER), 1))
      >= DATE '{D.AS_OF}', false) AS valid_billing
FROM members
"""
