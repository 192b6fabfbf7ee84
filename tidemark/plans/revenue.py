"""Management reports by month: members gained and lost, recurring revenue, and revenue by cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import is_paid
from tidemark.functions.time import day_end, fiscal_days, lit_date, local_date, local_day_range, month_boundaries, month_start
from tidemark.operators.changes import distinct_changes, period_end_states
from tidemark.plans import defaults as D
from tidemark.plans.orders import first_paid_date, new_vs_renewal_orders, order_usd
from tidemark.sources.tables import load

# A mass promotion of May 2017; its paid changes start no membership in these reports.
OLD_PROMO = (dt.datetime(2017, 5, 19), dt.datetime(2017, 5, 23))
PAID_MONTHS = {"monthly": 1, "yearly": 12, "two-year": 24}


def primary_changes(history: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Distinct changes up to the end of ``as_of`` (Denver) of accounts that are no secondaries."""
    secondary = members.where(F.col("is_secondary") == 1).select("user_id")
    return distinct_changes(history.where(local_day_range("changed_at", last=as_of))).join(secondary, "user_id", "left_anti")


def running(column: str, order: str) -> Column:
    """Running sum over a table with one row per month."""
    return F.sum(column).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def fiscal_month_report(calendar: DataFrame, history: DataFrame, activities: DataFrame, members: DataFrame, purchases: DataFrame,
                        products: DataFrame, logs: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Paying members gained and lost, orders, revenue and active members of each fiscal month up to ``as_of``.

    Months may have any length; each lasts until the next one begins, the last until ``as_of``.  Every fact finds its
    month by its Denver day in a table of days, and who pays at the months' ends follows from one pass over the changes.
    """
    months = calendar.where(F.col("month_start") <= lit_date(as_of)).select("month_start", "fiscal_year", "fiscal_month")
    days = fiscal_days(calendar, as_of).select("day", "month_start")

    # Changes from before the first month count towards its opening, under a month of their own.
    earlier = lit_date("1900-01-01")
    changes = primary_changes(history, members, as_of).withColumn("day", local_date("changed_at")).join(days, "day", "left").withColumn(
        "month_start", F.coalesce("month_start", earlier))
    pays, paid = is_paid("subscription", "payment"), is_paid("prev_subscription", "prev_payment")
    moves = period_end_states(changes, "month_start").groupBy("month_start").agg(
        F.count(F.when(pays & ~paid, 1)).alias("added"), F.count(F.when(~pays & paid, 1)).alias("lost"))
    orders = new_vs_renewal_orders(purchases, products, history, activities, as_of, *OLD_PROMO).join(
        days, F.col("order_day") == F.col("day")).groupBy("month_start").agg(
        F.sum(F.when(F.col("kind") == "New", F.col("orders"))).alias("new_orders"),
        F.sum(F.when(F.col("kind") == "Renewal", F.col("orders"))).alias("renewal_orders"), F.sum("usd").alias("usd"))
    active = logs.where(local_day_range("start", last=as_of)).select("user_id", local_date("start").alias("day")).distinct().join(
        days, "day").groupBy("month_start").agg(F.countDistinct("user_id").alias("active_members"))

    before = moves.where(F.col("month_start") == earlier).select(F.lit(None).cast("date").alias("month_start"), "added", "lost")
    counted = months.join(moves, "month_start", "left").join(orders, "month_start", "left").join(active, "month_start", "left")
    numbers = {n: F.coalesce(n, F.lit(0)) for n in ("added", "lost", "new_orders", "renewal_orders", "active_members")}
    report = counted.unionByName(before, allowMissingColumns=True).withColumns(numbers | {"usd": F.coalesce("usd", F.lit(0.0))})
    report = report.withColumn("net", F.col("added") - F.col("lost")).withColumn("closing", running("net", "month_start"))
    return report.where("month_start IS NOT NULL").select(
        "month_start", "fiscal_year", "fiscal_month", (F.col("closing") - F.col("net")).alias("opening"), "added", "lost", "closing",
        "new_orders", "renewal_orders", "usd", "active_members")


def run_fiscal_month_report(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_month_report(*(load(spark, root, t) for t in (
        "fiscal_calendar", "account_history", "user_activities", "members", "purchases", "products", "workout_logs")))


def recurring_revenue(history: DataFrame, members: DataFrame, products: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Monthly recurring revenue at the end of each month (Denver) and what moved it since the month before.

    A paying member is worth the lowest list price of the plan, spread over the months it covers; 0 if it has none.
    Output: month, members, joined, returned, raised, lowered, lost, closing.
    """
    months = F.coalesce(*(F.when(F.col("account_payment_type") == p, n) for p, n in PAID_MONTHS.items()))
    prices = products.where((F.col("category") == "membership") & (F.col("trial_membership") == 0)).groupBy(
        F.col("account_type").alias("subscription"), F.col("account_payment_type").alias("payment")).agg(
        F.min(F.col("price_usd") / months).alias("price"))
    changes = primary_changes(history, members, as_of).withColumn("month", month_start(local_date("changed_at")))
    states = period_end_states(changes, "month").join(prices, ["subscription", "payment"], "left")
    w = Window.partitionBy("user_id").orderBy("month")
    pays = is_paid("subscription", "payment")
    value = F.when(pays, F.coalesce("price", F.lit(0.0)))  # null while not paying
    valued = states.withColumn("value", value).withColumns({
        "old": F.lag("value").over(w), "ever": F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1)).isNotNull()})
    new, old = F.col("value"), F.col("old")
    change = new - old

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))

    moves = valued.groupBy("month").agg(
        (F.count(new) - F.count(old)).alias("net"), total(old.isNull() & ~F.col("ever"), new).alias("joined"),
        total(old.isNull() & F.col("ever"), new).alias("returned"), total(change > 0, change).alias("raised"),
        total(change < 0, change).alias("lowered"), total(new.isNull(), -old).alias("lost"), F.count(new).alias("paying"))
    first = moves.where("paying > 0").agg(F.min("month").alias("first"))
    parts = ("joined", "returned", "raised", "lowered", "lost")
    grid = first.where("first IS NOT NULL").select(F.explode(F.sequence("first", month_start(lit_date(as_of)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(moves, "month", "left").fillna(0, ["net", *parts]).withColumn("moved", sum((F.col(p) for p in parts[1:]), F.col("joined")))
    return full.select("month", running("net", "month").alias("members"), *parts, running("moved", "month").alias("closing"))


def run_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    return recurring_revenue(*(load(spark, root, t) for t in ("account_history", "members", "products")))


def cohort_revenue(history: DataFrame, activities: DataFrame, purchases: DataFrame, as_of=D.AS_OF) -> DataFrame:
    """Revenue of each monthly cohort of paying members by months since joining (UTC months).

    Output: cohort_month, months_since, members, buyers, usd, cumulative_usd, usd_per_member.
    """
    joined = first_paid_date(history, activities, as_of, *OLD_PROMO).select("user_id", month_start(F.to_date("first_paid_at")).alias("cohort_month"))
    age = month_boundaries("cohort_month", F.to_date("order_date"))
    spent = purchases.where(F.col("order_complete") & (F.col("order_date") < day_end(lit_date(as_of)))).join(joined, "user_id").where(age >= 0).groupBy(
        "cohort_month", age.alias("months_since")).agg(F.countDistinct("user_id").alias("buyers"), F.sum(order_usd()).alias("usd"))
    grid = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members")).select(
        "cohort_month", "members", F.explode(F.sequence(F.lit(0), month_boundaries("cohort_month", lit_date(as_of)))).alias("months_since"))
    so_far = F.sum("usd").over(Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0))
    return grid.join(spent, ["cohort_month", "months_since"], "left").fillna(0, ["buyers", "usd"]).withColumn("cumulative_usd", so_far).select(
        "cohort_month", "months_since", "members", "buyers", "usd", "cumulative_usd", (F.col("cumulative_usd") / F.col("members")).alias("usd_per_member"))


def run_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cohort_revenue(*(load(spark, root, t) for t in ("account_history", "user_activities", "purchases")))
