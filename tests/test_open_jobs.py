"""Jobs whose output has no single equivalent SQL: properties, brute-force checks and held-out accuracy."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import churn, churn_model, engagement, orders, retention, segments, subscription
from tidemark.sources.tables import load


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_approximate_daily_active_users_within_five_percent(spark, root):
    logs = load(spark, root, "workout_logs")
    approx = engagement.approximate_daily_active_users(logs).where("period = 'day'")
    exact = logs.groupBy(F.to_date("start").alias("period_start")).agg(F.countDistinct("user_id").alias("exact"))
    rows = approx.join(exact, "period_start").collect()
    assert rows
    bad = [r for r in rows if abs(r["active_users"] - r["exact"]) > 0.05 * r["exact"]]
    assert len(bad) <= 0.05 * len(rows)


def test_snapshot_reconciliation_totals_agree(spark, root):
    out = subscription.run_snapshot_reconciliation(spark, root).collect()
    assert sum(r["count_a"] for r in out) == sum(r["count_b"] for r in out)
    assert all(r["diff"] == r["count_a"] - r["count_b"] for r in out)


def test_billing_ladder_one_cause_per_downgrade(spark, root):
    out = churn.run_billing_failure_ladder(spark, root)
    acts = load(spark, root, "user_activities").where("type = 'autoDowngrade'")
    assert out.count() == acts.count() == out.select("activity_id").distinct().count()
    assert {r[0] for r in out.select("cause").distinct().collect()} <= set(churn.BILLING_LADDER)


def test_promo_tracker_covers_every_redeemer(spark, root):
    out = orders.run_promo_redemption_tracker(spark, root)
    p = load(spark, root, "purchases").where("order_complete AND user_id IS NOT NULL AND promo_code IS NOT NULL")
    assert out.agg(F.sum("redemptions")).first()[0] == p.select("order_id").distinct().count()
    assert {r[0] for r in out.select("status_after").distinct().collect()} <= {"PAID", "FREE", "UNKNOWN", "NOT EXPIRED"}


def test_effective_cohort_date_one_row_per_equipment_buyer(spark, root):
    out = retention.run_effective_cohort_date(spark, root)
    assert out.count() == out.select("user_id").distinct().count() > 0
    assert out.where("cohort_date IS NULL").count() == 0


def test_thirteen_month_outcomes_add_up(spark, root):
    for r in retention.run_thirteen_month_report(spark, root).collect():
        assert r["retained"] + r["reactivated"] + r["lost"] == r["cohort_users"]


def test_survey_target_list_members_are_quiet(spark, root):
    out = segments.run_survey_target_list(spark, root)
    logs = load(spark, root, "workout_logs").where(F.to_date("start") > F.lit(dt.date(2021, 5, 31)))
    assert out.join(logs, "user_id", "left_semi").count() == 0
    assert out.where("email IS NULL OR email LIKE '%@staff.treadco.test'").count() == 0


def test_user_360_one_row_per_member(spark, root):
    out = segments.run_user_360_table(spark, root)
    assert out.count() == load(spark, root, "members").count()


def test_churn_model_beats_chance_on_held_out_snapshot(spark, data_dir):
    tables = churn_model._tables(spark, os.path.join(data_dir, "sf0.01"))
    auc = churn_model.holdout_auc(tables, snapshots=3)
    assert 0.5 < auc <= 1.0


def test_recent_billing_causes_match_brute_force(spark, root):
    ladder = churn.run_billing_failure_ladder(spark, root)
    got = {tuple(r) for r in churn.recent_billing_causes(ladder).collect()}
    by_user = {}
    for r in ladder.collect():
        by_user.setdefault(r["user_id"], []).append(r)
    want = set()
    for user, rows in by_user.items():
        rows.sort(key=lambda r: (r["downgraded_at"], r["activity_id"]), reverse=True)
        last, prev = rows[0], rows[1] if len(rows) > 1 else None
        want.add((user, last["downgraded_at"], last["cause"], prev and prev["downgraded_at"], prev and prev["cause"]))
    assert got == want and any(w[4] is not None for w in want)
