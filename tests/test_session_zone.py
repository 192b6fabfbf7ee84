"""Results do not depend on the session time zone: every job converts zone-less UTC timestamps itself."""

import os

import pytest

from tests import oracle
from tidemark.plans import challenges, churn, engagement, orders, retention, subscription

JOBS = [
    ("subscriber_snapshot", subscription.run_subscriber_snapshot, subscription.SUBSCRIBER_SNAPSHOT_SQL),
    ("daily_membership_snapshot", subscription.run_daily_membership_snapshot,
     subscription.DAILY_MEMBERSHIP_SNAPSHOT_SQL),
    ("churn_reasons", churn.run_churn_reasons, churn.CHURN_REASONS_SQL),
    ("status_at_order", orders.run_status_at_order, orders.STATUS_AT_ORDER_SQL),
    ("working_hours_minutes", engagement.run_working_hours_minutes, engagement.WORKING_HOURS_MINUTES_SQL),
    ("weekly_streak", challenges.run_weekly_streak, challenges.WEEKLY_STREAK_SQL),
    ("retention_waterfall", retention.run_retention_waterfall, retention.RETENTION_WATERFALL_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("name,runner,sql", JOBS, ids=[j[0] for j in JOBS])
def test_same_rows_under_another_session_zone(spark, data_dir, zone, name, runner, sql):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = oracle.rows_of_spark(runner(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = oracle.rows_of_sql(oracle.duck(root), sql)
    assert got == want, oracle.diff(got, want)


def test_configure_applies_adaptive_settings(spark):
    from tidemark.session import SQL_SETTINGS, configure

    keys = [*SQL_SETTINGS, "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        configure(spark, shuffle_partitions=16)
        assert all(spark.conf.get(k) == v for k, v in SQL_SETTINGS.items())
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
