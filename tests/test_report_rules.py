"""Single rules of the reports on rows built for them."""

import datetime as dt

from tidemark.operators.temporal import first_event_from
from tidemark.plans import churn, churn_model, engagement, orders, retention, segments, subscription

HIST = ("user_id string, changed_at timestamp_ntz, subscription_set_to string, payment_set_to string, "
        "expiration_date_set_to timestamp_ntz, synced_at timestamp_ntz")
LOGS = ("log_id long, user_id string, workout_id string, software_number string, start timestamp_ntz, duration long, "
        "total_meters double, workout_context string, live_workout_schedule_id string, synced_at timestamp_ntz")
ACTS = "activity_id long, user_id string, created timestamp_ntz, type string, readable string"


def d(*a):
    return dt.datetime(*a)


def log(i, user, workout, start, duration):
    return i, user, workout, None, start, duration, None, None, None, start


def test_households_count_valid_workouts_only(spark):
    members = spark.createDataFrame([("a", 0, None, d(2020, 1, 1)), ("b", 1, "a", d(2020, 1, 1))],
                                    "user_id string, is_secondary int, primary_user_id string, created timestamp_ntz")
    logs = spark.createDataFrame([log(1, "a", "w", d(2021, 1, 2), 60000), log(2, "b", "w", d(2021, 1, 3), 0),
                                  log(3, "b", "w", d(2021, 2, 3), None)], LOGS)
    got = engagement.household_activity(members, logs).collect()
    assert [(r.household_id, r.month, r.workouts, r.minutes, r.active_members) for r in got] == [("a", dt.date(2021, 1, 1), 1, 1.0, 1)]


def test_paid_row_at_the_instant_of_the_free_one_is_a_churn(spark):
    members = spark.createDataFrame([("a", d(2021, 6, 1))], "user_id string, created timestamp_ntz")
    at = d(2021, 6, 5)
    history = spark.createDataFrame([("a", at, "premium", "monthly", None, at), ("a", at, "free", "none", None, at)], HIST)
    got = churn.onboarding_week(members, history, as_of="2021-06-10").first()
    latest = max([("premium", "monthly"), ("free", "none")])
    assert got.churned == (latest == ("free", "none"))


def test_null_state_is_not_retained(spark):
    members = spark.createDataFrame([("a", 0, None, d(2020, 1, 1))],
                                    "user_id string, is_secondary int, primary_user_id string, created timestamp_ntz")
    history = spark.createDataFrame([("a", d(2021, 1, 5), "premium", "monthly", None, d(2021, 1, 5)),
                                     ("a", d(2021, 2, 5), "premium", None, None, d(2021, 2, 5))], HIST)
    got = retention.retention_waterfall(history, spark.createDataFrame([], ACTS), members, spark.createDataFrame([], LOGS), today="2021-04-01")
    assert {r.period_month.month: r.retained for r in got.collect()} == {1: 1, 2: 1, 3: 0}


def test_series_rank_by_rounded_minutes(spark):
    programs = spark.createDataFrame([("p", "t", "Zulu", ["w1"]), ("q", "t", "Alpha", ["w2"])],
                                     "program_id string, title string, series string, workout_ids array<string>")
    logs = spark.createDataFrame([log(1, "a", "w1", d(2020, 1, 2), 60100), log(2, "a", "w2", d(2020, 12, 31, 23), 60000),
                                  log(3, "a", "w2", d(2021, 1, 1), 900000)], LOGS)
    assert [(r.series, r.minutes) for r in engagement.top_series(logs, programs, 2020).collect()] == [("Alpha", 1.0), ("Zulu", 1.0)]


def test_first_event_from_compares_times_on_the_own_day_only(spark):
    points = spark.createDataFrame([("a", d(2021, 1, 5, 12)), ("b", d(2021, 1, 5, 12)), ("c", d(2021, 1, 5, 12))], "k string, t timestamp_ntz")
    events = spark.createDataFrame([("a", d(2021, 1, 5, 11)), ("a", d(2021, 1, 5, 12)), ("a", d(2021, 1, 6)), ("b", d(2021, 1, 5, 11)),
                                    ("b", d(2021, 1, 9, 3)), ("b", d(2021, 1, 9, 2)), ("c", d(2021, 1, 4)), (None, d(2021, 1, 9))], "k string, e timestamp_ntz")
    got = {r.k: r.first for r in first_event_from(points, events, ["k"], "t", "e", "first").collect()}
    assert got == {"a": d(2021, 1, 5, 12), "b": d(2021, 1, 9, 2)}


def test_promo_that_runs_beyond_the_as_of_day_is_not_expired(spark):
    purchases = spark.createDataFrame([(1, "a", d(2021, 1, 5), True, "x"), (2, "a", d(2021, 6, 20), True, "x")],
                                      "order_id long, user_id string, order_date timestamp_ntz, order_complete boolean, promo_code string")
    history = spark.createDataFrame([("a", d(2021, 1, 1), "premium", "yearly", None, d(2021, 1, 1))], HIST)
    calendar = spark.createDataFrame([(dt.date(2020, 12, 27), 21, 8), (dt.date(2021, 1, 31), 21, 9), (dt.date(2021, 6, 20), 22, 1)],
                                     "month_start date, fiscal_year int, fiscal_month int")
    got = {(r.fiscal_year, str(r.fiscal_month), r.status_after) for r in orders.promo_redemption_tracker(purchases, history, calendar, as_of="2021-06-30").collect()}
    assert got == {(21, "2020-12-27", "PAID"), (21, "2021-01-31", "NOT EXPIRED")}  # midnight UTC is still the 19th in Denver


def test_churn_features_describe_churned_members_by_their_last_paid_plan(spark):
    members = spark.createDataFrame([(u, 0, None, "web") for u in "abc"], "user_id string, is_secondary int, primary_user_id string, account_source string")
    history = spark.createDataFrame([("a", d(2021, 1, 1), "premium", "yearly", None, d(2021, 1, 1)),
                                     ("b", d(2021, 1, 1), "coach-plus", "monthly", None, d(2021, 1, 1)), ("b", d(2021, 3, 1), "free", "none", None, d(2021, 3, 1)),
                                     ("c", d(2021, 1, 1), "free", "none", None, d(2021, 1, 1))], HIST)
    buys = spark.createDataFrame([], "user_id string, order_complete boolean, order_date timestamp_ntz, usd_total double")
    consoles = spark.createDataFrame([], "software_number string, equipment_type string, product_line string")
    got = churn_model.churn_feature_table(members, history, spark.createDataFrame([], ACTS), spark.createDataFrame([], LOGS), buys, consoles,
                                          snapshot_day="2021-05-01").collect()
    assert {(r.user_id, r.state, r.subscription, r.payment, r.churns_before, r.churned_next) for r in got} == {
        ("a", "ACTIVE", "premium", "yearly", 0, False), ("b", "CHURNED", "coach-plus", "monthly", 1, None)}


def test_churn_features_of_several_days_come_from_one_pass(spark):
    """Each day knows only what happened by its end, and more days cost no further shuffles."""
    members = spark.createDataFrame([(u, 0, None, "web") for u in "ab"], "user_id string, is_secondary int, primary_user_id string, account_source string")
    history = spark.createDataFrame([("a", d(2021, 1, 1), "premium", "yearly", None, d(2021, 1, 1)), ("b", d(2021, 1, 1), "premium", "monthly", None, d(2021, 1, 1)),
                                     ("b", d(2021, 3, 1, 23), "free", "none", None, d(2021, 3, 2))], HIST)
    acts = spark.createDataFrame([(1, "b", d(2021, 3, 2, 1), "downgradeRequested", "")], ACTS)
    logs = spark.createDataFrame([log(1, "a", "w", d(2021, 2, 20), 60000), log(2, "a", "w", d(2021, 3, 5), 60000)], LOGS)
    buys = spark.createDataFrame([("a", True, d(2021, 3, 9), 5.0)], "user_id string, order_complete boolean, order_date timestamp_ntz, usd_total double")
    consoles = spark.createDataFrame([], "software_number string, equipment_type string, product_line string")
    inputs = members, churn_model.change_log(history), acts, churn_model.daily_log_facts(logs, consoles), buys

    def features(days):
        return churn_model.snapshot_features(*inputs, snapshot_day=days, with_churned=True)

    days = [dt.date(2021, 2, 28), dt.date(2021, 3, 1), dt.date(2021, 3, 31)]
    assert {(r.snapshot_day.isoformat()[5:], r.user_id, r.state, r.last_churn_reason, r.workouts_90d, r.orders_total, r.churned_next)
            for r in features(days).collect()} == {
        ("02-28", "a", "ACTIVE", "NONE", 1, 0, False), ("02-28", "b", "ACTIVE", "NONE", 0, 0, True),
        ("03-01", "a", "ACTIVE", "NONE", 1, 0, False), ("03-01", "b", "CHURNED", "INV", 0, 0, None),
        ("03-31", "a", "ACTIVE", "NONE", 2, 1, False), ("03-31", "b", "CHURNED", "VOL", 0, 0, None)}

    def shuffles(days):
        return features(days)._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert shuffles(days) == shuffles(days[:1])


def test_sales_list_holds_members_of_the_churn_window_with_context(spark):
    members = spark.createDataFrame([(u, 0, f"{u}@mail.test", "F", "L", "America/Denver") for u in "ab"],
                                    "user_id string, is_secondary int, email string, first_name string, last_name string, tz string")
    history = spark.createDataFrame([(u, day, *plan, None, day) for u, churned in (("a", d(2021, 6, 16, 18)), ("b", d(2021, 6, 15, 18)))
                                     for day, plan in ((d(2021, 1, 1), ("premium", "yearly")), (churned, ("free", "none")))], HIST)
    logs = spark.createDataFrame([log(1, "a", "w", d(2021, 1, 2), 5)] * 2 + [log(2, "a", "w", d(2021, 1, 3), 5)], LOGS)
    buys = spark.createDataFrame([("a", True, d(2021, 1, 1), ["bike", "plan"]), ("a", False, d(2021, 2, 1), ["row"])],
                                 "user_id string, order_complete boolean, order_date timestamp_ntz, skus array<string>")
    products = spark.createDataFrame([("bike", "equipment"), ("row", "equipment"), ("plan", "membership")], "sku_id string, category string")
    got = churn.churned_sales_list(history, members, logs, buys, products, "2021-06-30", 14, 1).collect()
    assert [(r.user_id, r.prev_subscription, r.workouts, r.equipment_sku, r.tz) for r in got] == [("a", "premium", 2, "bike", "America/Denver")]


def test_workouts_by_member_type_counts_idle_members_too(spark):
    members = spark.createDataFrame([("a", 0, d(2021, 2, 1)), ("b", 0, d(2020, 1, 1)), ("c", 0, d(2020, 1, 1))],
                                    "user_id string, is_secondary int, created timestamp_ntz")
    history = spark.createDataFrame([(u, d(2021, 2, 2), "premium", "yearly", None, d(2021, 2, 2)) for u in "abc"], HIST)
    logs = spark.createDataFrame([log(1, "b", "w", d(2021, 3, 2), 5)] * 2 + [log(2, "b", "w", d(2021, 3, 3), 5), log(3, "a", "w", d(2021, 7, 3), 5)], LOGS)
    got = subscription.workouts_by_member_type(history, spark.createDataFrame([], ACTS), members, logs, "2021-06-30", "2021-01-01").collect()
    assert {(r.membership_type, r.joined, r.users, r.workouts) for r in got} == {("INDIVIDUAL YEARLY", "NEW", 1, 0), ("INDIVIDUAL YEARLY", "OLD", 2, 2)}


def test_low_scores_are_tagged_and_double_submissions_count_once(spark):
    at = d(2021, 5, 1)
    rows = [(1, "a", "NPS", 6, "", at), (2, "a", "Exit", 7, "", at), (3, "a", "NPS", 9, "", at), (4, "a", "Other", 1, "", at), (5, "a", "NPS", None, "", at),
            (6, "a", "NPS", 6, "", at + dt.timedelta(seconds=60)), (7, None, "NPS", 6, "", at), (8, None, "NPS", 6, "", at)]
    got = segments.low_score_responses(spark.createDataFrame(
        rows, "response_id long, user_id string, survey_type string, rating int, remarks string, submitted timestamp_ntz"))
    assert {(r.response_id, r.tag) for r in got.collect()} == {(1, "DETRACTOR"), (2, "PASSIVE"), (7, "DETRACTOR"), (8, "DETRACTOR")}


def test_sales_list_of_a_past_day_stays_the_same(spark):
    members = spark.createDataFrame([("a", 0, "a@mail.test", "F", "L", "UTC")],
                                    "user_id string, is_secondary int, email string, first_name string, last_name string, tz string")
    past = [("a", d(2021, 1, 1), "premium", "yearly", None, d(2021, 1, 1)), ("a", d(2021, 6, 16, 18), "free", "none", None, d(2021, 6, 16))]
    later = [("a", d(2021, 7, 3), "premium", "yearly", None, d(2021, 7, 3))]
    done, buys = [log(1, "a", "w", d(2021, 1, 2), 5)], [("a", True, d(2021, 1, 1), ["bike"])]
    products = spark.createDataFrame([("bike", "equipment")], "sku_id string, category string")
    lists = [churn.churned_sales_list(
        spark.createDataFrame(history, HIST), members, spark.createDataFrame(logs, LOGS),
        spark.createDataFrame(orders_, "user_id string, order_complete boolean, order_date timestamp_ntz, skus array<string>"), products, "2021-06-30", 14, 1).collect()
        for history, logs, orders_ in ((past, done, buys), (past + later, done + [log(2, "a", "w", d(2021, 7, 2), 5)], buys + [("a", True, d(2021, 7, 2), ["bike"])]))]
    assert lists[0] == lists[1] and len(lists[0]) == 1


def test_days_of_the_first_week_are_not_sent_whole_to_every_task(spark):
    members = spark.createDataFrame([("a", d(2021, 1, 5, 12)), ("b", d(2021, 1, 6))], "user_id string, created timestamp_ntz")
    logs = spark.createDataFrame([log(1, "a", "w", d(2021, 1, 5, 11), 1), log(2, "a", "w", d(2021, 1, 12, 11), 1), log(2, "a", "w", d(2021, 1, 12, 11), 1),
                                  log(3, "a", "w", d(2021, 1, 12, 12), 1)], LOGS)
    got = engagement.first_week_activity(members, logs)
    assert list(map(tuple, got.collect())) == [(dt.date(2021, 1, 4), 2, 1, 1, 1.0)]
    assert "SortMergeJoin" in got._jdf.queryExecution().sparkPlan().toString()
