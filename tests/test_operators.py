"""Operators on small hand-built frames, checked against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.functions.states import is_free, is_paid, membership_type, user_type
from tidemark.functions.time import local_date, month_boundaries
from tidemark.operators.changes import intervals, state_at
from tidemark.operators.temporal import tolerance_join
from tidemark.plans.engagement import member_zone
from tidemark.plans.subscription import state_intervals

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)


def ts(s):
    return T0 + dt.timedelta(seconds=s)


def test_tolerance_join_matches_brute_force(spark):
    rnd = random.Random(7)
    left = [(i, "u1" if i % 3 else "u2", ts(rnd.randint(0, 600))) for i in range(60)]
    left += [(100, "u1", ts(0)), (101, "u1", None), (102, None, ts(5))]
    right = [(j, "u1" if j % 4 else "u2", ts(rnd.randint(-100, 700))) for j in range(80)]
    right += [(200, "u1", ts(30)), (201, "u1", ts(-30)), (202, "u1", ts(31)), (203, "u1", None)]
    l = spark.createDataFrame(left, "lid int, k string, lt timestamp_ntz")
    r = spark.createDataFrame(right, "rid int, k string, rt timestamp_ntz")
    got = {(x.lid, x.rid) for x in tolerance_join(l, r, "k", "lt", "rt", 30, 30).collect()}
    want = {(a, b) for a, ka, ta in left for b, kb, tb in right
            if ka is not None and ka == kb and ta is not None and tb is not None
            and -30 <= (tb - ta).total_seconds() <= 30}
    assert got == want
    assert (100, 200) in got and (100, 201) in got and (100, 202) not in got


def test_tolerance_join_asymmetric_window_and_left_rows_kept(spark):
    l = spark.createDataFrame([(1, "a", ts(0)), (2, "b", ts(0))], "lid int, k string, lt timestamp_ntz")
    r = spark.createDataFrame([(1, "a", ts(-13 * 86400)), (2, "a", ts(86400 + 1)), (3, "a", ts(86400))],
                              "rid int, k string, rt timestamp_ntz")
    rows = tolerance_join(l, r, "k", "lt", "rt", 13 * 86400, 86400, how="left").collect()
    assert sorted((x.lid, x.rid) for x in rows) == [(1, 1), (1, 3), (2, None)]


def test_state_at_picks_latest_change_with_ties_and_open_end(spark):
    ch = spark.createDataFrame([
        ("u", ts(0), "free", "none"), ("u", ts(100), "premium", "monthly"), ("u", ts(100), "premium", "yearly"),
        ("u", ts(200), "free", "none"), ("v", ts(50), None, None)],
        "user_id string, changed_at timestamp_ntz, subscription string, payment string")
    pts = spark.createDataFrame([("u", ts(-1)), ("u", ts(100)), ("u", ts(150)), ("u", ts(500)), ("v", ts(60)),
                                 ("w", ts(0))], "user_id string, at timestamp_ntz")
    iv = intervals(ch)
    excl = {(r.user_id, r.at): r.state_payment for r in state_at(pts, "at", iv).collect()}
    incl = {(r.user_id, r.at): r.state_payment for r in state_at(pts, "at", iv, inclusive=True).collect()}
    assert excl[("u", ts(-1))] is None and excl[("u", ts(100))] == "none" and incl[("u", ts(100))] == "yearly"
    assert excl[("u", ts(150))] == "yearly" and excl[("u", ts(500))] == "none"
    assert excl[("v", ts(60))] is None and excl[("w", ts(0))] is None
    assert state_at(pts, "at", iv).count() == pts.count()


def _blips_brute_force(rows, gap=5):
    """Repeatedly drop a change whose successor comes less than ``gap`` seconds later."""
    rows = sorted(rows)
    changed = True
    while changed:
        changed = False
        for i in range(len(rows) - 1):
            if (rows[i + 1][0] - rows[i][0]).total_seconds() < gap:
                del rows[i]
                changed = True
                break
    return rows


def test_state_intervals_drop_blips_like_repeated_removal(spark):
    raw = [(0, "premium", "monthly"), (3, "free", "none"), (6, "premium", "yearly"), (20, "free", "none"),
           (20, "premium", "yearly"), (30, "coach-plus", "yearly"), (34, "free", "none"), (100, None, None)]
    hist = spark.createDataFrame([("u", ts(s), a, b, None, ts(s)) for s, a, b in raw] + [("u", ts(0), "premium", "monthly", None, ts(0))],
                                 "user_id string, changed_at timestamp_ntz, subscription_set_to string, "
                                 "payment_set_to string, expiration_date_set_to timestamp_ntz, synced_at timestamp_ntz")
    got = [(r.start_at, r.subscription, r.payment) for r in state_intervals(hist).orderBy("seq").collect()]
    per_instant = {}
    for s, a, b in raw:
        key = (a or "", b or "")
        if ts(s) not in per_instant or key > per_instant[ts(s)][0]:
            per_instant[ts(s)] = (key, a, b)
    want = [(t, a, b) for t, a, b in _blips_brute_force([(t, v[1], v[2]) for t, v in per_instant.items()])]
    assert got == want
    ends = [(r.start_at, r.end_at) for r in state_intervals(hist).orderBy("seq").collect()]
    assert all(ends[i][1] == ends[i + 1][0] for i in range(len(ends) - 1)) and ends[-1][1] is None


def test_membership_and_user_type_rules(spark):
    cases = [
        ("premium", "monthly", False, False, "INDIVIDUAL MONTHLY", "Paid"),
        ("premium", "two-year", False, True, "INDIVIDUAL YEARLY", "Trial"),
        ("coach-plus", None, False, False, "FAMILY UNKNOWN", "Paid"),
        ("premium-non-equipment", "yearly", False, False, "PREMIUM NON-EQ YEARLY", "Paid"),
        ("premium", "monthly", True, True, "FREE NONE", "Free"),
        ("free", "monthly", False, True, "FREE NONE", "Free"),
        ("premium", "none", False, False, "FREE NONE", "Free"),
        ("legacy", "monthly", False, False, "OTHER", "Paid"),
        (None, None, False, False, "OTHER", "Paid"),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "s string, p string, sec boolean, trial boolean")
    out = df.select(membership_type("s", "p", "sec").alias("m")).withColumn("u", user_type("m", F.lit(False), F.lit(False)))
    df2 = df.withColumn("m", membership_type("s", "p", "sec")).withColumn("u", user_type("m", "sec", "trial"))
    assert [(r.m, r.u) for r in df2.collect()] == [(c[4], c[5]) for c in cases]
    assert out.count() == len(cases)


def test_paid_and_free_are_null_safe(spark):
    df = spark.createDataFrame([("premium", None), (None, "monthly"), ("free", None), (None, "none"), (None, None)],
                               "s string, p string")
    rows = df.select(is_paid("s", "p").alias("paid"), is_free("s", "p").alias("free")).collect()
    assert [(r.paid, r.free) for r in rows] == [(False, False), (False, False), (False, True), (False, True),
                                                (False, False)]


def test_month_boundaries_and_local_dates(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.datetime(2021, 7, 1, 3, 0)),
                                (dt.date(2020, 12, 1), dt.date(2021, 11, 30), dt.datetime(2021, 3, 14, 8, 59))],
                               "a date, b date, t timestamp_ntz")
    rows = df.select(month_boundaries("a", "b").alias("m"), local_date("t").alias("d")).collect()
    assert [r.m for r in rows] == [1, 11]
    assert [r.d for r in rows] == [dt.date(2021, 6, 30), dt.date(2021, 3, 14)]


def test_member_zone_falls_back_for_invalid_names(spark):
    m = spark.createDataFrame([("a", "Europe/London"), ("b", "AMERICA/DENVER"), ("c", None), ("d", "America/Arica"),
                               ("e", "US/Mountain")], "user_id string, tz string")
    got = {r.user_id: r.zone for r in member_zone(m).collect()}
    assert got == {"a": "Europe/London", "b": "America/Denver", "c": "America/Denver", "d": "America/Denver",
                   "e": "US/Mountain"}


def test_local_day_range_equals_local_date_test_at_extreme_offsets(spark):
    from tidemark.functions.time import local_day_range

    rnd = random.Random(11)
    base = dt.datetime(2021, 1, 1)
    stamps = [base + dt.timedelta(minutes=rnd.randint(-3 * 1440, 12 * 1440)) for _ in range(400)]
    stamps += [dt.datetime(2021, 1, 3, 9, 59), dt.datetime(2021, 1, 3, 10, 0), dt.datetime(2021, 1, 8, 10, 59),
               dt.datetime(2021, 1, 9, 11, 0), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "i int, ts timestamp_ntz")
    first, last = dt.date(2021, 1, 3), dt.date(2021, 1, 8)
    for zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago", "America/Denver", "UTC"):
        fast = {r.i for r in df.where(local_day_range("ts", first, last, zone)).collect()}
        exact = {r.i for r in df.where(local_date("ts", zone).between(first, last)).collect()}
        assert fast == exact and exact
        opened = {r.i for r in df.where(local_day_range("ts", None, last, zone)).collect()}
        assert opened == {r.i for r in df.where(local_date("ts", zone) <= last).collect()}


def test_with_event_before_matches_brute_force(spark):
    from tidemark.operators.temporal import with_event_before

    rnd = random.Random(5)
    pts = [(i, rnd.choice(["a", "b", "c", None]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 60))) for i in range(120)]
    pts += [(500, "a", None), (501, "a", T0 + dt.timedelta(days=40)), (502, "a", T0 + dt.timedelta(days=40))]
    evs = [(rnd.choice(["a", "b", None]), T0 + dt.timedelta(minutes=rnd.randint(-60 * 24 * 40, 60 * 24 * 70)))
           for _ in range(300)]
    evs += [("a", T0 + dt.timedelta(days=10)), ("a", T0 + dt.timedelta(days=40)), ("a", None)]
    p = spark.createDataFrame(pts, "pid int, k string, t timestamp_ntz")
    e = spark.createDataFrame(evs, "k string, e timestamp_ntz")
    for lookback in (30 * 86400.0, 2 * 3600.0, 0.0):
        got = {(r.pid, r.hit) for r in with_event_before(p, e, "k", "t", "e", lookback, "hit").collect()}
        want = {(pid, any(k is not None and t is not None and ek == k and et is not None
                          and t - dt.timedelta(seconds=lookback) <= et <= t for ek, et in evs))
                for pid, k, t in pts}
        assert got == want
        assert (501, True) in got and (502, True) in got
