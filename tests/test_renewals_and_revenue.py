"""Renewal and revenue reports against plain loops over random histories."""

import datetime as dt
import random
from collections import Counter

import pytest

from tests.histories import (
    ACTIVITIES, CATALOGUE, DAY, HISTORY, MEMBERS, ORDERS, PRODUCTS, STATES, T, by_user, denver, is_free, is_paid, low, state,
)
from tidemark.plans import churn, renewals, revenue


@pytest.fixture(scope="module")
def world(spark):
    draw = random.Random(11)
    users = [f"u{i:02}" for i in range(40)]
    history = []
    for u in users:
        at = T(2020, 1, 1) + draw.random() * 200 * DAY
        for _ in range(draw.randint(1, 9)):
            sub, pay = draw.choice(STATES)
            ends = at + draw.choice((30, 200, 250, 300)) * DAY if pay not in (None, "none") else None
            history.append((u, at, sub, pay, ends, at))
            at += draw.choice((0, 0.0001, 1, 30, 60)) * DAY
    history += history[::7]
    members = [(u, int(i % 9 == 4), ("US", "usa", None, "DE", " united states ")[i % 5], None, None, f" {u}@X.test " if i % 6 else " ", "F", "L", "UTC")
               for i, u in enumerate(users) if i % 8 != 7]
    failed, orders = [], []
    for n in range(160):
        at = T(2020, 3, 1) + draw.randint(0, 60) * 7 * DAY
        failed.append((n, draw.choice(users), at, draw.choice(("renewalFailed",) * 4 + ("cancelRequested", "login")), draw.choice((f"Renewal attempt {n}: no funds {n % 3}", None))))
        orders.append((n, draw.choice(users), at + draw.choice((0, 1, 30, 30.0001, 14)) * DAY, n % 7 > 0, None, draw.choice(("USD", " usd", "EUR")),
                       draw.choice((None, 10.0, 25.5)), 12.0, draw.choice((["m1"], ["try"], ["bike", "c12"], ["bike"], []))))
    requests = [(1000 + i, r[0], r[1] + dt.timedelta(seconds=draw.choice((-300, -299, 0, 300, 301))), draw.choice(("cancelRequested", "autoDowngrade")), draw.choice(("On REQUEST", "expired", None)))
                for i, r in enumerate(history[::2])]
    failed += requests + [(5000 + r[0], *r[1:]) for r in requests[::3]]
    frames = dict(history=(history, HISTORY), members=(members, MEMBERS), activities=(failed, ACTIVITIES), purchases=(orders, ORDERS), products=(CATALOGUE, PRODUCTS))
    return {n: rows for n, (rows, _) in frames.items()}, {n: spark.createDataFrame(rows, schema).cache() for n, (rows, schema) in frames.items()}


def test_renewal_recovery_equals_a_loop(world):
    rows, frames = world
    failures = by_user([a for a in rows["activities"] if a[3] == "renewalFailed"], 1)
    histories, bought = by_user(rows["history"]), by_user(rows["purchases"], 1)
    want = {}
    for user, own in failures.items():
        own.sort(key=lambda a: (a[2], a[0]))
        episodes = [[own[0]]]
        for a in own[1:]:
            if a[2] - episodes[-1][-1][2] <= 14 * DAY:
                episodes[-1].append(a)
            else:
                episodes.append([a])
        for i, e in enumerate(episodes):
            last, nxt = e[-1][2], episodes[i + 1][0][2] if i + 1 < len(episodes) else T.max
            inside = lambda t: t <= last + 30 * DAY and t < nxt
            paid = sorted((o[2], o[0], o[6] if o[6] is not None else 12.0 if "usd" in o[5].lower() else None) for o in bought.get(user, ())
                          if o[3] and ("m1" in o[8] or "c12" in o[8]) and o[2] > last and inside(o[2]))
            cause = e[-1][4] and e[-1][4].split(": ")[1]
            outcome = "recovered" if paid else "lost" if is_free(state(histories[user], inside)) else "open"
            want[user, e[0][2]] = (last, len(e), cause, outcome, paid[0][0] if paid else None, paid[0][2] if paid else None)
    got = renewals.renewal_recovery(frames["activities"], frames["purchases"], frames["products"], frames["history"]).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    assert {w[3] for w in want.values()} == {"recovered", "lost", "open"}


def test_renewal_day_waterfall_equals_a_count_per_day(world):
    rows, frames = world
    first, last = dt.date(2020, 8, 1), dt.date(2021, 1, 31)
    cohorts, want = {}, {}
    for user, own in by_user(rows["history"]).items():
        past = [r for r in own if r[1] < T(2020, 8, 1)]
        if past:
            s = max(past, key=lambda r: (r[1], low(r[2]), low(r[3]), (r[4] is not None, r[4] or r[1])))
            if is_paid(s[2:4]) and s[3] != "monthly" and first <= s[4].date() <= last:
                cohorts.setdefault(s[4].date(), []).append(own)
    for day, members in cohorts.items():
        for n in range((last - day).days + 1):
            at = day + n * DAY
            want[day, at] = (len(members), sum(is_paid(state(own, lambda t: t.date() <= at)) for own in members))
    got = renewals.renewal_day_waterfall(frames["history"], first, last).collect()
    assert want and {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def paying(rows, day):
    secondary = {m[0] for m in rows["members"] if m[1]}
    return {u: s for u, own in by_user(rows["history"]).items() if u not in secondary and is_paid(s := state(own, lambda t: denver(t) <= day))}


def test_fiscal_months_of_uneven_length(spark, world):
    rows, frames = world
    starts = [dt.date(2020, 4, 5), dt.date(2020, 5, 1), dt.date(2020, 6, 20), dt.date(2020, 9, 1), dt.date(2021, 1, 1), dt.date(2021, 8, 1)]
    calendar = spark.createDataFrame([(s, 20, i) for i, s in enumerate(starts)], "month_start date, fiscal_year int, fiscal_month int")
    logs = [(f"u{i % 5}", T(2020, 3, 1) + i * 9 * DAY) for i in range(60)] * 2
    as_of = dt.date(2021, 3, 10)
    got = revenue.fiscal_month_report(calendar, *(frames[n] for n in ("history", "activities", "members", "purchases", "products")),
                                      spark.createDataFrame(logs, "user_id string, start timestamp_ntz"), as_of).orderBy("month_start").collect()
    assert [r["month_start"] for r in got] == starts[:5]
    for i, r in enumerate(got):
        end = starts[i + 1] - DAY if i < 4 else as_of
        before, after = set(paying(rows, starts[i] - DAY)), set(paying(rows, end))
        assert (r["opening"], r["added"], r["lost"], r["closing"]) == (len(before), len(after - before), len(before - after), len(after))
        assert r["active_members"] == len({u for u, t in logs if starts[i] <= denver(t) <= end})
        orders = [o for o in rows["purchases"] if o[3] and ("m1" in o[8] or "c12" in o[8]) and starts[i] <= denver(o[2]) <= end]
        assert r["new_orders"] + r["renewal_orders"] == len(orders)
        assert r["usd"] == pytest.approx(sum(o[6] if o[6] is not None else 12.0 if "usd" in o[5].lower() else 0 for o in orders))


def test_recurring_revenue_equals_a_walk_over_the_months(world):
    rows, frames = world
    as_of = dt.date(2021, 3, 10)
    price = {("premium", "monthly"): 20.0, ("premium", "yearly"): 15.0, ("coach-plus", "yearly"): 30.0}
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(15)]
    ever, old, want = set(), {}, []
    for i, month in enumerate(months):
        new = {u: price.get(s, 0.0) for u, s in paying(rows, months[i + 1] - DAY if i < 14 else as_of).items()}
        if new or want:
            both = [new[u] - old[u] for u in new if u in old]
            want.append((month, len(new), sum(v for u, v in new.items() if u not in ever), sum(v for u, v in new.items() if u in ever and u not in old),
                         sum(d for d in both if d > 0), sum(d for d in both if d < 0), -sum(v for u, v in old.items() if u not in new), sum(new.values())))
        ever |= set(new)
        old = new
    got = revenue.recurring_revenue(frames["history"], frames["members"], frames["products"], as_of).orderBy("month").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert tuple(g[:2]) == w[:2] and tuple(g[2:]) == pytest.approx(w[2:])


def test_cohort_revenue_adds_up(world):
    rows, frames = world
    got = revenue.cohort_revenue(frames["history"], frames["activities"], frames["purchases"], dt.date(2021, 3, 10)).collect()
    joined = {u: min((r[1] for r in own if is_paid(r[2:4])), default=None) for u, own in by_user(rows["history"]).items()}
    month = lambda t: (t.year, t.month)
    counted = [o for o in rows["purchases"] if o[3] and joined.get(o[1]) and month(joined[o[1]]) <= month(o[2]) and o[2] < T(2021, 3, 11)]
    assert sum(r["usd"] for r in got) == pytest.approx(sum(o[6] if o[6] is not None else 12.0 if "usd" in o[5].lower() else 0 for o in counted))
    sizes = Counter(month(t) for t in joined.values() if t and t < T(2021, 3, 11))
    assert {(r["cohort_month"].year, r["cohort_month"].month): r["members"] for r in got} == sizes
    for r in got:
        same = [o for o in counted if month(joined[o[1]]) == month(r["cohort_month"]) and (o[2].year - r["cohort_month"].year) * 12 + o[2].month - r["cohort_month"].month == r["months_since"]]
        assert r["buyers"] == len({o[1] for o in same})
    assert len(got) == sum((2021 - y) * 12 + 3 - m + 1 for y, m in sizes)


def test_churns_and_cancellations(world):
    rows, frames = world
    as_of = dt.date(2021, 1, 15)
    profile, want = {m[0]: m for m in rows["members"]}, Counter()
    requests = [a for a in rows["activities"] if a[3] == "cancelRequested" or a[3] == "autoDowngrade" and "request" in (a[4] or "").lower()]
    for user, own in by_user(rows["history"]).items():
        past = sorted({r[1:4] for r in own if denver(r[1]) <= as_of}, key=lambda r: (r[0], low(r[1]), low(r[2])))
        if len(past) > 1 and is_free(past[-1][1:]) and is_paid(past[-2][1:]) and not profile.get(user, (0, 0))[1]:
            at = past[-1][0]
            days = (as_of - denver(at)).days
            recency = "0-90" if days <= 90 else "91-180" if days <= 180 else "181-360" if days <= 360 else None
            abroad = user in profile and profile[user][2] == "DE"
            cancelled = any(a[1] == user and abs(a[2] - at) <= dt.timedelta(minutes=5) for a in requests)
            for market in ("FOREIGN" if abroad else "DOMESTIC", "ALL"):
                want[recency, market, cancelled] += recency is not None
    got = churn.churn_and_cancellation_totals(frames["history"], frames["activities"], frames["members"], as_of).collect()
    assert {tuple(r) for r in got} == {(a, b, want[a, b, True], want[a, b, False], want[a, b, True] + want[a, b, False]) for a, b, _ in want if a}
    assert any(c for (_, _, flag), c in want.items() if flag) and len(got) == len(set(k[:2] for k in want if k[0]))


def test_sales_leads_of_every_run_day(spark, world):
    rows, frames = world
    first, last = dt.date(2020, 3, 1), dt.date(2021, 6, 1)
    logs = [(i // 2, f"u{i % 40:02}", T(2020, 2, 1) + i // 2 * 7 * DAY / 4) for i in range(600) if i % 2 == 0] * 2
    profile, want = {m[0]: m for m in rows["members"]}, {}
    for user, own in by_user(rows["history"]).items():
        steps = sorted({r[1:4] for r in own}, key=lambda r: (r[0], low(r[1]), low(r[2])))
        for i in range(1, len(steps)):
            run = denver(steps[i][0]) + 14 * DAY
            m = profile.get(user)
            if (steps[i - 1][1:] == ("coach-plus", "yearly") and is_free(steps[i][1:]) and first <= run <= last and m and not m[1] and m[5].strip()
                    and m[2] in ("US", " united states ") and (i + 1 == len(steps) or denver(steps[i + 1][0]) > run)):
                done = {x[0] for x in logs if x[1] == user and dt.date(2020, 3, 1) <= denver(x[2]) <= run}
                bikes = [(o[2], o[0]) for o in rows["purchases"] if o[1] == user and o[3] and "bike" in o[8] and denver(o[2]) <= run]
                want[run, user] = (denver(steps[i][0]), m[5].strip().lower(), "F", "L", "UTC", len(done), denver(max(bikes)[0]) if bikes else None, "bike" if bikes else None)
    got = churn.churned_sales_leads(frames["history"], frames["members"], spark.createDataFrame(logs, "log_id long, user_id string, start timestamp_ntz"),
                                    frames["purchases"], frames["products"], first, last).collect()
    assert want and {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
