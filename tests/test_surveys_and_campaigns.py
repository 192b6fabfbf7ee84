"""Survey, campaign, season and event-property reports against plain loops on small made-up rows."""

import datetime as dt
import json
import math
import random
from collections import Counter
from zoneinfo import ZoneInfo

import pytest

from tests.histories import ACTIVITIES, CATALOGUE, DAY, HISTORY, MEMBERS, ORDERS, PRODUCTS, STATES, T, by_user, denver, is_paid, state
from tidemark.plans import campaigns, challenges, surveys, versions
from tidemark.plans.event_properties import event_property_types
from tidemark.plans.subscription import state_intervals, subscriber_snapshot

RESPONSES = "response_id long, user_id string, submitted timestamp_ntz, survey_type string, rating int, remarks string"
LOGS = "log_id long, user_id string, start timestamp_ntz, software_number string, workout_id string"
CONSOLES = [("c1", "bike", None), ("c2", "treadmill", None), ("c3", "rower", None), ("c4", "sled", None)]
MORE = MEMBERS + ", created timestamp_ntz, subscription_type string, payment_type string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    users = [f"u{i}" for i in range(30)]
    history = [(u, T(2020, 1, 1) + draw.randint(0, 4000) * DAY / 10, *draw.choice(STATES), None) for u in users for _ in range(5)]
    history = [(*h, h[1] + draw.choice((0, 0, 1, 40, 300)) * DAY) for h in history] + [(*h, h[1] + 7 * DAY) for h in history[::9]]
    # Changes that arrive late and replace an earlier one at the same instant or two seconds after it.
    history += [(h[0], h[1] + dt.timedelta(seconds=2 * (i % 2)), "premium", "yearly", None, h[5] + 60 * DAY) for i, h in enumerate(history[::8])]
    members = [(u, int(i % 10 == 3), ("US", "USA", "DE")[i % 3], None, None, f" {u}@X.test", "F", "L", ("Asia/Tokyo", "asia/tokyo", None)[i % 3],
                T(2021, 3, 1) + i * 5 * DAY, ("premium", "free", "coach-plus")[i % 3 == 1 and 1 or i % 2 * 2], ("monthly", None, "none")[i % 7 == 5 or i % 11 == 5 and 2])
               for i, u in enumerate(users) if i != 6]
    logs = [(i, draw.choice(users), T(2020, 1, 31, 12) + draw.randint(0, 2000) * DAY / 4, draw.choice(("c1", "c2", "c3", "c4", "gone", None)), draw.choice(("w1", "w2", "w3", "w4", None)))
            for i in range(700)]
    answers = [(i, draw.choice((*users, None)), T(2020, 5, 1) + draw.randint(0, 300) * DAY, draw.choice(("NPS", "NPS", "Exit", "CSAT")), draw.choice((*range(11), None)),
                draw.choice((None, "", "Love the BIKE, love it", "billing is slow", "great bike", "never again billing"))) for i in range(400)]
    answers += [(1000 + a[0], a[1], a[2] + dt.timedelta(seconds=draw.choice((0, 60, 60.5, 61))), *a[3:]) for a in answers[::3]]
    return dict(history=history, members=members, logs=logs + logs[::5], answers=answers)


@pytest.fixture(scope="module")
def frames(spark, rows):
    return dict(history=spark.createDataFrame(rows["history"], HISTORY), members=spark.createDataFrame(rows["members"], MORE), logs=spark.createDataFrame(rows["logs"], LOGS),
                answers=spark.createDataFrame(rows["answers"], RESPONSES), consoles=spark.createDataFrame(CONSOLES, "software_number string, equipment_type string, product_line string"),
                activities=spark.createDataFrame([], ACTIVITIES))


def single(answers):
    """Answers that repeat none of at most 60 seconds before."""
    return [a for a in answers if a[1] is None or not any(
        b[1] == a[1] and b[3:] == a[3:] and (b[2], b[0]) < (a[2], a[0]) and (a[2] - b[2]).total_seconds() <= 60 for b in answers)]


def test_low_scores_once_with_equipment_and_address(rows, frames):
    kinds, emails, want = {c[0]: c[1] for c in CONSOLES}, {m[0]: m[5].strip().lower() for m in rows["members"]}, {}
    for a in single(rows["answers"]):
        if a[3] in ("NPS", "Exit") and a[4] is not None and a[4] <= 8:
            used = [(x[2], x[0], kinds[x[3]]) for x in rows["logs"] if x[1] == a[1] and x[3] in kinds and x[2] <= a[2]]
            want[a[0]] = (*a[1:5], "detractor" if a[4] <= 6 else "passive", a[5], max(used)[2] if used else None, emails.get(a[1]))
    got = surveys.low_score_followup(*(frames[n] for n in ("answers", "members", "logs", "consoles"))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_retention_by_score_equals_a_loop(rows, frames):
    as_of, want = dt.date(2021, 2, 1), Counter()
    own, secondary = by_user(rows["history"]), {m[0] for m in rows["members"] if m[1]}
    for a in single([a for a in rows["answers"] if a[3] == "NPS" and a[1]]):
        pays = lambda t: is_paid(state([h for h in own[a[1]] if h[1] < T(2021, 2, 2)], lambda x: x <= t))
        if a[4] is not None and a[1] not in secondary and a[2] < T(2021, 2, 2) and pays(a[2]):
            for days in (30, 200):
                if a[2] + days * DAY <= T(2021, 2, 2):
                    tag = "detractor" if a[4] <= 6 else "passive" if a[4] <= 8 else "promoter"
                    want[tag, days, "answers"] += 1
                    want[tag, days, "retained"] += pays(a[2] + days * DAY)
    got = surveys.retention_by_survey_score(frames["answers"], frames["history"], frames["members"], as_of, (30, 200)).collect()
    assert {(r[0], r[1], n): r[n] for r in got for n in ("answers", "retained")} == dict(want)
    assert all(r["rate"] == r["retained"] / r["answers"] for r in got)


def test_word_weights(spark, rows, frames):
    rated = [a for a in single(rows["answers"]) if a[3] in ("NPS", "Exit") and a[4] is not None and a[4] not in (7, 8)]
    high = [a for a in rated if a[4] >= 9]
    low = [a for a in rated if a[4] <= 6]
    got = {r["word"]: r for r in surveys.word_polarity(frames["answers"], prior=10.0).collect()}
    assert set(got) == {"love", "bike", "billing", "slow", "great", "never"}
    for word, r in got.items():
        h, n = (sum(word in (a[5] or "").lower() for a in side) for side in (high, low))
        share = (h + n) / len(rated)
        assert (r["high"], r["low"]) == (h, n)
        assert r["weight"] == pytest.approx(math.log((h + 10 * share) / (len(high) + 10)) - math.log((n + 10 * share) / (len(low) + 10)), abs=1e-6)


def test_priority_equipment_gives_one_type_each(rows, frames):
    kinds, order, want = {c[0]: c[1] for c in CONSOLES}, ["treadmill", "bike", "rower"], {}
    for m in rows["members"]:
        used = {kinds.get(x[3]) for x in rows["logs"] if x[1] == m[0] and denver(x[2]) <= dt.date(2021, 6, 30)} & set(order)
        if used and dt.date(2021, 4, 1) <= denver(m[9]) <= dt.date(2021, 6, 30) and m[10] != "free" and m[11] not in (None, "none") and m[2] != "DE":
            want[m[0]] = (m[5].strip().lower(), "F", "L", f"{m[10]}-{m[11]}", min(used, key=order.index))
    got = campaigns.priority_equipment(frames["members"], frames["logs"], frames["consoles"], priority=order).collect()
    assert want and {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_workouts_by_member_status_add_up(rows, frames):
    period = dt.date(2020, 3, 1), dt.date(2021, 2, 1)
    as_of = dt.date(2020, 12, 31)
    known = {m[0] for m in rows["members"]} & {h[0] for h in rows["history"] if denver(h[1]) <= as_of}
    done = {x[0]: x[1] for x in rows["logs"] if period[0] <= denver(x[2]) <= period[1] and x[1] in known}
    got = campaigns.workouts_by_member_status(frames["logs"], frames["members"], frames["history"], frames["activities"], *period, dt.date(2021, 4, 1), as_of).collect()
    assert sum(r["workouts"] for r in got) == len(done) and sum(r["users"] for r in got) == len(set(done.values()))
    new = {m[0] for m in rows["members"] if denver(m[9]) >= dt.date(2021, 4, 1)}
    assert sum(r["users"] for r in got if r["member_status"] == "New") == len(new & set(done.values()))
    types = {(r["user_type"], r["membership_type"]) for r in subscriber_snapshot(frames["history"], frames["activities"], frames["members"], as_of).collect()}
    assert {(r["user_type"], r["membership_type"]) for r in got} <= types


def test_season_report_equals_a_loop(spark, rows, frames):
    programs = {"p1": ["w1", "w2", "w2", "w3", "w4"], "p2": ["w1"], "p3": ["none"]}
    zones = {m[0]: "Asia/Tokyo" for m in rows["members"] if m[8] == "Asia/Tokyo"}
    counts = Counter()
    for _, user, start, _, workout in {x[0]: x for x in rows["logs"]}.values():
        local = start.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(zones.get(user, "America/Denver")))
        for p, ids in programs.items():
            counts[dt.date(local.year, local.month, 1), p, user] += workout in ids
    required = {"p1": 2, "p2": 1}
    finished = {k for k, n in counts.items() if n and n >= required[k[1]]}
    want = {}
    for month, p in {k[:2] for k, n in counts.items() if n}:
        mine = {k: n for k, n in counts.items() if k[:2] == (month, p) and n}
        done = [k for k in mine if k in finished]
        want[month, p] = (required[p], len(mine), len(done), sum(any(f[2] == k[2] and f[0] < month for f in finished) for k in done), sum(mine.values()))
    got = challenges.challenge_season_report(frames["logs"], spark.createDataFrame(list(programs.items()), "program_id string, workout_ids array<string>"), frames["members"]).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_state_versions_follow_every_load(spark, rows, frames, tmp_path):
    first, live = dt.date(2020, 7, 1), {}
    table = versions.StateVersionTable(spark, str(tmp_path / "states"))
    loaded = versions.with_load_day(frames["history"], first)
    days = sorted({max(h[5].date(), first) for h in rows["history"]})
    for n, day in enumerate(days):  # a plain rebuild after every load
        now = {}
        for user, own in by_user([h for h in rows["history"] if max(h[5].date(), first) <= day]).items():
            instants = sorted({h[1] for h in own})
            kept = [t for t, after in zip(instants, [*instants[1:], None]) if after is None or (after - t).total_seconds() >= 5]
            for t, after in zip(kept, [*kept[1:], None]):
                now[(user, t, *state(own, lambda x: x == t))] = after
        for key, end in now.items():
            old = live.get(key)
            live[key] = [end, False, old[2] if old else day, day if not old or old[:2] != [end, False] else old[3]]
        for key, old in live.items():
            if key not in now and not old[1]:
                old[1], old[3] = True, day
    middle = days[len(days) // 2]
    assert table.merge(loaded.where(f"load_day <= '{middle}'")) and table.merge(loaded.where(f"load_day > '{middle}'"))
    before = sorted(table.versions().collect(), key=str)
    assert not table.merge(loaded.where(f"load_day > '{middle}'")) and sorted(table.versions().collect(), key=str) == before
    got = {(r["user_id"], r["start_at"], r["subscription"], r["payment"]): [r["end_at"], r["is_deleted"], r["loaded_day"], r["updated_day"]] for r in before}
    assert got == live and len(before) == len(live)
    assert any(v[1] for v in live.values())
    whole = {tuple(r) for r in state_intervals(frames["history"]).select("user_id", "start_at", "end_at").collect()}
    assert {(r["user_id"], r["start_at"], r["end_at"]) for r in before if not r["is_deleted"]} == whole
    assert Counter(r["user_id"] for r in before if r["is_current"]) == Counter({h[0] for h in rows["history"]})


def test_event_properties(spark):
    def walk(value, path, out):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        out.append((path, kind, float(value) if kind == "number" else None))
        for inner, step in [(v, f".{k}") for k, v in value.items()] if kind == "object" else [(v, "[]") for v in value] if kind == "array" else []:
            walk(inner, path + step, out)
        return out

    good = ['{"a": [1, 2.5, "3", {"b": null}], "k": true}', '{"a": {"b": -7e2}, "a.b": [[]]}', " 12 ", '"x"', "null", "[]", "{}", '{"k": "1"}', '{"a": 123456789012345678}']
    bad = ["", "  ", "{", '{"a": 1, "a": 2}', "{} x", "1, 2", "1],[2", '1},{"v":2', "{'a': 1}", "[1,]", "01", "NaN", "nul"]
    events = [(i, "t", p) for i, p in enumerate([*good, *bad, None])] + [(0, "t", good[0]), (99, None, good[0])]
    want = {}
    for n, (_, kind, text) in enumerate(dict.fromkeys(events)):
        found = walk(json.loads(text), "$", []) if text in good else [("$", "missing" if text is None else "invalid", None)]
        for path, value_type, number in found:
            want.setdefault((kind, path, value_type), []).append((n, number))
    got = event_property_types(spark.createDataFrame(events, "event_id long, event_type string, props string")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {
        k: (len({n for n, _ in v}), len(v), *((min(x for _, x in v), max(x for _, x in v)) if k[2] == "number" else (None, None))) for k, v in want.items()}


def test_campaign_segments_take_the_first_that_fits(spark):
    at, later = T(2021, 5, 20), T(2021, 6, 2)
    users = spark.createDataFrame([(u,) for u in "abcdefgh"], "user_id string")
    activations = spark.createDataFrame([("a", at, " Gym ", None), ("a", at, "MARKETPLACE", later), ("b", at, "gym", T(2021, 5, 25)), ("c", at, "brand", None), ("d", at, "Brand", None),
                                         ("h", later, "gym", None)], "user_id string, activated timestamp_ntz, partner string, ended timestamp_ntz")
    orders = [(1, "d", at, True, "embed30 ", "USD", 1.0, 1.0, []), (2, "e", at, False, "EMBED30", "USD", 1.0, 1.0, []), (3, "f", at + DAY, True, None, "USD", 1.0, 1.0, ["m1"]),
              (4, "g", at + DAY, True, None, "USD", 1.0, 1.0, ["try"])]
    trials = [(i, u, t, "trialActivated", None) for i, (u, t) in enumerate((("f", at), ("g", at), ("h", T(2021, 4, 1))))]
    got = campaigns.campaign_segments(users, activations, spark.createDataFrame(orders, ORDERS), spark.createDataFrame(CATALOGUE, PRODUCTS),
                                      spark.createDataFrame(trials, ACTIVITIES), "2021-05-31").collect()
    assert {r["user_id"]: r["segment"] for r in got} == dict(a="marketplace", b="paid", c="brand", d="promo", e="paid", f="paid", g="trial", h="paid")


def test_new_members_with_first_workouts_and_memberships(spark):
    made = T(2021, 3, 4, 12)  # a Thursday
    members = [(u, 0, None, None, None, None, None, None, None, t, *plan) for u, t, plan in (
        ("a", made, ("premium", "yearly")), ("b", made, ("free", None)), ("old", T(2020, 2, 29, 12), ("free", "none")))]
    history = [("a", made, "premium", "monthly", None, made), ("a", made, "premium", "monthly", None, made), ("a", made + DAY, "premium", "yearly", None, made)]
    logs = [(1, "a", T(2021, 3, 1, 8), "c1", None), (2, "a", T(2021, 3, 8, 3), "c2", None), (3, "a", T(2021, 3, 8, 12), "c1", None)]  # Monday 3:00 UTC is Sunday in Denver
    got = campaigns.new_member_table(
        spark.createDataFrame(members, MORE), spark.createDataFrame(logs * 2, LOGS), spark.createDataFrame(history, HISTORY),
        spark.createDataFrame([(1, "a", made, "trialActivated", None)] * 2, ACTIVITIES), spark.createDataFrame([("c1", "Bike 1"), ("c2", "A mill")], "software_number string, name string")).collect()
    day, week = dt.date(2021, 3, 4), dt.date(2021, 3, 1)
    assert {r["user_id"]: tuple(r[1:]) for r in got} == {
        "a": (day, week, "premium yearly", 2, "premium monthly", made, "premium yearly", made + DAY, ["A mill", "Bike 1"], True, False),
        "b": (day, week, None, 0, None, None, None, None, [], False, True)}
