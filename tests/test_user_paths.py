"""Funnels by product, times to purchase, visits and purchase gaps against results worked out in plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from plain_results import STEPS, Log, monday
from shop_data import data_root, duck

from shoplytics.operators import funnel, visits
from shoplytics.plans import jobs
from shoplytics.sources.schemas import STORED_EVENT_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = f"{data_root()}/{request.param}"
    return folder, Log(folder)


def is_buyer(stages):
    return None not in stages[3:5] and stages[4] > stages[3]


def test_product_funnel(spark, case):
    folder, _ = case
    kept = duck(folder).sql(
        "SELECT user_id, product_id, event_name, event_time FROM shop_events "
        "WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
    )
    pairs = defaultdict(lambda: defaultdict(list))
    for user, product, name, time in kept.fetchall():
        pairs[user, product][name].append(time)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (_, product), times in pairs.items():
        if times[STEPS[0]]:
            first = min(times[STEPS[0]])
            end = first + dt.timedelta(days=1)
            found = [first, *(min((t for t in times[s] if first <= t < end), default=None) for s in STEPS[1:])]
            expected[product][0] += 1
            for k in (1, 2, 3):
                expected[product][k] += found[k] is not None and found[k - 1] is not None and found[k] > found[k - 1]
    got = jobs.product_funnel(spark, folder).collect()
    assert {r.product_id: [r.viewed, r.carted, r.checkout, r.purchased] for r in got} == expected
    assert [(-r.viewed, r.product_id) for r in got] == sorted((-v[0], product) for product, v in expected.items())


def test_time_to_purchase(spark, case):
    folder, log = case
    devices = {user: device for user, _, device in log.users}
    times = defaultdict(list)
    for row in log.stages():
        if row[0] in devices:
            times[devices[row[0]]] += [(row[4] - row[1]) / dt.timedelta(minutes=1)] if is_buyer(row) else []
    got = jobs.funnel_time_to_purchase(spark, folder).collect()
    assert len(got) == len(times)
    for device, converters, *quantiles in got:
        found = sorted(times[device])
        expected = [found[-(-p * len(found) // 100) - 1] if found else None for p in (25, 50, 75, 90)]
        assert converters == len(found) and quantiles == pytest.approx(expected)


def test_mobile_gap(spark, case):
    folder, log = case
    users = {u: row for u, *row in duck(folder).sql("SELECT user_id, device, country, signup_date FROM shop_users").fetchall()}
    strata, total = defaultdict(lambda: {"mobile": [], "desktop": []}), {"mobile": [], "desktop": []}
    for row in log.stages():
        device, country, signup = users.get(row[0], (None, None, None))
        if device in total:
            total[device].append(is_buyer(row))
            strata[country, signup and monday(signup)][device].append(is_buyer(row))
    compared = [s for s in strata.values() if s["mobile"] and s["desktop"]]
    weights = [len(s["mobile"]) + len(s["desktop"]) for s in compared]
    got = jobs.mobile_gap_adjusted(spark, folder).collect()
    assert [r.device for r in got] == ["mobile", "desktop"]
    for device, viewers, share, seen, adjusted in got:
        assert (viewers, seen) == (len(total[device]), sum(len(s[device]) for s in compared))
        assert share == (pytest.approx(100 * sum(total[device]) / viewers) if viewers else None)
        rates = [w * sum(s[device]) / len(s[device]) for w, s in zip(weights, compared, strict=True)]
        assert adjusted == (pytest.approx(100 * sum(rates) / sum(weights)) if weights else None)


def test_sessions(spark, case):
    folder, log = case
    expected = []
    for user, events in log.by_user.items():
        visit = []
        for event in sorted(events):
            if visit and event[0] - visit[-1][0] > dt.timedelta(minutes=90):
                expected.append((user, visit))
                visit = []
            visit.append(event)
        expected.append((user, visit))

    def summary(user, visit):
        bought = [cents for _, name, cents in visit if name == "purchase"]
        views = sum(name == "view_product" for _, name, _ in visit)
        return user, visit[0][0], visit[-1][0], len(visit), views, len(bought), sum(bought)

    got = sorted(tuple(r) for r in jobs.user_sessions(spark, folder).collect())
    assert got == sorted(summary(*e) for e in expected)


def test_purchase_gaps(spark, case):
    folder, log = case
    got = {r.user_id: r for r in jobs.purchase_gap_trend(spark, folder).collect()}
    for user, events in log.by_user.items():
        days = sorted({time.date() for time, name, _ in events if name == "purchase"})
        if not days:
            assert user not in got
            continue
        gaps = [(b - a).days for a, b in zip(days, days[1:], strict=False)]
        row = got.pop(user)
        assert (row.purchase_days, row.recency_days) == (len(days), (log.last - days[-1]).days)
        assert row.mean_gap_days == (pytest.approx(sum(gaps) / len(gaps)) if gaps else None)
        if len(gaps) < 2:
            assert row.gap_slope is None and row.trend is None
            continue
        middle = (len(gaps) - 1) / 2
        slope = sum((i - middle) * g for i, g in enumerate(gaps)) / sum((i - middle) ** 2 for i in range(len(gaps)))
        assert row.gap_slope == pytest.approx(slope, abs=1e-9)
        assert row.trend == ("steady" if abs(slope) < 1e-9 else "growing" if slope > 0 else "shrinking")
    assert not got


def test_gaps_and_sessions_of_made_up_buyers(spark):
    def at(day, hour=12, minute=0):
        return dt.datetime(2025, 1, day, hour, minute)

    # Made-up log: one buyer whose gaps shrink, and one visit that crosses midnight with a pause of exactly 90 minutes.
    rows = [(1, "purchase", at(d), 1, 100) for d in (1, 11, 16, 18)]
    rows += [(2, "search", at(3, 23, 30), None, 0), (2, "view_product", at(4, 1), 1, 0), (2, "search", at(4, 2, 31), None, 0)]
    events = spark.createDataFrame(rows, STORED_EVENT_SCHEMA)
    assert [tuple(r) for r in visits.purchase_gap_trend(events).collect()] == [(1, 4, 0, 17 / 3, -4.0, "shrinking")]
    found = visits.user_sessions(events).filter("user_id = 2").orderBy("session_start").collect()
    assert [tuple(r)[1:] for r in found] == [(at(3, 23, 30), at(4, 1), 2, 1, 0, 0), (at(4, 2, 31), at(4, 2, 31), 1, 0, 0, 0)]


def test_empty_log(spark):
    events = spark.createDataFrame([], STORED_EVENT_SCHEMA)
    users = spark.createDataFrame([], "user_id long, signup_date date, country string, device string")
    stages = funnel.funnel_user_stages(events)
    assert funnel.product_funnel(events).count() == funnel.funnel_time_to_purchase(stages, users).count() == 0
    assert visits.user_sessions(events).count() == visits.purchase_gap_trend(events).count() == 0
    expected = [("mobile", 0, None, 0, None), ("desktop", 0, None, 0, None)]
    assert [tuple(r) for r in funnel.mobile_gap_adjusted(stages, users).collect()] == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_visit_transitions(spark, name):
    """Against a walk through each user's events in order."""
    folder = f"{data_root()}/{name}"
    kept = "SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
    by_user = defaultdict(list)
    for user, action, time in duck(folder).sql(f"SELECT user_id, event_name, event_time FROM ({kept})").fetchall():
        by_user[user].append((time, STEPS.index(action) if action in STEPS else len(STEPS), action))
    seconds = defaultdict(list)
    for events in by_user.values():
        before = None
        for time, _, action in sorted(events):
            if before and time - before[0] > dt.timedelta(minutes=90):
                seconds[before[1], None].append(None)
                before = None
            seconds[(before[1] if before else None), action].append((time - before[0]).total_seconds() if before else None)
            before = time, action
        seconds[before[1], None].append(None)
    totals = Counter()
    for (action, _), times in seconds.items():
        totals[action] += len(times)
    got = {(r.from_event, r.to_event): r[2:] for r in jobs.visit_transitions(spark, folder).collect()}
    assert got.keys() == seconds.keys()
    for pair, times in seconds.items():
        count, share, mean = got[pair]
        assert count == len(times) and share == pytest.approx(100 * count / totals[pair[0]])
        assert mean is None if None in pair else mean == pytest.approx(sum(times) / count)
