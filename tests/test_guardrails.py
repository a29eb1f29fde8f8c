"""Guardrails of the weekly buyers metric against plain Python."""

import datetime as dt
from collections import defaultdict
from statistics import correlation, fmean

import duckdb
import pytest
from plain_results import DAY, Log, monday
from shop_data import data_root

from shoplytics.operators import guardrails
from shoplytics.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = f"{data_root()}/{request.param}"
    return folder, Log(folder)


def close(got, expected):
    return got is expected is None or got == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_review_of_candidates(spark, case):
    folder, log = case
    users, buyers, cents, sales = (defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(int))
    for user, events in log.by_user.items():
        for time, name, revenue in events:
            users[time.date()].add(user)
            if name == "purchase":
                buyers[time.date()].add(user)
                cents[time.date()] += revenue
                sales[time.date()] += 1
    weekly = {day: n for day, n, _ in log.buyers()}
    metrics = {
        "dau": lambda d: len(users[d]),
        "revenue_cents": lambda d: cents[d],
        "aov_cents": lambda d: cents[d] / sales[d] if sales[d] else None,
        "buyers": lambda d: len(buyers[d]),
        "wpau": lambda d: weekly[d],
    }
    active = set(weekly)
    reviewed = sorted(d for d in active if {d + k * DAY for k in range(-6, 15)} <= active)
    assert len(reviewed) > 10
    out = jobs.north_star_review(spark, folder).collect()
    assert [r.metric for r in out] == list(metrics)
    for row, x in zip(out, metrics.values(), strict=True):
        days = [d for d in reviewed if x(d) is not None]
        steps = [abs(x(d) - x(d - DAY)) for d in days if x(d - DAY) is not None]
        assert row.days == len(days) and close(row.noise, fmean(steps) / fmean(map(x, days)))
        for got, first in ((row.same_week, -6), (row.next_week, 1), (row.second_week, 8)):
            week = [sum(cents[d + k * DAY] for k in range(first, first + 7)) for d in days]
            assert close(got, correlation(list(map(x, days)), week))


def test_review_without_enough_dates(spark):
    events = spark.createDataFrame([(1, "purchase", dt.datetime(2025, 1, 1), 5)], "user_id long, event_name string, event_time timestamp_ntz, revenue_cents long")
    for rows in (events, events.limit(0)):
        out = guardrails.north_star_review(rows).collect()
        assert [tuple(r) for r in out] == [(name, 0, None, None, None, None) for name in guardrails.CANDIDATES]


def test_gaming_alerts(spark, case):
    folder, log = case
    active, bought = defaultdict(set), defaultdict(set)
    for user, events in log.by_user.items():
        for time, name, _ in events:
            active[time.date()].add(user)
            if name == "purchase":
                bought[time.date()].add(user)

    def week(end):
        dates = [end - k * DAY for k in range(7)]
        users = set().union(*(active.get(d, ()) for d in dates))
        buyers = set().union(*(bought.get(d, ()) for d in dates))
        n = max(len(users), 1)
        return len(users), len(buyers), len(buyers) / n, sum(len(active.get(d, ())) for d in dates) / n

    expected = []
    for day in sorted(active):
        (wau, wpau, rate, days), (wau0, wpau0, rate0, days0) = week(day), week(day - 7 * DAY)
        alerts = (
            wau > wau0 and rate < rate0 and wpau <= wpau0,
            wau < wau0 and rate > rate0 and wpau <= wpau0,
            (days - days0) * (wpau - wpau0) < 0,
        )
        expected.append((day, wau, wpau, rate, days, *(alerts if wau0 else (None,) * 3)))
    assert [tuple(r) for r in jobs.north_star_gaming_alerts(spark, folder).collect()] == expected
    assert any(row[5] or row[6] for row in expected) and any(row[7] for row in expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refunds(spark, name):
    folder = f"{data_root()}/{name}"
    orders = duckdb.sql(f"SELECT o_orderkey, o_custkey, o_orderdate FROM '{folder}/orders.parquet'").fetchall()
    known = {key: (monday(time.date()), buyer) for key, buyer, time in orders if time is not None and buyer is not None}
    weeks = defaultdict(lambda: defaultdict(list))
    for key, flag in duckdb.sql(f"SELECT l_orderkey, l_returnflag FROM '{folder}/lineitem.parquet'").fetchall():
        if key in known:
            week, buyer = known[key]
            weeks[week][buyer].append(flag == "R")
    expected = []
    for week, buyers in sorted(weeks.items()):
        lines = [line for own in buyers.values() for line in own]
        rate = 100 * sum(lines) / len(lines)
        expected.append((week, len(lines), sum(lines), rate, rate < 3, len(buyers), sum(not all(own) for own in buyers.values())))
    assert [tuple(r) for r in jobs.refund_guardrail(spark, folder).collect()] == expected


def test_refunds_at_the_limit(spark):
    """Made-up orders: 3 of 100 purchases refunded is not within the limit, 2 of 100 is; unusable orders are left out."""
    day = dt.datetime(2025, 1, 8)
    orders = spark.createDataFrame([(1, 7, day), (2, 7, day + 7 * DAY), (3, None, day), (4, 7, None)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    lines = [(key, "R" if k < refunds else None) for key, refunds in ((1, 3), (2, 2), (3, 9), (4, 9), (5, 9)) for k in range(100)]
    out = guardrails.refund_guardrail(orders, spark.createDataFrame(lines, "l_orderkey long, l_returnflag string")).collect()
    assert [(r.order_week, r.refunded, r.within_limit) for r in out] == [(dt.date(2025, 1, 6), 3, False), (dt.date(2025, 1, 13), 2, True)]
