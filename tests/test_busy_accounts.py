"""Accounts that hold a large share of all rows: the funnel stays exact, and their rows are dealt over many tasks."""

import datetime as dt
import random
from collections import Counter

import pandas as pd

from shoplytics.operators import funnel
from shoplytics.sources.schemas import STORED_EVENT_SCHEMA

STEPS = ["view_product", "add_to_cart", "checkout", "purchase", "search"]


def made_up_log(spark):
    # Made-up events: accounts 1 to 3 emit a third of the rows, spread over 20 days.
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        rows.append((1 + i % 3, rnd.choice(STEPS), base + dt.timedelta(minutes=rnd.randrange(20 * 1440)), 1, 0))
    for u in range(4, 604):
        for _ in range(10):
            rows.append((u, rnd.choice(STEPS), base + dt.timedelta(minutes=rnd.randrange(3 * 1440)), 1, 0))
    return spark.createDataFrame(rows, STORED_EVENT_SCHEMA).repartition(8), pd.DataFrame(rows, columns=STORED_EVENT_SCHEMA.fieldNames())


def brute_force_stages(pdf, hours=24):
    out = {}
    for uid, g in pdf.groupby("user_id"):
        views = g[g.event_name == "view_product"].event_time
        if views.empty:
            continue
        v = views.min()
        w = g[(g.event_time >= v) & (g.event_time < v + pd.Timedelta(hours=hours))]

        def first(name):
            t = w[w.event_name == name].event_time
            return None if t.empty else t.min().to_pydatetime()

        out[uid] = (v.to_pydatetime(), first("add_to_cart"), first("checkout"), first("purchase"))
    return out


def test_funnel_exact_with_busy_accounts(spark):
    events, pdf = made_up_log(spark)
    for hours in (24, 1, 75):
        stages = funnel.funnel_user_stages(events, window=f"{hours} hours").collect()
        assert {r[0]: tuple(r[1:]) for r in stages} == brute_force_stages(pdf, hours)


def test_rows_of_a_busy_account_are_dealt_by_date(spark):
    events, _ = made_up_log(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = funnel.funnel_user_stages(events)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert Counter("_date" in line for line in joins) == {True: 1}
