"""Small hand-checked inputs for edge cases the shared tables rarely reach.

All rows below are made up for the tests; dates are in 2025 and unstated times
are 12:00.
"""

import datetime as dt

from shoplytics.operators import activity, north_star, revenue, rfm
from shoplytics.sources.schemas import STORED_EVENT_SCHEMA


def ts(month, day, hour=12, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


def events(spark, rows):
    return spark.createDataFrame([(u, n, t, 1, r) for u, n, t, r in rows], STORED_EVENT_SCHEMA)


def test_rfm_and_concentration_example(spark):
    rows = [(i, "purchase", ts(1, i, 23), 100) for i in range(1, 8) for _ in range(i)]
    rows.append((99, "view_product", ts(1, 8, 1), 0))
    ev = events(spark, rows)
    metrics = rfm.rfm_metrics(ev)
    got = sorted(tuple(r) for r in metrics.collect())
    assert got == [(i, 8 - i, i, 100 * i) for i in range(1, 8)]
    scores = {r.user_id: r.rfm_segment for r in rfm.rfm_scores(metrics).collect()}
    assert [scores[i] for i in range(1, 8)] == ["111", "211", "322", "422", "433", "544", "555"]
    top = [r.user_id for r in rfm.rfm_top_users(rfm.rfm_scores(metrics), 2).collect()]
    assert top == [7, 6]
    conc = revenue.revenue_concentration(revenue.user_revenue_deciles(ev)).collect()
    assert [r.pct_of_total_revenue for r in conc] == [25.0, 21.43, 17.86, 14.29, 10.71, 7.14, 3.57]
    assert [r.cumulative_pct for r in conc] == [25.0, 46.43, 64.29, 78.57, 89.29, 96.43, 100.0]


def test_rfm_scores_stable_under_repartitioning(spark):
    rows = [(i, "purchase", ts(1, 1 + i % 20), 100 * (i % 7)) for i in range(1, 400) for _ in range(1 + i % 3)]
    ev = events(spark, rows)
    one = sorted(tuple(r) for r in rfm.rfm_scores(rfm.rfm_metrics(ev.repartition(1))).collect())
    many = sorted(tuple(r) for r in rfm.rfm_scores(rfm.rfm_metrics(ev.repartition(13))).collect())
    assert one == many


def test_weekly_buyers_example(spark):
    rows = [
        (1, "purchase", ts(1, 1), 100),
        (1, "purchase", ts(1, 7), 100),
        (2, "purchase", ts(1, 8), 100),
        (3, "view_product", ts(1, 2), 0),
        (3, "view_product", ts(1, 14), 0),
        (3, "view_product", ts(1, 15), 0),
    ]
    ev = events(spark, rows)
    daily = [(r.report_date.day, r.wpau) for r in north_star.wpau_daily(ev).collect()]
    assert daily == [(1, 1), (2, 1), (7, 1), (8, 2), (14, 1), (15, 0)]
    recent = [r.report_date.day for r in north_star.latest_rows(north_star.wpau_daily(ev), 2).collect()]
    assert recent == [14, 15]
    decomposition = [tuple(r) for r in north_star.wpau_decomposition(ev).collect()]
    assert decomposition == [("this_week", 1, 0, 0.0), ("prev_week", 3, 2, 66.67)]
    only_two = events(spark, [(2, "purchase", ts(1, 8), 100)])
    assert [tuple(r) for r in north_star.wpau_decomposition(only_two).collect()] == [
        ("this_week", 1, 1, 100.0),
        ("prev_week", 0, 0, None),
    ]


def test_empty_log(spark):
    ev = spark.createDataFrame([], STORED_EVENT_SCHEMA)
    assert [tuple(r) for r in north_star.wpau_decomposition(ev).collect()] == [
        ("this_week", 0, 0, None),
        ("prev_week", 0, 0, None),
    ]
    assert activity.power_user_curve(ev).count() == 0
    assert rfm.rfm_scores(rfm.rfm_metrics(ev)).count() == 0


def test_variant_names_trim_unicode_white_space(spark):
    from shoplytics.operators import quality
    from shoplytics.sources.schemas import RAW_EVENT_SCHEMA

    # Made-up raw rows with misspelt step names.
    names = ["purchase", "Purchase", "purchase\t", " checkout", "ADD_TO_CART ", "view product", "search", "Search"]
    rows = [(1, n, ts(1, 1), None, None, ts(1, 1), None) for n in names] + [(2, "Purchase", ts(1, 2), None, None, ts(1, 2), None)]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    got = [tuple(r) for r in quality.event_name_variants(raw).collect()]
    assert got == [
        ("ADD_TO_CART ", "add_to_cart", 1),
        (" checkout", "checkout", 1),
        ("Purchase", "purchase", 2),
        ("purchase\t", "purchase", 1),
    ]
    summary = quality.event_quality_summary(raw).first()
    assert (summary.total_rows, summary.step_rows, summary.variant_rows, summary.purchase_null_revenue_rows) == (9, 1, 5, 1)


def test_weekly_levers_and_new_users(spark):
    rows = [
        (1, "purchase", ts(1, 10), 100),  # buys before carting, same week
        (1, "add_to_cart", ts(1, 11), 0),
        (2, "add_to_cart", ts(1, 12), 0),  # carts, never pays
        (3, "search", ts(1, 2), 0),  # first seen the week before
        (3, "search", ts(1, 14), 0),
        (4, "add_to_cart", ts(1, 5), 0),  # carts last week, pays this week
        (4, "purchase", ts(1, 9), 100),
    ]
    ev = events(spark, rows)
    drivers = [tuple(r) for r in north_star.conversion_drivers(ev).collect()]
    assert drivers == [("this_week", 4, 2, 1, 50.0, 50.0), ("prev_week", 2, 1, 0, 50.0, 0.0)]
    fresh = [tuple(r) for r in north_star.wau_new_returning(ev).collect()]
    assert fresh == [("this_week", 4, 2, 2), ("prev_week", 2, 2, 0)]
