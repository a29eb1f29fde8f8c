import datetime as dt

from shoplytics.operators import funnel
from shoplytics.sources.schemas import STORED_EVENT_SCHEMA, USER_SCHEMA


def _t(day, hh, mm=0):
    return dt.datetime(2025, 1, day, hh, mm)


def worked_example(spark):
    ev = [
        (1, "view_product", _t(6, 10), 1, 0),
        (1, "add_to_cart", _t(6, 10, 5), 1, 0),
        (1, "checkout", _t(6, 10, 10), 1, 0),
        (1, "purchase", _t(6, 10, 20), 1, 900),
        (2, "view_product", _t(6, 10), 1, 0),
        (2, "checkout", _t(6, 10, 5), 1, 0),
        (2, "add_to_cart", _t(6, 10, 10), 1, 0),
        (2, "purchase", _t(6, 10, 20), 1, 900),
        (3, "view_product", _t(6, 10), 1, 0),
        (3, "add_to_cart", _t(6, 10), 1, 0),
        (3, "add_to_cart", _t(6, 10, 5), 1, 0),
        (4, "view_product", _t(6, 10), 1, 0),
        (4, "add_to_cart", _t(7, 10), 1, 0),
        (5, "add_to_cart", _t(6, 10), 1, 0),
        (6, "view_product", _t(6, 10), 1, 0),
        (6, "view_product", _t(9, 10), 1, 0),
        (6, "add_to_cart", _t(9, 10, 5), 1, 0),
        (6, "Purchase", _t(6, 11), 1, 0),
    ]
    users = [
        (1, dt.date(2025, 1, 1), "US", "mobile"),
        (2, dt.date(2025, 1, 1), "US", "mobile"),
        (3, dt.date(2025, 1, 1), "DE", "desktop"),
        (4, dt.date(2025, 1, 1), "DE", "desktop"),
        (5, dt.date(2025, 1, 1), "FR", "tablet"),
        (6, dt.date(2025, 1, 1), None, "tablet"),
    ]
    return spark.createDataFrame(ev, STORED_EVENT_SCHEMA), spark.createDataFrame(users, USER_SCHEMA)


def test_worked_funnel(spark):
    events, users = worked_example(spark)
    stages = funnel.funnel_user_stages(events)
    assert stages.count() == 5
    overall = funnel.funnel_overall(stages).first()
    assert tuple(overall) == (5, 2, 1, 2, 40.0, 50.0, 200.0)
    by_device = [tuple(r) for r in funnel.funnel_by_dimension(stages, users, "device").collect()]
    assert by_device == [
        ("desktop", 2, 0.0, None, None, 0.0),
        ("mobile", 2, 100.0, 50.0, 200.0, 100.0),
        ("tablet", 1, 0.0, None, None, 0.0),
    ]
    by_country = [tuple(r)[:2] for r in funnel.funnel_by_dimension(stages, users, "country").collect()]
    assert by_country == [("DE", 2), ("US", 2), (None, 1)]


def test_empty_funnel_is_one_row(spark):
    events = spark.createDataFrame([], STORED_EVENT_SCHEMA)
    row = funnel.funnel_overall(funnel.funnel_user_stages(events)).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, None, None, None)]


def test_percentage_rounds_on_the_double(spark):
    from shoplytics.functions.columns import pct

    row = spark.range(1).select(pct(201, 20000).alias("p"), pct(1, 8).alias("q")).first()
    assert row.p == 1.0 and row.q == 12.5
