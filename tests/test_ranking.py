"""Exact NTILE equals SQL NTILE."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.functions.ranking import exact_ntile, rows_at


@pytest.mark.parametrize("n", [0, 4, 7, 1000])
@pytest.mark.parametrize("k", [5, 10])
def test_exact_ntile_matches_window_ntile(spark, n, k):
    rnd = random.Random(n * 31 + k)
    # Made-up rows with heavy ties: values drawn from only four levels, ids from the whole range of a long.
    ids = [rnd.randrange(-(2**63), 2**63) for _ in range(n)]
    rows = [(i, rnd.choice([0, 1, 1, 2, -7])) for i in ids]
    df = spark.createDataFrame(rows, "user_id long, v long").repartition(7)
    got = {r.user_id: r.b for r in df.withColumn("b", exact_ntile(df, F.col("v"), F.col("user_id"), k)).collect()}
    want = {r.user_id: r.b for r in df.withColumn("b", F.ntile(k).over(Window.orderBy("v", "user_id"))).collect()}
    assert got == want


def test_rows_at_ranks(spark):
    rnd = random.Random(2)
    values = sorted(rnd.choice([rnd.randrange(50), rnd.randrange(10**15)]) for _ in range(400))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    found = rows_at(df, F.lit(0), F.col("v"), {0: [1, 2, 77, 200, 400, 401]})
    assert found == {(0, r): (values[r - 1], values.index(values[r - 1])) for r in (1, 2, 77, 200, 400)}
