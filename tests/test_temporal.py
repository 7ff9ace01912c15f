"""Joins by time and ranks within groups against direct searches, on small made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within
from pitwall.operators.temporal import latest_before, overlapping_pairs


def test_latest_before_equals_a_search_when_one_key_fills_most_ranges(spark):
    rng = random.Random(1)
    key = lambda: rng.choice([1, 1, 1, 1, 1, 1, 2, 3, None])
    left = [(i, key(), rng.choice([None, *range(40)])) for i in range(300)]
    right = [(1000 + i, key(), rng.choice([None, *range(40)]), rng.choice([None, "x", "y"])) for i in range(60)]
    found = latest_before(spark.createDataFrame(left, "id long, k long, t long"), spark.createDataFrame(right, "n long, k long, t long, v string"),
                          ["k"], "t", ["n", "v"], tie="n", partitions=7)
    expected = {}
    for i, k, t in left:
        earlier = [(u, n, v) for n, j, u, v in right if None not in (k, t, u) and j == k and u < t]
        expected[i] = max(earlier, key=lambda x: x[:2])[1:] if earlier else (None, None)
    assert {r.id: (r.n, r.v) for r in found.collect()} == expected and found.count() == len(left)


def test_latest_before_an_empty_table_finds_nothing(spark):
    left = spark.createDataFrame([(1, 5)], "k long, t long")
    found = latest_before(left, spark.createDataFrame([], "k long, t long, n long"), ["k"], "t", ["n"], tie="n")
    assert [tuple(r) for r in found.collect()] == [(1, 5, None)]


def test_overlaps_come_once_even_with_a_span_over_all_bins(spark):
    rng = random.Random(2)
    rows = [(0, "a", -500, 5000)]  # one span meets every other of its group
    for i in range(1, 80):
        start = rng.randint(-300, 3000)
        rows.append((i, rng.choice("aab"), start, start + rng.choice([0, 1, 9, 10, 400])))
    rows.append((80, None, 0, 10))
    df = spark.createDataFrame(rows, "id long, team string, s long, e long")
    got = [(r.a.id, r.b.id) for r in overlapping_pairs(df, ["team"], "s", "e", 10, lambda a, b: a["id"] < b["id"]).collect()]
    expected = {(i, j) for i, t, s, e in rows for j, u, f, g in rows if i < j and t == u and t and s <= g and f <= e}
    assert set(got) == expected and len(got) == len(expected)


def test_ranks_within_groups_equal_a_window(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, 1.0, 2.0, 3.5])) for i in range(400)], "id long, g long, x double")
    order = F.col("x").desc_nulls_last()
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(order)))
    assert sorted(map(str, rank_within(df, ["g"], [order], "r", partitions=9).collect())) == sorted(map(str, expected.collect()))
