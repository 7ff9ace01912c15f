"""Property tests: the skew-safe operators equal their plain definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.operators.running import running_sum, sequence_number, trailing_mean
from pitwall.operators.tables import merge_all_columns

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(2000, 2004),
              st.integers(0, 10_000), st.integers(-5, 5)),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[2]))


@SETTINGS
@given(rows=rows_strategy)
def test_running_sum_equals_whole_entity_window(spark, rows):
    df = spark.createDataFrame(rows, "e INT, season INT, t INT, v INT")
    # The order must be consistent with the season chunks: order by (season, t).
    got = running_sum(df, ["e"], "season", ["season", "t"], F.col("v").cast("bigint"), "rs")
    w = Window.partitionBy("e").orderBy("season", "t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("rs", F.sum(F.col("v").cast("bigint")).over(w))
    assert sorted(map(tuple, got.select("e", "t", "rs").collect())) == \
        sorted(map(tuple, want.select("e", "t", "rs").collect()))


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 5))
def test_trailing_mean_equals_rows_window(spark, rows, width):
    df = spark.createDataFrame(rows, "e INT, season INT, t INT, v INT")
    seq = sequence_number(df, ["e"], "season", ["season", "t"], "seq")
    got = trailing_mean(seq, ["e"], "seq", F.col("v").cast("double"), width, "m", "n")
    w = Window.partitionBy("e").orderBy("season", "t").rowsBetween(-(width - 1), 0)
    want = df.select("e", "t", F.avg(F.col("v").cast("double")).over(w).alias("m"),
                     F.count(F.lit(1)).over(w).cast("int").alias("n"))
    def norm(rs):
        return sorted((r[0], r[1], round(r[2], 9), r[3]) for r in rs)
    assert norm(got.select("e", "t", "m", "n").collect()) == norm(want.collect())


keyed = st.lists(st.tuples(st.integers(0, 8), st.text("ab", max_size=2)), max_size=10,
                 unique_by=lambda r: r[0])


@SETTINGS
@given(target=keyed, source=keyed)
def test_merge_equals_a_dictionary_update(spark, target, source):
    t = spark.createDataFrame(target, "k INT, v STRING")
    s = spark.createDataFrame(source, "k INT, v STRING")
    model = dict(target)
    model.update(dict(source))
    got = sorted(map(tuple, merge_all_columns(t, s, ["k"]).collect()))
    assert got == sorted(model.items())


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=15),
       extra=st.lists(st.integers(0, 15), max_size=5))
def test_components_equal_union_find(spark, edges, extra):
    ids = sorted({a for e in edges for a in e} | set(extra))
    if not ids:
        return
    nodes = spark.createDataFrame([(i,) for i in ids], "id INT")
    e = spark.createDataFrame(edges or [], "src INT, dst INT")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {i: min(members[find(i)]) for i in ids}
    assert got == want


@SETTINGS
@given(values=st.lists(st.sampled_from([1.0, 2.5, 2.5, 3.0, 7.25, 9.0, None]), min_size=1,
                       max_size=40), parts=st.integers(1, 6))
def test_global_rank_equals_window_rank(spark, values, parts):
    from pitwall.operators.ranking import global_rank
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, x DOUBLE")
    got = global_rank(df, F.col("x").desc(), "r", partitions=parts)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("x").desc())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == \
        sorted(map(tuple, want.select("id", "r").collect()))


def test_components_of_a_long_chain(spark, scratch):
    n = 500
    edges = spark.range(n - 1).selectExpr("(id * 7) % 500 as a").selectExpr("a as src", "(a + 7) % 500 as dst")
    got = connected_components(spark.range(n + 1).toDF("id"), edges).collect()
    assert {r.id: r.component for r in got} == {i: 0 if i < n else n for i in range(n + 1)}
