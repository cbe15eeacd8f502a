"""Property tests with generated small tables (nulls and repeated keys included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.changes import merge_upsert
from tessera.operators.ranking import global_rank
from tessera.operators.rows import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.integers(0, 5))
values = st.one_of(st.none(), st.integers(-3, 3))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), values, st.integers(0, 9)), min_size=1, max_size=30))
def test_latest_per_key_is_the_maximum(spark, data):
    df = spark.createDataFrame(data, "k int, v int, t int")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    expect = {}
    for k, v, t in data:
        cand = (t, v)
        best = expect.get(k)
        order = lambda x: (x[0], x[1] is not None, x[1] if x[1] is not None else 0)
        if best is None or order(cand) > order(best):
            expect[k] = cand
    assert got == expect


@SETTINGS
@given(st.lists(values, min_size=1, max_size=40))
def test_global_rank_counts_better_values(spark, data):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, "v", "rank", buckets=4).collect()}
    for i, v in enumerate(data):
        assert got[i] == (None if v is None else 1 + sum(1 for w in data if w is not None and w > v))


@SETTINGS
@given(
    st.lists(st.tuples(keys, values), max_size=15, unique_by=lambda r: r[0] if r[0] is not None else object()),
    st.lists(st.tuples(keys, values), max_size=15, unique_by=lambda r: r[0] if r[0] is not None else object()),
)
def test_merge_twice_equals_merge_once(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, "k int, v int")
    source = spark.createDataFrame(source_rows, "k int, v int").filter(F.col("k").isNotNull())
    once = merge_upsert(target, source, ["k"])
    twice = merge_upsert(once, source, ["k"])

    def order(row):
        return tuple((x is None, x if x is not None else 0) for x in row)

    def as_rows(df):
        return sorted((tuple(r) for r in df.collect()), key=order)

    assert as_rows(once) == as_rows(twice)
    merged = dict((k, v) for k, v in target_rows if k is not None)
    merged.update(dict((k, v) for k, v in source_rows if k is not None))
    keyed = [(k, v) for k, v in as_rows(once) if k is not None]
    assert sorted(keyed, key=order) == sorted(merged.items(), key=order)
