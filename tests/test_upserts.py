"""Inserts with rules for rows that are there already, and tables of which a load rewrites a part."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators.buckets import StoredBuckets
from tessera.operators.changes import ADD, KEEP_FIRST, LARGEST, REPLACE, SMALLEST, insert_on_conflict, merge_upsert

SCHEMA = "k int, first int, last int, low int, high int, total int, seller string"


def one_by_one(stored, rows):
    """The same inserts, one row after the other, in plain Python."""
    known = lambda *values: [v for v in values if v is not None]
    table = {r[0]: list(r) for r in stored}
    for row in rows:
        if row[0] is None:
            continue
        old = table.get(row[0])
        if old is None:
            table[row[0]] = list(row)
            continue
        table[row[0]] = [
            row[0],
            next(iter(known(old[1], row[1])), None),
            row[2],
            min(known(old[3], row[3]), default=None),
            max(known(old[4], row[4]), default=None),
            sum(known(old[5], row[5])) if known(old[5], row[5]) else None,
            old[6],
        ]
    return sorted(map(tuple, table.values()))


def test_rules_equal_inserts_one_by_one(spark):
    rng = random.Random(7)
    value = lambda: rng.choice([None, *range(9)])
    row = lambda k: (k, value(), value(), value(), value(), value(), rng.choice("ab"))
    stored, rows = [row(k) for k in range(0, 30, 2)], [row(rng.choice([None, *range(30)])) for _ in range(300)]
    new = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], SCHEMA + ", n int").repartition(5)
    rules = {"first": KEEP_FIRST, "last": REPLACE, "low": SMALLEST, "high": LARGEST, "total": ADD}
    found = insert_on_conflict(spark.createDataFrame(stored, SCHEMA), new, ["k"], ["n"], rules)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(one_by_one(stored, rows), key=str)


def test_expressions_see_the_stored_and_the_new_row(spark):
    stored = spark.createDataFrame([(1, 10, "a"), (2, 10, "a"), (3, None, "a")], "k int, price int, seller string")
    rows = spark.createDataFrame([(1, 8, "b"), (2, 12, "b"), (4, 1, "b")], stored.schema)
    cheaper = lambda column: lambda old, new: F.when(new["price"] < old["price"], new[column]).otherwise(old[column])
    found = insert_on_conflict(stored, rows, ["k"], ["price"], {"price": cheaper("price"), "seller": cheaper("seller")})
    assert sorted(map(tuple, found.collect())) == [(1, 8, "b"), (2, 10, "a"), (3, None, "a"), (4, 1, "b")]


def files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("load-*/_b=*/*.parquet")}


def test_a_load_leaves_other_buckets_untouched(spark, scratch):
    schema = "id bigint, v string"
    table = lambda: StoredBuckets(spark, f"{scratch}/t", ["id"], schema, buckets=8)
    merge = lambda old, new: merge_upsert(old, new, ["id"])
    stored = table()
    assert stored.read().count() == 0
    assert stored.change(spark.createDataFrame([(i, "a") for i in range(100)], schema), merge) == list(range(8))
    before, places = files(scratch), stored.places()
    touched = stored.change(spark.createDataFrame([(5, "b"), (None, "x")], schema), merge)
    assert len(touched) == 1
    assert {p: t for p, t in files(scratch).items() if p in before} == before and len(files(scratch)) == len(before) + 1
    again = table()  # another session finds the same table
    assert {b for b, place in again.places().items() if place != places[b]} == set(touched)
    assert sorted(map(tuple, again.read().collect())) == [(i, "b" if i == 5 else "a") for i in range(100)]


def test_buckets_may_lose_all_rows_and_stopped_loads_do_not_count(spark, scratch):
    schema = "id bigint, v string"
    stored = StoredBuckets(spark, f"{scratch}/t", ["id"], schema, buckets=4)
    rows = spark.createDataFrame([(i, "a") for i in range(20)], schema)
    stored.change(rows, lambda old, new: new)
    spark.createDataFrame([(1, "half", 0)], schema + ", _b int").write.partitionBy("_b").parquet(f"{scratch}/t/load-000002-stopped")
    assert StoredBuckets(spark, f"{scratch}/t", ["id"], schema, buckets=4).read().where("v = 'half'").count() == 0
    stored.change(rows, lambda old, new: old.limit(0))
    assert StoredBuckets(spark, f"{scratch}/t", ["id"], schema, buckets=4).read().count() == 0
