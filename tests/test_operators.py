"""Operators on small hand-built tables, including nulls, ties and repeated keys."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    capitalize_word,
    hours_between,
    is_after_time_of_day,
    map_arg_max,
    map_mean,
    parse_date,
    parse_datetime,
    parse_money,
    safe_ratio,
    words,
)
from tessera.operators.changes import assert_unique, delete_cascade, delete_where, merge_upsert, update_where
from tessera.operators.nested import lookup_by_array, lookup_nest, lookup_unwind, unwind
from tessera.operators.quality import check_columns, check_foreign_key, check_unique
from tessera.operators.ranking import global_rank, top_k, top_n_per_group, top_ranked
from tessera.operators.rows import best_per_group, latest_per_key


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return out if order == "keep" else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_parse_money_and_dates(spark):
    df = spark.createDataFrame(
        [("$1,234.50", "2024-02-29", "2024-02-03 09:30:59"), (" 12.00 ", "2024-02-30", "25:70:00"),
         ("n/a", "31/02/2024", "N/A"), ("", "", ""), (None, None, None), ("500.00", "2024-13-45", "09.00")],
        "amount string, d string, t string",
    )
    got = df.select(parse_money("amount"), parse_date("d"), parse_datetime("t")).collect()
    assert [r[0] for r in got] == [Decimal("1234.50"), Decimal("12.00"), None, None, None, Decimal("500.00")]
    assert [r[1] for r in got] == [dt.date(2024, 2, 29), None, None, None, None, None]
    assert got[0][2] == dt.datetime(2024, 2, 3, 9, 30, 59)
    assert all(r[2] is None for r in got[1:])


def test_late_cutoff_and_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 9, 30, 59), dt.datetime(2024, 1, 2, 10, 30, 59)),
         (dt.datetime(2024, 1, 2, 9, 31, 0), None), (None, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(is_after_time_of_day("a", "09:31:00"), hours_between("a", "b")).collect()
    assert [tuple(r) for r in got] == [(False, 1.0), (True, None), (False, None)]


def test_words_keep_case_and_punctuation(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("Sale  sale,\tSALE\n\fend ",), ("",), (None,)], "text string")
    got = df.select(words("text")).collect()
    assert got[0][0] == ["Sale", "sale,", "SALE", "end"]
    assert got[1][0] == []
    assert got[2][0] is None


def test_capitalize_and_safe_ratio(spark):
    df = spark.createDataFrame([("north ", 3, 0), ("SOUTH", 3, 2), (None, 1, None)], "r string, n int, d int")
    got = df.select(capitalize_word("r"), safe_ratio("n", "d")).collect()
    assert [tuple(r) for r in got] == [("North", 0.0), ("South", 1.5), (None, 0.0)]


def test_map_helpers(spark):
    df = spark.createDataFrame([({"math": 90, "art": 90, "bio": 70},), ({},)], "m map<string,int>")
    got = df.select(map_arg_max("m"), map_mean("m")).collect()
    assert got[0][0] == "art" and abs(got[0][1] - 250 / 3) < 1e-9
    assert got[1][0] is None and got[1][1] is None


def test_latest_per_key_prefers_later_then_known_values(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", 10), (1, 5, None, 10), (1, 3, "b", 99), (2, None, "c", 1), (2, 1, "d", None)],
        "k int, ts int, v string, q int",
    )
    got = rows(latest_per_key(df, ["k"], ["ts", "q", "v"]))
    assert got == [(1, 5, "a", 10), (2, 1, "d", None)]


def test_best_per_group_ties_to_smaller_id(spark):
    df = spark.createDataFrame(
        [("x", 1, 10.0), ("x", 2, 10.0), ("x", 3, None), ("y", 4, None), (None, 5, 1.0)], "g string, id int, v double"
    )
    got = rows(best_per_group(df, ["g"], "v", "id", ["id"]))
    assert got == [("x", 1), ("y", None), (None, 5)]


def test_top_k_and_top_n_per_group(spark):
    df = spark.createDataFrame([(g, i, (i * 7) % 5) for g in ("a", "b") for i in range(10)], "g string, id int, v int")
    k = top_k(df, [F.desc("v"), F.asc("id")], 3, "r").collect()
    assert [(r["id"], r["v"], r["r"]) for r in k] == [(2, 4, 1), (2, 4, 2), (7, 4, 3)]
    per = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2, "r")
    got = rows(per.select("g", "id", "r"))
    assert got == [("a", 2, 1), ("a", 7, 2), ("b", 2, 1), ("b", 7, 2)]


def test_global_rank_matches_brute_force(spark):
    random.seed(7)
    data = [(i, random.choice([None, *range(30)])) for i in range(400)]
    df = spark.createDataFrame(data, "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, "v", "rank", buckets=8).collect()}
    for i, v in data:
        expect = None if v is None else 1 + sum(1 for _, w in data if w is not None and w > v)
        assert got[i] == expect


def test_top_ranked_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 8, 8, 8, 1, None])], "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in top_ranked(df, "v", 3, "rank").collect())
    assert got == [(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)]


def test_unwind_and_lookups(spark):
    left = spark.createDataFrame(
        [(1, [10, 11, 10]), (2, []), (3, None)], "id int, refs array<int>"
    )
    right = spark.createDataFrame([(10, "x"), (11, "y"), (12, "z")], "rid int, name string")
    u = unwind(left, "refs", pos_col="pos", element_col="ref")
    assert rows(u.select("id", "pos", "ref")) == [(1, 1, 10), (1, 2, 11), (1, 3, 10)]
    nested = lookup_nest(
        spark.createDataFrame([(10,), (13,)], "k int"), right, "k", "rid", "matches"
    ).collect()
    by_k = {r["k"]: [tuple(m) for m in r["matches"]] for r in nested}
    assert by_k == {10: [(10, "x")], 13: []}
    assert lookup_unwind(spark.createDataFrame([(10,), (13,)], "k int"), right, "k", "rid", "m").count() == 1
    arr = {r["id"]: [m["name"] for m in r["found"]] for r in lookup_by_array(left, right, "id", "refs", "rid", "found").collect()}
    assert arr == {1: ["x", "y"], 2: [], 3: []}


def test_merge_upsert_presence_not_values(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k int, v string, w int")
    source = spark.createDataFrame([(2, None, 21), (3, "c", 30), (None, "m", 1)], "k int, v string, w int")
    merged = merge_upsert(target, source, ["k"])
    assert rows(merged) == [(1, "a", 10), (2, None, 21), (3, "c", 30), (None, "m", 1), (None, "n", 0)]
    again = merge_upsert(merged.filter(F.col("k").isNotNull()), source.filter(F.col("k").isNotNull()), ["k"])
    assert rows(again) == rows(merged.filter(F.col("k").isNotNull()))
    partial = merge_upsert(target, source, ["k"], update=["w"], insert=["k", "v"])
    assert (2, "b", 21) in rows(partial) and (3, "c", None) in rows(partial)


def test_assert_unique_rejects_duplicate_source_keys(spark):
    with pytest.raises(ValueError):
        assert_unique(spark.createDataFrame([(1,), (1,)], "k int"), ["k"])


def test_update_where_touches_only_real_changes(spark):
    df = spark.createDataFrame([(1, "E", Decimal("10.00")), (2, "E", None), (3, "F", Decimal("5.00"))],
                               "id int, c string, p decimal(10,2)")
    stamp = dt.datetime(2025, 1, 1)
    new = update_where(df, F.col("c") == "E", {"p": F.col("p") * 2}, touch="updated_at", as_of=F.lit(stamp))
    got = {r["id"]: (r["p"], r["updated_at"]) for r in new.collect()}
    assert got[1] == (Decimal("20.00"), stamp) and got[2] == (None, None) and got[3] == (Decimal("5.00"), None)


def test_delete_where_and_cascade(spark):
    parent = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, active boolean")
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (9, "orphan")], "pid int, v string")
    assert delete_where(parent, ~F.col("active")).count() == 2
    kept, children = delete_cascade(parent, "id", ~F.col("active"), {"c": (child, "pid")})
    left = children["c"]
    assert rows(left) == [(1, "a"), (9, "orphan")]
    removed = child.join(left, ["pid", "v"], "left_anti")
    assert left.count() + removed.count() == child.count()


def test_quality_checks(spark):
    df = spark.createDataFrame(
        [(1, "a@x"), (2, "a@x"), (3, "b@x"), (3, "b@x"), (4, None), (5, None)], "id int, email string"
    )
    dup = rows(check_unique(df, ["email"]).select("email", "occurrences", "distinct_rows"))
    assert dup == [("a@x", 2, 2), ("b@x", 2, 1)]
    dup_id = rows(check_unique(df, ["id"]).select("id", "occurrences", "distinct_rows"))
    assert dup_id == [(3, 2, 1)]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "pid int")
    assert rows(check_foreign_key(child, "pid", parent, "id")) == [(7, 2)]
    bad = check_columns(df, ["id"], {"email_missing": F.col("email").isNull(), "big_id": F.col("id") > 4})
    assert rows(bad) == [(4, ["email_missing"]), (5, ["big_id", "email_missing"])]


def test_number_rows_and_assign_ids(spark):
    from tessera.operators.changes import assign_ids, number_rows

    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(500)], "id int, v int").repartition(7)
    got = sorted((r["v"], r["id"], r["n"]) for r in number_rows(df, ["v", "id"], 1, "n").collect())
    assert [n for _, _, n in got] == list(range(1, 501))
    target = spark.createDataFrame([(5,), (9,)], "oid long")
    new = spark.createDataFrame([("b",), ("a",)], "name string")
    assert sorted((r["name"], r["oid"]) for r in assign_ids(target, new, "oid", ["name"]).collect()) == [("a", 10), ("b", 11)]
    empty = target.limit(0)
    assert sorted(r["oid"] for r in assign_ids(empty, new, "oid", ["name"]).collect()) == [1, 2]


def test_update_and_delete_first(spark):
    from tessera.operators.changes import delete_first, update_first

    df = spark.createDataFrame([(1, "x", 1), (2, "x", 2), (3, "y", 3)], "k int, g string, v int")
    up = {r["k"]: r["v"] for r in update_first(df, F.col("g") == "x", {"v": F.lit(0)}, "k", [F.desc("k")]).collect()}
    assert up == {1: 1, 2: 0, 3: 3}
    assert sorted(r["k"] for r in delete_first(df, F.col("g") == "x", "k", ["k"]).collect()) == [2, 3]
    assert delete_first(df, F.col("g") == "none", "k", ["k"]).count() == 3


def test_sql_over_views(spark):
    from tessera.sources.tables import sql_over_views

    df = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    out = sql_over_views(spark, "SELECT sum(v) AS s FROM t WHERE k >= :lo", {"t": df}, {"lo": 2})
    assert out.collect()[0]["s"] == 20


def test_patch_json_records(spark):
    from tessera.functions import parse_json_records, patch_json_records

    # Made-up records for the test.
    df = spark.createDataFrame([('[{"name":"Ann","age":30},{"name":"Bo","age":null}]',)], "js string")
    rec = "struct<name:string,age:int>"
    new = F.struct(F.lit("Cy").alias("name"), F.lit(41).alias("age"))
    out = df.select(
        patch_json_records("js", rec, append=new, where=lambda r: r["name"] == "Ann", set_fields={"age": lambda r: r["age"] + 1})
    ).collect()[0][0]
    assert out == '[{"name":"Ann","age":31},{"name":"Bo"},{"name":"Cy","age":41}]'
    parsed = df.select(parse_json_records("js", rec)).collect()[0][0]
    assert [p["name"] for p in parsed] == ["Ann", "Bo"]


def test_count_distinct_and_pairs(spark):
    from tessera.operators.rows import count_distinct_by, join_pairs

    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", None)], "g string, v int")
    assert rows(count_distinct_by(df, ["g"], "v")) == [("a", 1), ("b", 0)]
    assert rows(count_distinct_by(df, ["g"], "v", count_null=True)) == [("a", 2), ("b", 1)]
    left = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    right = spark.createDataFrame([(2, 20), (3, 30)], "k int, w int")
    got = sorted((r["k"], tuple(r["pair"])) for r in join_pairs(left, right, "k", "right").collect())
    assert got == [(2, ("y", 20)), (3, (None, 30))]
