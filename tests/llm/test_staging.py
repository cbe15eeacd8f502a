"""Joins of wide rows with lists of keys."""

import pytest

from tessera.llm import staging


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_long_lists_join_like_short_ones(spark, monkeypatch, how):
    rows = spark.createDataFrame([(i % 700 if i % 50 else None, str(i % 9), i) for i in range(2000)], "id long, part string, marks int")
    keys = spark.createDataFrame([(i * 3, str(i % 9), i) for i in range(400)] + [(None, "1", 0), (3, "1", 7)], "id int, part string, extra int")
    for on in (["id"], ["id", "part"]):
        list_of_keys = keys.select(*on, "extra")
        expected = rows.join(list_of_keys, on, how)
        monkeypatch.setattr(staging, "BROADCAST_ROWS", 10)
        found = staging.join_keys(rows, list_of_keys, on, how)
        assert found.columns == expected.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_long_lists_are_not_broadcast(spark):
    keys = staging.stage(spark.range(200_000).withColumnRenamed("id", "doc_id"), "test-keys")
    rows = spark.range(100).withColumnRenamed("id", "doc_id")
    plan = staging.join_keys(rows, keys, ["doc_id"], "left_semi")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftSemi" in line]
    assert joins and not any("strategy=broadcast" in line for line in joins)
