"""Joins to groups of very different sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallybook.operators.grouped import join_groups


def test_join_to_large_small_and_null_groups(spark):
    rows = spark.range(6000).selectExpr("id", "CASE WHEN id < 2500 THEN 'hot' WHEN id < 4000 THEN NULL ELSE concat('k', id % 1500) END AS key")
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("key IS NULL OR key <> 'k7'")
    got = join_groups(rows, groups, ["key"], "n")
    assert got.columns == ["id", "key", "n", "low"]
    want = rows.alias("r").join(groups.alias("g"), F.col("r.key").eqNullSafe(F.col("g.key"))).select("r.*", "n", "low")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert join_groups(rows.limit(0), groups.limit(0), ["key"], "n").count() == 0
