"""Positions inside groups that are cut into buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ordering import bucket_number, positions, quantile_bucket


def test_buckets_follow_the_largest_group_and_keep_positions(spark):
    rows = [("big", i * 7 % 5003) for i in range(5000)] + [("small", i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, x bigint")
    number = bucket_number(df, ["g"], rows_per_bucket=200)
    assert number == 25 and bucket_number(df, ["g"]) == 1
    cut = quantile_bucket(df, ["g"], "x", number)
    assert cut.groupBy("g", "bucket").count().agg(F.max("count")).first()[0] <= 400
    found = {tuple(r) for r in positions(cut, ["g"], [], ["x"]).select("g", "x", "position").collect()}
    wanted = {(g, x, i) for g in ("big", "small") for i, x in enumerate(sorted(x for h, x in rows if h == g))}
    assert found == wanted
