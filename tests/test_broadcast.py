import pytest
from pyspark.sql import functions as F

from dinerlens.operators.broadcast import bounded_table, broadcast_if_small, estimated_bytes


def _broadcasts(df):
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_bounded_table_keeps_rows_and_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 3)
        small = big.groupBy("k").count()
        side = bounded_table(small, 3, "per-key counts")
        assert sorted(tuple(r) for r in side.collect()) == [(0, 334), (1, 333), (2, 333)]
        assert _broadcasts(big.join(side, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bounded_table_refuses_more_rows_than_the_bound(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        bounded_table(spark.range(3), 2)


def test_broadcast_if_small_follows_the_size_estimate(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100_000).withColumn("k", F.col("id") % 7)
        small = spark.range(7).withColumnRenamed("id", "k")
        assert estimated_bytes(small) is not None
        assert _broadcasts(big.join(broadcast_if_small(small), "k"))
        # Above the byte limit the side is left to a shuffled join.
        assert not _broadcasts(big.join(broadcast_if_small(small, max_bytes=1), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bounded_table_of_an_empty_aggregate_keeps_its_schema(spark):
    empty = spark.range(10).filter("id < 0").groupBy((F.col("id") % 2).alias("k")).count()
    side = bounded_table(empty, 5, "per-key counts")
    assert side.count() == 0
    assert side.schema == empty.schema
    assert spark.range(3).withColumnRenamed("id", "k").join(side, "k").count() == 0
