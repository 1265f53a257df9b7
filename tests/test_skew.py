"""The salted join splits hot keys and returns exactly the plain join."""

from collections import Counter

from pyspark.sql import functions as F

from citeloom.operators.skew import hot_keys, salted_join
from citeloom.operators.two_hop import two_hop_merge


def frames(spark):
    # Key 1 holds a third of the rows of the large side; key 99 has no partner.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("k"),
        F.col("id").alias("row"),
    ).unionByName(spark.createDataFrame([(99, -1)], "k bigint, row bigint"))
    small = spark.range(1, 52).select(F.col("id").alias("k"), (F.col("id") * 10).alias("payload"))
    return big, small


def test_hot_keys_are_those_above_the_bytes_of_a_split(spark):
    big, _ = frames(spark)
    assert {r.k: r._splits for r in hot_keys(big, "k", bytes_per_split=1600).collect()} == {1: 10}
    # Every key above the bound is listed, and heavier rows count for more.
    assert hot_keys(big, "k", bytes_per_split=160).count() == 51
    assert {r.k: r._splits for r in hot_keys(big, "k", 16_000, F.lit(160)).collect()} == {1: 10}


def test_merge_join_splits_a_hub(spark):
    # Every paper cites paper 1, which cites paper 2.
    papers = spark.range(1, 2001).select(
        F.col("id").alias("paper_id"), F.when(F.col("id") == 1, F.array(F.lit(2))).otherwise(F.array(F.lit(1))).cast("array<bigint>").alias("references")
    )
    held = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paths = two_hop_merge(papers, bytes_per_split=1600).where("dst = 2").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in paths) == 1999
    assert max(r["count"] for r in paths) < 1000


def test_salted_equals_plain(spark):
    big, small = frames(spark)
    for how in ("inner", "left"):
        plain = Counter(map(tuple, big.join(small, "k", how).select("k", "row", "payload").collect()))
        salted = Counter(
            map(tuple, salted_join(big, small, "k", how=how, bytes_per_split=1600).select("k", "row", "payload").collect())
        )
        assert salted == plain
    assert (99, -1, None) in plain
