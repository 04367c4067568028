"""Tests that a salted join matches an unsalted join and spreads a hot key across partitions."""

from pyspark.sql import functions as F

from tariffmill.joins import join_salted
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def test_salted_join_matches_unsalted_join(spark):
    keys = [None, 1, 1, 1, 2, 3]
    input_df = make_df(
        spark, "id long, key long", [(n // 2 or None, keys[n % 6]) for n in range(300)]
    )
    lookup_df = make_df(
        spark, "key long, name string", [(1, "a"), (2, None), (4, "d"), (None, "e")]
    )
    joined_df = join_salted(input_df, lookup_df, "key", salt_by="id")
    assert joined_df.columns == ["key", "id", "name"]
    assert_same_rows(joined_df, to_sorted_tuples(input_df.join(lookup_df, "key")))
    assert join_salted(input_df.limit(0), lookup_df, "key", salt_by="id").isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(20_000).withColumn(
        "key", F.greatest(F.col("id") - 19_000, F.lit(0))
    )
    lookup_df = session.range(1000).selectExpr("id as key", "-id as value")
    joined_df = join_salted(skewed_df, lookup_df, "key", salt_by="id")
    partition_sizes = [
        n
        for (n,) in to_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 3000
