"""Tests that salted joins and distributed rankings match plain Spark and mitigate hot-key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetglass.operators import ranking
from fleetglass.operators.skew import HotKeys, lookup_join, many_to_many_join
from fleetglass.operators.two_hops import count_two_hops
from fleetglass.plans.accounts import account_score_summary
from fleetglass.session import temporarily
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, num_rows, value_col, hot=(0,), keys=400):
    """Create a DataFrame where each key in ``hot`` has a third of the rows. Some keys are null."""
    key = when(col("id") % 97 != 0, pmod(xxhash64("id", lit(value_col)), lit(keys)))
    for remainder, hot_key in enumerate(hot):
        key = when(col("id") % 3 == remainder, hot_key).otherwise(key)
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), col("id").alias(value_col)
    )


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_only_in_skewed_data(spark):
    assert not HotKeys(create_skewed_df(spark, 30000, "a", hot=()), ["key"])
    assert len(HotKeys(create_skewed_df(spark, 30000, "a"), ["key"]).pieces) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    left = create_skewed_df(spark, 3000, "a", hot=(0, None))
    right = create_skewed_df(spark, 300, "b", hot=()).union(
        spark.createDataFrame([(0, 1), (0, 1)])
    )
    assert_same_rows(
        lookup_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_on_left", [(), (0,), (0, 1000)])
def test_many_to_many_join_matches_plain_join(spark, how, hot_on_left):
    left = create_skewed_df(spark, 600, "a", hot_on_left)
    right = create_skewed_df(spark, 300, "b", (0, 5))
    assert_same_rows(
        many_to_many_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    left = create_skewed_df(spark, 60000, "a")
    right = left.groupBy("key").count()
    with temporarily(spark, {"spark.sql.shuffle.partitions": 32}):
        assert get_max_partition_fraction(left.join(right, "key")) > 0.33
        assert get_max_partition_fraction(lookup_join(left, right, ["key"])) < 0.1


def test_rejects_mismatched_join_key_types(spark):
    left = create_skewed_df(spark, 10, "a")
    with pytest.raises(TypeError, match="key"):
        lookup_join(left, left.select(col("key").cast("int")), ["key"])


def test_range_sort_balances_partitions_with_duplicate_rows(spark):
    keys_df = create_skewed_df(spark, 60000, "a").select("key")
    assert get_max_partition_fraction(ranking.range_sort(keys_df, ["key"])) < 0.2


def test_rows_are_numbered_in_order_without_gaps(spark):
    df = create_skewed_df(spark, 5000, "a")
    order_by = [desc("key"), col("a")]
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(ranking.number_rows(df, order_by), expected)


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_key_matches_window_function(spark, n):
    df = create_skewed_df(spark, 6000, "a", hot=(0, None)).withColumn(
        "a", col("a") % 1000
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("a")))
    expected = df.withColumn("rn", row_number).filter(col("rn") <= n)
    assert_same_rows(ranking.top_n_per_key(df, ["key"], [desc("a")], n), expected)


def test_latest_n_per_key_breaks_ties_ascending_with_nulls_last(spark):
    addresses = [None, *(f"10.0.0.{host}" for host in range(11))]
    df = spark.createDataFrame(
        [("d", ip, 1) for ip in addresses], "id string, ip string, time int"
    )
    latest_rows = (
        ranking.latest_n_per_key(df, ["id"], "time", ["ip"]).orderBy("rn").collect()
    )
    assert [row.ip for row in latest_rows] == sorted(addresses[1:])[:10]


def test_hot_key_is_salted_with_high_shuffle_partition_count(spark):
    df = spark.range(2_000_000).selectExpr("if(id < 1600, -1, id) AS key")
    with temporarily(spark, {"spark.sql.shuffle.partitions": 20_000}):
        hot_keys = HotKeys(df, ["key"])
    assert list(hot_keys.pieces.values()) in ([32], [64])


def test_two_hop_counts_match_plain_join(spark):
    left = create_skewed_df(spark, 900, "a", (0, 1), 60).selectExpr(
        "pmod(hash(a), 300) AS start", "key"
    )
    right = create_skewed_df(spark, 900, "b", (0, 1), 60).selectExpr(
        "key", "pmod(hash(b), 400) AS end"
    )
    left = left.dropna().distinct()
    right = right.dropna().distinct()
    expected = left.join(right, "key").groupBy("start").agg(count_distinct("end"))
    assert_same_rows(count_two_hops(left, right), expected)


def test_account_summary_avoids_join_explosion_on_cloned_devices(spark):
    clones_df = spark.range(60_000).selectExpr(
        "concat('clone', id % 3) AS device_id", "id"
    )
    account_devices_df = clones_df.selectExpr("id DIV 3 AS account_id", "device_id")
    device_map_df = clones_df.selectExpr(
        "device_id", "string(id DIV 3 + id % 3 * 5000) AS instance_id"
    )
    scores_df = spark.sql(
        "SELECT 'clone1' AS device_id, 0.5D AS score, true AS is_flagged"
    )
    summary_df = account_score_summary(
        account_devices_df, device_map_df, scores_df
    ).drop("account_id")
    assert_same_rows(
        summary_df.groupBy(*summary_df.columns).count(),
        [(3, 1, 30_000, 20_000, 0.5, 20_000)],
    )
