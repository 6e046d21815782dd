"""Test that hot keys are spread across partitions without dropping or duplicating rows."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from haulscope.operators.ranking import exact_quantiles, filter_top_ranks, with_rank
from haulscope.operators.skew import (
    Lookup,
    get_skew_sample_limit,
    sample_for_skew,
    salted_join,
)
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.session import MAX_BROADCAST_BYTES, ROWS_PER_SLICE, overridden
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Yield rows where a third share one asset and timestamp, and a sixth have a null key."""
    fixed_plan_conf = {
        ROWS_PER_SLICE: "500",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, fixed_plan_conf):
        yield spark.range(NUM_ROWS).selectExpr(
            "id AS reading_id",
            "if(id % 3 = 0, 'hot', if(id % 6 = 1, NULL, string(id % 5000))) AS asset_id",
            "timestamp_seconds(if(id % 3 = 0, 0, id)) AS event_time",
        )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) > NUM_ROWS / 2
    return max(sizes) / sum(sizes)


def owners(spark):
    return spark.createDataFrame(
        [("hot", "a"), ("2", "b"), ("gone", "c"), (None, "d")], ["asset_id", "owner"]
    )


def test_timeline_distributes_hot_key_with_identical_timestamps(skewed):
    lagged_df = ASSET_HISTORY.with_previous(skewed.dropna(), "reading_id").dropna()
    assert largest_partition_fraction(lagged_df) < 0.1


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    assert (
        largest_partition_fraction(
            salted_join(skewed, owners(spark), ["asset_id"], "left")
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.filter("reading_id < 9000")
    expected_df = df.join(owners(spark), "asset_id", how)
    assert_rows_equal(
        salted_join(df, owners(spark), ["asset_id"], how),
        collect_sorted_rows(expected_df),
    )


def test_skew_sample_is_capped_without_losing_lag_values(spark, skewed):
    with overridden(spark, {ROWS_PER_SLICE: "1"}):
        assert sample_for_skew(skewed, ["reading_id"]).count() == get_skew_sample_limit(
            spark
        )
        single_asset_df = skewed.withColumns(
            {"asset_id": lit("a"), "event_time": lit(0)}
        )
        lagged_df = ASSET_HISTORY.with_previous(
            single_asset_df.checkpoint(), "reading_id"
        )
        assert (
            lagged_df.filter("previous_reading_id = reading_id - 1").count()
            == NUM_ROWS - 1
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    broadcast_df = Lookup(owners(spark), ["asset_id"]).attach(skewed)
    with overridden(spark, {MAX_BROADCAST_BYTES: "100"}):
        shuffled_df = Lookup(owners(spark), ["asset_id"]).attach(skewed)
    assert "SortMergeJoin" not in get_physical_plan(
        broadcast_df
    ) and "SortMergeJoin" in get_physical_plan(shuffled_df)
    assert (
        broadcast_df.exceptAll(shuffled_df).isEmpty()
        and shuffled_df.count() == NUM_ROWS
    )


def test_quantiles_match_numpy(spark):
    groups = {"one": [4], "two": [1, 10], "many": [n * n % 37 - 5 for n in range(500)]}
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame([*values, ("none", None)], "key string, value int")
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", probabilities),
        [
            (key, len(g), *np.quantile(g, list(probabilities.values())).tolist())
            for key, g in groups.items()
        ],
    )


def test_ties_share_rank_and_nulls_sort_last(spark):
    df = spark.createDataFrame([(3,), (3,), (2,), (2,), (None,), (None,)], "value int")
    assert_rows_equal(
        filter_top_ranks(df, "value", 3), [(3, 1), (3, 1), (2, 3), (2, 3)]
    )
    assert collect_sorted_rows(filter_top_ranks(df, "value", 5)).count((None, 5)) == 2


def test_global_rank_across_slices(spark):
    values = [n * n % 401 for n in range(900)]
    ranked_df = with_rank(
        spark.createDataFrame([(value,) for value in values], "value int"), "value"
    )
    assert_rows_equal(
        ranked_df,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )
