"""Test the large-input code paths for row numbering, running totals, quantiles and joins."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from creditloom.operators import joins, ordering, quantiles
from creditloom.plans.preparation.segments import feature_box_statistics
from tests.building import create_df
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql_definition,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPS = ("hot", "cold", None)


@pytest.fixture
def grouped_values():
    rng = random.Random(1)
    groups = rng.choices(GROUPS, weights=[20, 1, 3], k=600)
    return list(zip(groups, rng.sample(range(10_000), 600)))


def get_group_values_desc(rows, group):
    return sorted(
        (value for row_group, value in rows if row_group == group), reverse=True
    )


def test_group_positions_are_consecutive_across_partitions(spark, grouped_values):
    df = create_df(spark, "g string, v int", grouped_values).repartition(3, "v")
    numbered_df = ordering.add_group_position(df, [desc("v")], ["g"])
    groups = {group: get_group_values_desc(grouped_values, group) for group in GROUPS}
    expected = [
        (g, v, i, len(values))
        for g, values in groups.items()
        for i, v in enumerate(values)
    ]
    assert_rows_equal(numbered_df, expected)
    assert (
        numbered_df.filter("g = 'hot'").select(spark_partition_id()).distinct().count()
        > 2
    )


def test_ungrouped_positions_follow_code_point_order(spark):
    ids = [f"B_{i}" for i in range(999_800, 1_000_200)] + ["b_1", "\uffff", "😀"]
    numbered_df = ordering.add_group_position(
        create_df(spark, "id string", zip(ids)), ["id"]
    )
    assert_rows_equal(
        numbered_df,
        [(row_id, position, len(ids)) for position, row_id in enumerate(sorted(ids))],
    )


def test_running_totals_accumulate_across_partitions(spark, grouped_values):
    df = create_df(spark, "g string, v int", grouped_values).repartition(3, "v")
    totals_df = ordering.with_running_totals(df, {"v": col("v")}, [desc("v")], ["g"])
    expected = []
    for group in GROUPS:
        values = get_group_values_desc(grouped_values, group)
        expected += [
            (group, *pair, sum(values)) for pair in zip(values, accumulate(values))
        ]
    assert "hashpartitioning" not in get_physical_plan(totals_df)
    assert_rows_equal(totals_df, expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, grouped_values):
    df = create_df(spark, "g string, v int", grouped_values).repartition(3, "v")
    top_n_df = ordering.top_n_per_group(df, 3, [desc("v")], ["g"], "place")
    groups = {
        group: get_group_values_desc(grouped_values, group)[:3] for group in GROUPS
    }
    assert "row_number(), 3, Partial" in get_physical_plan(top_n_df)
    assert_rows_equal(
        top_n_df,
        [(g, v, i) for g, values in groups.items() for i, v in enumerate(values, 1)],
    )


def test_top_n_is_not_truncated_for_large_n(spark):
    df = spark.range(0, 9000, numPartitions=3).withColumn("g", col("id") % 2)
    top_n_df = ordering.top_n_per_group(df, 1200, ["id"], ["g"], "place")
    assert_rows_equal(top_n_df, [(i, i % 2, i // 2 + 1) for i in range(2400)])


SAMPLES = {
    "one": [4.0],
    "two": [1.0, 4.0],
    "odd": [1.0, 2.0, 3.0, 10.0, 11.0],
    "constant": [7.0] * 6,
    "hot middle": [0.0] * 40 + [-1.0, -0.0, 2.5, 3.5],
    "tight cluster": [1 + step * 1e-13 for step in range(100)] + [-1e6, 1e9],
    "extremes": [-1.7e308, -1.0, 5e-324, 1e-323, 1.5e-323, 3.0, 1.7e308],
    "long tail": np.random.default_rng(2).lognormal(0, 6, 500).tolist(),
}


@pytest.mark.parametrize("sample", SAMPLES)
def test_median_is_exact_with_range_narrowing(spark, sample):
    df = create_df(spark, "v double", [(value,) for value in [*SAMPLES[sample], None]])
    assert quantiles.exact_median(df, "v", max_buffered=0) == statistics.median(
        SAMPLES[sample]
    )


def test_median_of_all_null_column_is_none(spark):
    assert (
        quantiles.exact_median(
            create_df(spark, "v double", [(None,)]), "v", max_buffered=0
        )
        is None
    )


@pytest.mark.parametrize("max_buffered", [0, 10_000])
def test_exact_quantiles_match_numpy_regardless_of_buffer_limit(spark, max_buffered):
    groups = SAMPLES | {None: [3.0, 1.0]}
    rows = [
        (group, value, -value, None)
        for group, values in groups.items()
        for value in values
    ]
    df = create_df(spark, "g string, up double, down double, absent int", rows)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles_df = quantiles.exact_quantiles(
        df, ["up", "down", "absent"], probabilities, ["g"], max_buffered
    )
    results = collect_rows(quantiles_df)
    assert len(results) == len(groups)
    for group, value_quantiles, negated_quantiles, null_quantiles in results:
        assert value_quantiles == pytest.approx(
            np.quantile(groups[group], probabilities), rel=1e-14
        )
        assert negated_quantiles == pytest.approx(
            np.quantile(np.negative(groups[group]), probabilities), rel=1e-14
        )
        assert null_quantiles is None


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    keys = [("hot", None, f"k{i}")[i % 3] for i in range(1200)]
    df = create_df(spark, "n int, key string", enumerate(keys)).repartition(4, "n")
    lookup = {"hot": 1, "k2": 2, "unused": 3}
    joined_df = joins.salted_lookup(
        df, create_df(spark, "key string, v int", lookup.items()), "key"
    )
    assert_rows_equal(
        joined_df, [(key, n, lookup.get(key)) for n, key in enumerate(keys)]
    )
    partitions_per_key = Counter(
        key
        for key, _ in set(collect_rows(joined_df.select("key", spark_partition_id())))
    )
    assert partitions_per_key["hot"] > 1 and partitions_per_key[None] > 1


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (2, False)])
def test_summary_is_broadcast_only_within_limit(
    spark, grouped_values, limit, is_broadcast
):
    df = create_df(spark, "g string, v int", grouped_values).repartition(3, "v")
    joined_df = joins.join_summary(df, df.groupBy("g").count(), ["g"], limit)
    group_counts = Counter(group for group, _ in grouped_values)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_rows_equal(
        joined_df,
        [(group, value, group_counts[group]) for group, value in grouped_values],
    )


@pytest.mark.parametrize("limit, kept", [(2, 1), (1, 10)])
def test_prefilter_applies_only_to_batches_within_limit(spark, limit, kept):
    batch_df = create_df(spark, "id long", [(3,), (3,)])
    assert (
        joins.prefilter_by_batch_keys(spark.range(10), batch_df, "id", limit).count()
        == kept
    )


def test_histogram_based_box_statistics_match_sql_definition(spark, odd_dir):
    box_stats_df = feature_box_statistics(spark, odd_dir, max_buffered=0)
    assert_tables_equal(
        box_stats_df, run_sql_definition("feature_box_statistics", odd_dir)
    )
