"""Skew-handling helpers match plain joins and windows while keeping partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linklake.common.bloom import bloom_prefilter
from linklake.common.joins import anti_join, lookup, lookup_content, filter_by_keys
from linklake.common.ordering import RangePartitionedWindow, add_row_numbers
from linklake.common.partitions import repartition_if_small, estimate_task_count
from linklake.common.salting import compute_salt_counts
from linklake.common.sizes import estimate_size_bytes, is_broadcastable
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    make_session,
)

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def wide_spark(spark):
    return make_session(spark, LARGE_DATA_CONF | {PARTITIONS: "16"})


def make_skewed_df(spark, n_rows=6000):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(n_rows).select(key.alias("key"), "id")


def make_labels_df(spark, n_keys=300):
    return spark.range(n_keys).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(wide_spark, how):
    df = make_skewed_df(wide_spark).union(
        make_df(wide_spark, [(None, -1)], "key bigint, id bigint")
    )
    labels_df = make_labels_df(wide_spark)
    assert_rows(
        lookup(df, labels_df, "key", how), collect_rows(df.join(labels_df, "key", how))
    )


def test_lookup_distributes_hot_key_across_partitions(wide_spark):
    df = make_skewed_df(wide_spark)
    labels_df = make_labels_df(wide_spark)
    assert max_partition_fraction(df.join(labels_df, "key", "left")) >= 0.5
    assert max_partition_fraction(lookup(df, labels_df, "key")) < 0.2


def test_sampled_salt_counts_are_deterministic(spark):
    df = (
        make_session(spark, {PARTITIONS: "200"})
        .range(200_000)
        .selectExpr("id % 20 AS key")
    )
    first, second = (compute_salt_counts(df, ["key"], 0.02) for _ in range(2))
    assert len(first) == 20
    assert first == second


def test_lookup_content_prefilters_scan_without_dropping_matches(wide_spark):
    df = make_skewed_df(wide_spark)
    labels_df = make_labels_df(wide_spark, 50_000)
    assert bloom_prefilter(labels_df, df, "key").count() < 500
    joined_df = lookup_content(df, labels_df.where("key != 1"), "key")
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert_rows(
        joined_df, [(key, n, None if key == 1 else -key) for key, n in collect_rows(df)]
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["long list", "short list"])
def test_lookup_content_distributes_hot_key_when_content_is_large(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("linklake.common.partitions._CONTENT_BYTES_PER_TASK", 1)
    session = make_session(
        spark, LARGE_DATA_CONF | {THRESHOLD: threshold, PARTITIONS: "16"}
    )
    df = session.range(4000).selectExpr("if(id % 10 = 0, id, 7) AS key", "id")
    joined_df = lookup_content(df, make_labels_df(session), "key")
    assert max_partition_fraction(joined_df) < 0.25
    assert_rows(
        joined_df,
        [(key, n, -key if key < 300 else None) for key, n in collect_rows(df)],
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["long list", "short list"])
def test_content_is_not_replicated_for_uniform_keys(spark, monkeypatch, threshold):
    monkeypatch.setattr("linklake.common.partitions._CONTENT_BYTES_PER_TASK", 1)
    session = make_session(spark, {THRESHOLD: threshold, PARTITIONS: "2000"})
    df = session.range(4000).selectExpr("id % 200 AS key", "id")
    assert "Generate" not in get_physical_plan(
        lookup_content(df, make_labels_df(session), "key")
    )
    assert "Generate" not in get_physical_plan(
        lookup(df, make_labels_df(session), "key")
    )


def test_salting_supports_map_columns_and_dotted_names(wide_spark):
    df = make_skewed_df(wide_spark).selectExpr("*", "map(1, id) AS tags", "id AS `a.b`")
    assert lookup(df, make_labels_df(wide_spark), "key").count() == 6000


def test_saturated_bloom_filter_only_adds_false_positives(wide_spark, monkeypatch):
    monkeypatch.setattr("linklake.common.bloom._MAX_BROADCAST_BLOCKS", 2)
    df = make_skewed_df(wide_spark)
    filtered_df = bloom_prefilter(make_labels_df(wide_spark, 5000), df, "key")
    assert set(collect_rows(df, "key")) < set(collect_rows(filtered_df, "key"))


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(
        lookup(make_skewed_df(spark), make_labels_df(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_small_input_prefilters_large_table_before_shuffle(spark):
    session = make_session(spark, {THRESHOLD: "10k"})
    df = make_skewed_df(session, 20)
    labels_df = make_labels_df(session, 100_000)
    joined_df = lookup(df, labels_df, "key")
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert_rows(joined_df, [(key, row_id, -key) for key, row_id in collect_rows(df)])


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("7k", False), ("9000b", True), ("1MB", True)],
)
def test_is_broadcastable_respects_session_threshold(spark, threshold, fits):
    assert (
        is_broadcastable(make_session(spark, {THRESHOLD: threshold}).range(1000))
        is fits
    )


def test_size_estimation_preserves_cache(spark):
    cached_df = spark.range(1024).cache()
    assert estimate_size_bytes(cached_df) == 8192
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(10)))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


def test_task_count_exceeds_default_parallelism_for_large_input(wide_spark):
    assert (
        estimate_task_count(wide_spark.range(10))
        == wide_spark.sparkContext.defaultParallelism
    )
    assert estimate_task_count(wide_spark.range(10**12)) == 16


@pytest.mark.parametrize("threshold", ["-1", "10k", "10m"])
def test_anti_join_finds_unmatched_keys_at_any_broadcast_threshold(spark, threshold):
    session = make_session(spark, {THRESHOLD: threshold})
    unmatched_df = anti_join(
        make_labels_df(session, 10), make_skewed_df(session), "key"
    )
    assert_rows(unmatched_df, [(key, -key) for key in (2, 4, 6, 8)])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_filter_by_keys_filters_before_shuffle(spark, threshold):
    session = make_session(spark, {THRESHOLD: threshold})
    filtered_df = filter_by_keys(
        make_labels_df(session, 10**6), make_labels_df(session, 3).select("key"), "key"
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(filtered_df)
    assert_rows(filtered_df, [(0, 0), (1, -1), (2, -2)])


def test_row_numbers_are_consecutive_across_partitions(wide_spark):
    df = make_skewed_df(wide_spark)
    numbered_df = add_row_numbers(df, ["key", "id"], "n", after=2**40)
    assert_rows(
        numbered_df,
        [(*row, n) for n, row in enumerate(sorted(collect_rows(df)), 2**40 + 1)],
    )
    assert max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("n_rows", [0, 1, 6000])
def test_range_partitioned_window_matches_plain_window(wide_spark, n_rows):
    df = make_skewed_df(wide_spark, n_rows)
    # Values are sparse enough that most range partitions of the hot key contain only nulls.
    value = F.when(F.col("id") % 1499 == 7, F.col("id"))
    predicate = F.col("id") % 5 != 1
    range_window = RangePartitionedWindow.of(df, ["key"], ["id"]).where(predicate)
    annotated = range_window.annotate(
        previous={"a": value}, following={"b": value}, position="n"
    )

    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.where(predicate).select(
        "*",
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.row_number().over(window),
    )
    assert_rows(annotated.rows, collect_rows(expected_df))


def test_range_partitioned_window_distributes_hot_key(wide_spark):
    numbered_df = (
        RangePartitionedWindow.of(make_skewed_df(wide_spark), ["key"], ["id"])
        .annotate(position="n")
        .rows
    )
    assert max_partition_fraction(numbered_df.where("n > 0")) < 0.3


@pytest.mark.parametrize(("kept", "expected"), [("true", {(0,)}), ("key != 0", set())])
def test_only_hot_keys_are_range_partitioned(wide_spark, monkeypatch, kept, expected):
    df = make_skewed_df(wide_spark, 20_000).where(kept)
    repartitioned_keys = set()
    original_repartition = type(df).repartitionByRange

    def repartition_spy(input_df, *columns):
        repartitioned_keys.update(collect_rows(input_df, "key"))
        return original_repartition(input_df, *columns)

    monkeypatch.setattr(type(df), "repartitionByRange", repartition_spy)
    RangePartitionedWindow.of(df, ["key"], ["id"])
    assert repartitioned_keys == expected


@pytest.mark.parametrize("null_key", [0, 1], ids=["hot", "rare"])
def test_range_partitioned_window_handles_null_keys(wide_spark, null_key):
    df = make_skewed_df(wide_spark, 20_000).withColumn(
        "key", F.nullif("key", F.lit(null_key))
    )
    annotated = RangePartitionedWindow.of(df, ["key"], ["id"]).annotate(
        previous={"a": F.col("id")}, following={"b": F.col("id")}, position="n"
    )
    window = Window.partitionBy("key").orderBy("id")
    columns = (
        column.over(window) for column in (F.lag("id"), F.lead("id"), F.row_number())
    )
    assert_rows(annotated.rows, collect_rows(df.select("*", *columns)))
