"""Test that joins and row numbering are correct on skewed data and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql.functions import desc, lit, rand, spark_partition_id

from tests.comparing import NO_BROADCASTS, assert_tables_equal, configured, rows
from wayfolk import sizing
from wayfolk.operators.hot_keys import HotKeys
from wayfolk.operators.joins import skew_join, lookup_join, hint_unique_keys
from wayfolk.operators.ordering import (
    latest_per_key,
    with_row_number,
    with_group_row_number,
    sort_balanced,
)
from wayfolk.operators.trips import with_trip_details
from wayfolk.sizing import fits_broadcast
from wayfolk.sources.scratch import checkpoint

ROW_COUNT = 24_000


@pytest.fixture
def plain_shuffles(spark):
    with configured(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def facts(spark):
    """Return a fact table in four equal parts: one hot key, duplicates of one row, null keys and unique keys."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id END AS key",
        "if(id % 4 = 1, -1, id) AS id",
    )


@pytest.fixture
def details(spark):
    """Return a lookup table with up to two rows per key and a narrower key type than the fact table."""
    return (
        spark.range(ROW_COUNT)
        .selectExpr("int(id DIV 2) AS key", "id AS detail")
        .where("id != 2 AND key % 7 != 0")
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_plain_join(plain_shuffles, facts, details, how):
    assert_tables_equal(
        lookup_join(facts, details, "key", how, spread_by="id"),
        facts.join(details, "key", how),
    )


def test_lookup_join_supports_multiple_tables_and_keys(plain_shuffles, facts, details):
    facts = facts.withColumn("tag", lit("x"))
    first_lookup = details.withColumn("tag", lit("x"))
    second_lookup = first_lookup.withColumnRenamed("detail", "more")
    join_keys = ["key", "tag"]
    assert_tables_equal(
        lookup_join(
            facts, [first_lookup, second_lookup], join_keys, "left", spread_by="id"
        ),
        facts.join(first_lookup, join_keys, "left").join(
            second_lookup, join_keys, "left"
        ),
    )


@pytest.mark.parametrize("dominant", ["key = 1", "key = 2", "key IS NULL"])
def test_lookup_join_splits_hot_key_across_partitions(
    plain_shuffles, facts, details, dominant
):
    skewed_df = checkpoint(
        facts.where(dominant)
        .coalesce(1)
        .selectExpr("nullif(key, id + 99) AS key", "id")
    )
    assert max_partition_fraction(skewed_df.join(details, "key", "left")) == 1
    assert (
        max_partition_fraction(
            lookup_join(skewed_df, details, "key", "left", spread_by="id")
        )
        < 0.3
    )


def test_hot_key_threshold_decreases_with_more_partitions(spark):
    sample = spark.range(100_000).selectExpr("if(id < 50, 0, id) AS key", "id")
    assert HotKeys.find(sample, ["key"], "id") is None
    with configured(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert list(HotKeys.find(sample, ["key"], "id").pieces.values()) == [8]


def test_skew_join_handles_hot_keys_on_either_or_both_sides(
    spark, plain_shuffles, facts, details
):
    skewed_df = facts.where("key IN (1, 2)").selectExpr(
        "int(nullif(key, id + 99)) AS key", "id"
    )
    for left, right in [(skewed_df, details), (details, skewed_df)]:
        joined = checkpoint(
            skew_join(left, right, ["key"], (left.columns[1], right.columns[1]))
        )
        assert_tables_equal(joined, left.join(right, "key"))
        assert max_partition_fraction(joined) < 0.3

    self_join_input = spark.range(1050).selectExpr(
        "int(id < 1000) AS key", "id AS detail"
    )
    joined = skew_join(
        self_join_input,
        self_join_input.toDF("key", "other"),
        ["key"],
        ("detail", "other"),
    )
    assert rows(joined.selectExpr("count(*)", "count(DISTINCT detail, other)")) == [
        (1000**2 + 50**2,) * 2
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_small_batch_prefilters_lookup_with_broadcast_semi_join(
    spark, details, capsys, how
):
    batch = spark.sql(
        "VALUES (1, 1), (1, 2), (3, 3), (7, 4), (NULL, 5) AS batch(key, id)"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined = lookup_join(
            batch, hint_unique_keys(details), "key", how, spread_by="id"
        )
        joined.explain()
        assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
        assert_tables_equal(joined, batch.join(details, "key", how))


def test_sessions_with_null_trip_id_are_not_shuffled(plain_shuffles, facts, details):
    sessions = facts.toDF("trip_id", "session_id")
    trips = details.toDF("trip_id", "detail")
    joined = checkpoint(with_trip_details(sessions, trips))
    assert max_partition_fraction(joined.where("trip_id IS NULL")) == 1 / 16
    assert_tables_equal(joined, sessions.join(trips, "trip_id", "left"))


def test_partition_assignment_is_independent_of_row_order(
    plain_shuffles, facts, details
):
    def join_with_partition_id(df):
        return lookup_join(checkpoint(df), details, "key", spread_by="id").withColumn(
            "task", spark_partition_id()
        )

    assert_tables_equal(
        join_with_partition_id(facts.sortWithinPartitions(rand(1))),
        join_with_partition_id(facts),
    )


def test_fits_broadcast_respects_threshold(spark, details):
    assert fits_broadcast(details)
    assert not fits_broadcast(spark.range(10**9))
    with configured(spark, NO_BROADCASTS):
        assert not fits_broadcast(details)


@pytest.mark.parametrize(
    ("limit", "heap_share", "join"),
    [
        ("1MB", 0.01, "BroadcastHashJoin"),
        ("10k", 0.01, "ShuffledHashJoin"),
        ("10k", 1e-6, "SortMergeJoin"),
    ],
)
def test_hash_join_is_used_only_when_lookup_fits_in_memory(
    spark, facts, capsys, monkeypatch, limit, heap_share, join
):
    monkeypatch.setattr(sizing, "HEAP_SHARE_ON_DISK", heap_share)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = lookup_join(
            facts,
            hint_unique_keys(spark.range(ROW_COUNT).toDF("key")),
            "key",
            "left",
            spread_by="id",
        )
        joined.explain()
        assert join in capsys.readouterr().out
        assert_tables_equal(joined, facts)


def test_sort_balanced_splits_duplicates_across_partitions(plain_shuffles, facts):
    assert (
        max_partition_fraction(sort_balanced(facts.where("key = 2"), ["key", "id"]))
        < 0.3
    )


def test_row_number_matches_global_window(plain_shuffles, facts):
    expected = facts.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY key DESC, id)) AS place"
    )
    assert_tables_equal(with_row_number(facts, [desc("key"), "id"], "place"), expected)


def test_group_row_number_matches_partitioned_window(plain_shuffles, facts):
    non_null_df = facts.where("key IS NOT NULL")
    expected = non_null_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY id DESC)) AS place"
    )
    assert_tables_equal(
        with_group_row_number(non_null_df, "key", [desc("id")], "place"), expected
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = spark.sql(
        "VALUES (1, 1, 'old'), (1, 2, NULL), (2, 1, 'only') AS versions(key, age, label)"
    )
    assert rows(latest_per_key(versions, ["key"], "age")) == [
        (1, 2, None),
        (2, 1, "only"),
    ]
