"""Tests that skewed joins return the same rows under every strategy and balance them across tasks."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfworks.operators.joins import absent, lookup, tiled_join, tiled_self_join
from shelfworks.session import estimate_size_bytes
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SKEWED_KEYS = ["hot"] * 300 + [None] * 40 + [""] * 10 + [f"k{n}" for n in range(50)]
LABELS = {"hot": "H", None: "nothing", "k1": "one", "unused": "U"}


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, "id int, key string", enumerate(SKEWED_KEYS))


@pytest.fixture
def labels(spark):
    return make_dataframe(spark, "key string, label string", LABELS.items())


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_broadcasts_small_table(rows, labels):
    result = lookup(rows, labels, spread_by="id")
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == [
        (n, key, LABELS.get(key)) for n, key in enumerate(SKEWED_KEYS)
    ]


def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(
    as_at_scale, rows, labels
):
    result = lookup(rows, labels, spread_by="id")
    assert collect_sorted_rows(result) == [
        (n, key, LABELS.get(key)) for n, key in enumerate(SKEWED_KEYS)
    ]
    assert (
        max_partition_fraction(result)
        < 0.4
        < max_partition_fraction(rows.join(labels, "key", "left"))
    )


@pytest.mark.parametrize(
    ("how", "is_kept"), [("inner", True), ("left_semi", True), ("left_anti", False)]
)
def test_salting_does_not_drop_or_duplicate_rows(
    as_at_scale, rows, labels, how, is_kept
):
    actual = collect_sorted_rows(
        lookup(rows, labels, spread_by="id", how=how).select("id")
    )
    assert actual == [
        (n,) for n, key in enumerate(SKEWED_KEYS) if (key in LABELS) == is_kept
    ]


def test_anti_join_prefilters_large_table_with_broadcast_semi_join(spark, rows, labels):
    existing_keys = rows.select("key")
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(labels))},
    ):
        result = absent(labels, existing_keys)
        assert "LeftSemi, BuildRight" in get_physical_plan(result)
        assert collect_sorted_rows(result) == [("unused", "U")]


def test_tiled_join_distributes_hot_key_pairs_across_partitions(as_at_scale, rows):
    result = tiled_join(rows.toDF("a", "key"), rows.toDF("b", "key"), "a", "b")
    ids = range(len(SKEWED_KEYS))
    expected = [(a, b) for a in ids for b in ids if SKEWED_KEYS[a] == SKEWED_KEYS[b]]
    assert collect_sorted_rows(result.select("a", "b")) == expected
    assert max_partition_fraction(result) < 0.4


def test_tiled_self_join_returns_each_hot_key_pair_once(as_at_scale, rows):
    result = tiled_self_join(rows, "id")
    expected = [
        (a, b)
        for a, b in combinations(range(len(SKEWED_KEYS)), 2)
        if SKEWED_KEYS[a] == SKEWED_KEYS[b]
    ]
    assert collect_sorted_rows(result.select("a", "b")) == expected
    assert max_partition_fraction(result) < 0.4


def test_lookup_without_common_join_key_raises(rows):
    with pytest.raises(ValueError, match="No column to join on"):
        lookup(rows, rows.toDF("x", "y"), spread_by="id")
