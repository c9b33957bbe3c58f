"""Tests comparing row numbers, lag values and medians over many slices with plain Python results."""

import random
from collections import defaultdict
from statistics import median

import pytest

from shelfworks.operators.ordering import (
    SLICE_COLUMN,
    KeyOrder,
    exact_median,
    number_rows,
)
from tests.support import make_dataframe, collect_sorted_rows, settings

RNG = random.Random(3)
POSITIONS = sorted({-(2**63), 2**63 - 1, *RNG.sample(range(-500, 5_000), 600)})
ROWS = [
    (position, RNG.choice(["hot"] * 12 + ["", "a", "b", None]), RNG.randrange(40))
    for position in POSITIONS
]


@pytest.fixture
def rows(spark, as_at_scale):
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield make_dataframe(
            spark, "position bigint, key string, value int", RNG.sample(ROWS, len(ROWS))
        )


def test_row_numbers_are_consecutive_and_ordered(rows):
    numbered_df = number_rows(rows, ["position"], "number")
    assert collect_sorted_rows(numbered_df.select("number", "position")) == list(
        enumerate(POSITIONS, start=1)
    )


def test_row_numbers_start_at_one_per_group(rows):
    numbered_rows = collect_sorted_rows(
        number_rows(rows.dropna(), ["position"], "number", within="key")
    )
    for key in ("hot", "", "a", "b"):
        row_numbers = [row[3] for row in numbered_rows if row[1] == key]
        assert row_numbers == list(range(1, sum(row[1] == key for row in ROWS) + 1))


def test_number_rows_handles_empty_input(rows):
    assert (
        collect_sorted_rows(
            number_rows(rows.filter("value < 0"), ["position"], "number", within="key")
        )
        == []
    )


def test_lag_and_running_total_are_correct_when_hot_key_spans_slices(rows):
    order = KeyOrder(["key"], "position")
    sliced_df = order.slice(rows)
    assert (
        max(row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        < len(ROWS) / 6
    )

    expected, prior_values = [], defaultdict(list)
    for position, key, value in ROWS:
        expected.append(
            (
                position,
                prior_values[key][-1] if prior_values[key] else None,
                sum(prior_values[key]),
            )
        )
        prior_values[key].append(value)
    result = order.total_before(
        order.previous(sliced_df, "value", "previous"), "value", "total"
    )
    assert (
        collect_sorted_rows(result.select("position", "previous", "total")) == expected
    )


def test_medians_are_exact(spark, rows):
    edge_case_rows = [
        (0, "one", 5),
        (0, "two", 5),
        (0, "two", 8),
        (0, "two", None),
        (0, "none", None),
    ]
    values_by_key = defaultdict(list)
    for _, key, value in ROWS + edge_case_rows:
        if value is not None:
            values_by_key[key].append(value)
    combined_df = rows.union(
        make_dataframe(spark, "position bigint, key string, value int", edge_case_rows)
    )
    actual = dict(
        collect_sorted_rows(exact_median(combined_df, ["key"], "value", "median"))
    )
    assert actual == {key: median(values) for key, values in values_by_key.items()}
