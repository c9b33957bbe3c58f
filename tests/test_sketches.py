"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from shelfworks.model import STAGING
from shelfworks.plans.staging import sketches
from shelfworks.sources.parquet import read_table
from tests.support import sample_folder


@pytest.fixture(scope="module", params=["sample", "awkward"])
def staged(request, spark, awkward_folder):
    """Return the staging table, repartitioned so that sketches must be merged across partitions."""
    folder = awkward_folder if request.param == "awkward" else sample_folder("sf0.1")
    return read_table(spark, folder, STAGING).drop("mo_ta").repartition(5)


@pytest.fixture(scope="module")
def rows(staged):
    return staged.toArrow().to_pylist()


def test_distinct_count_estimates_are_within_five_percent(staged, rows):
    groups = defaultdict(list, {("all", None): rows})
    for row in rows:
        groups["category", row["the_loai"]].append(row)

    estimates = sketches.estimate_member_counts(staged).collect()
    assert len(estimates) == len(groups) * len(sketches.COUNTED_COLUMNS)
    for result in estimates:
        group = groups[result.scope, result.the_loai]
        exact_count = len({row[result.column_name] for row in group} - {None})
        assert result.row_count == len(group)
        assert abs(result.estimate - exact_count) <= 0.05 * exact_count


def test_price_quantile_rank_error_is_within_one_percent(staged, rows):
    prices_by_category = defaultdict(list)
    for row in rows:
        if 0 < (row["gia_moi"] or 0) < float("inf"):
            prices_by_category[row["the_loai"]].append(row["gia_moi"])

    estimates = sketches.estimate_price_quantiles(staged).collect()
    assert len(estimates) == len(prices_by_category) * len(sketches.PERCENTILES)
    for result in estimates:
        sorted_prices = sorted(prices_by_category[result.the_loai])
        quantile = result.pct / 100
        assert result.row_count == len(sorted_prices)
        assert result.price in sorted_prices
        assert (
            bisect_left(sorted_prices, result.price)
            <= (quantile + 0.01) * len(sorted_prices) + 1
        )
        assert (
            bisect_right(sorted_prices, result.price)
            >= (quantile - 0.01) * len(sorted_prices) - 1
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    staged, rows
):
    column_values = ((name, row[name]) for row in rows for name in sketches.KEY_COLUMNS)
    exact_counts = Counter(key for key in column_values if key[1] is not None)
    estimates = {
        result[:2]: result for result in sketches.estimate_hot_keys(staged).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, result in estimates.items():
        assert result.total_rows == len(rows)
        assert (
            abs(result.estimated_rows - exact_counts[key])
            <= 0.005 * len(rows)
            <= exact_counts[key]
        )
