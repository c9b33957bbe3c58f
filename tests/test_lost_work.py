"""Tests for query results under repeated loss of shuffle output, simulating executor loss."""

import pytest

from shelfworks.queries import QUERIES
from tests.support import assert_same_table, losing_shuffles, run_sql, get_reference_sql


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name",
    [
        "book_table",
        "book_price_history",
        "check_primary_key",
        "conform_staging",
        "coauthor_groups",
        "stream_new_books",
    ],
)
def test_stage_retries_do_not_change_results(spark, as_at_scale, awkward_folder, name):
    with losing_shuffles(spark, seconds_between=0.5):
        result = QUERIES[name](spark, awkward_folder)
        assert_same_table(result, run_sql(awkward_folder, get_reference_sql(name)))
