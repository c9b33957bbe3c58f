"""Test that corpus operators recover from repeated loss of shuffle output."""

import pytest

from corpus_pipeline import run
from shelfworks.llm import queries
from tests.support import losing_shuffles, collect_sorted_rows, sample_folder


@pytest.mark.thorough
@pytest.mark.parametrize("query", [run, queries.html_extraction, queries.language_id])
def test_stage_retries_do_not_change_results(spark, as_at_scale, query):
    def run_query():
        return collect_sorted_rows(
            query(spark, sample_folder("sf0.001")).drop("lang_spans")
        )

    expected = run_query()
    with losing_shuffles(spark, seconds_between=2):
        assert run_query() == expected
