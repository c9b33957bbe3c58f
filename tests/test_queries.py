"""Tests comparing every query that can be expressed in SQL with its reference SQL."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shelfworks.queries import QUERIES
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    sample_folder,
    get_reference_sql,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(name)]
)


def assert_matches_sql(spark, name, folder):
    """Assert that the query matches its reference SQL and uses no unscalable operators.

    Checks the physical plans of the result and of every intermediate Parquet write.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result = QUERIES[name](spark, folder)
    assert_same_table(result, run_sql(folder, get_reference_sql(name)))
    plans.append(get_physical_plan(result))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if any(operator in plan for plan in plans)
    ]


@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables_with_large_scale_plans(
    spark, as_at_scale, awkward_folder, name
):
    assert_matches_sql(spark, name, awkward_folder)


@pytest.mark.thorough
@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables_with_other_seeds(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_edge_case_tables(tmp_path, seed=len(name)))


@pytest.mark.thorough
@parametrize_sql_queries
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_sql_on_sample_tables(spark, name, scale):
    assert_matches_sql(spark, name, sample_folder(scale))


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_folder, name):
    if get_reference_sql(name):
        assert_matches_sql(spark, name, empty_folder)
    elif name == "approx_member_counts":
        assert [
            row.estimate for row in QUERIES[name](spark, empty_folder).collect()
        ] == [0] * 4
    else:
        assert QUERIES[name](spark, empty_folder).collect() == []
