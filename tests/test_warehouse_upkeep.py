"""Test the output and rerun behavior of single-table loads, constraint checks and rewrites."""

import pytest

from shelfworks.model import (
    AUTHORS,
    BOOKS,
    BRIDGE,
    DOCUMENTS,
    FIXES,
    INCOMING_BOOKS,
    INCOMING_PAIRS,
    QUARANTINED,
    STAGING,
    WAREHOUSE,
)
from shelfworks.operators.constraints import read_parent_keys
from shelfworks.plans.documents.backfill import backfill_staging
from shelfworks.plans.quality import screening
from shelfworks.plans.reports.catalog import (
    CATALOG,
    export_catalog,
    rank_most_reviewed_books,
)
from shelfworks.plans.staging.compaction import compact_staging
from shelfworks.plans.warehouse import handed_in, maintenance
from shelfworks.sources.parquet import ParquetStore
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


@pytest.fixture
def warehouse(spark, awkward_folder):
    return ParquetStore.scratch(spark, base=ParquetStore(spark, awkward_folder))


def stringify_rows(df):
    """Return the sorted rows as a string so that NaN values compare equal."""
    return repr(collect_sorted_rows(df))


@pytest.mark.parametrize("constraint", ["key", "parents", "lengths"])
def test_validation_preserves_all_rows_and_accepts_only_valid_ones(
    spark, warehouse, store, constraint
):
    table = INCOMING_BOOKS if constraint == "lengths" else INCOMING_PAIRS
    constraint_args = {
        "key": [BRIDGE.key],
        "parents": [read_parent_keys(warehouse, BRIDGE)],
        "lengths": [],
    }

    def validate(source, target):
        validator = getattr(screening, f"screen_{constraint}")
        return validator(
            source.read(table), table, *constraint_args[constraint], target
        )

    assert not validate(warehouse, store).isEmpty()
    rejected_df = store.read(table.rejects()).dropna(subset="reason")
    combined_df = store.read(table).union(rejected_df.drop("reason"))
    assert stringify_rows(combined_df) == stringify_rows(warehouse.read(table))
    assert validate(store, ParquetStore.scratch(spark)).isEmpty()


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    handed_in.load_pairs(warehouse.read(INCOMING_PAIRS), warehouse, warehouse)
    before_df = warehouse.read(BRIDGE)
    assert maintenance.compact_tables(warehouse)[BRIDGE.name] == before_df.count()
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == collect_sorted_rows(before_df)
    assert len(warehouse.read(BRIDGE).inputFiles()) < len(before_df.inputFiles())


def test_catalog_export_overwrites_previous_export(warehouse, store):
    export_catalog(warehouse, store)
    warehouse.replace(BOOKS, warehouse.read(BOOKS).filter("sku < 's3'"))
    export_catalog(warehouse, store)
    assert collect_sorted_rows(store.read(CATALOG, "sku")) == collect_sorted_rows(
        warehouse.read(BOOKS, "sku")
    )


def test_top_books_limit_is_applied_before_shuffle(warehouse):
    assert "row_number(), 10, Partial" in get_physical_plan(
        rank_most_reviewed_books(warehouse)
    )


def test_backfill_orders_by_document_id_and_is_idempotent_after_compaction(
    spark, store
):
    documents_df = make_dataframe(
        spark,
        DOCUMENTS.schema,
        [(doc_id, f'{{"sku": "{doc_id}"}}') for doc_id in "cab"],
    )
    assert backfill_staging(documents_df, store, store) == 3
    compact_staging(store)
    assert backfill_staging(documents_df, store, store) == 0
    assert [
        sku for _, sku in collect_sorted_rows(store.read(STAGING, "row_seq", "sku"))
    ] == ["a", "b", "c"]
