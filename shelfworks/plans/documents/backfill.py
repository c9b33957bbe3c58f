"""Backfill staging directly from the stored collection, bypassing the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.model import STAGING
from shelfworks.operators.conform import DEFAULT_CLEANING_RULES, CleaningRules, conform
from shelfworks.operators.constraints import check_lengths, write_with_quarantine
from shelfworks.plans.changes.events import assign_snapshot_positions
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.store import Store

STAGED_DOCUMENTS = STAGING.plus(doc_id="string")


def backfill_staging(
    documents: DataFrame,
    staging: ParquetStore,
    quarantine: Store,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> int:
    """Idempotently append the documents' typed fields to staging and return the row count.

    This replaces loading a published initial snapshot and assigns the same row positions as that
    load would. Rows that exceed the column length limits are quarantined.
    """
    typed = conform(
        assign_snapshot_positions(documents, "row_seq"), "doc_json", rules=rules
    )
    checked = check_lengths(typed, STAGING, F.length)
    return write_with_quarantine(
        checked, STAGED_DOCUMENTS, staging, quarantine, batch="backfill"
    )
