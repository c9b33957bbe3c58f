"""Load a single table from unvalidated rows supplied by another loader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.model import BOOKS, BRIDGE, INCOMING_BOOKS, INCOMING_PAIRS
from shelfworks.operators.constraints import (
    check_foreign_keys,
    parse_violated_columns,
    read_parent_keys,
    too_long,
)
from shelfworks.operators.frames import nan_as_null, aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.plans.warehouse.outcomes import read_stored_skus
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store

REJECTED_BOOKS = INCOMING_BOOKS.rejects()
REJECTED_PAIRS = INCOMING_PAIRS.plus(copies="bigint").rejects()

_IS_NEW = "outcome = 'inserted'"
_IS_REJECTED = "outcome NOT IN ('inserted', 'stored')"


def load_books(
    incoming: DataFrame, warehouse: Store, quarantine: Store, batch: str | None = None
) -> DataFrame:
    """Append valid new books and return each row's ``row_no``, ``sku`` and ``outcome``.

    Outcomes, in order of precedence, are 'null_key', 'stored', 'too_long', 'unknown_parent',
    'duplicate' and 'inserted'. Pass ``batch`` to make quarantine writes idempotent across reruns.
    """
    outcomes_df = materialize(_classify_incoming_books(incoming, warehouse))
    classified_df = incoming.join(outcomes_df.drop("sku"), "row_no")
    rejected_df = classified_df.filter(_IS_REJECTED).withColumnRenamed(
        "outcome", "reason"
    )
    quarantine.append(REJECTED_BOOKS, rejected_df, batch)
    if not outcomes_df.filter(_IS_NEW).isEmpty():
        warehouse.append(BOOKS, nan_as_null(classified_df.filter(_IS_NEW)))
    return outcomes_df


def load_pairs(
    incoming: DataFrame, warehouse: Store, quarantine: Store, batch: str | None = None
) -> DataFrame:
    """Append valid new pairs to the bridge and return each pair's ``copies`` and ``outcome``.

    Outcomes, in order of precedence, are 'null_key', 'stored', 'unknown_book', 'unknown_author'
    and 'inserted'. Pass ``batch`` to make quarantine writes idempotent across reruns.
    """
    outcomes_df = materialize(_classify_incoming_pairs(incoming, warehouse))
    rejected_df = outcomes_df.filter(_IS_REJECTED).withColumnRenamed(
        "outcome", "reason"
    )
    quarantine.append(REJECTED_PAIRS, rejected_df, batch)
    if not outcomes_df.filter(_IS_NEW).isEmpty():
        warehouse.append(BRIDGE, outcomes_df.filter(_IS_NEW))
    return outcomes_df


def _classify_incoming_books(incoming: DataFrame, warehouse: Store) -> DataFrame:
    """Assign each row an outcome, shuffling only keys and a length flag rather than text columns."""
    keys_df = incoming.select(
        "row_no", "sku", *BOOKS.parents, too_long(BOOKS).alias("too_long")
    )
    fk_checked_df = check_foreign_keys(
        keys_df, read_parent_keys(warehouse, BOOKS), spread_by="row_no"
    )
    skip_reason = """CASE
        WHEN sku IS NULL THEN 'null_key'
        WHEN is_stored THEN 'stored'
        WHEN too_long THEN 'too_long'
        WHEN reason IS NOT NULL THEN 'unknown_parent'
    END AS refusal"""
    flagged_df = lookup(fk_checked_df, read_stored_skus(warehouse), spread_by="row_no")
    checked_df = materialize(flagged_df.selectExpr("row_no", "sku", skip_reason))
    first_rows_df = aggregate_by(
        checked_df.filter("refusal IS NULL"), ["sku"], first=F.min("row_no")
    )
    outcome = (
        "coalesce(refusal, IF(row_no = first, 'inserted', 'duplicate')) AS outcome"
    )
    return lookup(checked_df, first_rows_df, spread_by="row_no").selectExpr(
        "row_no", "sku", outcome
    )


def _classify_incoming_pairs(incoming: DataFrame, warehouse: Store) -> DataFrame:
    pairs_df = aggregate_by(incoming, BRIDGE.key, copies=F.count("*"))
    fk_checked_df = check_foreign_keys(
        pairs_df, read_parent_keys(warehouse, BRIDGE), spread_by=F.struct(*BRIDGE.key)
    )
    stored_df = warehouse.read(BRIDGE).withColumn("is_stored", F.lit(True))
    outcome = (
        F.when(F.isnull("sku") | F.isnull("author_id"), "null_key")
        .when(F.col("is_stored"), "stored")
        .when(F.isnull("reason"), "inserted")
        .when(F.array_contains(parse_violated_columns("reason"), "sku"), "unknown_book")
        .otherwise("unknown_author")
    )
    flagged_df = fk_checked_df.join(stored_df, list(BRIDGE.key), "left")
    return flagged_df.select(*BRIDGE.key, "copies", outcome.alias("outcome"))
