"""Reprocess quarantined rows after applying editors' corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.documents import typed_value
from shelfworks.model import FIELDS, QUARANTINED, Table
from shelfworks.operators.frames import last_per_key, aggregate_by
from shelfworks.operators.joins import absent, lookup_distinct
from shelfworks.plans.warehouse.load import WarehouseLoader
from shelfworks.plans.warehouse.outcomes import with_outcomes
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize, scratch_scope

RELEASED_ROWS = Table(
    "released_rows",
    {"quarantine_id": "bigint", "outcome": "string", **FIELDS},
    ("quarantine_id",),
)
REMAINING_QUARANTINE = Table(
    "remaining_quarantine", QUARANTINED.columns, ("quarantine_id",)
).plus(outcome="string")

_IS_RELEASABLE = "outcome IN ('stored', 'duplicate', 'inserted')"


def replay_quarantine(
    quarantined_df: DataFrame,
    fixes_df: DataFrame,
    loader: WarehouseLoader,
    replay_store: ParquetStore,
) -> int:
    """Apply fixes, revalidate, load the valid rows and return the number newly released.

    Each valid row is appended to ``RELEASED_ROWS`` once, as 'stored', 'duplicate' or 'inserted'.
    The rest go to ``REMAINING_QUARANTINE``: 'waiting' if they have no fix, otherwise 'too_long' or
    'null_key'.

    Releases are recorded before loading, because a stored book does not identify the row that
    inserted it. Releases left over from an incomplete load are loaded first.
    """

    def load_released(released_df: DataFrame) -> None:
        staging_df = released_df.selectExpr("quarantine_id AS row_seq", *FIELDS)
        loader.load(staging_df, recorded=staging_df.select("row_seq"))
        replay_store.state_mark("loaded", RELEASED_ROWS).make_folder()

    loader.create_tables()
    replay_store.create(RELEASED_ROWS, REMAINING_QUARANTINE)
    with scratch_scope(replay_store.spark):
        already_released_df = replay_store.read(RELEASED_ROWS)
        if not replay_store.state_mark("loaded", RELEASED_ROWS).exists():
            load_released(already_released_df)

        deduplicated_df = quarantined_df.dropDuplicates(["quarantine_id"])
        pending_df = absent(
            deduplicated_df, already_released_df.select("quarantine_id")
        )
        outcomes_df = materialize(
            _revalidate_rows(materialize(_apply_fixes(pending_df, fixes_df)), loader)
        )
        released_count = replay_store.append(
            RELEASED_ROWS, outcomes_df.filter(_IS_RELEASABLE)
        )
        load_released(outcomes_df.filter(_IS_RELEASABLE))

        remaining_df = outcomes_df.filter(f"NOT {_IS_RELEASABLE}")
        if _checksum(remaining_df) != _checksum(
            replay_store.read(REMAINING_QUARANTINE)
        ):
            replay_store.replace(REMAINING_QUARANTINE, remaining_df)
    return released_count


def _apply_fixes(df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Apply the latest fix per row and column, and flag corrected rows with ``is_fixed``."""
    valid_fixes_df = fixes_df.filter(F.col("column_name").isin(*FIELDS))
    latest_fixes_df = last_per_key(
        valid_fixes_df, ["quarantine_id", "column_name"], "fix_seq"
    )
    entries = F.expr("collect_list(struct(column_name, struct(new_value AS text)))")
    fix_maps_df = aggregate_by(
        latest_fixes_df, ["quarantine_id"], fixes=F.map_from_entries(entries)
    )

    def apply_fix(name: str) -> Column:
        fix = F.col("fixes")[name]
        return F.when(fix.isNull(), F.col(name)).otherwise(
            typed_value(fix, FIELDS[name])
        )

    columns = {
        "is_fixed": F.isnotnull("fixes"),
        **{name: apply_fix(name) for name in FIELDS},
    }
    return lookup_distinct(df, fix_maps_df).withColumns(columns).drop("fixes")


def _revalidate_rows(corrected_df: DataFrame, loader: WarehouseLoader) -> DataFrame:
    staging_df = corrected_df.withColumn("row_seq", F.col("quarantine_id"))
    return with_outcomes(
        staging_df, loader.owners(staging_df.filter("is_fixed"))
    ).selectExpr(
        "quarantine_id",
        "IF(is_fixed, outcome, reason) AS reason",
        *FIELDS,
        "IF(is_fixed, outcome, 'waiting') AS outcome",
    )


def _checksum(df: DataFrame) -> tuple:
    row_json = F.to_json(F.struct(*REMAINING_QUARANTINE.columns))
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64(row_json))).first()
