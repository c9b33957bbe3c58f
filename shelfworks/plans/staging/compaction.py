"""Compact the staging table by removing duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.model import FIELDS, STAGING
from shelfworks.operators.frames import aggregate_by
from shelfworks.sources.parquet import ParquetStore

COMPACTED_STAGING = STAGING.plus(copies="bigint")


def compact_staging(staging: ParquetStore) -> int:
    """Replace the staging table with a deduplicated version and return its row count.

    The first occurrence of each row is kept, so a load produces the same ids and books as before.
    Stop any streams reading the table first, as they would treat the new version as new input.
    """
    return staging.replace(
        COMPACTED_STAGING, deduplicate_rows(staging.read(COMPACTED_STAGING))
    )


def deduplicate_rows(staging_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each row, with its occurrence count in ``copies``.

    Rows from an earlier compaction carry their ``copies`` forward; a null ``copies`` counts as 1.
    """
    # Grouping normalizes -0.0 to 0.0, so aggregate the first row's original doubles separately.
    double_columns = STAGING.of_type("double")
    grouped_df = aggregate_by(
        staging_df,
        list(FIELDS),
        row_seq=F.min("row_seq"),
        copies=F.expr("sum(coalesce(copies, 1))"),
        **{f"own_{name}": F.min_by(name, "row_seq") for name in double_columns},
    )
    restored_df = grouped_df.drop(*double_columns).withColumnsRenamed(
        {f"own_{name}": name for name in double_columns}
    )
    return restored_df.select(*COMPACTED_STAGING.columns)
