"""Detect name variants that exact matching loads as separate dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import unaccented_name
from shelfworks.model import DIMENSIONS
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.plans.warehouse.dimensions import distinct_members
from shelfworks.sources.scratch import materialize


def find_name_variants(staged: DataFrame) -> DataFrame:
    """Find spellings that differ only in case, accents, whitespace or Unicode form.

    Each group's ``preferred`` spelling is the most frequent, with ties broken by first occurrence.
    """
    source_columns = {dimension.name: dimension.source for dimension in DIMENSIONS}
    members = distinct_members(staged).dropna(subset="member_name")
    spellings = materialize(
        members.replace(source_columns, subset="dimension").select(
            F.col("dimension").alias("column_name"),
            F.col("member_name").alias("spelling"),
            unaccented_name(F.col("member_name")).alias("folded"),
            F.col("staging_rows").alias("row_count"),
            "first_row_seq",
        )
    )
    groups = aggregate_by(
        spellings,
        ["column_name", "folded"],
        spellings=F.count("*"),
        preferred=F.expr("min_by(spelling, struct(-row_count, first_row_seq))"),
    )
    variants = lookup(
        spellings, groups.filter("spellings > 1"), spread_by="spelling", how="inner"
    )
    return variants.drop("first_row_seq", "spellings")
