"""Exact data profiling for the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import finite_or_null
from shelfworks.functions.text import is_blank, short_form
from shelfworks.model import DESCRIPTION_COLUMN, FIELDS, STAGING
from shelfworks.operators.frames import (
    nan_as_null,
    union_by_name,
    aggregate_by,
    pad_with_labels,
)


def profile_columns(staging_df: DataFrame) -> DataFrame:
    """Return each column's null, NaN, blank and exact distinct counts, range and maximum length.

    Counting by value first distributes each column across the cluster and reduces a frequent value
    to one row. The second aggregation has only 17 groups and runs almost entirely map-side.
    """
    text = F.col("text")
    number = F.col("number")
    frequency = F.col("count")
    text_df = staging_df.unpivot(
        [], STAGING.of_type("string"), "column_name", "text"
    ).select(
        "column_name",
        short_form(text).alias("text"),
        F.length(text).alias("length"),
        is_blank(text).alias("is_blank"),
    )
    numeric_df = staging_df.unpivot(
        [], STAGING.of_type("double", "int"), "column_name", "number"
    )
    value_counts_df = union_by_name(
        df.groupBy(*df.columns).count() for df in (text_df, numeric_df)
    )

    is_null = text.isNull() & number.isNull()
    conditions = {
        "row_count": F.lit(True),
        "null_count": is_null,
        "nan_count": F.isnan(number),
        "blank_count": F.col("is_blank"),
    }
    return aggregate_by(
        pad_with_labels(value_counts_df, "column_name", FIELDS),
        ["column_name"],
        **{
            name: F.zeroifnull(F.sum(F.when(condition, frequency)))
            for name, condition in conditions.items()
        },
        distinct_count=F.count_if(~is_null & ~F.isnan(number)),
        min_value=F.min(finite_or_null(number)),
        max_value=F.max(finite_or_null(number)),
        max_length=F.max("length"),
    )


def find_duplicate_skus(staging_df: DataFrame) -> DataFrame:
    """Return each duplicated SKU with its count of distinct ``versions`` and differing columns."""
    compared_columns = sorted(set(FIELDS) - {"sku"})
    crawls_df = nan_as_null(staging_df.dropna(subset="sku"))
    versions_df = aggregate_by(
        crawls_df.withColumn(DESCRIPTION_COLUMN, short_form(F.col(DESCRIPTION_COLUMN))),
        ["sku", *compared_columns],
        rows=F.count("*"),
        first=F.min("row_seq"),
        last=F.max("row_seq"),
    )
    diff_template = (
        "IF(min({0}) < max({0}) OR count({0}) NOT IN (0, count(*)), '{0}', NULL)"
    )
    return aggregate_by(
        versions_df,
        ["sku"],
        row_count=F.sum("rows"),
        first_row_seq=F.min("first"),
        last_row_seq=F.max("last"),
        versions=F.count("*"),
        differing_columns=F.concat_ws(
            ",", *(F.expr(diff_template.format(name)) for name in compared_columns)
        ),
    ).filter("row_count > 1")
