"""Build one golden record per book by applying field-level survivorship rules to its crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import is_valid_price
from shelfworks.functions.text import is_blank
from shelfworks.model import FIELDS, STAGING, Table
from shelfworks.operators.frames import nan_as_null, aggregate_by
from shelfworks.sources.parquet import ParquetStore

GOLDEN_RECORDS = Table("golden_records", FIELDS, ("sku",)).plus(
    crawls="bigint", price_row_seq="bigint", rating_row_seq="bigint"
)


def write_golden_records(staging_df: DataFrame, target: ParquetStore) -> int:
    """Overwrite ``GOLDEN_RECORDS`` with one row per non-null SKU and return the row count.

    Text fields and the page count take their most frequent valid value, with ties going to the
    latest. The price fields are taken together from the latest crawl in which they are valid, as
    are the rating and review count. Fields with no valid value in any crawl are null.
    """
    crawls_df = nan_as_null(staging_df.dropna(subset="sku"))
    has_valid_prices = (
        is_valid_price(F.col("gia_moi"))
        & is_valid_price(F.col("gia_cu"))
        & F.expr("gia_moi <= gia_cu")
    )
    has_valid_rating = F.expr("rating BETWEEN 0 AND 5 AND review_count >= 0")
    grouped_df = aggregate_by(
        crawls_df,
        ["sku"],
        crawls=F.count("*"),
        prices=_latest_valid_values(
            has_valid_prices, "price_row_seq", "gia_moi", "gia_cu", "giam_gia"
        ),
        ratings=_latest_valid_values(
            has_valid_rating, "rating_row_seq", "rating", "review_count"
        ),
    )
    records_df = grouped_df.select("sku", "crawls", "prices.*", "ratings.*")
    return target.replace(
        GOLDEN_RECORDS, records_df.join(_most_frequent_values(crawls_df), "sku", "left")
    )


def _latest_valid_values(is_valid: Column, row_seq_alias: str, *columns: str) -> Column:
    values = F.struct(F.col("row_seq").alias(row_seq_alias), *columns)
    return F.max_by(values, F.when(is_valid, F.col("row_seq")))


def _most_frequent_values(crawls_df: DataFrame) -> DataFrame:
    """Compute all per-SKU modes in two aggregations, both partially aggregated map-side."""
    validity_checks = {
        name: ~is_blank(name) for name in STAGING.of_type("string") if name != "sku"
    }
    validity_checks["so_trang"] = F.col("so_trang") > 0
    values = F.array(
        *(
            F.when(is_valid, F.col(name).cast("string"))
            for name, is_valid in validity_checks.items()
        )
    )
    exploded_df = crawls_df.select(
        "sku", "row_seq", F.posexplode(values).alias("place", "value")
    ).dropna()
    value_counts_df = aggregate_by(
        exploded_df,
        ["sku", "place", "value"],
        support=F.struct(F.count("*"), F.max("row_seq")),
    )
    mode_exprs = {
        name: F.max_by("value", F.when(F.col("place") == position, F.col("support")))
        for position, name in enumerate(validity_checks)
    }
    return aggregate_by(value_counts_df, ["sku"], **mode_exprs)
