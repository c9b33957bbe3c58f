"""Derive SCD Type 2 price history from repeated crawls, as the warehouse keeps no history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import is_finite
from shelfworks.model import Table
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.ordering import KeyOrder
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize, scratch_scope

PRICE_HISTORY = Table(
    "price_history",
    {
        "sku": "string",
        "version": "bigint",
        "gia_moi": "double",
        "from_seq": "bigint",
        "to_seq": "bigint",
        "observations": "bigint",
        "is_current": "boolean",
    },
    ("sku", "version"),
)

_CRAWL_ORDER = KeyOrder(["sku"], "row_seq")


def write_price_history(staging_df: DataFrame, target: ParquetStore) -> int:
    """Overwrite the history table with price periods from staging and return the row count."""
    with scratch_scope(target.spark):
        return target.replace(PRICE_HISTORY, build_price_periods(staging_df))


def build_price_periods(staging_df: DataFrame) -> DataFrame:
    """Group each SKU's consecutive crawls with the same finite selling price into versions 1..n."""
    priced_df = staging_df.filter(F.isnotnull("sku") & is_finite(F.col("gia_moi")))
    crawls_df = _CRAWL_ORDER.slice(priced_df.select("sku", "row_seq", "gia_moi"))
    lagged_df = _CRAWL_ORDER.previous(crawls_df, "gia_moi", "previous")
    flagged_df = lagged_df.withColumn(
        "starts", F.expr("IF(gia_moi <=> previous, 0, 1)")
    )
    cumulative_df = _CRAWL_ORDER.total_before(flagged_df, "starts", "started")
    periods_df = materialize(
        aggregate_by(
            cumulative_df,
            ["sku", F.expr("started + starts AS version")],
            gia_moi=F.min_by("gia_moi", "row_seq"),
            from_seq=F.min("row_seq"),
            observations=F.count("*"),
        )
    )
    next_periods_df = periods_df.filter("version > 1")
    period_ends_df = next_periods_df.selectExpr(
        "sku", "version - 1 AS version", "from_seq AS to_seq"
    )
    history_df = periods_df.join(period_ends_df, ["sku", "version"], "left")
    return history_df.withColumn("is_current", F.isnull("to_seq")).select(
        *PRICE_HISTORY.columns
    )
