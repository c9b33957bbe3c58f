"""Entry points for jobs that run on the staging table in a given folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import STAGING
from shelfworks.plans.staging import profile, sketches
from shelfworks.plans.staging.compaction import COMPACTED_STAGING, compact_staging
from shelfworks.plans.staging.golden_records import GOLDEN_RECORDS, write_golden_records
from shelfworks.plans.staging.price_history import PRICE_HISTORY, write_price_history
from shelfworks.sources.parquet import ParquetStore, read_table


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, NaNs, blanks, distinct values, range and length of each staging column."""
    return profile.profile_columns(read_table(spark, folder, STAGING))


def sku_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicated SKUs in staging and the columns on which their rows differ."""
    return profile.find_duplicate_skus(read_table(spark, folder, STAGING))


def approx_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct book, author, supplier and publisher counts, per category and overall."""
    return sketches.estimate_member_counts(read_table(spark, folder, STAGING))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate selling price quantiles for each category."""
    return sketches.estimate_price_quantiles(read_table(spark, folder, STAGING))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent SKUs and names in staging."""
    return sketches.estimate_hot_keys(read_table(spark, folder, STAGING))


def staging_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of staging and return each remaining row with its occurrence count."""
    staging = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    compact_staging(staging)
    return staging.read(COMPACTED_STAGING)


def book_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's price periods, derived from its repeated crawls."""
    store = ParquetStore.scratch(spark)
    write_price_history(read_table(spark, folder, STAGING), store)
    return store.read(PRICE_HISTORY)


def book_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return one golden record per book, merged field by field from all of its crawls."""
    store = ParquetStore.scratch(spark)
    write_golden_records(read_table(spark, folder, STAGING), store)
    return store.read(GOLDEN_RECORDS)
