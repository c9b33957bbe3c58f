"""Query entry points for entity matching over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import BOOKS, BRIDGE, STAGING
from shelfworks.plans.matching import books, names, people
from shelfworks.sources.parquet import ParquetStore, read_table, read_tables


def member_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find variants that would load as separate dimension members, with a preferred spelling."""
    return names.find_name_variants(read_table(spark, folder, STAGING))


def author_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each staged or stored author spelling to a person, with the match evidence."""
    store = ParquetStore(spark, folder)
    return people.resolve_authors(store.read(STAGING), store)


def book_edition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster SKUs that are editions or relistings of the same work."""
    return books.cluster_editions(read_table(spark, folder, STAGING))


def similar_title_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored books with near-duplicate titles."""
    return books.find_similar_titles(read_table(spark, folder, BOOKS))
