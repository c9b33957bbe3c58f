"""Warehouse reports over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import BOOKS, FEED
from shelfworks.operators.frames import repartition_if_small
from shelfworks.operators.messages import book_inserts
from shelfworks.plans.reports import authors, catalog, market, price_index
from shelfworks.sources.parquet import ParquetStore, read_table


def catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise the six warehouse tables into one catalogue table and export it."""
    target = ParquetStore.scratch(spark)
    catalog.export_catalog(ParquetStore(spark, folder), target)
    return target.read(catalog.CATALOG)


def book_attribute_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each book's publication year, weight and dimensions into numeric columns."""
    books = catalog.with_physical_attributes(read_table(spark, folder, BOOKS))
    return books.select(
        "sku", "pub_year", "weight_g", "height_cm", "width_cm", "depth_cm"
    )


def catalog_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up books, prices and ratings by category and publisher, with subtotals and a grand total."""
    return catalog.build_catalog_rollup(ParquetStore(spark, folder))


def top_books_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most reviewed books in each category."""
    return catalog.rank_most_reviewed_books(ParquetStore(spark, folder))


def publisher_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's book count and median list price by publication year."""
    return market.summarise_publisher_years(ParquetStore(spark, folder))


def supplier_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return supplier shares and supplier concentration for each category."""
    return market.compute_supplier_shares(ParquetStore(spark, folder))


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise savings, ratings and reviews by category and discount band."""
    return market.summarise_discount_bands(ParquetStore(spark, folder))


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each author's books: categories, publishers, reviews, mean price and top SKU."""
    return authors.summarise_authors(ParquetStore(spark, folder))


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-author pairs with their shared book count and Jaccard similarity."""
    return authors.find_coauthor_pairs(ParquetStore(spark, folder))


def coauthor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group authors by connected component of the co-authorship graph."""
    return authors.find_coauthor_groups(ParquetStore(spark, folder))


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily selling price index per category from each book's own price changes."""
    messages = repartition_if_small(read_table(spark, folder, FEED))
    return price_index.category_price_index(
        book_inserts(messages, ["sku", "the_loai", "gia_moi"])
    )
