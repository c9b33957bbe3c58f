"""Prediction queries over a directory of tables, for staged books not yet in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import BOOKS, CATEGORY, PUBLISHER, STAGING
from shelfworks.operators.frames import first_per_key, nan_as_null
from shelfworks.operators.joins import absent
from shelfworks.plans.learning.categories import suggest_categories
from shelfworks.plans.learning.prices import estimate_prices
from shelfworks.plans.warehouse.dimensions import with_names
from shelfworks.sources.parquet import ParquetStore


def category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new book's listed category and a prediction from its title and description."""
    store = ParquetStore(spark, folder)
    training_books = with_names(store.read(BOOKS), store, CATEGORY, spread_by="sku")
    new_books = _get_new_books(store, "the_loai", "ten_sach", "mo_ta")
    return suggest_categories(training_books, new_books).selectExpr(
        "sku",
        "row_seq",
        "the_loai AS listed_category",
        "suggested_category",
        "confidence",
    )


def list_price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new book's list price and an estimate from its physical and catalog data."""
    store = ParquetStore(spark, folder)
    enriched = with_names(
        store.read(BOOKS), store, CATEGORY, PUBLISHER, spread_by="sku"
    )
    training_books = enriched.withColumnRenamed(CATEGORY.name_column, CATEGORY.source)
    physical_columns = ("so_trang", "hinh_thuc", "trong_luong", "kich_thuoc", "nam_xb")
    new_books = _get_new_books(
        store, "gia_cu", "the_loai", "ten_nxb", *physical_columns
    )
    predictions = estimate_prices(training_books, nan_as_null(new_books))
    return predictions.selectExpr(
        "sku", "row_seq", "gia_cu AS listed_price", "estimated_price"
    )


def _get_new_books(store: ParquetStore, *fields: str) -> DataFrame:
    """Return the given fields from the first staging row of each SKU not in the book table."""
    staged = store.read(STAGING, "sku", "row_seq", *fields).dropna(subset="sku")
    return absent(first_per_key(staged, ["sku"], "row_seq"), store.read(BOOKS, "sku"))
