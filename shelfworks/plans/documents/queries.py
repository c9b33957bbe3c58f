"""Query entry points for the document collection in a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.functions.documents import shop_value
from shelfworks.model import DOCUMENTS, FIELDS
from shelfworks.operators.conform import CleaningRules, conform
from shelfworks.operators.frames import union_by_name, repartition_if_small
from shelfworks.plans.documents import drift
from shelfworks.plans.documents.backfill import STAGED_DOCUMENTS, backfill_staging
from shelfworks.sources.parquet import ParquetStore, read_table


def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill staging and return each document's typed fields and length check result."""
    store = ParquetStore.scratch(spark)
    backfill_staging(read_table(spark, folder, DOCUMENTS), store, quarantine=store)
    all_rows = union_by_name(
        [store.read(STAGED_DOCUMENTS), store.read(STAGED_DOCUMENTS.rejects())]
    )
    return all_rows.select("doc_id", *FIELDS, F.isnull("reason").alias("fits"))


def conform_shop_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse prices, discounts, ratings and review counts using the shop's number format."""
    fields = ("sku", "gia_moi", "gia_cu", "giam_gia", "rating", "review_count")
    documents = repartition_if_small(read_table(spark, folder, DOCUMENTS))
    return conform(documents, "doc_json", fields, CleaningRules(read=shop_value))


def conform_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable, oversized and valid values for each staging column."""
    return drift.build_field_report(read_table(spark, folder, DOCUMENTS))


def document_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level JSON keys and value types found in the collection."""
    return drift.build_field_inventory(read_table(spark, folder, DOCUMENTS))
