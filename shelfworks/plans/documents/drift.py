"""Reports on schema drift between the crawled documents and the staging table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.binding import let
from shelfworks.functions.documents import find_fields, typed_value, value_kind
from shelfworks.functions.json_text import all_members, member
from shelfworks.functions.text import ascii_lower
from shelfworks.model import FIELDS, STAGING, MAX_TEXT_LENGTH
from shelfworks.operators.frames import (
    aggregate_by,
    repartition_if_small,
    pad_with_labels,
)

_FIELD_STATUSES = ("missing", "unreadable", "too_long", "valid")


def build_field_report(documents: DataFrame) -> DataFrame:
    """Count documents by field status for each staging column, with the first invalid example."""
    fields = F.posexplode(find_fields(F.col("doc_json"), FIELDS)).alias(
        "place", "field"
    )
    exploded = repartition_if_small(documents).select("doc_id", fields)
    exploded = exploded.withColumn("column_name", F.lit(list(FIELDS))[F.col("place")])
    classified = exploded.withColumn(
        "verdict", _classify_field(F.col("field"), F.col("column_name"))
    )
    status = F.col("verdict")
    counts = aggregate_by(
        classified, ["column_name", "verdict"], n=F.count("*"), first=F.min("doc_id")
    )
    return aggregate_by(
        pad_with_labels(counts, "column_name", FIELDS),
        ["column_name"],
        **{
            name: F.sum(F.when(status == name, F.col("n")).otherwise(0))
            for name in _FIELD_STATUSES
        },
        example_doc_id=F.min(
            F.when(status.isin("unreadable", "too_long"), F.col("first"))
        ),
    )


def build_field_inventory(documents: DataFrame) -> DataFrame:
    """Count documents by top-level JSON key and value type, with the matching staging column."""

    def describe_members(parsed: Column) -> Column:
        def build_entry(name: Column) -> Column:
            json_type = let(member(parsed["names"], parsed["values"], name), value_kind)
            return F.struct(name.alias("member_name"), json_type.alias("value_kind"))

        return F.transform(F.array_distinct(parsed["names"]), build_entry)

    entries = F.inline(let(all_members(F.col("doc_json")), describe_members))
    inventory = aggregate_by(
        repartition_if_small(documents).select("doc_id", entries),
        ["member_name", "value_kind"],
        documents=F.count("*"),
        first_doc_id=F.min("doc_id"),
    )
    column_name = ascii_lower(F.col("member_name"))
    return inventory.withColumn(
        "staging_column", F.when(column_name.isin(*FIELDS), column_name)
    )


def _classify_field(field: Column, column_name: Column) -> Column:
    status = F.when(field["text"].isNull(), "missing")
    for data_type in ("double", "int"):
        cast_failed = (
            column_name.isin(STAGING.of_type(data_type))
            & typed_value(field, data_type).isNull()
        )
        status = status.when(cast_failed, "unreadable")
    is_too_long = column_name.isin(STAGING.bounded_text) & (
        F.length(field["text"]) > MAX_TEXT_LENGTH
    )
    return status.when(is_too_long, "too_long").otherwise("valid")
