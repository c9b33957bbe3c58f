"""Audits of warehouse integrity and of its consistency with staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.model import BOOKS, BRIDGE, CATEGORY, FIELDS, Table
from shelfworks.operators.constraints import check_foreign_keys, read_parent_keys
from shelfworks.operators.frames import (
    last_per_key,
    nan_as_null,
    union_by_name,
    aggregate_by,
)
from shelfworks.operators.joins import absent, lookup, lookup_distinct
from shelfworks.plans.warehouse.dimensions import (
    build_members,
    count_books_per_member,
    read_stored_members,
)
from shelfworks.plans.warehouse.views import named_books
from shelfworks.sources.store import Store

# A stored book may have several authors, so there is no single author value to compare.
COMPARED_FIELDS = [name for name in FIELDS if name not in ("sku", "ten_tac_gia")]


def audit_integrity(warehouse: Store) -> DataFrame:
    """Report issues left by failed or concurrent loads, as a ``finding``, table name and row key."""
    members = read_stored_members(warehouse)
    with_min_id = lookup(members, _get_min_member_ids(members), spread_by="member_id")
    member_findings = {
        "repeated_name": with_min_id.filter("member_id > stored_id"),
        "unused_member": absent(
            members, count_books_per_member(warehouse).drop("books")
        ),
    }
    books = warehouse.read(BOOKS, "sku", *BOOKS.parents)
    bridge = warehouse.read(BRIDGE)
    book_findings = {
        ("no_author", BOOKS): absent(books, bridge.select("sku").distinct()),
        ("null_link", BOOKS): books.filter(
            " OR ".join(f"{fk} IS NULL" for fk in BOOKS.parents)
        ),
        ("orphan", BOOKS): _find_orphans(books, BOOKS, warehouse),
        ("orphan", BRIDGE): _find_orphans(bridge, BRIDGE, warehouse)
        .select("sku")
        .distinct(),
    }
    findings = [
        df.select(F.lit(finding), "dimension", F.col("member_id").cast("string"))
        for finding, df in member_findings.items()
    ] + [
        df.select(F.lit(finding), F.lit(table.name), "sku")
        for (finding, table), df in book_findings.items()
    ]
    return union_by_name(df.toDF("finding", "table_name", "row_key") for df in findings)


def audit_id_drift(staging: DataFrame, warehouse: Store) -> DataFrame:
    """Compare surrogate ids generated from staging alone, starting at 1, with the stored ids.

    The ``verdict`` is 'same' or 'free' if the generated id is safe to use. It is 'collision' if a
    new name would reuse a stored id, 'wrong_member' if books would reference a different name, and
    'dangling' if they would reference an id that does not exist.
    """
    stored = read_stored_members(warehouse)
    used_ids = stored.selectExpr(
        "dimension", "member_id", "member_name AS holder", "true AS taken"
    )
    joined = lookup_distinct(
        lookup_distinct(build_members(staging), _get_min_member_ids(stored)), used_ids
    )
    verdict_sql = """CASE
        WHEN taken AND holder <=> member_name THEN 'same'
        WHEN taken THEN IF(stored_id IS NULL, 'collision', 'wrong_member')
        ELSE IF(stored_id IS NULL, 'free', 'dangling')
    END AS verdict"""
    return joined.selectExpr(
        "dimension",
        "member_id AS fresh_id",
        "member_name",
        "stored_id",
        "staging_rows",
        verdict_sql,
    )


def find_stale_values(staging: DataFrame, warehouse: Store) -> DataFrame:
    """Return one row per stored book and column that differs from the SKU's latest staging row."""
    books = named_books(warehouse).withColumnRenamed(
        CATEGORY.name_column, CATEGORY.source
    )
    latest = last_per_key(staging, ["sku"], "row_seq")
    joined = (
        nan_as_null(books)
        .alias("stored")
        .join(nan_as_null(latest).alias("staged"), "sku")
    )
    diffs_sql = ", ".join(
        _column_diff_sql(name, FIELDS[name]) for name in COMPARED_FIELDS
    )
    differences = joined.selectExpr(
        "sku", "row_seq", f"inline(array_compact(array({diffs_sql})))"
    )
    value_cols = ("stored_text", "staged_text", "stored_number", "staged_number")
    return differences.select("sku", "column_name", "row_seq", *value_cols)


def _get_min_member_ids(members: DataFrame) -> DataFrame:
    return aggregate_by(
        members, ["dimension", "member_name"], stored_id=F.min("member_id")
    )


def _find_orphans(df: DataFrame, table: Table, warehouse: Store) -> DataFrame:
    checked = check_foreign_keys(
        df, read_parent_keys(warehouse, table), spread_by=F.struct(*table.key)
    )
    return checked.dropna(subset="reason")


def _column_diff_sql(name: str, data_type: str) -> str:
    """Build SQL for a struct of the column's stored and staged values, or null if they are equal."""
    struct_fields = [f"'{name}' AS column_name"]
    for side in ("stored", "staged"):
        col_ref = f"{side}.{name}"
        text, number = (col_ref, "NULL") if data_type == "string" else ("NULL", col_ref)
        struct_fields += [
            f"string({text}) AS {side}_text",
            f"double({number}) AS {side}_number",
        ]
    return (
        f"IF(stored.{name} <=> staged.{name}, NULL, struct({', '.join(struct_fields)}))"
    )
