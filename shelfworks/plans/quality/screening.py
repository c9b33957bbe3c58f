"""Pre-load validation of a table, one constraint type at a time.

Each ``screen_*`` function appends valid rows to the table of the same name in a store, appends
rejected rows to its quarantine table, and returns a report of the violations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import finite_or_null
from shelfworks.functions.text import utf16_length
from shelfworks.model import MAX_TEXT_LENGTH, Table
from shelfworks.operators.constraints import (
    check_primary_key,
    check_lengths,
    check_foreign_keys,
    parse_violated_columns,
    find_key_violations,
    write_with_quarantine,
)
from shelfworks.operators.frames import nan_as_null, aggregate_by
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store

# Shops display whole percentages, so a discount may be off by this many percentage points.
DISCOUNT_TOLERANCE = 1


def screen_key(
    rows: DataFrame, table: Table, key: Sequence[str], store: Store
) -> DataFrame:
    """Validate a primary key and return one row per violating key."""
    numbered = _with_row_numbers(rows)
    write_with_quarantine(check_primary_key(numbered, key), table, store, store)
    report = find_key_violations(numbered, key).select(
        F.lit(table.name).alias("table_name"), "*"
    )
    return report if "row_no" in rows.columns else report.drop("kept_row_no")


def screen_parents(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame], store: Store
) -> DataFrame:
    """Validate foreign keys and return one row per column and orphaned value."""
    checked = check_foreign_keys(_with_row_numbers(rows), parents, spread_by="row_no")
    write_with_quarantine(checked, table, store, store)
    orphans = store.read(table.rejects()).selectExpr(
        "reason", *(f"CAST({name} AS string) AS {name}" for name in parents)
    )
    fk_values = orphans.unpivot("reason", None, "child_column", "missing_value")
    return aggregate_by(
        fk_values.filter(
            F.array_contains(parse_violated_columns("reason"), F.col("child_column"))
        ),
        [F.lit(table.name).alias("child_table"), "child_column", "missing_value"],
        child_rows=F.count("*"),
    )


def screen_lengths(rows: DataFrame, table: Table, store: Store) -> DataFrame:
    """Validate text lengths against the warehouse limit.

    Return one row per oversized value, with its length in code points and UTF-16 code units.
    """
    write_with_quarantine(check_lengths(rows, table), table, store, store)
    (key_col,) = table.key
    values = store.read(table.rejects()).unpivot(
        key_col, table.bounded_text, "column_name", "text"
    )
    return values.select(
        F.lit(table.name).alias("table_name"),
        F.col(key_col).alias("row_id"),
        "column_name",
        F.length("text").alias("code_points"),
        utf16_length("text").alias("utf16_units"),
        (F.length("text") > MAX_TEXT_LENGTH).alias("breaks_staging"),
    ).filter(F.col("utf16_units") > MAX_TEXT_LENGTH)


def find_price_violations(staging: DataFrame) -> DataFrame:
    """Return one row per staging row and violated price ``rule``. Rules skip non-finite values."""
    price_cols = ("gia_moi", "gia_cu", "giam_gia")
    selling_price, list_price, discount = (
        finite_or_null(F.col(name)) for name in price_cols
    )
    implied_discount = F.when(
        list_price > 0, 100 * (list_price - selling_price) / list_price
    )
    rules = {
        "not_positive": selling_price <= 0,
        "above_list": selling_price > list_price,
        "discount_mismatch": F.abs(implied_discount - F.abs(discount))
        > DISCOUNT_TOLERANCE,
    }
    violated_rule = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    violations = staging.select(
        "row_seq", violated_rule.alias("rule"), "sku", *price_cols
    )
    return nan_as_null(violations.dropna(subset="rule"))


def _with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add an arbitrary but stable ``row_no``, if missing, to distinguish duplicate rows."""
    if "row_no" in rows.columns:
        return rows
    return materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
