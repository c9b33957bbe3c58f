"""Database-style constraint checks that tag each row with a rejection ``reason``.

A null reason means that the row is valid. A database rejects a whole insert for one invalid row;
these checks let a job write the valid rows and quarantine the rest.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import utf16_length
from shelfworks.model import MAX_TEXT_LENGTH, Table
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.store import Store

LengthFunction = Callable[[str], Column]


@lru_cache
def too_long(table: Table, length: LengthFunction = utf16_length) -> Column:
    """Return whether any length-limited text column exceeds the limit; never null.

    The warehouse counts UTF-16 code units; pass ``F.length`` for staging, which counts code points.
    Neither exceeds the byte length, which is checked first as it doesn't require scanning the text.
    """

    def exceeds_limit(length_fn: LengthFunction) -> Column:
        return (
            F.greatest(F.lit(0), *map(length_fn, table.bounded_text)) > MAX_TEXT_LENGTH
        )

    return exceeds_limit(F.octet_length) & exceeds_limit(length)


def check_lengths(
    df: DataFrame, table: Table, length: LengthFunction = utf16_length
) -> DataFrame:
    """Tag rows that exceed the length limit with a reason such as 'too_long: sku,ten_sach'."""
    violations = {name: length(name) > MAX_TEXT_LENGTH for name in table.bounded_text}
    return df.withColumn(
        "reason",
        F.when(too_long(table, length), _format_reason("too_long", violations)),
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key that has a null column ('null_key') or multiple rows ('duplicate').

    All rows with a null key are rejected. For a duplicate key, only the lowest ``row_no`` is kept,
    and is reported as ``kept_row_no``.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    key_counts = aggregate_by(
        df, key, row_count=F.count("*"), first_row_no=F.min("row_no")
    )
    return key_counts.filter(f"{has_null} OR row_count > 1").selectExpr(
        *key,
        f"IF({has_null}, 'null_key', 'duplicate') AS reason",
        "row_count",
        f"IF({has_null}, row_count, row_count - 1) AS rejected_rows",
        f"IF({has_null}, NULL, first_row_no) AS kept_row_no",
    )


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Tag rows with the reasons from ``find_key_violations``. Requires a unique ``row_no``."""
    violations = find_key_violations(df, key).select(*key, "reason", "kept_row_no")
    reason = F.expr("IF(row_no <=> kept_row_no, NULL, reason)")
    joined = lookup(df, violations, spread_by="row_no")
    return joined.withColumn("reason", reason).drop("kept_row_no")


def check_foreign_keys(
    df: DataFrame, parent_keys: Mapping[str, DataFrame], spread_by: Column | str
) -> DataFrame:
    """Tag rows that violate a foreign key with a reason such as 'unknown_parent: nxb_id'.

    ``parent_keys`` maps each foreign key column to its distinct valid values. Null always passes.
    """
    flags = {name: f"_has_{name}" for name in parent_keys}
    lookups = [
        keys.toDF(name).withColumn(flags[name], F.lit(True))
        for name, keys in parent_keys.items()
    ]
    violations = {
        name: F.expr(f"{name} IS NOT NULL AND {flags[name]} IS NULL")
        for name in parent_keys
    }
    joined = lookup(df, *lookups, spread_by=spread_by)
    return joined.withColumn(
        "reason", _format_reason("unknown_parent", violations)
    ).drop(*flags.values())


def read_parent_keys(store: Store, table: Table) -> dict[str, DataFrame]:
    """Read the parent table's keys for each of the table's foreign keys."""
    return {
        name: store.read(parent, *parent.key) for name, parent in table.parents.items()
    }


def parse_violated_columns(reason: Column | str) -> Column:
    """Extract the array of column names from a rejection reason."""
    return F.split(F.substring_index(reason, ": ", -1), ",")


def write_with_quarantine(
    checked_df: DataFrame,
    table: Table,
    target: Store,
    quarantine: Store,
    batch: str | None = None,
) -> int:
    """Append valid rows to the table, quarantine the rest and return the valid row count."""
    write_rejects = partial(quarantine.append, table.rejects(), batch=batch)
    return target.append_accepted(table, checked_df, write_rejects, batch)


def _format_reason(rule: str, violations: Mapping[str, Column]) -> Column:
    violated_cols = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    return F.concat(F.lit(f"{rule}: "), F.nullif(violated_cols, F.lit("")))
