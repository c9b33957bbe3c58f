"""Parse schemaless documents into typed staging columns."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.documents import find_fields, typed_value
from shelfworks.model import FIELDS
from shelfworks.operators.frames import evaluate_once


@dataclass(frozen=True)
class CleaningRules:
    """Field mapping and parsing rules for a crawler's documents.

    ``members`` maps staging columns to JSON keys where the names differ.
    ``read`` parses a field into the column's type: ``typed_value``, ``shop_value`` or a
    custom function.
    """

    members: Mapping[str, str] = field(default_factory=dict)
    read: Callable[[Column, str], Column] = typed_value


DEFAULT_CLEANING_RULES = CleaningRules()


def conform(
    df: DataFrame,
    document: str,
    fields: Iterable[str] = FIELDS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Replace a JSON column with its typed fields. Missing or unparseable values become null."""
    fields = tuple(fields)
    members = tuple(rules.members.get(name, name) for name in fields)
    raw_fields, typed_columns = _build_field_expressions(
        document, fields, members, rules.read
    )
    return (
        evaluate_once(df, "_fields", raw_fields)
        .withColumns(typed_columns)
        .drop(document, "_fields")
    )


@cache
def _build_field_expressions(
    document: str,
    fields: tuple[str, ...],
    members: tuple[str, ...],
    read: Callable[[Column, str], Column],
) -> tuple[Column, dict[str, Column]]:
    """Build the ``_fields`` and typed column expressions, cached for reuse across micro-batches."""
    raw_fields = F.col("_fields")
    typed_columns = {
        name: read(raw_fields[index], FIELDS[name]) for index, name in enumerate(fields)
    }
    return find_fields(F.col(document), members), typed_columns
