"""Extract fields from crawled documents stored as schemaless Extended JSON.

A *field* is the first top-level member whose key matches a column name, ignoring ASCII case. It
is a ``struct<text, quoted>``, or null if there is no such member. ``text`` is null for JSON null,
and ``quoted`` is true only for JSON strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfworks.functions.binding import let
from shelfworks.functions.json_text import STRING, all_members, member
from shelfworks.functions.numbers import (
    parse_double,
    parse_int,
    parse_shop_number,
    integer_or_null,
)
from shelfworks.functions.text import ascii_lower

# Extended JSON preserves a number's exact type by wrapping its digits in a single-key object.
_NUMBER_WRAPPER = rf'^\{{"\$number(?:Int|Long|Double|Decimal)":{STRING}\}}\z'


def find_fields(document: Column, names: Iterable[str]) -> Column:
    """Return an array with the document's field for each name in ``names``."""
    lookup_keys = F.lit([name.encode().lower().decode() for name in names])

    def extract_fields(members: Column) -> Column:
        def lookup_fields(keys: Column) -> Column:
            values = F.transform(
                lookup_keys, lambda key: member(keys, members["values"], key)
            )
            return F.transform(values, _to_field_struct)

        return let(F.transform(members["names"], ascii_lower), lookup_fields)

    return let(all_members(document), extract_fields)


def field_text(document: Column, name: str) -> Column:
    """Return the text of a single field."""
    return find_fields(document, [name])[0]["text"]


def typed_value(field: Column, kind: str) -> Column:
    """Parse a field as a 'string', 'double' or 'int', returning null if parsing fails."""
    if kind == "string":
        return field["text"]
    return parse_double(field["text"]) if kind == "double" else parse_int(field["text"])


def shop_value(field: Column, kind: str) -> Column:
    """Parse a field like ``typed_value``, using the Vietnamese number format for quoted numbers."""
    text = field["text"]
    if kind == "string":
        return text
    number = F.when(field["quoted"], parse_shop_number(text)).otherwise(
        parse_double(text)
    )
    return number if kind == "double" else integer_or_null(number, kind)


def value_kind(value: Column) -> Column:
    """Classify a member's value as null, boolean, number, string, array, wrapper or object."""
    is_wrapper = let(
        F.json_object_keys(value["text"]),
        lambda keys: (F.array_size(keys) == 1) & F.get(keys, 0).startswith("$"),
    )
    first_char = F.substring(value["written"], 1, 1)
    return (
        F.when(first_char == "", "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", F.when(is_wrapper, "wrapper").otherwise("object"))
        .otherwise("number")
    )


def _to_field_struct(value: Column) -> Column:
    compact, raw = value["text"], value["written"]
    unwrapped = F.map_values(F.from_json(compact, "map<string, string>"))[0]
    text = (
        F.when(raw.isin("", "null"), compact)
        .when(compact.startswith("{") & compact.rlike(_NUMBER_WRAPPER), unwrapped)
        .otherwise(raw)
    )
    return F.when(
        value.isNotNull(), F.struct(text.alias("text"), (raw == "").alias("quoted"))
    )
