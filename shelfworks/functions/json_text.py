"""Strict JSON object parsing that preserves the raw text of values.

``from_json`` validates its input and decodes strings, but it ignores trailing content after the
object and silently reformats non-string values read as strings (1.50 becomes 1.5). These functions
detect trailing content and recover the raw text, for values of any size and nesting depth.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfworks.functions.arrays import prefix_scan
from shelfworks.functions.binding import let

STRING = r'(?>"[^"\\]*(?:\\.[^"\\]*)*+")'

# A regex can't match arbitrarily nested brackets. This is a fast path for values nested up to three
# levels; other input falls back to ``_split_top_level_members``, which gives the same result.
_FLAT = r'(?>[^\[\]{}"]*)'
_SHALLOW = rf"[\[{{]{_FLAT}(?:(?:{STRING}|" * 3 + "(?!)" + rf"){_FLAT})*+[\]}}]" * 3
_UNQUOTED = rf"[-+.\w]++|{_SHALLOW}"
_NEXT_MEMBER = rf"[{{,]\s*+{STRING}\s*+:\s*+(?:{STRING}|({_UNQUOTED}))"
_END_OF_TEXT = r"\{?\s*+\}[ \t\r\n]*+\z"
_MEMBERS_THEN_END = rf"\G\s*+(?:{_NEXT_MEMBER}|{_END_OF_TEXT})"
_TOKEN = rf'{STRING}|[\[\]{{}},:]|[^"\[\]{{}},:]++'

_NO_LIMIT = str(2**31 - 1)
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_SENTINEL_KEY = "end of text"
# Safe as a delimiter because valid JSON cannot contain this control character unescaped.
_SEPARATOR = "\x01"


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null."""
    return let(
        _parse_with_sentinel(text, [], {"maxNestingDepth": _NO_LIMIT}),
        lambda x: _is_fully_parsed(x, text),
    )


def declared_members(text: Column, *fields: str) -> Column:
    """Parse selected members of a JSON object into a struct in a single pass.

    ``fields`` are DDL field definitions with variant leaf types. A member that doesn't match its
    declared schema is null. Returns null if the text is not a JSON object or exceeds Spark's
    nesting limit of 1,000 levels.
    """

    def validate(parsed: Column) -> Column:
        return F.when(
            _is_fully_parsed(parsed, text) | is_object(text), F.get(parsed["values"], 0)
        )

    return let(_parse_with_sentinel(text, list(fields), {}), validate)


def as_string(variant: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_number(variant: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.to_json(variant).try_cast("double")


def get_raw_object(text: Column, name: str) -> Column:
    """Return a member's raw text from a valid JSON object, or null if the member isn't an object."""
    target_key = rf'\s*+"{re.escape(name)}"\s*+:\s*+'
    other_member = (
        rf'(?!{target_key})\s*+"[^"\\]*+"\s*+:\s*+(?:{STRING}|{_UNQUOTED})\s*+,'
    )
    fast_path = F.regexp_extract(
        text, rf"\A\s*+\{{(?:{other_member})*+{target_key}({_UNQUOTED})", 1
    )

    def lookup(members: Column) -> Column:
        return member(members["names"], members["values"], F.lit(name))["written"]

    raw = let(
        fast_path,
        lambda x: F.when(x != "", x).otherwise(let(all_members(text), lookup)),
    )
    return let(raw, lambda value: F.when(value.startswith("{"), value))


def all_members(text: Column) -> Column:
    """Parse a JSON object into ``struct<names, values>`` in source order; null for other input.

    Each value is a ``struct<text, written>``. For a JSON string, ``text`` is its decoded content
    and ``written`` is empty. For any other value, ``written`` is its raw text and ``text`` is its
    compact form, or null for JSON null.
    """

    def build_members(parsed: Column) -> Column:
        decoded = parsed["decoded"]
        raw_values = parsed["written"]
        names = F.map_keys(decoded)
        texts = F.map_values(decoded)
        is_full_match = F.array_size(raw_values) > F.array_size(names)
        fast_path = F.when(
            is_full_match, _build_members_struct(names, texts, raw_values)
        )
        return fast_path.when(is_object(text), _split_top_level_members(text))

    decoded = F.from_json(text, "map<string, string>", _STRICT).alias("decoded")
    raw_values = F.regexp_extract_all(text, F.lit(_MEMBERS_THEN_END)).alias("written")
    return let(F.struct(decoded, raw_values), build_members)


def member(names: Column, values: Column, name: Column) -> Column:
    """Return the value for the first occurrence of ``name`` in ``names``."""
    return F.get(values, F.array_position(names, name).cast("int") - 1)


def _parse_with_sentinel(
    text: Column, fields: list[str], options: dict[str, str]
) -> Column:
    """Parse the text as the first element of ``values``, followed by a sentinel with its hash."""
    wrapped = F.concat(
        F.lit('{"values":['),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":"'),
        _mark(text),
        F.lit('"}]}'),
    )
    schema = f"values array<struct<{', '.join([*fields, f'`{_SENTINEL_KEY}` string'])}>>, fault string"
    return F.from_json(
        wrapped, schema, {**_STRICT, **options, "columnNameOfCorruptRecord": "fault"}
    )


def _is_fully_parsed(parsed: Column, text: Column) -> Column:
    payload = F.get(parsed["values"], 0)
    sentinel = F.get(parsed["values"], 1)
    return (
        parsed["fault"].isNull()
        & payload.isNotNull()
        & sentinel[_SENTINEL_KEY].eqNullSafe(_mark(text))
    )


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _split_top_level_members(text: Column) -> Column:
    """Compute ``all_members`` for a valid object by splitting on delimiters at nesting depth 1."""

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )

    def mark_delimiter(token: Column, depth: Column) -> Column:
        return F.when((depth == 1) & token.isin("{", ",", ":"), _SEPARATOR).when(
            depth > 0, token
        )

    def split_tokens(tokens: Column) -> Column:
        delimited = F.array_join(
            F.zip_with(
                tokens, prefix_scan(F.transform(tokens, depth_delta)), mark_delimiter
            ),
            "",
        )
        parts = F.transform(
            F.split(delimited, _SEPARATOR), lambda x: F.btrim(x, F.lit(" \t\r\n"))
        )
        return F.array_remove(parts, "")

    def decode(raw: Column) -> Column:
        parsed = F.from_json(
            F.concat(F.lit("["), raw, F.lit("]")), "array<string>", _STRICT
        )
        return F.when(raw != "null", F.coalesce(F.get(parsed, 0), raw))

    def build_members(parts: Column) -> Column:
        names = F.filter(parts, lambda _, index: index % 2 == 0)
        values = F.filter(parts, lambda _, index: index % 2 == 1)
        raw_values = F.transform(
            values, lambda x: F.when(x.startswith('"'), "").otherwise(x)
        )
        return _build_members_struct(
            F.transform(names, decode), F.transform(values, decode), raw_values
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), split_tokens), build_members
    )


def _build_members_struct(names: Column, texts: Column, raw_values: Column) -> Column:
    values = F.arrays_zip(texts.alias("text"), raw_values.alias("written"))
    return F.struct(names.alias("names"), values.alias("values"))
