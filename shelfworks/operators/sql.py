"""DuckDB SQL fragments equivalent to the shared functions and operators.

Used to build the reference queries in each package's ``sql`` module.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from shelfworks.model import BOOK_COLLECTION, DIMENSIONS, FIELDS, MAX_TEXT_LENGTH, Table


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def utf16_length(text: str) -> str:
    return rf"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


def too_long(table: Table, in_code_points: bool = False) -> str:
    lengths = (
        f"length({col})" if in_code_points else utf16_length(col)
        for col in table.bounded_text
    )
    return f"(greatest(0, {', '.join(lengths)}) > {MAX_TEXT_LENGTH})"


def normalize_whitespace(text: str) -> str:
    return rf"trim(regexp_replace({text}, '[\t-\r\x85\p{{Z}}]+', ' ', 'g'), ' ')"


def normalize_name(text: str) -> str:
    return normalize_whitespace(f"lower(nfc_normalize({text}))")


def is_valid_price(price: str) -> str:
    return f"(isfinite({price}) AND {price} > 0)"


def nan_as_null(relation: str) -> str:
    """Replace NaN with null in the four double fields, which the relation must have."""
    double_cols = (name for name, dtype in FIELDS.items() if dtype == "double")
    replacements = ", ".join(
        f"IF(isnan({name}), NULL, {name}) AS {name}" for name in double_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def json_object(text: str) -> str:
    """Cast the text to JSON if it is a valid JSON object; null otherwise."""
    return f"IF(json_valid({text}), IF(json_type({text}) = 'OBJECT', {text}::JSON, NULL), NULL)"


def json_string(document: str, path: str) -> str:
    return f"IF(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def with_members(relation: str, document: str) -> str:
    """Add the JSON keys (``names``), lowercased keys (``folded_names``) and values (``members``)."""
    return f"""(
        SELECT *, json_keys(parsed) AS names, json_extract(parsed, '$.*') AS members,
               list_transform(json_keys(parsed), lambda it: {ascii_lower("it")}) AS folded_names
        FROM (SELECT *, {json_object(document)} AS parsed FROM {relation}))"""


def field(name: str) -> str:
    """Extract a field's JSON value from the output of ``with_members``."""
    return f"members[list_position(folded_names, '{name}')]"


def field_text(value: str) -> str:
    wrapper_keys = (
        "['$numberInt'], ['$numberLong'], ['$numberDouble'], ['$numberDecimal']"
    )
    inner_value = f"json_extract({value}, '$.*')[1]"
    return f"""CASE
        WHEN json_type({value}) = 'NULL' THEN NULL
        WHEN json_keys({value}) IN ({wrapper_keys}) AND json_type({inner_value}) = 'VARCHAR'
            THEN {inner_value} ->> '$'
        ELSE {value} ->> '$'
    END"""


def cast_text(text: str, dtype: str) -> str:
    if dtype == "string":
        return text
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    pattern = decimal_pattern if dtype == "double" else " *[+-]?[0-9]+ *"
    number = f"TRY_CAST({text} AS {dtype})"
    return f"IF(regexp_full_match({text}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def with_fields(relation: str, document: str, names: Iterable[str] = FIELDS) -> str:
    """Add ``<name>_json``, ``<name>_text`` and a typed ``<name>`` column for each field."""
    json_cols = ", ".join(f"{field(name)} AS {name}_json" for name in names)
    text_cols = ", ".join(
        f"{field_text(f'{name}_json')} AS {name}_text" for name in names
    )
    typed_cols = ", ".join(
        f"{cast_text(f'{name}_text', FIELDS[name])} AS {name}" for name in names
    )
    return f"""(
        SELECT *, {typed_cols}
        FROM (SELECT *, {text_cols}
              FROM (SELECT *, {json_cols} FROM {with_members(relation, document)})))"""


IN_BOOK_COLLECTION = (
    f"ns.db = '{BOOK_COLLECTION.database}' AND ns.coll = '{BOOK_COLLECTION.collection}'"
)

LOGGED_EVENTS = "(SELECT DISTINCT * FROM change_log)"

DOCUMENT_EVENTS = (
    f"(SELECT * FROM {LOGGED_EVENTS} WHERE {IN_BOOK_COLLECTION} AND doc_id IS NOT NULL)"
)

DECODED_MESSAGES = f"""(
    WITH envelopes AS (SELECT *, {json_object("msg_value")} AS envelope FROM feed_messages),
    payloads AS (SELECT *, {json_string("envelope", "$.payload")} AS payload FROM envelopes),
    bodies AS (SELECT *, {json_object("payload")} AS body FROM payloads),
    opened AS (
        SELECT *, IF(json_type(body, '$.operationType') = 'VARCHAR', body, NULL) AS event,
               TRY_CAST((event -> '$.clusterTime."$timestamp".t')::VARCHAR AS DOUBLE) AS t
        FROM bodies)
    SELECT feed_offset, msg_ts,
           CASE WHEN msg_value IS NULL THEN 'empty' WHEN payload IS NULL THEN 'bad_envelope'
                WHEN event IS NULL THEN 'bad_event' ELSE 'ok' END AS status,
           event ->> '$.operationType' AS operation_type,
           {{'db': {json_string("event", "$.ns.db")},
             'coll': {json_string("event", "$.ns.coll")}}} AS ns,
           {json_string("event", '$.documentKey._id."$oid"')} AS doc_id,
           IF(t = round(t), TRY_CAST(t AS BIGINT), NULL) AS event_second,
           IF(json_type(event, '$.fullDocument') = 'OBJECT', event ->> '$.fullDocument', NULL)
               AS full_document
    FROM opened)"""

IS_BOOK_INSERT = f"(operation_type = 'insert' AND {IN_BOOK_COLLECTION} AND full_document IS NOT NULL) IS TRUE"

BOOK_INSERTS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE {IS_BOOK_INSERT})"

STORED_MEMBERS = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{dim.name}' AS dimension, {dim.id_column} AS member_id,"
        f" {dim.name_column} AS member_name FROM {dim.name}"
        for dim in DIMENSIONS
    )
)


def distinct_members(relation: str) -> str:
    """Select each dimension's distinct members from staging rows, numbered by first appearance."""
    member_names = " UNION ALL ".join(
        f"SELECT '{dim.name}' AS dimension, '{dim.source}' AS column_name,"
        f" {dim.source} AS member_name, row_seq FROM {relation}"
        for dim in DIMENSIONS
    )
    return f"""(
        SELECT dimension, column_name, member_name,
               min(row_seq) AS first_row_seq, count(*) AS staging_rows,
               row_number() OVER (PARTITION BY dimension ORDER BY min(row_seq)) AS member_id
        FROM ({member_names}) GROUP BY dimension, column_name, member_name)"""


def member_links(books: str, bridge: str) -> str:
    """Select ``dimension`` and ``member_id`` for each dimension key in the book and bridge tables."""
    selects = (
        f"SELECT '{dim.name}' AS dimension, {dim.link} AS member_id"
        f" FROM {books if dim.child.name == 'sach' else bridge}"
        for dim in DIMENSIONS
    )
    return f"({' UNION ALL '.join(selects)})"
