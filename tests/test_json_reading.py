"""Tests for parsing schemaless JSON. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworks.functions.documents import field_text, shop_value
from shelfworks.functions.json_text import all_members, declared_members
from shelfworks.operators.conform import CleaningRules, conform
from tests.support import evaluate_column_function, make_dataframe, collect_sorted_rows

TEXTS = st.text('ab"\\{}[],: \n é📕', max_size=6)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXTS
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.tuples(TEXTS, VALUES), max_size=5), min_size=5), st.booleans()
)
def test_object_members_round_trip(spark, objects, ensure_ascii):
    def to_json(value):
        return json.dumps(value, ensure_ascii=ensure_ascii, indent=1)

    def serialize_object(members):
        return (
            "{ "
            + " ,".join(
                f"{to_json(name)}:\t{to_json(value)}" for name, value in members
            )
            + "}"
        )

    documents = map(serialize_object, objects)
    for members, parsed in zip(
        objects, evaluate_column_function(spark, all_members, documents)
    ):
        assert parsed.names == [name for name, _ in members]
        for (_, value), actual in zip(members, parsed["values"]):
            if isinstance(value, str):
                assert actual == (value, "")
            else:
                assert actual.written == to_json(value)


@pytest.mark.parametrize(
    "read",
    [all_members, declared_members, lambda text: declared_members(text, "a variant")],
)
def test_parsers_accept_only_well_formed_json_objects(spark, read):
    invalid_inputs = [None, "", " ", "null", "5", '"{}"', "[]", "[{}]"]
    invalid_inputs += [
        "{",
        '{"a": 1',
        '{"a": 1,}',
        '{"a"}',
        '{"a": [1}}',
        '{"a": {"b" 1}}',
    ]
    invalid_inputs += ["{} x", "{}{}", "{},0]", '{"a": 1}}', '{"a": 1}, "b": 2}']
    invalid_inputs += ["{'a': 1}", "{a: 1}", '{"a": NaN}', '{"a": 01}', '{"a": tru}']
    invalid_inputs += [
        '{"a": [[[[[1]]]]}',
        '{"a": [[[[[1]]]]]} x',
        "{}]} {",
        '{}, {"end of text": "1"}',
    ]
    invalid_inputs += ['{"a": "\\q"}', '{"a": "\n"}']
    assert evaluate_column_function(spark, read, invalid_inputs) == [None] * len(
        invalid_inputs
    )
    assert None not in evaluate_column_function(
        spark, read, ["{}", " { \n} \r\n", '{"a": null, "b": 1, "b": 2}']
    )


def test_parses_long_wide_and_deeply_nested_documents(spark):
    description = 'một "dòng"\n' * 100_000
    nested = "[" * 5_000 + "]" * 5_000
    documents = [
        json.dumps({"mo_ta": description}),
        json.dumps({**{f"m{n}": [n] * 3 for n in range(20_000)}, "mo_ta": "last"}),
        f'{{"deep": {nested}, "wide": {json.dumps([{"a": "b"}] * 50_000)}, "mo_ta": "after"}}',
    ]
    actual = evaluate_column_function(
        spark, lambda text: field_text(text, "mo_ta"), documents
    )
    assert actual == [description, "last", "after"]


def test_field_text(spark):
    expected = {
        '{"SKU": "first", "sku": "second"}': "first",
        '{"sku": null, "sku": "second"}': None,
        '{"s\\u006bu": "escaped name"}': "escaped name",
        '{"s\u212au": "Kelvin sign"}': None,
        '{"crawl": {"sku": "nested"}}': None,
        '{"sku": 1.50}': "1.50",
        '{"sku": 1e3}': "1e3",
        '{"sku": [1, "a"]}': '[1, "a"]',
        '{"sku": "null"}': "null",
        '{"sku": { "$numberLong" : "007" }}': "007",
        '{"sku": {"$numberLong": 7}}': '{"$numberLong": 7}',
        '{"sku": "{\\"$numberLong\\":\\"7\\"}"}': '{"$numberLong":"7"}',
    }
    assert evaluate_column_function(
        spark, lambda text: field_text(text, "sku"), expected
    ) == [*expected.values()]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CleaningRules(), (None, 85.0, None)),
        (CleaningRules({"sku": "Mã Hàng"}, shop_value), ("7", 85_000.0, 1_204)),
    ],
)
def test_cleaning_rules_control_field_mapping_and_number_format(spark, rules, expected):
    document = '{"mã hàng": 7, "gia_moi": "85.000", "review_count": "(1.204 đánh giá)"}'
    documents = make_dataframe(spark, "doc string", [(document,)])
    conformed_df = conform(documents, "doc", ["sku", "gia_moi", "review_count"], rules)
    assert collect_sorted_rows(conformed_df) == [expected]
