"""Tests for batching, word tokenization and label resolution."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworks.llm.batches import iter_chunk_slices
from shelfworks.llm.corpus import resolve_binary_labels, explode_repeats
from shelfworks.llm.ragged import to_list_array
from shelfworks.llm.words import normalize_words, split_words
from tests.support import make_dataframe, collect_sorted_rows


def decode_word_lists(words):
    return to_list_array(words.distinct.take(words.codes), words.bounds).to_pylist()


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aé📕 \t\n\x0b\x0c\r\x1c\x00\u00a0", max_size=8), min_size=2))
def test_splits_words_on_ascii_whitespace(texts):
    actual = decode_word_lists(split_words(pa.array(texts, pa.string())[1:]))
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]


def test_normalize_words_lowercases_and_strips_non_letters():
    words = normalize_words(split_words(pa.array(["It's ÉTÉ, 42 a\u0301!", ""])))
    assert decode_word_lists(words) == [["its", "été", "", "a\u0301"], []]


def test_chunks_by_byte_limit_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dd"])
    assert list(iter_chunk_slices(texts, most_bytes=4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_resolves_labels_by_majority_vote(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    ]
    labels_df = resolve_binary_labels(
        make_dataframe(spark, "doc_id bigint, toxic int", rows), "toxic"
    )
    assert collect_sorted_rows(labels_df) == [(1, 1.0), (2, 0.0)]


def test_explode_repeats_numbers_rows_consecutively_across_batches(spark):
    exploded_df = explode_repeats(
        make_dataframe(spark, "repeats bigint", [(1,), (5,)]), run=2
    )
    assert collect_sorted_rows(exploded_df) == [(1, 0), *((5, i) for i in range(5))]
