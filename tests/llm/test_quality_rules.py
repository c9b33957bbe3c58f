"""Tests for quality rules: counts against a Python reference, and filtering of synthetic spam."""

import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from shelfworks.llm import queries
from shelfworks.llm.quality.references import fit_references
from shelfworks.llm.quality.rules import (
    apply_quality_rules,
    drop_rejected,
    jensen_shannon_divergence,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, prose(300, seed, lang)) for lang in ("en", "de") for seed in range(20)
    ]
    rows += [("en", "BUY $$$ NOW!!! " * 20)] * 10 + [
        ("ru", "мало"),
        (None, "x"),
        ("en", None),
    ]
    return fit_references(make_dataframe(spark, "lang string, text string", rows))


def test_keeps_prose_and_rejects_low_quality_sample_documents(
    spark, sample_documents, sample_labels
):
    results = queries.quality_rules(spark, sample_folder("sf0.01")).collect()
    counts = {row.doc_id: tuple(row[name] for name in COUNT_COLUMNS) for row in results}
    assert counts == {
        doc_id: plain_counts(row["text"]) for doc_id, row in sample_documents.items()
    }
    assert not any(row.kept and row.base_failed for row in results)

    eval_rows = [
        row for row in results if row.doc_id in sample_labels and not row.base_failed
    ]
    assert (
        mean(row.kept for row in eval_rows if sample_labels[row.doc_id]["quality"])
        > 0.99
    )
    assert (
        mean(row.kept for row in eval_rows if not sample_labels[row.doc_id]["quality"])
        < 0.1
    )


def test_counts_match_reference_on_random_text(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "a b a b a ",
        "\n",
        "\r\n",
        " \n",
        "#<",
        "\u00a0",
        "📕",
        "\x0b",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)), {})
    expected = [
        (n, *counts, not counts[-1])
        for n, counts in enumerate(map(plain_counts, texts))
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept"))
        == expected
    )


def test_jensen_shannon_divergence_matches_known_values():
    histograms = np.array([[0.5, 0.5, 0], [0, 0, 1], [0, 0.5, 0.5]])
    assert jensen_shannon_divergence(histograms, histograms[0]) == pytest.approx(
        [0, 1, 0.5]
    )


def test_reference_distributions_are_robust_to_spam(references):
    assert sorted(references) == ["de", "en"]
    assert references["en"].common_words[0] == "the"
    assert "buy" not in references["en"].common_words
    assert references["en"].class_shares[-1] < 0.001


def test_character_and_word_histograms_each_reject_low_quality_text(spark, references):
    keywords = [f"k{a}{b}eyword" for a in "abcdefghijkl" for b in "mnopqrstuvwx"]
    expected_by_text = {
        prose(200, "new"): (True, "en"),
        prose(200, "new", "de"): (True, "de"),
        f"{prose(25)} 4111111111111111 5500000000000004": (True, "en"),
        prose(200, "new").upper(): (False, "en"),
        prose(200, "new").replace(" ", " ### "): (False, "en"),
    }
    docs_df = documents(
        spark,
        enumerate([*expected_by_text, " ".join(keywords), " ".join(keywords[:12])]),
    )
    *results, long_list_row, short_list_row = sorted(
        apply_quality_rules(docs_df, references).collect()
    )
    assert [(row.kept, row.nearest_lang) for row in results] == list(
        expected_by_text.values()
    )
    assert (long_list_row.kept, long_list_row.char_distance < 0.2) == (False, True)
    assert (short_list_row.kept, short_list_row.word_distance) == (True, None)


def test_handles_edge_case_rows(spark, references):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = collect_sorted_rows(
        apply_quality_rules(docs_df, references).select("doc_id", *COUNT_COLUMNS)
    )
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    filtered_df = drop_rejected(docs_df, references)
    assert filtered_df.dtypes == docs_df.dtypes
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [None, 4, 5, 5, 6, 6]


def test_handles_empty_input(spark):
    docs_df = make_dataframe(spark, "doc_id bigint, lang string, text string", [])
    assert apply_quality_rules(docs_df, fit_references(docs_df)).collect() == []
