"""Test language identification: held-out accuracy and Viterbi paths against a naive reference."""

import zlib
from statistics import mean

import numpy as np
import pytest

from shelfworks.llm import queries
from shelfworks.llm.language.identify import identify_languages
from shelfworks.llm.language.model import fit_language_model
from shelfworks.llm.language.viterbi import decode_best_spans
from shelfworks.llm.ragged import lengths_to_bounds
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VOCABULARIES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(400, seed, lang)) for lang in VOCABULARIES for seed in range(3)
    ]
    rows += [(None, "unlabelled"), ("fr", None), ("fr", "123")]
    return fit_language_model(make_dataframe(spark, "lang string, text string", rows))


def run_language_identification(spark, model, texts):
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def best_path_score(scores, penalty):
    totals = np.zeros(scores.shape[1])
    for step_scores in scores:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


def test_held_out_accuracy_on_sample_corpus(spark, sample_documents):
    predictions = queries.language_id(spark, sample_folder("sf0.01")).collect()
    assert len(predictions) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert (
        mean(row.lang_pred == sample_documents[row.doc_id]["lang"] for row in held_out)
        > 0.98
    )


@pytest.mark.parametrize("penalty", [0, 15, 200, 10**6])
def test_viterbi_paths_are_optimal_for_any_switch_penalty(penalty):
    bounds = lengths_to_bounds([0, 1, 700, 0, 127, 128, 129, 2, 0])
    all_scores = np.random.default_rng(penalty).integers(-20, 1, (bounds[-1], 3))
    spans = decode_best_spans(all_scores, bounds, penalty)
    all_paths = np.repeat(spans[:, 2], spans[:, 1] - spans[:, 0])
    for scores, path in zip(
        np.split(all_scores, bounds[1:]), np.split(all_paths, bounds[1:])
    ):
        total = scores[np.arange(len(scores)), path].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )
        assert total == best_path_score(scores, penalty)


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("de", "« Würde für häuser zwischen straße und brücke. "),
        (
            "en",
            "The children walking through the bright village with another thought. 12 ",
        ),
        ("ru", "дом "),
        ("en", "the evening weather"),
    ]
    text = "".join(part for _, part in parts)
    _, mixed, loanword = run_language_identification(
        spark, model, ["ä", text, "the river und the bright garden"]
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed.lang_spans
    ] == parts
    letter_langs = [lang for lang, part in parts for char in part if char.isalpha()]
    assert mixed.lang_pred == "en"
    assert mixed.score == pytest.approx(letter_langs.count("en") / len(letter_langs))
    assert [span.lang for span in loanword.lang_spans] == ["en"]


def test_unknown_script_scores_low_and_non_alphabetic_text_is_undetermined(
    spark, model
):
    greek, numeric = run_language_identification(spark, model, ["ω", "12 + 3"])
    assert model.languages == ("de", "en", "ru")
    assert greek.lang_pred in model.languages
    assert greek.score < 0.5
    assert numeric[2:] == ("und", 0, [])


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS[:-1]))
    result = identify_languages(docs, model)
    assert len(result.columns) == len(docs.columns) + 1
    assert "Exchange" not in get_physical_plan(result)
    blank = [(None, "und"), (1, "und"), (2, "und"), (3, "und")]
    english = [(doc_id, "en") for doc_id in (4, 5, 5, 6, 6)]
    assert collect_sorted_rows(result.select("doc_id", "lang_pred")) == [
        (None, "en"),
        *blank,
        *english,
    ]


def test_empty_input(spark, model):
    assert run_language_identification(spark, model, []) == []
    empty_model = fit_language_model(
        make_dataframe(spark, "lang string, text string", [])
    )
    assert run_language_identification(spark, empty_model, ["word"])[0][2:] == (
        "und",
        0,
        [],
    )
