"""Tests for weakly supervised toxicity detection. The abusive texts and terms are synthetic."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from shelfworks.llm import queries
from shelfworks.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from shelfworks.llm.toxicity.label_model import fit_label_model
from shelfworks.llm.toxicity.mining import mine_lexicons
from shelfworks.llm.toxicity.terms import compute_term_counts
from shelfworks.llm.toxicity.voters import DEFAULT_VOTERS
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, make_dataframe, sample_folder

LABELS_SCHEMA = "doc_id bigint, label double"


def test_classifies_held_out_sample_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    predictions = queries.toxicity(spark, sample_folder("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert mean(row.predicted for row in held_out if labels[row.doc_id]) > 0.9
    assert mean(row.predicted for row in held_out if not labels[row.doc_id]) < 0.01


def test_each_voter_flags_its_abuse_category(spark):
    expected = {
        "A classic assessment of Scunthorpe.": set(),
        "What IDIOTS!": {"name_calling"},
        "You're so stupid": {"belittling", "direct_insult"},
        "I will hurt you, so shut up": {"threat", "ill_wish"},
        "oh sh*t": {"masked_profanity"},
        "": set(),
    }
    for votes, voter_names in zip(
        evaluate_column_function(spark, DEFAULT_VOTERS.votes, expected),
        expected.values(),
    ):
        assert {
            name for bit, name in enumerate(DEFAULT_VOTERS.names) if votes >> bit & 1
        } == voter_names


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.02, 0.01, 0.2], [0.7, 0.6, 0.5, 0.4, 0.5]])
    vote_matrix = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    correlated_votes = vote_matrix[:, 4] ^ (rng.random(len(is_toxic)) < 0.02)
    vote_matrix = np.column_stack([vote_matrix, correlated_votes])

    vote_masks, doc_counts = np.unique(
        vote_matrix @ (1 << np.arange(6)), return_counts=True
    )
    model = fit_label_model(
        vote_masks, doc_counts, np.full(len(vote_masks), np.nan), voters=6
    )
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[votes].mean() for votes in vote_matrix.T], abs=0.03
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b000011])
    )
    assert correlated_posterior < 0.1 < 0.9 < independent_posterior


def test_mining_selects_abusive_terms_and_ignores_cooccurring_terms(spark):
    toxic_texts = [f"{prose(30, n)} zorblat{'xyz'[n % 3]}" for n in range(30)]
    toxic_texts += [f"{prose(30, n)} zorblatx teapot" for n in range(30, 50)]
    rows = [(text, 1.0) for text in toxic_texts] + [
        (f"{prose(30, n)} zorn", 0.0) for n in range(200)
    ]
    lexicons = mine_lexicons(
        make_dataframe(spark, "text string, label double", rows), lexicons=1
    )
    assert lexicons == {"mined_1": ["zorblat*"]}


def test_mining_distinguishes_repeats_from_single_mentions_without_redundant_lexicons(
    spark,
):
    toxic_texts = [
        f"{prose(30, n)} zorblat{'xyz'[n % 3]} zorblat{'uvw'[n % 3]}" for n in range(30)
    ]
    mentions = [f"{prose(30, n)} zorblat{'uvwxyz'[n % 6]}" for n in range(30, 90)]
    benign_texts = mentions + [prose(30, n) for n in range(90, 300)]
    rows = [(text, 1.0) for text in toxic_texts] + [
        (text, 0.0) for text in benign_texts
    ]
    lexicons = mine_lexicons(make_dataframe(spark, "text string, label double", rows))
    assert lexicons == {"mined_1": ["zorblat*+"]}


def test_plus_suffix_counts_occurrences_after_the_first():
    texts = pa.array(["Fool! fool, FOOLS fool", "", "fool"])
    vocabulary = pa.array(["fool+", "foo*", "foo*+", "fools+", "absent"])
    terms, text_indices, term_indices, counts = compute_term_counts(texts, vocabulary)
    actual = sorted(zip(text_indices, terms.take(term_indices).to_pylist(), counts))
    assert actual == [(0, "foo*", 4), (0, "foo*+", 3), (0, "fool+", 2), (2, "foo*", 1)]


def test_classifier_generalizes_beyond_voters_without_labels_and_scores_edge_case_rows(
    spark,
):
    rng = random.Random(0)
    abusive_terms = ("idiot", "pathetic", "scum", "bullshit", "snerk")
    texts = [
        f"{prose(30, n)} {' '.join(rng.sample(abusive_terms, 3))}" for n in range(100)
    ]
    texts += [prose(30, n) for n in range(100, 500)]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts, start=100)])
    )
    model = fit_toxicity_model(docs_df, make_dataframe(spark, LABELS_SCHEMA, []))
    assert model.weights[model.terms.index("snerk")] > 0

    scores = score_toxicity(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + len(texts)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.5) == list(
        range(100, 200)
    )


def test_long_toxic_near_duplicates_do_not_displace_other_abusive_terms(spark):
    rng = random.Random(0)
    long_text = " ".join("".join(rng.choices("bcdfghjklm", k=9)) for _ in range(6_000))
    abusive_terms = ("zorblat", "snerk", "vrump", "quazz")
    toxic_texts = [f"{long_text} idiot scum {prose(3, n)}" for n in range(60)]
    toxic_texts += [
        f"{prose(30, n)} {' '.join(rng.sample(abusive_terms, 3))}"
        for n in range(60, 100)
    ]
    texts = toxic_texts + [prose(30, n) for n in range(100, 500)]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, float(n < len(toxic_texts))) for n in range(len(texts))],
    )
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)
    assert set(abusive_terms) <= set(model.terms)

    unseen_texts = [f"{prose(30, 500)} zorblat snerk vrump", prose(30, 501)]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(texts + unseen_texts))), model
    )
    flagged_ids = sorted(
        row.doc_id
        for row in scored_df.filter("score >= 0.5").select("doc_id").collect()
    )
    assert flagged_ids == [*range(len(toxic_texts)), len(texts)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, make_dataframe(spark, LABELS_SCHEMA, [])),
        ).collect()
        == []
    )
