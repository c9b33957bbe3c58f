"""Tests for the rule ensemble classifier on held-out documents and data points."""

import random
import zlib
from statistics import mean

from shelfworks.llm import queries
from shelfworks.llm.quality.classifier import (
    STATISTICS,
    fit_quality_classifier,
    score_quality,
    with_statistics,
)
from shelfworks.llm.quality.rule_ensemble import fit_rule_ensemble
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)

LABELS_SCHEMA = "doc_id bigint, label double"


def test_classifies_held_out_sample_documents(spark, sample_documents, sample_labels):
    predictions = queries.quality_classifier(spark, sample_folder("sf0.01")).collect()
    assert len(predictions) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in sample_labels
    ]
    assert (
        mean(row.predicted == sample_labels[row.doc_id]["quality"] for row in held_out)
        > 0.95
    )


def test_learns_conjunction_with_few_rules_and_scores_without_python_udf(spark):
    rng = random.Random(0)
    points = [[float(rng.randrange(10)) for _ in "xyz"] for _ in range(1_000)]
    rows = [(x, y, z, float(x > 4 and y <= 2)) for x, y, z in points]
    schema = "x double, y double, z double, label double"
    model = fit_rule_ensemble(
        make_dataframe(spark, schema, rows[:700]), ["x", "y", "z"]
    )
    assert (
        str(max(model.weights, key=model.weights.get)) == "`x` > 4.5D AND `y` <= 2.5D"
    )
    assert len(model.weights) < 15

    scored_df = make_dataframe(spark, schema, rows[700:]).select(
        "label", model.probability()
    )
    assert all(abs(label - score) < 0.1 for label, score in scored_df.collect())
    assert "Python" not in get_physical_plan(scored_df)


def test_computes_statistics_for_short_text(spark):
    (row,) = with_statistics(documents(spark, [(1, "go go Home!\n12\n12")])).collect()
    char_ratios = [count / 15 for count in (7, 1, 2, 4, 0, 1, 0)]
    assert [row[name] for name in STATISTICS] == [
        5,
        2.6,
        5 / 3,
        0.8,
        0.6,
        0.4,
        0,
        1 / 3,
        *char_ratios,
    ]


def test_handles_edge_case_rows_with_single_class_labels(spark):
    features_df = with_statistics(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    model = fit_quality_classifier(
        features_df,
        make_dataframe(spark, LABELS_SCHEMA, [(1, 1.0), (5, 1.0), (99, 0.0)]),
    )
    scores = collect_sorted_rows(
        score_quality(features_df, model).selectExpr("round(score, 6)")
    )
    assert scores == [(0.75,)] * len(EDGE_CASE_ROWS)


def test_identical_texts_with_conflicting_labels_get_neutral_score(spark):
    features_df = with_statistics(documents(spark, [(1, "same"), (2, "same")]))
    model = fit_quality_classifier(
        features_df, make_dataframe(spark, LABELS_SCHEMA, [(1, 1.0), (2, 0.0)])
    )
    assert collect_sorted_rows(score_quality(features_df, model).select("score")) == [
        (0.5,),
        (0.5,),
    ]


def test_handles_empty_input(spark):
    features_df = with_statistics(documents(spark, []))
    model = fit_quality_classifier(
        features_df, make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert score_quality(features_df, model).collect() == []
