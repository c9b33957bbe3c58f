"""Tests for the category and price models, evaluated on books outside the training set."""

import math
import random
from statistics import mean, median, mode

import pytest

from shelfworks.model import BOOKS, CATEGORIES, STAGING
from shelfworks.plans.learning import queries
from shelfworks.plans.learning.categories import suggest_categories
from shelfworks.sources.parquet import read_table, read_tables
from tests.awkward_tables import write_empty_tables
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    make_dataframe,
    collect_sorted_rows,
    sample_folder,
    settings,
    measure_shuffle_bytes,
    write_table,
)


def test_category_model_beats_majority_class_baseline(spark):
    folder = sample_folder("sf0.01")
    books, categories = read_tables(spark, folder, BOOKS, CATEGORIES)
    category_names = dict(categories.collect())
    labels = list(
        filter(
            None,
            (
                category_names.get(book.tl_id)
                for book in books.select("tl_id").collect()
            ),
        )
    )

    suggestions = queries.category_suggestion(spark, folder).collect()
    eval_rows = [row for row in suggestions if row.listed_category in labels]
    accuracy = mean(row.suggested_category == row.listed_category for row in eval_rows)
    baseline = mean(row.listed_category == mode(labels) for row in eval_rows)
    assert accuracy > baseline + 0.5
    assert all(0 <= row.confidence <= 1 for row in suggestions)
    high_confidence_rows = [row for row in eval_rows if row.confidence > 0.5]
    assert (
        mean(
            row.suggested_category == row.listed_category
            for row in high_confidence_rows
        )
        > accuracy
    )


def test_price_model_beats_median_baseline(spark):
    folder = sample_folder("sf0.01")
    train_df = read_table(spark, folder, BOOKS).filter(
        "gia_cu > 0 AND NOT isnan(gia_cu)"
    )
    median_price = median(book.gia_cu for book in train_df.select("gia_cu").collect())

    estimates = (
        queries.list_price_estimate(spark, folder).filter("listed_price > 0").collect()
    )
    error = median(
        abs(math.log(row.estimated_price / row.listed_price)) for row in estimates
    )
    assert error < 0.6 * median(
        abs(math.log(median_price / row.listed_price)) for row in estimates
    )


@pytest.mark.parametrize(
    "predict", [queries.category_suggestion, queries.list_price_estimate]
)
def test_predictions_do_not_depend_on_partitioning(spark, awkward_folder, predict):
    staged, books = read_tables(spark, awkward_folder, STAGING, BOOKS)
    predictions = collect_sorted_rows(predict(spark, awkward_folder))
    new_skus = staged.select("sku").dropna().subtract(books.select("sku"))
    assert [row[:1] for row in predictions] == collect_sorted_rows(new_skus)
    assert all(0 < row[-1] < math.inf for row in predictions)
    with settings(spark, {**NO_BROADCAST_CONF, **NO_COALESCE_CONF}):
        assert collect_sorted_rows(predict(spark, awkward_folder)) == predictions


@pytest.mark.parametrize(
    ("book", "category", "price"),
    [
        ({"tl_id": 2, "gia_cu": -1.0}, None, None),
        ({"tl_id": 1, "gia_cu": 50.0}, "Thơ", 50.0),
    ],
    ids=["nothing", "one book"],
)
def test_models_handle_zero_or_one_training_example(
    spark, tmp_path, book, category, price
):
    folder = write_empty_tables(tmp_path)
    write_table(tmp_path, CATEGORIES, [(1, "Thơ"), (2, "")])
    write_table(tmp_path, BOOKS, [{"sku": "known", **book}])
    staging_row = {"row_seq": 1, "sku": "new", "ten_sach": "Mùa Gió", "so_trang": 90}
    write_table(tmp_path, STAGING, [staging_row])
    assert (
        queries.category_suggestion(spark, folder).first().suggested_category
        == category
    )
    estimate = queries.list_price_estimate(spark, folder).first().estimated_price
    assert estimate == pytest.approx(price)


def test_rare_word_determines_category_with_large_vocabulary_and_many_labels(spark):
    schema = "sku string, ten_the_loai string, ten_sach string, mo_ta string"
    frequent_words = " ".join(f"w{i} w{i}" for i in range(33_000))
    train_rows = [
        (f"s{n}", f"label {n}", f"rare{n}", None if n else frequent_words)
        for n in range(1_001)
    ]
    test_df = make_dataframe(spark, schema, [("new", None, "rare777", "unseen")])
    assert (
        suggest_categories(make_dataframe(spark, schema, train_rows), test_df).first()[
            -2
        ]
        == "label 777"
    )


def make_books_in_many_categories(spark, num_books, words_per_book):
    rng = random.Random(num_books)
    vocabulary = [f"w{i}" for i in range(500)]
    descriptions = [
        " ".join(rng.choices(vocabulary, k=words_per_book)) for _ in range(num_books)
    ]
    books = [
        (f"s{n}", f"label {n % 50}", None, text) for n, text in enumerate(descriptions)
    ]
    return make_dataframe(
        spark, "sku string, ten_the_loai string, ten_sach string, mo_ta string", books
    )


def test_frequent_word_weights_are_not_shuffled_per_occurrence(spark, as_at_scale):
    train_df = make_books_in_many_categories(spark, 100, 500)
    test_df = make_books_in_many_categories(spark, 2_000, 30)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: suggest_categories(train_df, test_df).collect()
    )
    assert 0 < shuffle_bytes < 2_000 * 30 * 100


@pytest.mark.parametrize("size", [0, 100_000], ids=["no word", "some words"])
def test_suggestions_do_not_depend_on_broadcast_size_limit(spark, monkeypatch, size):
    train_df = make_books_in_many_categories(spark, 100, 50)
    test_df = make_books_in_many_categories(spark, 40, 30)
    expected = collect_sorted_rows(suggest_categories(train_df, test_df))
    monkeypatch.setattr("shelfworks.plans.learning.categories.BROADCAST_BYTES", size)
    assert collect_sorted_rows(suggest_categories(train_df, test_df)) == expected
