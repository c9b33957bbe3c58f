"""Test block-based exact deduplication against brute-force comparison of full texts."""

import random

from shelfworks.llm import corpus, exact_dedup, queries
from shelfworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfworks.llm.sql import EXACT_DEDUP_SQL
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql, sample_folder


def expected_duplicate_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    return [
        sorted(ids, key=lambda x: (x is not None, x))[::-1] for ids in groups.values()
    ]


def assert_matches_brute_force(result, rows):
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in expected_duplicate_groups(rows)
        for rank, doc_id in enumerate(ids)
    ]
    actual = collect_sorted_rows(
        result.select("doc_id", "keep_id", "group_size", "kept")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_corpus_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_same_table(
        queries.exact_dedup(spark, folder), run_sql(folder, EXACT_DEDUP_SQL)
    )


def test_deduplication_is_exact_when_all_hashes_collide(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_SHELF_BITS", 0)
    monkeypatch.setattr(exact_dedup, "_DOCUMENTS_PER_PROBE", 20)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAéÉ\0", k=rng.randrange(7))) for _ in range(400)]
    rows = list(enumerate(texts + ["A hot copy"] * 200))
    assert_matches_brute_force(
        find_exact_duplicates(documents(spark, rows), block_bytes=3), rows
    )


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, LONG_TEXT.upper()), (9, LONG_TEXT[:-1] + "!")]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_matches_brute_force(find_exact_duplicates(docs, block_bytes=2**18), rows)

    deduplicated = drop_exact_duplicates(docs, block_bytes=2**20)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        None,
        -7,
        2,
        3,
        5,
        6,
        6,
        8,
        9,
    ]
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(docs))


def test_saturated_bitmap_drops_only_duplicates(spark, as_at_scale, monkeypatch):
    monkeypatch.setattr(corpus, "_BITMAP_WORDS", 1)
    docs = documents(spark, [(doc_id, str(doc_id % 300)) for doc_id in range(600)])
    assert (
        collect_sorted_rows(drop_exact_duplicates(docs))
        == collect_sorted_rows(docs)[300:]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
