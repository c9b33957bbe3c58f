"""Tests for author entity resolution. All names and misspellings are synthetic."""

import random
import unicodedata
from itertools import combinations, product

import pytest

from shelfworks.model import AUTHORS, BRIDGE, STAGING
from shelfworks.plans.matching.people import resolve_authors
from tests.support import make_dataframe


@pytest.fixture
def resolve(spark, store):
    def resolve_credits(credits, authors=(), bridge=()):
        store.append(AUTHORS, make_dataframe(spark, AUTHORS.schema, authors))
        store.append(BRIDGE, make_dataframe(spark, BRIDGE.schema, bridge))
        rows = [
            {"row_seq": row_seq, "sku": sku, "ten_tac_gia": author_text}
            for row_seq, (sku, author_text) in enumerate(credits)
        ]
        return resolve_authors(
            make_dataframe(spark, STAGING.schema, rows), store
        ).collect()

    return resolve_credits


def test_matching_rules_merge_variants_but_not_distinct_authors(as_at_scale, resolve):
    skus_by_author = {
        "Trần Văn Bình": "a b c",
        "TRẦN  VĂN BÌNH": "d",
        "Trần Văn Bìh": "a",
        "Tran Van Binh": "e",
        "Trầm Văn Bình": "f",
        "Lê Thị Hòa": "g h",
        "Lê Thị Họa": "i j",
        "Le Thi Hoa": "k",
        "Lê Thị Ha": "l",
        "Vũ Minh An; Vũ Minh Anh": "m",
        "Phạm Quốc Chi, Trần Văn Bình": "n",
        " , ": "o",
    }
    credits = [
        (sku, text) for text, skus in skus_by_author.items() for sku in skus.split()
    ] + [("p", None)]
    results = resolve(
        credits, authors=[(1, "Phạm Quốc Ci"), (2, "Đỗ Lan")], bridge=[("n", 1)]
    )
    assert len(results) == 15
    variants = [row for row in results if row.name != row.person_name]
    assert {row.name: (row.person_name, row.evidence) for row in variants} == {
        "TRẦN  VĂN BÌNH": ("Trần Văn Bình", "same_name"),
        "Trần Văn Bìh": ("Trần Văn Bình", "shared_book"),
        "Tran Van Binh": ("Trần Văn Bình", "dropped_accents"),
        "Trầm Văn Bình": ("Trần Văn Bình", "typo"),
        "Phạm Quốc Ci": ("Phạm Quốc Chi", "shared_book"),
    }
    people = {(row.person_id, row.person_name) for row in results}
    assert (
        len(people)
        == len(dict(people))
        == len({row.person_name for row in results})
        == 9
    )
    assert (1, "Trần Văn Bình") in people


def test_precision_and_recall_against_ground_truth(resolve):
    rng = random.Random(11)
    syllable_parts = "b ch h l m ng t v".split(), "àáảêếôộứ", ("", "n", "ng")
    syllables = ["".join(parts) for parts in product(*syllable_parts)]
    people = sorted({" ".join(rng.sample(syllables, 3)).title() for _ in range(400)})

    def misspell(name):
        index = rng.randrange(len(name))
        ascii_name = (
            unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()
        )
        return rng.choice([name.upper(), ascii_name, name[:index] + name[index + 1 :]])

    credits, ground_truth = [], {}
    for person in people:
        for book in range(rng.randint(1, 4)):
            for _ in range(rng.randint(1, 4)):
                spelling = misspell(person) if rng.random() < 0.2 else person
                ground_truth[spelling] = person
                credits.append((f"{person} {book}", spelling))

    resolved_ids = {row.author_text: row.person_id for row in resolve(credits)}
    true_pairs = {
        (a, b)
        for a, b in combinations(ground_truth, 2)
        if ground_truth[a] == ground_truth[b]
    }
    predicted_pairs = {
        (a, b)
        for a, b in combinations(ground_truth, 2)
        if resolved_ids[a] == resolved_ids[b]
    }
    assert len(true_pairs & predicted_pairs) >= 0.98 * len(predicted_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.9 * len(true_pairs)


def test_short_name_typo_matches_only_with_shared_book(resolve):
    results = resolve([("a", "Thu"), ("b", "Thu"), ("a", "Th"), ("c", "Tu")])
    assert {row.name: row.person_name for row in results} == {
        "Thu": "Thu",
        "Th": "Thu",
        "Tu": "Tu",
    }
