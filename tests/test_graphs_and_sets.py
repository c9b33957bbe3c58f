"""Tests comparing connected components and the similarity join with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from shelfworks.operators.components import connected_components, build_star_edges
from shelfworks.operators.set_similarity import find_similar_pairs
from tests.support import make_dataframe, collect_sorted_rows


def reference_component_labels(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_connected_components_on_long_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(-300, 700)))
    edges += [(1_000 + leaf, 1_400) for leaf in range(800)]
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(350)
    ]
    edges += [(9_000, 9_000), (9_001, 9_002), (9_002, 9_001)]
    actual = connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(actual) == reference_component_labels(edges)


def test_build_star_edges_returns_one_edge_per_member(spark):
    rows = [*(("big", member_id) for member_id in range(500)), ("solo", 7)]
    memberships = make_dataframe(spark, "team string, id int", rows)
    assert collect_sorted_rows(build_star_edges(memberships, ["team"], "id")) == [
        (n, 0) for n in range(500)
    ]


@pytest.mark.parametrize(
    "threshold",
    [
        Fraction(7, 10),
        pytest.param(Fraction(1, 3), marks=pytest.mark.thorough),
        pytest.param(Fraction(1), marks=pytest.mark.thorough),
    ],
)
def test_similar_pairs_match_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(150)]
    sets = [[], [], None]
    for size in [*range(1, 45), 70, 100]:
        original = rng.sample(vocabulary, size)
        for _ in range(8):
            subset = rng.sample(original, size - rng.randint(0, size // 3))
            sets.append(
                subset + rng.choices(vocabulary, k=rng.randint(0, size // 4 + 1))
            )
        sets += [original, original[::-1] * 2]

    expected = []
    for (a, left), (b, right) in combinations(
        enumerate(set(items or ()) for items in sets), 2
    ):
        if left and Fraction(len(left & right), len(left | right)) >= threshold:
            expected.append((a, b, len(left & right) / len(left | right)))
    actual = find_similar_pairs(
        make_dataframe(spark, "id int, items array<string>", enumerate(sets)), threshold
    )
    assert collect_sorted_rows(actual) == expected
