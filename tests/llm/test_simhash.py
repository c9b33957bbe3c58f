"""Tests for SimHash and its Golay keys against brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfworks.llm import queries
from shelfworks.llm.simhash import golay, links
from shelfworks.llm.simhash.dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows, sample_folder


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_matches_brute_force_on_sample_data(spark, sample_documents):
    fingerprints = {
        doc_id: fingerprint(row["text"]) for doc_id, row in sample_documents.items()
    }
    components = reference_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    min_doc_ids = {
        components[bits]: doc_id
        for doc_id, bits in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min_doc_ids[components[bits]],
            min_doc_ids[components[bits]] == doc_id,
        )
        for doc_id, bits in sorted(fingerprints.items())
    ]
    assert (
        collect_sorted_rows(queries.simhash_dedup(spark, sample_folder("sf0.01")))
        == expected
    )


@pytest.mark.parametrize("segments_per_key", [2, 3])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6, 8])
def test_fingerprints_within_hamming_distance_always_share_a_key(
    distance, segments_per_key
):
    rng = random.Random(distance)
    layouts = golay.plan_layouts(distance, segments_per_key)
    for flip_counts in product(range(distance + 1), repeat=3):
        for _ in range(8 if sum(flip_counts) <= distance else 0):
            original = flipped = rng.getrandbits(64)
            for (start, width), count in zip(golay.SEGMENTS, flip_counts):
                flipped ^= sum(
                    1 << start + bit for bit in rng.sample(range(width), count)
                )
            pair = np.array([original, flipped], np.uint64).view(np.int64)
            original_keys, flipped_keys = (
                set(golay.generate_fuzzy_keys(x, layouts)[0])
                for x in pair.reshape(2, 1)
            )
            assert original_keys & flipped_keys


def test_rejects_unsupported_hamming_distance():
    with pytest.raises(ValueError, match="0 to 8"):
        golay.plan_layouts(9, 2)


def test_tiling_skewed_buckets_preserves_components_with_few_edges(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(links, "PART_ROWS", 100)
    monkeypatch.setattr(links, "ROWS_PER_PROBE", 2)
    rng = random.Random(3)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5)) for _ in range(600)
    )
    values = {-(2**62) ^ mask for mask in flip_masks} | {
        (1 << bits) - 1 for bits in range(0, 60, 4)
    }
    values |= {rng.getrandbits(63) for _ in range(50)}

    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = set(
        collect_sorted_rows(
            links.find_spanning_edges(fingerprints_df, distance=4, segments_per_key=2)
        )
    )
    assert reference_components(values, edges) == reference_components(
        values, find_near_duplicate_pairs(values)
    )
    assert len(edges) < len(find_near_duplicate_pairs(values)) / 2


def test_handles_edge_case_rows(spark):
    text = prose(3_000)
    rows = [*EDGE_CASE_ROWS, (20, text), (21, f"{text} more"), (None, text.upper())]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = find_near_duplicates(docs_df).collect()
    fingerprints = [(row.doc_id, row.fingerprint % 2**64) for row in results]
    assert sorted(fingerprints, key=repr) == sorted(
        ((doc_id, fingerprint(t)) for doc_id, t in rows), key=repr
    )
    duplicates = {
        (row.doc_id, row.component_id)
        for row in results
        if row.doc_id != row.component_id
    }
    assert duplicates == {(2, 1), (3, 1), (None, 1), (21, 20), (None, 20)}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -7,
        1,
        4,
        5,
        6,
        6,
        20,
    ]
    assert sum(row.kept for row in results) == 8


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
