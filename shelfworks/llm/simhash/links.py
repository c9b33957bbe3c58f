"""Fingerprint similarity edges: a self-join on Golay blocking keys with inline verification.

Thousands of near-duplicates produce millions of matching pairs, each found under many keys. Each
task therefore emits only a spanning forest, which preserves connectivity, instead of every pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.simhash.golay import Layout, generate_fuzzy_keys, plan_layouts
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize

# Keys with more fingerprints than this are split into parts, with one tile per pair of parts.
PART_ROWS = 2_000
ROWS_PER_PROBE = 50

_FINGERPRINTS_AT_ONCE = 2_000
_PENDING_LINKS = 200_000


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, segments_per_key: int
) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of the similarity graph.

    Two fingerprints are adjacent if their Hamming distance is at most ``distance``.
    ``fingerprints`` must have a single, deduplicated ``fingerprint`` column.
    """
    layouts = plan_layouts(distance, segments_per_key)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_build_spanning_forest(tiles, values, distance)), ["a", "b"]
            )

    tiled_df = (
        _assign_tiles(fingerprints, layouts)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(generate_edges, "a bigint, b bigint")


def _add_blocking_keys(fingerprints: DataFrame, layouts: list[Layout]) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), _FINGERPRINTS_AT_ONCE):
                columns = generate_fuzzy_keys(
                    values[start : start + _FINGERPRINTS_AT_ONCE], layouts
                )
                yield pa.record_batch(list(columns), ["key", "fingerprint"])

    return fingerprints.mapInArrow(generate_keys, "key bigint, fingerprint bigint")


def _assign_tiles(fingerprints: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Assign each fingerprint to every ``tile`` that may contain a match.

    Key sizes are estimated from a hash-based sample. Any two fingerprints with the same key
    share a tile regardless of the estimate.
    """
    sample_df = _add_blocking_keys(
        fingerprints.filter(F.hash("fingerprint") % ROWS_PER_PROBE == 0), layouts
    )
    part_counts_df = aggregate_by(
        sample_df, ["key"], parts=F.ceil(F.count("*") * ROWS_PER_PROBE / PART_ROWS)
    )
    hot_keys_df = materialize(part_counts_df.filter("parts > 1"))
    keyed_df = lookup(
        _add_blocking_keys(fingerprints, layouts), hot_keys_df, spread_by="fingerprint"
    )
    part_pairs_df = keyed_df.fillna({"parts": 1}).selectExpr(
        "key",
        "fingerprint",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    tile_expr = "xxhash64(key, least(own, other), greatest(own, other)) AS tile"
    return part_pairs_df.selectExpr(tile_expr, "fingerprint")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    tiles = values = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1]) if len(tiles) else 0
        yield tiles[:last_tile_start], values[:last_tile_start]
        tiles = tiles[last_tile_start:]
        values = values[last_tile_start:]
    yield tiles, values


def _build_spanning_forest(
    tiles: np.ndarray, values: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root fingerprint to its component's minimum in these tiles."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _iter_verified_pairs(tiles, values, distance):
        roots = _union_roots(roots, node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _iter_verified_pairs(
    tiles: np.ndarray, values: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs that share a tile and are within ``distance``."""
    left, offset = np.arange(len(tiles)), 0
    pending_pairs, num_pending = [], 0
    while len(left):
        offset += 1
        left = left[left + offset < len(tiles)]
        left = left[tiles[left] == tiles[left + offset]]
        differing_bits = (values[left] ^ values[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(differing_bits) <= distance]
        pending_pairs.append(np.stack([matches, matches + offset]))
        num_pending += len(matches)
        if num_pending >= _PENDING_LINKS or not len(left):
            yield np.hstack(pending_pairs)
            pending_pairs, num_pending = [], 0


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply vectorized union-find to the given edges and return each node's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
