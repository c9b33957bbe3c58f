"""Exact set similarity join: find all pairs whose Jaccard similarity meets a threshold.

Sort every set's items by ascending frequency. If two sets share at least ``o`` items, their j-th
shared item lies within the first ``size - o + j`` of either. So they share a *signature*: a
combination of k items from these prefixes. Only sets with a common signature are compared. This is
prefix filtering with longer prefixes; see Wang, Li and Feng, "Can We Beat the Prefix Filtering?"
(2012).

With k = 1 and a small vocabulary, such as Vietnamese syllables, a constant fraction of all pairs
would be compared. So k is as large as the per-set signature budget allows.
"""

from fractions import Fraction
from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.operators.frames import (
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.joins import lookup, tiled_join, tiled_self_join
from shelfworks.sources.scratch import materialize

_MAX_SIGNATURE_LENGTH = 4
_SIGNATURE_BUDGET = 64


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``id_a < id_b`` of ``(id, items)`` rows with ``similarity >= threshold``.

    Identical sets are deduplicated for the search and expanded afterwards. Empty sets never match.
    """
    canonical = sets.selectExpr("id", "sort_array(array_distinct(items)) AS items")
    non_empty = materialize(canonical).filter("array_size(items) > 0")
    unique_sets = materialize(aggregate_by(non_empty, ["items"], set_id=F.min("id")))
    id_mapping = materialize(
        lookup(non_empty, unique_sets, spread_by="id").select("set_id", "id")
    )

    identical_pairs = tiled_self_join(id_mapping, "id").selectExpr(
        "a AS id_a", "b AS id_b", "1D AS similarity"
    )
    matches = materialize(
        _verify_candidates(
            _generate_candidate_pairs(unique_sets, threshold), unique_sets, threshold
        )
    )
    left_expanded = materialize(
        tiled_join(matches, id_mapping.toDF("a", "id_a"), "b", "id_a")
    )
    similar_pairs = tiled_join(
        left_expanded, id_mapping.toDF("b", "id_b"), "id_a", "id_b"
    )
    return union_by_name([identical_pairs, similar_pairs]).selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct set pairs ``(a, b)`` sharing a signature, with ``b`` no larger than ``a``."""
    sorted_sets = repartition_if_small(materialize(_sort_items_by_frequency(sets)))
    size = F.col("size")
    larger_sets = sorted_sets.withColumn("k", _signature_length(size, threshold))
    larger_sigs = _generate_signatures(larger_sets, _ceil_product(size, threshold))

    candidate_sizes = F.sequence(size, -_ceil_product(-size, 1 / threshold))
    sig_lengths = F.transform(
        candidate_sizes, lambda other_size: _signature_length(other_size, threshold)
    )
    smaller_sets = sorted_sets.withColumn("k", F.explode(F.array_distinct(sig_lengths)))
    smaller_sigs = _generate_signatures(
        smaller_sets, _ceil_product(size, 2 * threshold / (1 + threshold))
    )

    join_sides = larger_sigs.toDF("signature", "a", "size_a"), smaller_sigs.toDF(
        "signature", "b", "size_b"
    )
    return (
        tiled_join(*map(materialize, join_sides), "a", "b")
        .filter("size_b < size_a OR (size_b = size_a AND b < a)")
        .filter(F.col("size_b") >= _ceil_product(F.col("size_a"), threshold))
        .select("a", "b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    set_items = sets.select("set_id", "items")
    pairs = lookup(
        materialize(candidates),
        set_items.toDF("a", "items_a"),
        set_items.toDF("b", "items_b"),
        spread_by=F.struct("a", "b"),
    )
    intersection_size = F.array_size(F.array_intersect("items_a", "items_b"))
    union_size = F.array_size(F.array_union("items_a", "items_b"))
    matches = pairs.filter(intersection_size >= _ceil_product(union_size, threshold))
    return matches.select(
        "a", "b", (intersection_size / union_size).alias("similarity")
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its ``items`` sorted by global frequency, then by value."""
    items = sets.selectExpr("set_id", "explode(items) AS item")
    frequencies = materialize(items.groupBy("item").count())
    return aggregate_by(
        lookup(items, frequencies, spread_by="set_id"),
        ["set_id"],
        size=F.count("*"),
        items=F.sort_array(F.collect_list(F.struct("count", "item")))["item"],
    )


def _signature_length(size: Column, threshold: Fraction) -> Column:
    """Return the signature length k for pairs whose larger set has the given size."""
    min_overlap = _ceil_product(size, threshold)
    max_length = F.lit(1)
    for k in range(2, _MAX_SIGNATURE_LENGTH + 1):
        slack_limit = next(
            slack for slack in count() if comb(slack + k, k) > _SIGNATURE_BUDGET
        )
        max_length = F.when(size - min_overlap < slack_limit, k).otherwise(max_length)
    return F.least(min_overlap, max_length)


def _generate_signatures(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Return a ``(signature, set_id, size)`` row for each combination of ``k`` prefix items."""
    slack = F.col("size") - F.greatest(min_overlap, "k")
    signatures = sets.withColumns(
        {"slack": slack, "at": F.lit(0), "signature": F.col("k")}
    )
    for step in range(1, _MAX_SIGNATURE_LENGTH + 1):
        positions = (
            f"explode(IF(k >= {step}, sequence(at + 1, slack + {step}), array(at)))"
        )
        next_hash = F.expr("xxhash64(signature, items[int(at) - 1])")
        signatures = signatures.withColumn("at", F.expr(positions)).withColumn(
            "signature", next_hash
        )
    return signatures.select("signature", "set_id", "size")


def _ceil_product(number: Column, factor: Fraction) -> Column:
    """Return ``ceil(number * factor)``. Dividing last keeps 10 x 7/10 at exactly 7."""
    return F.ceil(number.cast("bigint") * factor.numerator / factor.denominator)
