"""Mine lexicons for the corpus's languages and slang from labelled documents.

Each lexicon is built by greedy set cover: select the term that best identifies the uncovered toxic
documents until no term is significant. This excludes words that only co-occur with abuse, such as
those in a heavily duplicated document. Later lexicons repeat the process with the remaining terms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.ragged import from_list_array, owners
from shelfworks.llm.toxicity.terms import (
    get_shorter_stems,
    count_terms,
    aggregate_term_statistics,
)
from shelfworks.sources.scratch import materialize

NUM_LEXICONS = 6
MIN_PRECISION = 0.7


@dataclass(frozen=True)
class DiscriminativeTerms:
    """Terms associated with toxic documents, strongest first.

    ``harmless`` is each term's non-toxic document count. ``base_rate`` is the fraction of a term's
    documents expected to be toxic by chance, and ``tested`` is the number of terms evaluated, used
    for multiple-testing correction.
    """

    terms: list[str]
    harmless: np.ndarray
    base_rate: float
    tested: int


def find_discriminative_terms(
    examples: DataFrame, min_precision: float
) -> DiscriminativeTerms:
    """Return terms found in multiple documents whose mean ``label`` is at least ``min_precision``.

    A stem is dropped if a more specific term occurs in all of its documents. Seeing only "trash"
    is no reason to flag "travel", and voters using the stem and the term would be redundant.
    """
    stats_df = materialize(aggregate_term_statistics(examples).filter("documents > 1"))
    num_tested, base_rate = stats_df.selectExpr(
        "count(*)", "sum(toxic) / sum(documents)"
    ).first()
    base_rate = float(np.clip(base_rate or 0, 1e-6, 1 - 1e-6))
    precision = F.col("toxic") / F.col("documents")
    strength = F.col("toxic") * F.log(precision / base_rate)
    candidates_df = stats_df.filter(precision >= min_precision).withColumn(
        "strength", strength
    )
    ranked_terms = candidates_df.toArrow().sort_by(
        [("strength", "descending"), ("term", "descending")]
    )
    doc_frequencies = list(
        zip(ranked_terms["term"].to_pylist(), ranked_terms["documents"].to_pylist())
    )
    redundant_stems = {
        (stem, count)
        for term, count in doc_frequencies
        for stem in get_shorter_stems(term)
    }
    ranked_terms = ranked_terms.filter(
        pa.array(
            [entry not in redundant_stems for entry in doc_frequencies], pa.bool_()
        )
    )
    non_toxic_counts = (
        ranked_terms["documents"].to_numpy() - ranked_terms["toxic"].to_numpy()
    )
    return DiscriminativeTerms(
        ranked_terms["term"].to_pylist(), non_toxic_counts, base_rate, num_tested
    )


def mine_lexicons(
    examples: DataFrame, lexicons: int = NUM_LEXICONS
) -> dict[str, list[str]]:
    """Mine disjoint lexicons from a bounded number of (text, label) rows with labels of 0 or 1."""
    candidates = find_discriminative_terms(examples, MIN_PRECISION)
    if not candidates.terms:
        return {}
    matched_terms = count_terms(F.col("text"), candidates.terms)["terms"]
    distinct_word_count = F.size(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    toxic_docs = (
        examples.filter("label = 1")
        .select(matched_terms, distinct_word_count)
        .toArrow()
    )
    term_ids, bounds = from_list_array(toxic_docs.column(0).combine_chunks())
    doc_indices = owners(bounds).astype(np.int32)
    doc_sizes = toxic_docs.column(1).to_numpy()

    mined = {}
    while len(mined) < lexicons and (
        selected_ids := _select_covering_terms(
            candidates, term_ids, doc_indices, doc_sizes
        )
    ):
        mined[f"mined_{len(mined) + 1}"] = [
            candidates.terms[term_id] for term_id in selected_ids
        ]
        is_unused = ~np.isin(term_ids, selected_ids)
        term_ids = term_ids[is_unused]
        doc_indices = doc_indices[is_unused]
    return mined


def _select_covering_terms(
    candidates: DiscriminativeTerms,
    term_ids: np.ndarray,
    doc_indices: np.ndarray,
    doc_sizes: np.ndarray,
) -> list[int]:
    """Greedily select one lexicon's term ids from (candidate term, toxic document) pairs.

    Chance occurrences are proportional to ``doc_sizes``. If long toxic documents, such as
    near-duplicates, dominate so that no term is significant, shorter ones are evaluated separately.
    """
    selected_ids: list[int] = []
    is_remaining = np.ones(len(doc_sizes), bool)
    while len(term_ids):
        remaining_fraction = np.average(is_remaining, weights=doc_sizes)
        odds = candidates.base_rate / (1 - candidates.base_rate) * remaining_fraction
        expected_rate = odds / (1 + odds)
        hits = np.bincount(term_ids, minlength=len(candidates.terms))
        meets_precision = hits >= max(MIN_PRECISION, expected_rate) * (
            hits + candidates.harmless
        )
        scores = (
            _log_likelihood_ratio(hits, candidates.harmless, expected_rate)
            * meets_precision
        )
        best_id = int(scores.argmax())
        is_long = is_remaining & (doc_sizes > doc_sizes[is_remaining].mean())
        if scores[best_id] > math.log(candidates.tested):
            selected_ids.append(best_id)
            is_remaining[doc_indices[term_ids == best_id]] = False
        elif odds > 1 and is_long.any():
            is_remaining[is_long] = False
        else:
            break
        term_ids = term_ids[is_remaining[doc_indices]]
        doc_indices = doc_indices[is_remaining[doc_indices]]
    return selected_ids


def _log_likelihood_ratio(
    hits: np.ndarray, misses: np.ndarray, expected_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's observed hit rate versus ``expected_rate``."""
    totals = np.maximum(hits + misses, 1)
    outcomes = ((hits, expected_rate), (misses, 1 - expected_rate))
    return sum(n * np.log(np.maximum(n, 1) / (totals * rate)) for n, rate in outcomes)
