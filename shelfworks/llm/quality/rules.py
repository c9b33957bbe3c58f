"""Rule-based quality filtering that compares text histograms with per-language references.

All-caps text and symbol spam shift the character class histogram. Keyword lists, menus and
gibberish shift the common word histogram. Each is compared with the references by Jensen-Shannon
distance, which ranges from 0 for identical distributions to 1 for disjoint ones.

Short texts deviate from the reference through sampling noise. Histograms with too few items are
therefore skipped, and the threshold for the rest allows for the noise expected at their sample size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.corpus import text_or_empty, flatten_struct
from shelfworks.llm.quality.references import LanguageReference
from shelfworks.llm.quality.statistics import count_characters, count_repeats
from shelfworks.llm.ragged import segment_histograms
from shelfworks.llm.words import Words, normalize_words, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, nearest_lang string,"
    " char_distance double, word_distance double"
)


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum distance for a long text, and the minimum sample size needed to evaluate one.

    ``chance`` is the extra tolerance for sampling noise, as a multiple of the expected divergence
    of a random sample.
    """

    distance: float
    min_items: int
    chance: float

    def compare(
        self, counts: np.ndarray, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each histogram's distance from ``shares`` and its distance-to-limit ratio."""
        n_items = counts.sum(axis=1)
        divergence = jensen_shannon_divergence(
            counts / np.maximum(n_items, 1)[:, None], shares
        )
        sampling_noise = (len(shares) - 1) / (8 * np.log(2) * np.maximum(n_items, 1))
        ratio = np.sqrt(divergence / (self.distance**2 + self.chance * sampling_noise))
        is_evaluated = n_items >= self.min_items
        return np.where(is_evaluated, np.sqrt(divergence), np.nan), np.where(
            is_evaluated, ratio, 0
        )


# Characters occur in runs (e.g. capitals in an acronym), so they vary more than a random sample.
CHARACTER_LIMIT = DistanceLimit(distance=0.2, min_items=40, chance=10)
WORD_LIMIT = DistanceLimit(distance=0.3, min_items=20, chance=1.5)


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add a ``kept`` flag and the quality metrics that determine it.

    ``base_failed`` is set if a text has fewer than 10 words or over 20% of its words are in
    repeated n-grams. Any other text is kept if its character and word distances from
    ``nearest_lang`` fall within the ellipse defined by the two limits. The ``lang`` column is not
    read, so null or incorrect values have no effect. Distances that are not evaluated are null.
    With no references, only the base rules apply.

    Null and empty texts have zero counts and are rejected. Ties between languages are broken
    alphabetically. Rows are evaluated independently, including duplicates. Existing columns with
    the same names as the outputs are overwritten. Empty input returns no rows.
    """
    languages = sorted(references)

    def evaluate_batch(texts: pa.Array) -> Fields:
        words = split_words(texts)
        counts = count_characters(texts) | count_repeats(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive

        normalized = normalize_words(words)
        nearest_lang = np.full(len(texts), None)
        min_ratio = np.full(len(texts), np.inf)
        best_distances = np.full((2, len(texts)), np.nan)
        for lang in languages:
            ref = references[lang]
            distances, ratios = zip(
                character_limit.compare(counts["classes"], ref.class_shares),
                word_limit.compare(
                    _count_common_words(normalized, ref), ref.word_shares
                ),
            )
            combined_ratio = np.hypot(*ratios)
            is_closer = combined_ratio < min_ratio
            nearest_lang[is_closer], min_ratio[is_closer] = (
                lang,
                combined_ratio[is_closer],
            )
            best_distances = np.where(is_closer, distances, best_distances)

        is_evaluated = ~np.isnan(best_distances).all(axis=0)
        return counts | {
            "base_failed": base_failed,
            "kept": ~base_failed & ~(is_evaluated & (min_ratio > 1)),
            "nearest_lang": np.where(is_evaluated, nearest_lang, None),
            "char_distance": pa.array(best_distances[0], from_pandas=True),
            "word_distance": pa.array(best_distances[1], from_pandas=True),
        }

    return flatten_struct(
        docs, map_text_batches(text_or_empty(), evaluate_batch, _RESULT_SCHEMA)
    )


def drop_rejected(
    docs: DataFrame, references: Mapping[str, LanguageReference]
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all input columns unchanged."""
    evaluated = apply_quality_rules(
        docs.selectExpr("text", "struct(*) AS row"), references
    )
    return evaluated.where("kept").select("row.*")


def jensen_shannon_divergence(rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return each row's divergence from ``shares``, in bits. Its square root is the distance."""
    return np.maximum(
        _entropy((rows + shares) / 2) - (_entropy(rows) + _entropy(shares)) / 2, 0
    )


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _count_common_words(words: Words, reference: LanguageReference) -> np.ndarray:
    common_words = pa.array(reference.common_words, pa.string())
    word_bins = (
        pc.index_in(words.distinct, common_words)
        .fill_null(len(common_words))
        .to_numpy()
    )
    return segment_histograms(
        word_bins[words.codes], words.bounds, len(common_words) + 1
    )
