"""Word-level language identification model, trained on feature counts from labeled documents."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import iter_texts_by_label
from shelfworks.llm.language.features import (
    NGRAM_HASH_BITS,
    MAX_NGRAM_LENGTH,
    SCRIPTS,
    CharacterFeatures,
    spell,
)
from shelfworks.llm.ragged import segment_sums
from shelfworks.llm.words import normalize_words, split_words
from shelfworks.operators.frames import aggregate_by

# A language uses a script if the script accounts for more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02

_PRIOR_COUNT = 0.5
_NUM_FEATURES = len(SCRIPTS) + 2**NGRAM_HASH_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A script usage mask (``writes``) and n-gram ``weights``, with one column per language."""

    languages: tuple[str, ...]
    writes: np.ndarray
    weights: np.ndarray

    def candidates(self, features: CharacterFeatures) -> np.ndarray:
        """Return a mask of the languages whose scripts cover the most letters of each word."""
        coverage = segment_sums(self.writes[features.scripts], features.bounds)
        return coverage == coverage.max(axis=1, keepdims=True)

    def scores(self, features: CharacterFeatures) -> np.ndarray:
        """Return per-word log-likelihood ratios of each language to all languages, in nats."""
        position_scores = sum(
            self.weights.take(ngrams, axis=0) for ngrams in features.grams
        )
        return segment_sums(position_scores, features.bounds) / MAX_NGRAM_LENGTH


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Each task pre-aggregates its texts into one count vector per language, so neither the shuffle
    nor the model grows with text length.
    """
    texts = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = texts.mapInArrow(
        _count_features, "lang string, feature bigint, n double"
    )
    totals = (
        aggregate_by(partial_counts, ["lang", "feature"], n=F.sum("n"))
        .toArrow()
        .to_pandas()
    )

    lang_idx, languages = totals.lang.factorize(sort=True)
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    counts[totals.feature, lang_idx] = totals.n
    scripts = counts[: len(SCRIPTS)]
    ngrams = counts[len(SCRIPTS) :]
    expected = ngrams.sum(axis=1, keepdims=True) * (
        ngrams.sum(axis=0) / max(ngrams.sum(), 1)
    )
    weights = np.log((ngrams + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages), scripts > MIN_SCRIPT_SHARE * scripts.sum(0), weights
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for lang, texts in iter_texts_by_label(batches):
        words = normalize_words(split_words(texts))
        features = spell(words.distinct)
        is_letter = features.scripts > 0
        frequencies = np.bincount(words.codes) * (
            segment_sums(is_letter, features.bounds) > 0
        )
        frequencies = np.repeat(frequencies, np.diff(features.bounds))
        totals[lang] += np.bincount(
            features.scripts, frequencies * is_letter, _NUM_FEATURES
        )
        for ngrams in features.grams:
            totals[lang][len(SCRIPTS) :] += np.bincount(
                ngrams, frequencies, 2**NGRAM_HASH_BITS
            )
    for lang, counts in totals.items():
        feature_idx = np.flatnonzero(counts)
        columns = [pa.repeat(lang, len(feature_idx)), feature_idx, counts[feature_idx]]
        yield pa.record_batch(columns, ["lang", "feature", "n"])
