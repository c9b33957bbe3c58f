"""Document quality scoring with a rule ensemble trained on text statistics.

Text is scanned once. All later steps, including the label join, use only the statistics.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.corpus import sample_labels, text_or_empty, flatten_struct
from shelfworks.llm.quality.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from shelfworks.llm.quality.statistics import (
    CHARACTER_CLASSES,
    count_characters,
    count_repeats,
    distinct_per_text,
)
from shelfworks.llm.ragged import owners, segment_sums
from shelfworks.llm.words import split_words
from shelfworks.sources.scratch import materialize

MAX_EXAMPLES = 100_000

STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_line_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)

_SHORT_WORD_LENGTH = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns computed from ``text``. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return flatten_struct(
        docs, map_text_batches(text_or_empty(), _compute_statistics, schema)
    )


def fit_quality_classifier(
    features: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train a classifier on the output of ``with_statistics`` and one ``label`` per ``doc_id``.

    Samples at most ``max_examples`` labelled documents by a hash of their id. Duplicate rows count
    once. With no labels, the model scores every document 0.5.
    """
    sampled_labels = sample_labels(labels, max_examples)
    examples = (
        features.select("doc_id", *STATISTICS).join(sampled_labels, "doc_id").distinct()
    )
    training_set = examples.orderBy(F.xxhash64("doc_id", *STATISTICS)).limit(
        max_examples
    )
    return fit_rule_ensemble(materialize(training_set), STATISTICS)


def score_quality(features: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of good quality, to the output of ``with_statistics``.

    Every row is scored, including null or empty text, and identical texts get the same score. An
    existing ``score`` column is overwritten. Empty input returns no rows.
    """
    return features.withColumn("score", model.probability())


def _compute_statistics(texts: pa.Array) -> Fields:
    words = split_words(texts)
    counts = count_characters(texts) | count_repeats(texts, words)
    text_ids = owners(words.bounds)
    is_doubled = (np.diff(words.codes) == 0) & (np.diff(text_ids) == 0)
    is_short = pc.utf8_length(words.distinct).to_numpy() <= _SHORT_WORD_LENGTH
    numerators = {
        "mean_word_length": counts["word_chars"],
        "short_word_share": segment_sums(is_short[words.codes], words.bounds),
        "distinct_word_share": _count_per_text(
            distinct_per_text(words.codes, text_ids)[0], texts
        ),
        "doubled_word_share": _count_per_text(text_ids[1:][is_doubled], texts),
        "repeated_word_share": counts["n_repeat_words"],
    }
    n_chars = counts["classes"].sum(axis=1)
    return {
        "words": counts["n_words"].astype(float),
        "words_per_line": _ratio(counts["n_words"], counts["n_lines"]),
        "repeated_line_share": _ratio(counts["n_dup_lines"], counts["n_lines"]),
        **{
            name: _ratio(numerator, counts["n_words"])
            for name, numerator in numerators.items()
        },
        **{
            f"{name}_share": _ratio(class_counts, n_chars)
            for name, class_counts in zip(CHARACTER_CLASSES, counts["classes"].T)
        },
    }


def _count_per_text(text_ids: np.ndarray, texts: pa.Array) -> np.ndarray:
    return np.bincount(text_ids, minlength=len(texts))


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
