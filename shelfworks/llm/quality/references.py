"""Per-language reference distributions of characters and words, fitted on the full corpus.

The corpus is not yet filtered, so it contains low-quality text and many duplicates. To limit their
effect, character shares are medians across documents and common words are ranked by document
frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import iter_texts_by_label
from shelfworks.llm.quality.statistics import (
    CHARACTER_CLASSES,
    count_characters,
    distinct_per_text,
)
from shelfworks.llm.ragged import owners
from shelfworks.llm.words import normalize_words, split_words
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize

NUM_COMMON_WORDS = 20
MIN_DOCUMENTS = 5

# A common word needs a relative frequency of at least 1/N, which caps candidates per language at N.
_MAX_COMMON_WORD_RARITY = 2_000
# Resolution of the histograms used to approximate each character class's median share.
_SHARE_STEPS = 500
_COUNTS_SCHEMA = "lang string, kind string, item string, documents bigint, uses bigint"


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions.

    The last entry of ``word_shares`` covers all words outside ``common_words``.
    """

    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_documents`` non-empty texts.

    Rows with a null language or text are ignored. The result size depends only on the number of
    languages.
    """
    texts = (
        docs.select(F.col("lang").cast("string"), "text").dropna().where("text <> ''")
    )
    counts = aggregate_by(
        texts.mapInArrow(_count_batches, _COUNTS_SCHEMA),
        ["lang", "kind", "item"],
        documents=F.sum("documents"),
        uses=F.sum("uses"),
    )
    # Most words occur in only one document and cannot be common, so prune them early.
    pruned = materialize(counts.where("kind <> 'word' OR documents > 1"))
    totals = materialize(
        pruned.where("kind = 'total'").selectExpr("lang", "uses AS words")
    )
    is_frequent = f"kind <> 'word' OR uses * {_MAX_COMMON_WORD_RARITY} >= words"
    candidates = (
        lookup(pruned, totals, spread_by="item")
        .where(is_frequent)
        .toArrow()
        .to_pandas()
    )
    ranked = candidates.sort_values(
        ["documents", "uses", "item"], ascending=[False, False, True]
    )
    return {
        lang: _build_reference(dict(iter(rows.groupby("kind"))))
        for lang, rows in ranked.groupby("lang")
        if rows.documents[rows.kind == "total"].item() >= min_documents
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in iter_texts_by_label(batches):
        for kind, items, doc_counts, occurrences in _count_items(texts):
            labels = [pa.repeat(label, len(items)) for label in (lang, kind)]
            columns = [
                *labels,
                pa.array(items).cast(pa.string()),
                doc_counts,
                occurrences,
            ]
            yield pa.record_batch(
                columns, ["lang", "kind", "item", "documents", "uses"]
            )


def _count_items(texts: pa.Array) -> Iterator[tuple]:
    """Yield ``(kind, items, document counts, occurrence counts)`` for each kind of item."""
    words = normalize_words(split_words(texts))
    yield "total", [""], [len(texts)], [len(words.codes)]

    _, deduped_codes = distinct_per_text(words.codes, owners(words.bounds))
    non_empty = np.flatnonzero(pc.binary_length(words.distinct))
    doc_counts = np.bincount(deduped_codes)
    occurrences = np.bincount(words.codes)
    yield "word", words.distinct.take(non_empty), doc_counts[non_empty], occurrences[
        non_empty
    ]

    counts = count_characters(texts)["classes"]
    bins = np.rint(_SHARE_STEPS * counts / counts.sum(axis=1, keepdims=True)).astype(
        int
    )
    for name, class_bins in zip(CHARACTER_CLASSES, bins.T):
        distinct_bins, doc_counts = np.unique(class_bins, return_counts=True)
        yield name, distinct_bins, doc_counts, doc_counts


def _build_reference(counts: dict[str, pd.DataFrame]) -> LanguageReference:
    # Raise zero medians to the midpoint of the first bin so that no class has zero probability.
    medians = np.maximum(
        [_histogram_median(counts[name]) for name in CHARACTER_CLASSES], 0.25
    )
    top_words = counts.get("word", counts["total"][:0]).head(NUM_COMMON_WORDS)
    freqs = np.append(
        top_words.uses, max(counts["total"].uses.item() - top_words.uses.sum(), 1)
    )
    return LanguageReference(
        medians / medians.sum(), tuple(top_words["item"]), freqs / freqs.sum()
    )


def _histogram_median(histogram: pd.DataFrame) -> float:
    bins = histogram["item"].astype(int)
    return np.quantile(bins, 0.5, weights=histogram.documents, method="inverted_cdf")
