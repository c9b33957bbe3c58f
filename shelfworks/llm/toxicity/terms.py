"""Extract and count terms: lowercase words and their stems.

A stem such as ``idiot*`` matches all longer words with that prefix. A trailing plus, as in
``idiot+`` or ``idiot*+``, counts occurrences after the first. This distinguishes repeated abuse
from a single quoted word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import Fields, iter_chunk_slices, map_text_batches
from shelfworks.llm.ragged import lengths_to_bounds, expand_codes, owners, to_list_array
from shelfworks.llm.words import dictionary_encode, normalize_words, split_words
from shelfworks.operators.frames import aggregate_by

STEM_LENGTHS = (3, 4, 5, 6, 7)
REPEAT_MARKER = "+"

TermCounts = tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]


def compute_term_counts(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> TermCounts:
    """Return the vocabulary and parallel arrays of text indices, term ids and counts.

    If ``vocabulary`` is None, all terms are counted.
    """
    base_vocabulary = (
        None
        if vocabulary is None
        else pc.utf8_rtrim(vocabulary, REPEAT_MARKER).unique()
    )
    forms, text_indices, term_ids, counts = _count_word_forms(texts, base_vocabulary)

    repeat_indices = np.flatnonzero(counts > 1)
    repeated_ids, inverse = np.unique(term_ids[repeat_indices], return_inverse=True)
    all_terms = pa.concat_arrays(
        [
            forms,
            pc.binary_join_element_wise(forms.take(repeated_ids), REPEAT_MARKER, ""),
        ]
    )
    text_indices = np.append(text_indices, text_indices[repeat_indices])
    term_ids = np.append(term_ids, len(forms) + inverse)
    counts = np.append(counts, counts[repeat_indices] - 1)
    if vocabulary is None:
        return all_terms, text_indices, term_ids, counts
    term_ids = pc.index_in(all_terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    return (
        vocabulary,
        text_indices[term_ids >= 0],
        term_ids[term_ids >= 0],
        counts[term_ids >= 0],
    )


def get_shorter_stems(term: str) -> list[str]:
    """Return the shorter stems that occur in every text containing ``term``."""
    base = term.rstrip(f"*{REPEAT_MARKER}")
    suffix = REPEAT_MARKER * term.endswith(REPEAT_MARKER)
    return [
        f"{base[:length]}*{suffix}" for length in STEM_LENGTHS if length < len(base)
    ]


def count_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return a struct of the matched ``terms``, as sorted indices, and their ``counts``."""
    vocabulary = pa.array(terms, pa.string())

    def count_batch(texts: pa.Array) -> Fields:
        _, text_indices, term_ids, counts = compute_term_counts(texts, vocabulary)
        order = np.lexsort((term_ids, text_indices))
        bounds = lengths_to_bounds(np.bincount(text_indices, minlength=len(texts)))
        return {
            "terms": to_list_array(term_ids[order], bounds),
            "counts": to_list_array(counts[order], bounds),
        }

    return map_text_batches(text, count_batch, "terms array<int>, counts array<int>")


def aggregate_term_statistics(examples: DataFrame) -> DataFrame:
    """Compute the document frequency (``documents``) and label sum (``toxic``) per ``term``.

    ``examples`` must have a non-null ``text`` and a non-null ``label`` between 0 and 1.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, labels in (batch.columns for batch in batches):
            for chunk in iter_chunk_slices(texts):
                vocabulary, text_indices, term_ids, _ = compute_term_counts(
                    texts[chunk]
                )
                label_sums = np.bincount(
                    term_ids, labels[chunk].to_numpy()[text_indices]
                ).astype(float)
                columns = [vocabulary, np.bincount(term_ids), label_sums]
                yield pa.record_batch(columns, ["term", "documents", "toxic"])

    schema = "term string, documents bigint, toxic double"
    partial_stats_df = examples.select("text", "label").mapInArrow(
        aggregate_batches, schema
    )
    return aggregate_by(
        partial_stats_df, ["term"], documents=F.sum("documents"), toxic=F.sum("toxic")
    )


def _count_word_forms(texts: pa.Array, vocabulary: pa.Array | None) -> TermCounts:
    """Count words and stems like ``compute_term_counts``, but without repeat (``+``) terms."""
    words = normalize_words(split_words(texts))
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    eligible_word_ids = [
        np.flatnonzero(word_lengths > stem_length) for stem_length in (0, *STEM_LENGTHS)
    ]
    forms = [words.distinct.take(eligible_word_ids[0])]
    for stem_length, ids in zip(STEM_LENGTHS, eligible_word_ids[1:]):
        prefixes = pc.utf8_slice_codeunits(words.distinct.take(ids), 0, stem_length)
        forms.append(pc.binary_join_element_wise(prefixes, "*", ""))

    if vocabulary is None:
        vocabulary, term_ids = dictionary_encode(pa.concat_arrays(forms))
    else:
        term_ids = (
            pc.index_in(pa.concat_arrays(forms), vocabulary).fill_null(-1).to_numpy()
        )
    word_ids = np.concatenate(eligible_word_ids)[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_word = np.bincount(word_ids, minlength=len(word_lengths))
    word_to_terms = to_list_array(
        term_ids[np.argsort(word_ids, kind="stable")], lengths_to_bounds(terms_per_word)
    )

    hits = np.flatnonzero(terms_per_word[words.codes])
    matched_ids, bounds = expand_codes(
        word_to_terms, words.codes[hits], np.searchsorted(hits, words.bounds)
    )
    packed_pairs, counts = np.unique(
        owners(bounds) << 32 | matched_ids, return_counts=True
    )
    return vocabulary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts
