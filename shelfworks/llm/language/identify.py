"""Identify the languages of texts in a map-only step, without a shuffle.

A word's script determines its candidate languages, which are scored by its n-grams. Viterbi
decoding, with a penalty for each language switch, then segments the text into monolingual spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfworks.llm.batches import CHUNK_BYTES, Fields, map_text_batches
from shelfworks.llm.corpus import text_or_empty, flatten_struct
from shelfworks.llm.language.features import spell
from shelfworks.llm.language.model import LanguageModel
from shelfworks.llm.language.viterbi import decode_best_spans
from shelfworks.llm.ragged import owners, segment_sums, to_list_array
from shelfworks.llm.words import normalize_words, split_words, to_utf8_bytes

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Path scores are quantized to integers so that results don't depend on how texts are batched.
_STEPS_PER_NAT = 64
_LANGUAGES_PER_FULL_CHUNK = 8
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns for each ``text``.

    Spans cover the whole text and use end-exclusive code point offsets. Each language switch costs
    ``switch_penalty`` nats. A language's score is the fraction of letters in its spans, weighted by
    span confidence. The highest-scoring language is predicted, with ties broken alphabetically.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if
    the model has no languages. Rows are processed independently, including duplicates. Existing
    columns with the output names are overwritten, and empty input returns no rows.
    """
    penalty = round(switch_penalty * _STEPS_PER_NAT)
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_FULL_CHUNK)

    def identify(texts: pa.Array) -> Fields:
        return (
            _identify_batch(texts, model, penalty)
            if model.languages
            else _build_undetermined_results(len(texts))
        )

    return flatten_struct(
        docs, map_text_batches(text_or_empty(), identify, _RESULT_SCHEMA, chunk_bytes)
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: int) -> Fields:
    words = normalize_words(split_words(texts))
    features = spell(words.distinct)
    letters_per_word = segment_sums(features.scripts > 0, features.bounds)
    scored_idx = np.flatnonzero(letters_per_word[words.codes])
    codes = words.codes[scored_idx]
    bounds = np.searchsorted(scored_idx, words.bounds)

    scores = np.where(model.candidates(features), model.scores(features), -np.inf)
    rel_scores = (scores - scores.max(axis=1, keepdims=True)) * _STEPS_PER_NAT
    # Clipping is safe: a language trailing by over two switch penalties is never on the best path.
    emissions = (
        np.rint(np.maximum(rel_scores, -2 * penalty - 1))
        .astype(np.int32)
        .take(codes, axis=0)
    )
    starts, _, labels = decode_best_spans(emissions, bounds, penalty).T

    span_word_bounds = np.append(starts, len(codes))
    text_span_bounds = np.searchsorted(starts, bounds)
    span_logits = segment_sums(emissions, span_word_bounds) / _STEPS_PER_NAT
    confidence = 1 / np.exp(span_logits - span_logits.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    letters_per_span = segment_sums(letters_per_word[codes], span_word_bounds)
    weighted_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        weighted_counts,
        (owners(text_span_bounds), labels),
        letters_per_span * confidence,
    )
    letters_per_text = segment_sums(letters_per_span, text_span_bounds)

    languages = np.array([*model.languages, UNDETERMINED], object)
    offsets = _compute_span_offsets(
        texts, words.first_bytes[scored_idx[starts]], text_span_bounds
    )
    fields = [*offsets, pa.array(languages[labels], pa.string())]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "lang_pred": languages[
            np.where(letters_per_text > 0, weighted_counts.argmax(axis=1), -1)
        ],
        "score": weighted_counts.max(axis=1) / np.maximum(letters_per_text, 1),
        "lang_spans": to_list_array(spans, text_span_bounds),
    }


def _compute_span_offsets(
    texts: pa.Array, byte_starts: np.ndarray, text_span_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and end as code point offsets within its text.

    Each span extends to the first word of the next span, or to the end of the text.
    """
    data, text_byte_bounds = to_utf8_bytes(texts)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    text_idx = owners(text_span_bounds)
    byte_offsets = np.stack([byte_starts, text_byte_bounds[text_idx]])
    span_pos, text_pos = byte_offsets - np.searchsorted(continuation_idx, byte_offsets)
    span_idx = np.arange(len(text_idx))
    starts = np.where(span_idx == text_span_bounds[text_idx], 0, span_pos - text_pos)
    is_last = span_idx + 1 == text_span_bounds[text_idx + 1]
    return starts, np.where(
        is_last, pc.utf8_length(texts).to_numpy()[text_idx], np.roll(starts, -1)
    )


def _build_undetermined_results(count: int) -> Fields:
    return {
        "lang_pred": [UNDETERMINED] * count,
        "score": [0.0] * count,
        "lang_spans": [[]] * count,
    }
