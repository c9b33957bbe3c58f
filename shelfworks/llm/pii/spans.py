"""Detect and mask PII using regex matching, checksum validation and context scoring.

Each text is processed by a single column expression, with no shuffle or Python UDF. The cost is
linear in the text length, plus ``n log n`` for ``n`` matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.arrays import prefix_scan
from shelfworks.functions.binding import let
from shelfworks.llm.corpus import text_or_empty
from shelfworks.llm.pii.recognizers import NON_PII_CONTEXT, RECOGNIZERS, Recognizer

SCORE_THRESHOLD = 0.5
CONTEXT_WEIGHT = 0.25
CONTEXT_CHARS_BEFORE = 40
CONTEXT_CHARS_AFTER = 20

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column with the PII in ``text`` that scores at least ``threshold``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``score``, and the
    ``rank`` of its recognizer. Spans are sorted by start, then rank. Each kind uses the leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried.
    Spans of different kinds may overlap.

    Null and empty texts have no spans. Rows are processed independently, including duplicates. An
    existing ``spans`` column is overwritten, and empty input returns no rows.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, threshold)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Nulls and texts without PII are
    left unchanged.
    """
    text = F.col("text")
    masked = let(
        _detect_spans(text_or_empty(), recognizers, threshold),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_prefilter.setdefault(recognizer.sign, []).append(
            _find_candidate_spans(text, recognizer, rank)
        )
    candidates = [
        _spans_or_empty(text.rlike(prefilter), F.concat(*spans))
        for prefilter, spans in by_prefilter.items()
    ]
    return F.sort_array(
        F.filter(F.concat(*candidates), lambda span: span["score"] >= threshold)
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per regex match, with a null score if it fails validation.

    Spark doesn't return match offsets, so they are derived from the lengths of the matches and the
    gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_match(recognizer, matches[i], gaps[i], gaps[i + 1])
            start = end - F.length(matches[i])
            return F.struct(start, F.lit(rank), end, F.lit(recognizer.kind), score)

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(offset_deltas), build_span).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        gaps_expr = F.split(text, recognizer.pattern)
        return _spans_or_empty(
            F.size(matches) > 0, let(gaps_expr, lambda gaps: build_spans(matches, gaps))
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_match(
    recognizer: Recognizer, match: Column, before: Column, after: Column
) -> Column:
    # Include one extra character on each side to detect word boundaries at the window's edges.
    context = F.concat_ws(
        " ",
        F.right(F.concat(F.lit(" "), before), F.lit(CONTEXT_CHARS_BEFORE + 1)),
        F.left(F.concat(after, F.lit(" ")), F.lit(CONTEXT_CHARS_AFTER + 1)),
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)\P{{L}}(?:{keywords})\P{{L}}").cast("int")

    context_score = has_keyword(recognizer.context) - has_keyword(NON_PII_CONTEXT)
    score = F.round(
        F.least(recognizer.score + CONTEXT_WEIGHT * context_score, F.lit(1.0)), 4
    )
    return F.when(recognizer.check(match), score) if recognizer.check else score


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 can be sliced directly by offset, whereas UTF-8 requires a scan from the start.
    max_ends_expr = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends_expr, lambda ends: apply_masks(utf32, ends)),
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_SCHEMA))
