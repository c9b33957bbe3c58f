"""Tests for PII detection against a Python regex reference. All addresses and numbers are fake."""

import random
import re
from hashlib import sha256

from shelfworks.llm import queries
from shelfworks.llm.pii.spans import find_personal_data, mask_personal_data
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    digit_sums = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    spans_df = find_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", "spans"
    )
    return [row["spans"] for row in spans_df.toArrow().sort_by("doc_id").to_pylist()]


def mask_texts(spark, texts):
    return [
        text
        for _, text in collect_sorted_rows(
            mask_personal_data(documents(spark, enumerate(texts)))
        )
    ]


def test_matches_reference_rules_on_sample_data(spark, sample_documents):
    expected = []
    for doc_id, row in sorted(sample_documents.items()):
        spans = find_reference_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.personal_data(spark, sample_folder("sf0.01"))
    assert collect_sorted_rows(result_df.drop("spans")) == expected


def test_matches_reference_rules_on_random_text(spark):
    fragments = [
        *"@.-+ ()_é📕\n",
        "a",
        "x@y.z",
        "1",
        "0000",
        "255",
        "256",
        "1.2.3.4",
        "+1 555 0100",
    ]
    fragments += ["4111111111111111", "9" * 12, "order "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3_000)]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        core_spans = (span for span in spans if span["kind"] in REFERENCE_RULES)
        assert [
            (s["kind"], s["start"], s["end"]) for s in core_spans
        ] == find_reference_spans(text)


def test_detects_additional_pii_types_by_checksum_and_context(spark):
    expected = {
        "Pay to GB82 WEST 1234 5698 7654 32 EUR": "Pay to [IBAN] EUR",
        "BE68 5390 0754 7034 BIC X, DE89370400440532013000.": "[IBAN] BIC X, [IBAN].",
        "Pay to GB82 WEST 1234 5698 7654 33": None,
        "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
        "card 4111 1111 1111 1112": None,
        "+1 (555) 555-0100 192.0.2.100": "[EMBEDDED_PHONE] [IP]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "SSN: 000-45-6789": None,
        "lot 123-45-6789": None,
        "Call (555) 010-0199 now": "Call [LOCAL_PHONE] now",
        "Recall (555) 010-0199 now": None,
        "Call about order 555 010 0199": None,
        "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
    }
    assert mask_texts(spark, expected) == [
        masked or text for text, masked in expected.items()
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "version 10.0.0.1",
        "at 10.0.0.1",
        "10.0.0.1 is my IP",
        f"IP{' ' * 60}10.0.0.1",
    ]
    assert [span["score"] for (span,) in collect_spans(spark, texts)] == [
        0.55,
        0.8,
        1.0,
        0.8,
    ]


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    texts = ["📕 a@b.example\ufeffé 10.0.0.1", "x 10.0.0.1@b.example+c@d.example y"]
    assert mask_texts(spark, texts) == ["📕 [EMAIL]\ufeffé [IP]", "x [EMAIL][EMAIL] y"]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [*runs, "a@" + "b." * 100_000 + "c", "é a@b.example " * 20_000]
    assert mask_texts(spark, texts) == [*runs, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    spans_df = find_personal_data(docs_df)
    masked_df = mask_personal_data(docs_df)
    assert spans_df.columns == masked_df.columns == docs_df.columns
    assert collect_sorted_rows(spans_df.select("spans")) == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(docs_df)
    parquet_df = spark.read.parquet(f"{sample_folder('sf0.001')}/documents.parquet")
    assert not re.search(
        "Python|Exchange", get_physical_plan(mask_personal_data(parquet_df))
    )


def test_handles_empty_input(spark):
    assert mask_texts(spark, []) == collect_spans(spark, []) == []
