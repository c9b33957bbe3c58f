"""Queries that run each operator on a full table in a folder, reducing large values to digests."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.llm.bpe.codec import Codec
from shelfworks.llm.bpe.files import load_codec
from shelfworks.llm.bpe.tokens import encode_documents
from shelfworks.llm.corpus import resolve_binary_labels, in_fold, read_corpus
from shelfworks.llm.exact_dedup import find_exact_duplicates
from shelfworks.llm.language.identify import identify_languages
from shelfworks.llm.language.model import fit_language_model
from shelfworks.llm.packing.sequences import pack_documents
from shelfworks.llm.pages.extraction import infer_templates, extract_main_text
from shelfworks.llm.pii.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from shelfworks.llm.pii.spans import find_personal_data
from shelfworks.llm.quality.classifier import (
    fit_quality_classifier,
    score_quality,
    with_statistics,
)
from shelfworks.llm.quality.references import fit_references
from shelfworks.llm.quality.rules import apply_quality_rules
from shelfworks.llm.ragged import from_list_array
from shelfworks.llm.simhash.dedup import find_near_duplicates
from shelfworks.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from shelfworks.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"


def load_default_codec(tokenizer_folder: str | None = None) -> Codec:
    """Load the ``TOKENIZER_FILE`` codec from the given folder, defaulting to ``$TOKENIZER_DIR``."""
    return load_codec(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans, with a third ``held_out`` from training."""
    docs = read_corpus(spark, folder).withColumn("held_out", in_fold(1, folds=3))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the canonical record."""
    duplicate_groups = find_exact_duplicates(read_corpus(spark, folder))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels ``held_out`` from training."""
    docs = read_corpus(spark, folder)
    model = fit_toxicity_model(docs, _read_training_labels(spark, folder, "toxic"))
    return _select_predictions(score_toxicity(docs, model), threshold=0.5)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels ``held_out`` from training."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    features = materialize(with_statistics(docs).drop("text"))
    model = fit_quality_classifier(
        features, _read_training_labels(spark, folder, "quality")
    )
    return _select_predictions(score_quality(features, model), threshold=0.3)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = read_corpus(spark, folder, "pages")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    return with_checksums(
        pack_documents(read_corpus(spark, folder), load_default_codec())
    ).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each packed chunk's token ids as little-endian uint32."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, bounds = from_list_array(id_lists)
        return pa.array(
            map(zlib.crc32, np.split(ids.astype("<u4"), bounds[1:-1])), pa.int64()
        )

    checksum = F.arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    packing_columns = ("doc_tokens", "sequence_id", "offset")
    return chunks.select("doc_id", "start", "length", checksum, *packing_columns, "ids")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_corpus(spark, folder), load_default_codec(), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to each document, using references fitted on the same corpus."""
    docs = read_corpus(spark, folder)
    return apply_quality_rules(
        docs.select("doc_id", "text"), fit_references(docs)
    ).drop("text")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    duplicate_groups = find_near_duplicates(read_corpus(spark, folder))
    return duplicate_groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    detections = find_personal_data(read_corpus(spark, folder))
    high_conf_kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_conf_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*high_conf_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return resolve_binary_labels(labels.filter(~_is_held_out()), column)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _is_held_out() -> Column:
    return in_fold(0, folds=5)
