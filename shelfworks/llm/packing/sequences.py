"""Sequence packing along a space-filling curve.

Documents are concatenated in Hilbert key order, and the resulting token stream is split into
sequences. Only the final sequence can need padding, and the result doesn't depend on how the input
is partitioned.

Texts are encoded once. The range sort shuffles only keys and lengths. Token ids are then joined to
their stream offsets in a single shuffle, using two bytes each if the vocabulary size allows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.bpe.codec import Codec
from shelfworks.llm.bpe.tokens import ENCODE_CHUNK_BYTES
from shelfworks.llm.corpus import text_or_empty
from shelfworks.llm.packing.curve import compute_hilbert_keys
from shelfworks.llm.ragged import to_list_array
from shelfworks.llm.words import to_utf8_bytes
from shelfworks.operators.joins import lookup_distinct
from shelfworks.operators.ordering import KeyOrder
from shelfworks.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split them at sequence boundaries.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids``, ``doc_tokens`` (the document's token count), ``sequence_id`` (consecutive from 0) and
    ``offset`` (token offset in the sequence).

    Null or blank text produces only ``eos_id``. Hilbert key ties are broken by ``doc_id``. Rows are
    not deduplicated, even if they share an id. Extra columns are ignored, and empty input returns
    no rows.
    """
    dtype = np.dtype("<u2" if max(codec.size - 1, eos_id) < 2**16 else "<u4")
    encoded = materialize(_encode_for_packing(docs, codec, eos_id, dtype))
    with_offsets = lookup_distinct(
        encoded, materialize(_compute_stream_offsets(encoded)), "inner"
    )

    sequence_ids = (
        f"sequence(first DIV {tokens}, (first + doc_tokens - 1) DIV {tokens})"
    )
    pieces = with_offsets.selectExpr(
        "*", f"explode({sequence_ids}) AS sequence_id"
    ).selectExpr(
        "*",
        f"greatest(sequence_id * {tokens} - first, 0) AS start",
        f"least((sequence_id + 1) * {tokens} - first, doc_tokens) - start AS length",
        f"(first + start) % {tokens} AS offset",
    )

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = to_utf8_bytes(packed)
        return to_list_array(
            data.view(dtype).astype(np.int32), offsets // dtype.itemsize
        )

    id_bytes = F.expr(
        f"substring(packed, start * {dtype.itemsize} + 1, length * {dtype.itemsize})"
    )
    ids = F.arrow_udf(unpack, "array<int>")(id_bytes).alias("ids")
    return pieces.select(
        "doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and piece ``offsets``.

    A short sequence is padded to ``tokens``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    padding = (
        f"array_repeat({pad_id}, int(if(bit_count(length) = 1, 0, {tokens} - length)))"
    )
    ids = f"concat(flatten(pieces.ids), {padding}) AS ids"
    return sequences.selectExpr(
        "sequence_id", "length", ids, "pieces.offset AS offsets"
    )


def _encode_for_packing(
    docs: DataFrame, codec: Codec, eos_id: int, dtype: np.dtype
) -> DataFrame:
    def encode(texts: pa.Array) -> Fields:
        ids, offsets = codec.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(dtype)
        end_offsets = offsets[1:] + np.arange(1, len(offsets))
        return {
            "curve_key": compute_hilbert_keys(ids, offsets),
            "doc_tokens": np.diff(offsets) + 1,
            "packed": [
                part.tobytes() for part in np.split(ids_with_eos, end_offsets[:-1])
            ],
        }

    schema = "curve_key bigint, doc_tokens bigint, packed binary"
    record = map_text_batches(
        text_or_empty(), encode, schema, ENCODE_CHUNK_BYTES
    ).alias("record")
    return docs.select("doc_id", record).selectExpr(
        "doc_id",
        "record.*",
        "xxhash64(record.packed) AS content",
        "monotonically_increasing_id() AS row_id",
    )


def _compute_stream_offsets(encoded: DataFrame) -> DataFrame:
    """Return each ``row_id`` with the offset of its ``first`` token in the global token stream."""
    order = KeyOrder(["stream"], "position")
    sort_key = "struct(curve_key, doc_id, content, row_id) AS position"
    sliced = order.slice(encoded.selectExpr("0 AS stream", sort_key, "doc_tokens"))
    return order.total_before(sliced, "doc_tokens", "first").select(
        "position.row_id", "first"
    )
