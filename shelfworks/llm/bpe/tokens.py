"""Encode documents to token ids and decode them. Both are map-only and need no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.bpe.codec import Codec
from shelfworks.llm.corpus import text_or_empty, flatten_struct
from shelfworks.llm.ragged import to_list_array

# Each distinct word is encoded once per chunk, so chunks larger than the default save work.
ENCODE_CHUNK_BYTES = 6 * 2**20

_DECODE_BATCH_SIZE = 256


def encode_documents(
    docs: DataFrame, codec: Codec, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, untruncated, and optionally their ``decoded`` text.

    Null and empty texts produce no ids, nor do blank texts if the codec drops whitespace. Rows are
    processed independently, including duplicates. Existing columns with the output names are
    overwritten, and empty input returns no rows.
    """

    def encode_batch(texts: pa.Array) -> Fields:
        ids = to_list_array(*codec.encode(texts))
        return {"ids": ids, "decoded": codec.decode(ids) if with_decoded else None}

    schema = "ids array<int>" + (", decoded string" if with_decoded else "")
    return flatten_struct(
        docs,
        map_text_batches(text_or_empty(), encode_batch, schema, ENCODE_CHUNK_BYTES),
    )


def decode_documents(df: DataFrame, codec: Codec, readable: bool = False) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    A lossless codec returns the original text. A case-folding codec returns space-separated tokens,
    or the normalized words if ``readable`` is set. Null and unknown ids are skipped, and a null
    array decodes to an empty string.
    """
    decode_fn = codec.restore if readable else codec.decode

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield decode_fn(ids[start : start + _DECODE_BATCH_SIZE])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")("ids"))
