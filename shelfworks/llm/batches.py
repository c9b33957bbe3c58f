"""Run NumPy code over texts in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Memory usage is roughly 30x the input text size, so Spark's batches are split to fit these limits.
CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 4096

Fields = Mapping[str, Any]


def iter_chunk_slices(
    texts: pa.Array, most_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices within the byte and row limits. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets, most_bytes + (end_offsets[start - 1] if start else 0), "right"
        )
        stop = int(np.clip(max_stop, start + 1, start + CHUNK_ROWS))
        yield slice(start, stop)
        start = stop
    # Spark keeps idle Python workers alive, and each would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    text: Column,
    batch_fn: Callable[[pa.Array], Fields],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct per text. ``batch_fn`` maps a chunk of texts to one array per field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                results = batch_fn(texts[chunk])
                columns = [
                    _to_arrow(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Marked nondeterministic only to stop Spark from recomputing the struct to filter on a field.
    return F.arrow_udf(process_batches, struct_type).asNondeterministic()(text)


def iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield text chunks grouped by label from (label, text) batches, which must have no nulls."""
    for batch in batches:
        labels, texts = batch.columns
        for label in labels.unique():
            label_texts = texts.filter(pc.equal(labels, label))
            for chunk in iter_chunk_slices(label_texts):
                yield label.as_py(), label_texts[chunk]


def _to_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
