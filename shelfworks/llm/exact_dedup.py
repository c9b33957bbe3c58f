"""Exact deduplication by deterministic block ID assignment, using only built-in functions.

Each text is split into fixed-size blocks. The blocks are sorted and ranked so that two blocks get
the same integer ID (the ``name`` column) if and only if they are equal. Adjacent IDs are then
paired and the pairs ranked in the same way, until each text is reduced to a single ID: its
``identity``. See Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in
Strings, Trees and Arrays" (1972).

Hashes only determine which task sorts a value, so collisions cannot cause false matches. The text
is shuffled once, in rows of at most one block, and each later level has half as many narrow rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfworks.functions.text import ascii_lower
from shelfworks.llm.corpus import select_canonical_rows, text_or_empty, explode_repeats
from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize

BLOCK_BYTES = 4096

# An ID packs the level, the value's hash bucket (``shelf``), and its rank within that bucket.
_SHELF_BITS = 22
_RANK_BITS = 32

# A skewed value accounts for more than 1/N of the sampled items, so fewer than N are broadcast.
_MOST_FREQUENT_VALUES = 10_000
_DOCUMENTS_PER_PROBE = 100

# The digest distinguishes rows that share a doc_id. It is not used to compare any other rows.
_ROW = ("doc_id", "digest")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ID in the group),
    ``group_size``, ``kept``, the text's ``identity``, and ``digest`` (the SHA-256 of the
    lowercased text).

    Null and empty texts form one group. Exactly one row per group is kept, even if input rows
    are repeated. A row with a null ID is kept only if the group has no non-null ID. Extra columns
    are ignored, and empty input produces an empty result.
    """
    rows = explode_repeats(_group_duplicates(docs, block_bytes))
    is_kept = F.expr("doc_id <=> keep_id AND repeat = 0").alias("kept")
    return rows.select("doc_id", "keep_id", "group_size", is_kept, "identity", "digest")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    flagged_df = _group_duplicates(docs, block_bytes).selectExpr(
        "*", "doc_id <=> keep_id AS is_chosen"
    )
    return select_canonical_rows(docs, flagged_df, _digest(_normalize_text_bytes()))


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the ``identity`` and row count (``repeats``) per distinct ``(doc_id, digest)``.

    Identities are equal if and only if the normalized texts are equal. They are only comparable
    within a single result.
    """
    levels = [_assign_value_ids(_split_into_blocks(docs, block_bytes), level=0)]
    max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        levels.append(_assign_value_ids(_pairs(levels[-1].filter("length > 1")), level))
    final_ids = union_by_name(level_df.filter("length = 1") for level_df in levels)
    return aggregate_by(
        final_ids, _ROW, identity=F.max("name"), repeats=F.sum("repeats")
    )


def _group_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = materialize(assign_text_identities(docs, block_bytes))
    groups = aggregate_by(
        identities, ["identity"], keep_id=F.max("doc_id"), group_size=F.sum("repeats")
    )
    return lookup(identities, groups, spread_by="doc_id")


def _normalize_text_bytes() -> Column:
    return ascii_lower(text_or_empty()).cast("binary")


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Split texts into level 0 blocks: ``value``, index (``place``) and count (``length``)."""
    texts = docs.select("doc_id", _normalize_text_bytes().alias("content"))
    texts_with_metadata = texts.select(
        "*",
        _digest(F.col("content")).alias("digest"),
        F.expr(f"int(greatest(ceil(length(content) / {size}), 1)) AS length"),
    )
    blocks_expr = f"transform(sequence(0, length - 1), n -> substring(content, n * {size} + 1, {size}))"
    return texts_with_metadata.selectExpr(
        *_ROW,
        "1L AS repeats",
        "length",
        f"posexplode_outer({blocks_expr}) AS (place, value)",
    )


def _pairs(names: DataFrame) -> DataFrame:
    """Pair adjacent IDs to build the next level. An unpaired trailing ID is padded with 0."""
    is_left = F.col("place") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return aggregate_by(
        names,
        [*_ROW, F.shiftright("place", 1).alias("place")],
        repeats=F.sum(F.when(is_left, F.col("repeats"))),
        length=F.shiftright(F.max("length") + 1, 1),
        value=F.struct(left.alias("left"), F.zeroifnull(right).alias("right")),
    )


def _assign_value_ids(items: DataFrame, level: int) -> DataFrame:
    """Replace each item's ``value`` with an integer ID in the ``name`` column.

    Skewed values are deduplicated, ranked separately and assigned negative IDs. Their rows drop
    the value before the shuffle and are salted across all buckets.
    """
    skewed_values = _find_skewed_values(items).withColumn(
        "shelf", _hash_bucket("value")
    )
    skewed_ids = skewed_values.select("value", (-_rank_based_id(level)).alias("given"))
    is_unskewed = F.col("given").isNull()
    salted_bucket = _hash_bucket("doc_id", "place", F.spark_partition_id())
    bucketed_df = items.join(F.broadcast(skewed_ids), "value", "left").withColumns(
        {
            "shelf": F.when(is_unskewed, _hash_bucket("value")).otherwise(
                salted_bucket
            ),
            "value": F.when(is_unskewed, F.col("value")),
        }
    )
    value_id = F.coalesce("given", _rank_based_id(level)).alias("name")
    return materialize(
        bucketed_df.select(*_ROW, "repeats", "length", "place", value_id)
    )


def _find_skewed_values(items: DataFrame) -> DataFrame:
    """Estimate skewed values from a sample. Errors affect partition balance, not correctness."""
    sample_df = items.filter(
        F.col("doc_id").isNull() | (F.hash("doc_id") % _DOCUMENTS_PER_PROBE == 0)
    )
    counts = aggregate_by(sample_df, ["value"], n=F.count("*"))
    threshold = counts.selectExpr(
        f"greatest(sum(n) / {_MOST_FREQUENT_VALUES}, 1)"
    ).scalar()
    return counts.filter(F.col("n") > threshold).select("value")


def _hash_bucket(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(2**_SHELF_BITS))


def _rank_based_id(level: int) -> Column:
    rank = F.dense_rank().over(Window.partitionBy("shelf").orderBy("value"))
    return F.shiftleft(F.col("shelf") + (level << _SHELF_BITS), _RANK_BITS) + rank
