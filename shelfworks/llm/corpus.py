"""Helpers for document and label DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.operators.frames import aggregate_by, repartition_if_small
from shelfworks.operators.joins import absent
from shelfworks.sources.scratch import materialize

# Maximum number of 64-bit words, one per row, that ``select_canonical_rows`` broadcasts.
_BITMAP_WORDS = 2**22


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, repartitioning a single small file across all cores."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    repartitioned = repartition_if_small(df)
    return (
        repartitioned if repartitioned is not df and len(df.inputFiles()) == 1 else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of its string ``doc_id`` modulo ``folds``.

    Rows with a null id belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def resolve_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id`` by majority vote, dropping nulls and ties."""
    non_null = labels.filter(F.col("doc_id").isNotNull())
    votes = aggregate_by(
        non_null, ["doc_id"], share=F.avg(F.col(column).cast("boolean").cast("int"))
    )
    return votes.filter("share <> 0.5").selectExpr(
        "doc_id", "double(share > 0.5) AS label"
    )


def in_hash_sample(column: str, share: float) -> Column:
    """Return a predicate that samples the fraction ``share`` of the column's values by hash."""
    return F.pmod(F.xxhash64(column), F.lit(2**40)) < share * 2**40


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labels by ``doc_id`` hash and mark the result for broadcast."""
    labels = labels.select("doc_id", "label")
    # Sample first to keep the final sort and limit small, regardless of the number of tasks.
    sampled = labels.filter(
        in_hash_sample("doc_id", 2 * max_rows / max(labels.count(), 1))
    )
    return F.broadcast(
        materialize(sampled.orderBy(F.hash("doc_id"), "doc_id").limit(max_rows))
    )


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name."""
    temp_name = make_unique_column_name(rows, "record")
    with_struct = rows.withColumn(temp_name, struct_col)
    fields = {
        name: F.col(temp_name)[name]
        for name in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_name)


def select_canonical_rows(
    docs: DataFrame, decisions: DataFrame, digest: Column
) -> DataFrame:
    """Return one row of ``docs`` for each deduplication decision marked ``is_chosen``.

    ``decisions`` has one row per ``doc_id`` and text ``digest``, with its row count in ``repeats``.
    Among rows that share both keys, the one that sorts last when cast to string is kept.

    A broadcast bitmap of the ids with rows to drop lets most documents skip the shuffle. Only
    those whose bit is set are shuffled for the exact join.
    """
    join_keys = ["doc_id", "digest"]
    duplicates = decisions.filter("repeats > 1 OR NOT is_chosen")
    duplicates = materialize(duplicates.select(*join_keys, "repeats", "is_chosen"))

    word_idx = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, hash(doc_id) & 63)")
    bitmap = F.broadcast(aggregate_by(duplicates, [word_idx], bits=F.bit_or(bit_mask)))
    joined = docs.select("doc_id", word_idx, F.struct("*").alias("row")).join(
        bitmap, "word", "left"
    )
    is_candidate = F.zeroifnull("bits").bitwiseAND(bit_mask) != 0

    candidates = joined.filter(is_candidate).select("doc_id", "row.text", "row")
    candidates = candidates.select("doc_id", digest.alias("digest"), "row")
    if not duplicates.filter("repeats > 1").isEmpty():
        candidates = aggregate_by(
            candidates, join_keys, row=F.max_by("row", F.col("row").cast("string"))
        )
    deduplicated = absent(
        candidates, duplicates.filter("NOT is_chosen").select(*join_keys)
    )
    return (
        joined.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def explode_repeats(rows: DataFrame, run: int = 10_000) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a zero-based ``repeat`` index.

    Indices are generated in chunks of size ``run`` to bound the size of intermediate arrays.
    """
    chunks = rows.selectExpr("*", f"explode(sequence(0L, repeats - 1, {run})) AS _from")
    indices_expr = f"sequence(_from, least(_from + {run}, repeats) - 1)"
    return chunks.selectExpr("*", f"explode({indices_expr}) AS repeat").drop("_from")
