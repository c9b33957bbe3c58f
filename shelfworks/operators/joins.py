"""Joins that handle data skew by salting hot keys.

All of them are null-safe natural joins on the columns common to both sides.

A key is *hot* if it has more rows than one task should process. Its rows are hashed into salt
buckets, and the other side's rows for that key are replicated to every bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.session import fits_broadcast

# A hot key holds more than 1 / MAX_HOT_KEYS of the rows, so fewer than this many are broadcast.
MAX_HOT_KEYS = 50_000
MIN_PART_ROWS = 1_000
ROWS_PER_PROBE = 100


def lookup(
    rows: DataFrame, *tables: DataFrame, spread_by: Column | str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to lookup tables that have one or a few rows per key.

    A table is broadcast if it is within the session's threshold. Otherwise the hot keys of
    ``rows`` are salted using ``spread_by``, a column that varies among the rows of a key.
    """
    joined = rows
    for table in tables:
        key = _shared_columns(rows, table)
        if (small_table := _broadcast_or_prefilter(table, rows, key)) is not None:
            joined = null_safe_join(joined, small_table, key, how)
        else:
            hot_keys = _estimate_hot_keys(rows, key, spread_by)
            salted = _split(joined, hot_keys, key, spread_by, "_part")
            replicated = _replicate_hot_keys(table, hot_keys, key, "_part")
            joined = null_safe_join(salted, replicated, [*key, "_part"], how).drop(
                "_part"
            )
    return joined


def lookup_distinct(rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    """Join like ``lookup``, for rows whose join keys are unique and so need no salting."""
    key = _shared_columns(rows, table)
    small_table = _broadcast_or_prefilter(table, rows, key)
    return null_safe_join(rows, table if small_table is None else small_table, key, how)


def absent(rows: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows``, whose keys must be unique, against ``existing_keys``."""
    return lookup_distinct(rows, existing_keys, "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join where both sides may be skewed.

    Each side's hot keys are salted using its id column. This splits a hot key's cross product into
    a grid of tiles that separate tasks compute.
    """
    key = _shared_columns(left, right)
    hot_left = _estimate_hot_keys(left, key, left_id)
    hot_right = _estimate_hot_keys(right, key, right_id)
    left = _replicate_hot_keys(
        _split(left, hot_left, key, left_id, "_row"), hot_right, key, "_column"
    )
    right = _replicate_hot_keys(
        _split(right, hot_right, key, right_id, "_column"), hot_left, key, "_row"
    )
    return _join_tiles(left, right, key).drop("_row", "_column")


def tiled_self_join(rows: DataFrame, member: str) -> DataFrame:
    """Self-join on all columns but ``member``, returning the key and each member pair ``a < b``.

    Pairs are symmetric, so only a hot key's tiles on and above the diagonal are computed.
    """
    key = [name for name in rows.columns if name != member]
    with_buckets = null_safe_join(
        rows, _estimate_hot_keys(rows, key, member), key, "left"
    ).fillna({"_parts": 1})
    salt = f"pmod(xxhash64({member}), _parts)"
    upper_salts = f"explode(sequence({salt}, _parts - 1))"
    lower_salts = f"explode(sequence(0L, {salt}))"
    left = with_buckets.selectExpr(
        *key, f"{member} AS _a", f"{salt} AS _row", f"{upper_salts} AS _column"
    )
    right = with_buckets.selectExpr(
        *key, f"{member} AS _b", f"{salt} AS _column", f"{lower_salts} AS _row"
    )
    pairs = _join_tiles(left, right, key).filter("_row < _column OR _a < _b")
    return pairs.selectExpr(*key, "least(_a, _b) AS a", "greatest(_a, _b) AS b")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an unsalted inner or left join using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _join_tiles(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    # Force a sort-merge join: a broadcast would run all tiles in the few tasks scanning one side.
    return null_safe_join(left, right.hint("merge"), [*key, "_row", "_column"], "inner")


def _shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    shared_cols = [name for name in right.columns if name in left.columns]
    if not shared_cols:
        raise ValueError(f"No column to join on: {left.columns} and {right.columns}")
    return shared_cols


def _broadcast_or_prefilter(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Broadcast or prefilter the table to avoid a full shuffle; None if both sides are too big."""
    if fits_broadcast(table):
        return F.broadcast(table)
    if fits_broadcast(rows):
        return null_safe_join(
            table, F.broadcast(rows.select(*key).distinct()), key, "left_semi"
        )
    return None


def _estimate_hot_keys(
    rows: DataFrame, key: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Return the hot keys with their number of salt buckets in ``_parts``.

    Row counts are estimated from a deterministic hash sample, which keeps this shuffle small and
    gives both sides of the join the same result. A bad estimate can leave skew but never drops rows.
    """
    sample = rows.filter(F.xxhash64(*key, spread_by) % ROWS_PER_PROBE == 0)
    key_counts = sample.groupBy(*key).agg(
        F.expr(f"count(*) * {ROWS_PER_PROBE} AS _rows")
    )
    rows_per_bucket = key_counts.selectExpr(
        f"greatest(sum(_rows) / {MAX_HOT_KEYS}, {MIN_PART_ROWS})"
    )
    num_buckets = F.ceil(F.col("_rows") / rows_per_bucket.scalar())
    return F.broadcast(
        key_counts.select(*key, num_buckets.alias("_parts")).filter("_parts > 1")
    )


def _split(
    rows: DataFrame,
    hot: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    salt_col: str,
) -> DataFrame:
    salt = F.pmod(F.xxhash64(spread_by), F.expr("coalesce(_parts, 1)"))
    return (
        null_safe_join(rows, hot, key, "left").withColumn(salt_col, salt).drop("_parts")
    )


def _replicate_hot_keys(
    rows: DataFrame, hot: DataFrame, key: Sequence[str], salt_col: str
) -> DataFrame:
    all_salts = F.expr("explode(sequence(0L, coalesce(_parts, 1) - 1))")
    return (
        null_safe_join(rows, hot, key, "left")
        .withColumn(salt_col, all_salts)
        .drop("_parts")
    )
