"""Classify staging rows by load outcome without writing to the warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import collated_key
from shelfworks.model import AUTHOR, BOOKS, BRIDGE, DIMENSIONS, STAGING
from shelfworks.operators.constraints import too_long
from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.operators.joins import absent, lookup
from shelfworks.plans.warehouse.dimensions import (
    read_known_members,
    find_missing_members,
    read_id_lookup,
)
from shelfworks.sources.store import Store


def filter_within_length_limits(staging_df: DataFrame) -> DataFrame:
    """Keep rows within the warehouse's string length limits. Other rows are not loaded."""
    return staging_df.filter(~too_long(STAGING))


def read_stored_skus(warehouse: Store) -> DataFrame:
    """Return a lookup of the SKUs in the book table, flagged with ``is_stored``."""
    return warehouse.read(BOOKS, "sku").withColumn("is_stored", F.lit(True))


def select_exact_winners(staging_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each new ``sku`` with ``kept_row_seq``, the staging row to insert for it.

    Stored SKUs are excluded. In an incremental load this usually makes the result small enough to
    broadcast, which avoids shuffling the staging rows.
    """
    first_rows_df = aggregate_by(
        staging_df.dropna(subset="sku"), ["sku"], kept_row_seq=F.min("row_seq")
    )
    return absent(first_rows_df, stored_df.select("sku"))


def select_collated_winners(
    staging_df: DataFrame,
    stored_df: DataFrame,
    normalize_key: Callable[[Column], Column] = collated_key,
) -> DataFrame:
    """Like ``select_exact_winners``, for a target whose collation is given by ``normalize_key``.

    Return one row per staged or stored SKU variant. ``winner_sku`` is the variant the target keeps
    for each ``folded_sku``: the stored one if any, otherwise the first staged. ``kept_row_seq`` is
    null for keys that are already stored.
    """
    variants_df = aggregate_by(
        union_by_name([staging_df.select("sku", "row_seq").dropna(), stored_df]),
        ["sku"],
        is_stored=F.count("is_stored") > 0,
        staging_rows=F.count("row_seq"),
        first=F.min("row_seq"),
    ).withColumn("folded_sku", normalize_key(F.col("sku")))
    # Nulls sort first, so a stored variant takes precedence over any staged one.
    priority = F.expr(
        "struct(IF(is_stored, NULL, first) AS kept_row_seq, sku AS winner_sku)"
    )
    grouped_df = aggregate_by(
        variants_df, ["folded_sku"], spellings=F.count("*"), winner=F.min(priority)
    )
    winners_df = grouped_df.select("folded_sku", "spellings", "winner.*")
    return lookup(variants_df.drop("first"), winners_df, spread_by="sku")


def with_outcomes(staging_df: DataFrame, winners_df: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` and, for new books, the ``kept_row_seq`` of its SKU."""
    outcome = (
        F.when(F.col("_too_long"), "too_long")
        .when(F.isnull("sku"), "null_key")
        .when(F.isnull("kept_row_seq"), "stored")
        .when(F.col("kept_row_seq") < F.col("row_seq"), "duplicate")
        .otherwise("inserted")
    )
    flagged_df = staging_df.withColumn("_too_long", too_long(STAGING))
    joined_df = lookup(
        flagged_df, winners_df.select("sku", "kept_row_seq"), spread_by="row_seq"
    )
    kept_row_seq = F.expr("IF(_too_long, NULL, kept_row_seq)")
    return joined_df.withColumns(
        {"outcome": outcome, "kept_row_seq": kept_row_seq}
    ).drop("_too_long")


def preview_load(staging_df: DataFrame, warehouse: Store) -> DataFrame:
    """Dry-run the next load, returning each row's outcome and how many ``new_members`` it adds."""
    valid_df = filter_within_length_limits(staging_df)
    outcomes_df = with_outcomes(
        staging_df, select_exact_winners(valid_df, read_stored_skus(warehouse))
    )
    new_members_df = find_missing_members(valid_df, read_known_members(warehouse))
    member_counts_df = new_members_df.groupBy(
        F.col("first_row_seq").alias("row_seq")
    ).count()
    return outcomes_df.join(member_counts_df, "row_seq", "left").select(
        "row_seq",
        "sku",
        "outcome",
        "kept_row_seq",
        F.zeroifnull("count").cast("int").alias("new_members"),
    )


def find_missing_keys(staging_df: DataFrame, warehouse: Store) -> DataFrame:
    """Return staged natural keys (including null) not yet stored, with their first row and count."""
    missing_members_df = find_missing_members(staging_df, read_known_members(warehouse))
    skus_df = aggregate_by(
        staging_df, ["sku"], first_row_seq=F.min("row_seq"), staging_rows=F.count("*")
    )
    missing_books_df = absent(skus_df, warehouse.read(BOOKS, "sku")).select(
        F.lit(BOOKS.name), "*"
    )
    return missing_members_df.union(missing_books_df).toDF(
        "table_name", "natural_key", "first_row_seq", "staging_rows"
    )


def resolve_keys(staging_df: DataFrame, warehouse: Store) -> DataFrame:
    """Look up each row's dimension ids and flag whether its book and book-author pair are new."""
    id_lookups = {dim: read_id_lookup(warehouse, dim) for dim in DIMENSIONS}
    # Key the bridge by author name so it can be joined directly on the staging columns.
    book_authors_df = lookup(
        warehouse.read(BRIDGE), id_lookups[AUTHOR], spread_by="sku", how="inner"
    )
    pairs_df = book_authors_df.selectExpr("sku", AUTHOR.source, "true AS has_pair")
    keys_df = staging_df.select("row_seq", "sku", *(dim.source for dim in DIMENSIONS))
    resolved_df = lookup(
        keys_df,
        *id_lookups.values(),
        read_stored_skus(warehouse),
        pairs_df,
        spread_by="row_seq",
    )
    return resolved_df.selectExpr(
        "row_seq",
        "sku",
        *(dim.link for dim in DIMENSIONS),
        "is_stored IS NULL AS sku_is_new",
        "has_pair IS NULL AS pair_is_new",
    )
