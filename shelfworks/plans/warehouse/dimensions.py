"""Map staging names to dimension members with surrogate keys, and resolve keys back to names.

Names are matched exactly and null is a valid name. To process all dimensions in one pass, members
are held in long format: ``dimension``, ``member_id``, ``member_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import listed_names
from shelfworks.model import (
    AUTHOR,
    AUTHOR_MAP,
    BOOK_DIMENSIONS,
    BOOKS,
    DIMENSIONS,
    Dimension,
)
from shelfworks.operators.frames import nan_as_null, union_by_name, aggregate_by
from shelfworks.operators.joins import absent, lookup
from shelfworks.operators.ordering import number_rows
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store


def distinct_members(
    staging_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct names with ``first_row_seq`` and a ``staging_rows`` count."""
    names_df = staging_df.selectExpr(
        "row_seq", *(f"{dim.source} AS {dim.name}" for dim in dimensions)
    )
    return aggregate_by(
        names_df.unpivot("row_seq", None, "dimension", "member_name"),
        ["dimension", "member_name"],
        first_row_seq=F.min("row_seq"),
        staging_rows=F.count("*"),
    )


def build_members(
    staging_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct members with ids 1..n per dimension, in order of first appearance."""
    return _assign_member_ids(distinct_members(staging_df, dimensions))


def read_stored_members(
    warehouse: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Read the dimension tables into a single long-format DataFrame."""
    return union_by_name(
        warehouse.read(dim.table).selectExpr(
            f"'{dim.name}' AS dimension",
            f"{dim.id_column} AS member_id",
            f"{dim.name_column} AS member_name",
        )
        for dim in dimensions
    )


def read_known_members(
    warehouse: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Read the stored members, plus merged name variants mapped to their canonical ``member_id``.

    ``issued_id`` is the id originally assigned to a name and must never be reused.
    """
    stored_df = read_stored_members(warehouse, dimensions).selectExpr(
        "*", "member_id AS issued_id"
    )
    if AUTHOR not in dimensions or not warehouse.has(AUTHOR_MAP):
        return stored_df
    author_map_df = warehouse.read(AUTHOR_MAP)
    return stored_df.union(
        author_map_df.select(F.lit(AUTHOR.name), "kept_id", "author_name", "author_id")
    )


def find_missing_members(
    staging_df: DataFrame,
    stored_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return the distinct staged members whose names are not in their stored dimension."""
    return absent(
        distinct_members(staging_df, dimensions),
        stored_df.select("dimension", "member_name"),
    )


def new_members(
    staging_df: DataFrame,
    warehouse: Store,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Assign ids to missing members by first appearance, starting after each dimension's highest id.

    Existing ids stay valid even if rows have since been removed from staging.
    """
    known_df = read_known_members(warehouse, dimensions)
    id_offset = F.lit(0)
    for name, max_id in known_df.groupBy("dimension").max("issued_id").collect():
        id_offset = F.when(F.col("dimension") == name, max_id).otherwise(id_offset)
    ranked_df = _assign_member_ids(
        find_missing_members(staging_df, known_df, dimensions)
    )
    return ranked_df.withColumn("member_id", F.col("member_id") + id_offset)


def add_members(
    staging_df: DataFrame,
    warehouse: Store,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[str, int]:
    """Append any new members to their dimension tables and return the count added per table."""
    new_members_df = new_members(staging_df, warehouse, dimensions)
    added_counts = {}
    for dimension in dimensions:
        dimension_df = select_dimension_rows(new_members_df, dimension)
        added_counts[dimension.name] = (
            0
            if dimension_df.isEmpty()
            else warehouse.append(dimension.table, dimension_df)
        )
    return added_counts


def select_dimension_rows(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's members in its table's schema."""
    dimension_df = members_df.filter(F.col("dimension") == dimension.name)
    return dimension_df.select("member_id", "member_name").toDF(
        dimension.id_column, dimension.name_column
    )


def build_dimension(staging_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table from the staging rows alone."""
    return select_dimension_rows(build_members(staging_df, [dimension]), dimension)


def build_id_lookup(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a name-to-id lookup keyed by the staging column, using the lowest id for each name."""
    dimension_df = members_df.filter(F.col("dimension") == dimension.name)
    min_ids_df = dimension_df.groupBy("member_name").agg(F.min("member_id"))
    return min_ids_df.toDF(dimension.source, dimension.link)


def read_id_lookup(warehouse: Store, dimension: Dimension) -> DataFrame:
    """Return the name-to-id lookup for a stored dimension (see ``build_id_lookup``)."""
    return build_id_lookup(read_known_members(warehouse, [dimension]), dimension)


def with_names(
    df: DataFrame, warehouse: Store, *dimensions: Dimension, spread_by: Column | str
) -> DataFrame:
    """Add dimension names by foreign key. Null or unmatched ids get a null name."""
    name_lookups = [
        warehouse.read(dim.table).withColumnRenamed(dim.id_column, dim.link)
        for dim in dimensions
    ]
    return lookup(df, *name_lookups, spread_by=spread_by)


def count_books_per_member(warehouse: Store) -> DataFrame:
    """Count the ``books`` that reference each ``dimension`` and ``member_id``."""
    fk_dfs = []
    for child_table in dict.fromkeys(dim.child for dim in DIMENSIONS):
        fk_to_dimension = {
            dim.link: dim.name for dim in DIMENSIONS if dim.child is child_table
        }
        renamed_df = warehouse.read(child_table, *fk_to_dimension).withColumnsRenamed(
            fk_to_dimension
        )
        fk_dfs.append(renamed_df.unpivot([], None, "dimension", "member_id"))
    return aggregate_by(
        union_by_name(fk_dfs).dropna(), ["dimension", "member_id"], books=F.count("*")
    )


def to_book_rows(staging_df: DataFrame, id_lookups: Sequence[DataFrame]) -> DataFrame:
    """Convert staging rows to the book schema, using one id lookup per book dimension."""
    joined_df = lookup(staging_df, *id_lookups, spread_by="row_seq")
    return nan_as_null(joined_df.select("row_seq", *BOOKS.columns))


def to_bridge_rows(staging_df: DataFrame, author_ids_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null SKU and author id."""
    book_authors_df = (
        staging_df.dropna(subset="sku").select("sku", AUTHOR.source).distinct()
    )
    return lookup(book_authors_df, author_ids_df, spread_by="sku").select(
        "sku", "author_id"
    )


def build_books(staging_df: DataFrame) -> DataFrame:
    """Apply ``to_book_rows`` with dimension ids derived from the staging rows alone."""
    members_df = build_members(staging_df, BOOK_DIMENSIONS)
    return to_book_rows(
        staging_df, [build_id_lookup(members_df, dim) for dim in BOOK_DIMENSIONS]
    )


def build_bridge(staging_df: DataFrame) -> DataFrame:
    """Apply ``to_bridge_rows`` with author ids derived from the staging rows alone."""
    return to_bridge_rows(
        staging_df, build_id_lookup(build_members(staging_df, [AUTHOR]), AUTHOR)
    )


def build_split_bridge(staging_df: DataFrame) -> DataFrame:
    """Build a bridge that splits 'A, B' and 'A; B' into two authors, numbered by row then position."""
    exploded_authors = F.posexplode(listed_names(AUTHOR.source)).alias(
        "place", "author_name"
    )
    book_authors_df = materialize(
        aggregate_by(
            staging_df.select("sku", "row_seq", exploded_authors),
            ["sku", "author_name"],
            first=F.min(F.struct("row_seq", "place")),
        )
    )
    names_df = aggregate_by(book_authors_df, ["author_name"], first=F.min("first"))
    authors_df = number_rows(names_df, ["first"], "author_id").drop("first")
    joined_df = lookup(
        book_authors_df.dropna(subset="sku"), authors_df, spread_by="sku"
    )
    return joined_df.selectExpr(
        "sku", "author_id", "author_name", "first.row_seq AS first_row_seq"
    )


def _assign_member_ids(members_df: DataFrame) -> DataFrame:
    return number_rows(members_df, ["first_row_seq"], "member_id", within="dimension")
