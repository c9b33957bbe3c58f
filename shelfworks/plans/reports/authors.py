"""Author summary and co-authorship reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import price_or_null
from shelfworks.functions.text import is_blank
from shelfworks.model import AUTHORS, BOOKS, BRIDGE
from shelfworks.operators.components import connected_components, build_star_edges
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup, tiled_self_join
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store


def summarise_authors(warehouse: Store) -> DataFrame:
    """Summarise each author's books.

    Return book, category, publisher and review counts, the mean price and the most reviewed SKU.
    """
    books = warehouse.read(BOOKS, "sku", "tl_id", "nxb_id", "review_count", "gia_moi")
    count_aggs = {
        "books": F.count("*"),
        "categories": F.count_distinct("tl_id"),
        "publishers": F.count_distinct("nxb_id"),
        "reviews": F.sum(F.greatest("review_count", F.lit(0))),
    }
    author_stats = aggregate_by(
        lookup(warehouse.read(BRIDGE), books, spread_by="author_id", how="inner"),
        ["author_id"],
        **count_aggs,
        avg_price=F.avg(price_or_null(F.col("gia_moi"))),
        top_sku=F.expr(
            "min(struct(review_count IS NULL, -bigint(review_count), sku)).sku"
        ),
    )
    return (
        warehouse.read(AUTHORS)
        .join(author_stats, "author_id", "left")
        .fillna(0, list(count_aggs))
    )


def find_coauthor_pairs(warehouse: Store) -> DataFrame:
    """Return each pair of named co-authors with the Jaccard similarity of their sets of books.

    The output needs every author pair of a book, so the quadratic self-join is unavoidable. For a
    book with very many authors, the join is split into tiles and distributed across tasks.
    """
    authors = _read_named_authors(warehouse)
    book_authors = _read_bridge_for_authors(authors, warehouse)
    coauthors = tiled_self_join(book_authors, "author_id").toDF(
        "sku", "author_a", "author_b"
    )
    pairs = materialize(
        aggregate_by(coauthors, ["author_a", "author_b"], shared_books=F.count("*"))
    )

    book_counts = authors.join(book_authors.groupBy("author_id").count(), "author_id")
    enriched = lookup(
        pairs,
        book_counts.toDF("author_a", "name_a", "books_a"),
        book_counts.toDF("author_b", "name_b", "books_b"),
        spread_by=F.struct("author_a", "author_b"),
    )
    overlap_sql = "shared_books / (books_a + books_b - shared_books) AS overlap"
    return enriched.selectExpr(
        "author_a", "author_b", "name_a", "name_b", "shared_books", overlap_sql
    )


def find_coauthor_groups(warehouse: Store) -> DataFrame:
    """Return each named author's connected component of co-authors, with author and book counts."""
    authors = _read_named_authors(warehouse)
    book_authors = _read_bridge_for_authors(authors, warehouse)
    components = connected_components(
        build_star_edges(book_authors, ["sku"], "author_id")
    )
    joined = authors.join(
        components.toDF("author_id", "component"), "author_id", "left"
    )
    group_id = F.coalesce("component", "author_id").alias("group_id")
    members = materialize(joined.select("author_id", group_id))

    # All authors of a book are in one group, so attributing it to one of them counts it once.
    first_authors = aggregate_by(book_authors, ["sku"], author_id=F.min("author_id"))
    first_author_counts = aggregate_by(first_authors, ["author_id"], books=F.count("*"))
    group_stats = aggregate_by(
        members.join(first_author_counts, "author_id", "left"),
        ["group_id"],
        group_size=F.count("*"),
        group_books=F.zeroifnull(F.sum("books")),
    )
    return lookup(members, group_stats, spread_by="author_id")


def _read_named_authors(warehouse: Store) -> DataFrame:
    return warehouse.read(AUTHORS).filter(~is_blank("author_name"))


def _read_bridge_for_authors(authors: DataFrame, warehouse: Store) -> DataFrame:
    author_ids = authors.select("author_id")
    return materialize(
        lookup(warehouse.read(BRIDGE), author_ids, spread_by="sku", how="left_semi")
    )
