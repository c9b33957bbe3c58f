"""Catalogue export, rollup and top-N book rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworks.functions.attributes import (
    publication_year,
    parse_dimensions_cm,
    weight_in_grams,
)
from shelfworks.functions.numbers import is_finite, price_or_null
from shelfworks.model import (
    AUTHOR,
    BOOK_FIELDS,
    BOOKS,
    BRIDGE,
    CATEGORY,
    PUBLISHER,
    Table,
)
from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.plans.warehouse.dimensions import with_names
from shelfworks.plans.warehouse.views import BOOK_NAMES, named_books
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.store import Store

CATALOG = Table(
    "catalog",
    {
        **BOOK_FIELDS,
        **dict.fromkeys(BOOK_NAMES, "string"),
        "authors": "string",
        "author_count": "bigint",
    },
    ("sku",),
)


def export_catalog(warehouse: Store, target: ParquetStore) -> int:
    """Overwrite ``CATALOG`` with one denormalised row per book, listing author names in id order."""
    book_authors = with_names(
        warehouse.read(BRIDGE), warehouse, AUTHOR, spread_by="sku"
    )
    authors_by_sku = aggregate_by(
        book_authors.dropna(subset="author_name"),
        ["sku"],
        authors=F.expr("listagg(author_name, ' | ') WITHIN GROUP (ORDER BY author_id)"),
        author_count=F.count("*"),
    )
    catalog = (
        named_books(warehouse)
        .join(authors_by_sku, "sku", "left")
        .fillna(0, "author_count")
    )
    return target.replace(CATALOG, catalog)


def with_physical_attributes(books: DataFrame) -> DataFrame:
    """Add publication year, weight in grams and dimensions in centimetres, parsed from free text."""
    return books.withColumns(
        {
            "pub_year": publication_year("nam_xb"),
            "weight_g": weight_in_grams("trong_luong"),
            **parse_dimensions_cm("kich_thuoc"),
        }
    )


def build_catalog_rollup(warehouse: Store) -> DataFrame:
    """Roll up book counts, prices and ratings by category and publisher, by category, and overall.

    Books are aggregated once, at the finest grain. Subtotals and the grand total are computed from
    that much smaller result.
    """
    price = price_or_null(F.col("gia_moi"))
    review_count = F.greatest("review_count", F.lit(0))
    rating_weight = F.when(is_finite(F.col("rating")), review_count)
    additive_aggs = {
        "books": F.count("*"),
        "priced_books": F.count(price),
        "price_sum": F.sum(price),
        "reviews": F.sum(review_count),
        "rating_sum": F.sum(F.col("rating") * rating_weight),
        "rating_weight": F.sum(rating_weight),
    }
    min_max_funcs = {"min_price": F.min, "max_price": F.max}
    base_stats = aggregate_by(
        warehouse.read(BOOKS),
        ["tl_id", "nxb_id"],
        **additive_aggs,
        **{name: agg_func(price) for name, agg_func in min_max_funcs.items()},
    )
    rollup_funcs = dict.fromkeys(additive_aggs, F.sum) | min_max_funcs
    rollup_aggs = {name: agg_func(name) for name, agg_func in rollup_funcs.items()}
    levels = {
        "publisher": base_stats,
        "category": aggregate_by(base_stats, ["tl_id"], **rollup_aggs),
        "total": aggregate_by(base_stats, [], **rollup_aggs),
    }
    rollup = union_by_name(
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    )
    group_key = F.struct("tl_id", "nxb_id")
    return with_names(
        rollup, warehouse, CATEGORY, PUBLISHER, spread_by=group_key
    ).selectExpr(
        "level",
        "tl_id",
        "nxb_id",
        "ten_the_loai",
        "ten_nxb",
        "zeroifnull(books) AS books",
        "zeroifnull(priced_books) AS priced_books",
        "try_divide(price_sum, priced_books) AS avg_price",
        *min_max_funcs,
        "zeroifnull(reviews) AS reviews",
        "try_divide(rating_sum, rating_weight) AS weighted_rating",
    )


def rank_most_reviewed_books(warehouse: Store, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rated books in each category, ranked by review count.

    Spark applies the rank filter in every task before the shuffle, so even a large category
    shuffles only a few rows per task.
    """
    is_eligible = F.expr("tl_id IS NOT NULL AND review_count > 0") & is_finite(
        F.col("rating")
    )
    rank_window = Window.partitionBy("tl_id").orderBy(
        F.desc("review_count"), F.desc("rating"), "sku"
    )
    books = warehouse.read(BOOKS).filter(is_eligible)
    ranked = books.withColumn("book_rank", F.row_number().over(rank_window))
    top_books = ranked.filter(F.col("book_rank") <= top_n)
    return with_names(top_books, warehouse, CATEGORY, spread_by="sku").select(
        "tl_id",
        "book_rank",
        "ten_the_loai",
        "sku",
        "ten_sach",
        "review_count",
        "rating",
        "gia_moi",
    )
