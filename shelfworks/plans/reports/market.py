"""Publisher, supplier and discount reports. Window functions run over aggregates, not book rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworks.functions.attributes import publication_year
from shelfworks.functions.numbers import finite_or_null, is_valid_price, price_or_null
from shelfworks.model import BOOKS, CATEGORY, PUBLISHER, SUPPLIER
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import null_safe_join
from shelfworks.operators.ordering import exact_median
from shelfworks.plans.warehouse.dimensions import with_names
from shelfworks.sources.store import Store

DISCOUNT_BAND_WIDTH = 10


def summarise_publisher_years(warehouse: Store) -> DataFrame:
    """Return the book count, median list price, growth and running total per publisher and year."""
    group_cols = ["nxb_id", "pub_year"]
    year = publication_year("nam_xb").alias("pub_year")
    price = price_or_null(F.col("gia_cu")).alias("price")
    books = (
        warehouse.read(BOOKS).select("nxb_id", year, price).dropna(subset=group_cols)
    )

    publisher_window = Window.partitionBy("nxb_id").orderBy("pub_year")
    yearly_counts = aggregate_by(books, group_cols, books=F.count("*")).withColumns(
        {
            "previous_books": F.zeroifnull(
                F.sum("books").over(publisher_window.rangeBetween(-1, -1))
            ),
            "books_to_date": F.sum("books").over(publisher_window),
        }
    )
    enriched = with_names(yearly_counts, warehouse, PUBLISHER, spread_by="pub_year")
    medians = exact_median(books, group_cols, "price", "median_price")
    return null_safe_join(enriched, medians, group_cols, "left").selectExpr(
        *group_cols,
        "ten_nxb",
        "books",
        "median_price",
        "previous_books",
        "try_divide(books, previous_books) - 1 AS growth",
        "books_to_date",
    )


def compute_supplier_shares(warehouse: Store) -> DataFrame:
    """Return supplier shares per category and its Herfindahl index (sum of squared shares)."""
    fk_pairs = warehouse.read(BOOKS, "tl_id", "ncc_id").dropna()
    book_counts = aggregate_by(fk_pairs, fk_pairs.columns, books=F.count("*"))
    category_window = Window.partitionBy("tl_id")
    shares = book_counts.withColumn(
        "share", F.col("books") / F.sum("books").over(category_window)
    )
    ranked = shares.withColumns(
        {
            "share_rank": F.rank().over(category_window.orderBy(F.desc("books"))),
            "concentration": F.sum(F.pow("share", 2)).over(category_window),
        }
    )
    enriched = with_names(
        ranked, warehouse, CATEGORY, SUPPLIER, spread_by=F.struct(*fk_pairs.columns)
    )
    measures = ("books", "share", "share_rank", "concentration")
    return enriched.select("tl_id", "ncc_id", "ten_the_loai", "ten_ncc", *measures)


def summarise_discount_bands(warehouse: Store) -> DataFrame:
    """Summarise savings, ratings and reviews by category and price-derived discount band."""
    group_cols = ["tl_id", "band"]
    selling_price = F.col("gia_moi")
    list_price = F.col("gia_cu")
    discount = F.round(
        F.least(100 * (list_price - selling_price) / list_price, F.lit(100))
    )
    banded_books = (
        warehouse.read(BOOKS)
        .filter(
            is_valid_price(selling_price)
            & is_valid_price(list_price)
            & (selling_price <= list_price)
        )
        .withColumn(
            "band",
            (F.floor(discount / DISCOUNT_BAND_WIDTH) * DISCOUNT_BAND_WIDTH).cast("int"),
        )
    )
    band_stats = aggregate_by(
        banded_books,
        group_cols,
        books=F.count("*"),
        avg_saving=F.avg(list_price - selling_price),
        avg_rating=F.avg(
            F.when(F.col("review_count") > 0, finite_or_null(F.col("rating")))
        ),
    )
    enriched = with_names(band_stats, warehouse, CATEGORY, spread_by="band")
    medians = exact_median(banded_books, group_cols, "review_count", "median_reviews")
    return null_safe_join(enriched, medians, group_cols, "left").select(
        *group_cols,
        "ten_the_loai",
        "books",
        "avg_saving",
        "avg_rating",
        "median_reviews",
    )
