"""Track selling price changes as new crawls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.functions.numbers import is_valid_price
from shelfworks.model import BOOK_COLLECTION, BOOKS, Namespace, Table
from shelfworks.operators.frames import (
    last_per_key,
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.joins import lookup_distinct
from shelfworks.operators.messages import book_inserts
from shelfworks.operators.ordering import KeyOrder
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner

# One row per message that changed a SKU's price. old_price is null for a SKU's first price.
PRICE_POINTS = Table(
    "price_points",
    {
        "feed_offset": "bigint",
        "sku": "string",
        "msg_ts": "timestamp",
        "old_price": "double",
        "new_price": "double",
    },
    ("feed_offset",),
)

# The latest price point per SKU and batch. Periodic compaction keeps only the latest per SKU.
LAST_PRICES = Table(
    "last_prices",
    {"sku": "string", "feed_offset": "bigint", "new_price": "double"},
    ("sku", "feed_offset"),
)
BATCHES_BETWEEN_COMPACTIONS = 20

_FEED_ORDER = KeyOrder(["sku"], "feed_offset")


def track_prices(
    feed: DataFrame,
    warehouse: Store,
    target: ParquetStore,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append to ``PRICE_POINTS`` each price that differs from the SKU's previous price.

    State is kept in ``LAST_PRICES``, so the job never scans the full price history. The state is
    written after the price points, so a retried batch sees it unchanged. SKUs with no state yet
    fall back to the warehouse price.
    """
    target.create(PRICE_POINTS, LAST_PRICES)

    def process_batch(messages: DataFrame, batch: str) -> None:
        crawls = book_inserts(
            repartition_if_small(messages), ["sku", "gia_moi"], namespace
        ).drop("doc_id")
        valid_crawls = materialize(
            crawls.filter(F.isnotnull("sku") & is_valid_price(F.col("gia_moi")))
        )
        books = warehouse.read(BOOKS, "sku", "gia_moi")
        new_points = materialize(
            price_points(valid_crawls, target.read(LAST_PRICES), books)
        )
        target.append(PRICE_POINTS, new_points, batch)
        target.append(
            LAST_PRICES, last_per_key(new_points, ["sku"], "feed_offset"), batch
        )
        if len(target.batches(LAST_PRICES)) > BATCHES_BETWEEN_COMPACTIONS:
            latest_prices = last_per_key(
                target.read(LAST_PRICES), ["sku"], "feed_offset"
            )
            target.replace(LAST_PRICES, latest_prices)

    return run.start_by_ranges(feed, process_batch, needs_order=True)


def read_price_changes(target: Store) -> DataFrame:
    """Return the price changes tracked so far, with the ratio of new to old price."""
    changes = target.read(PRICE_POINTS).dropna(subset="old_price")
    return changes.withColumn("price_ratio", F.col("new_price") / F.col("old_price"))


def price_points(
    crawls: DataFrame, previous_points: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the crawls whose price differs from the SKU's previous price.

    Only each SKU's first crawl is joined to ``previous_points`` and ``books``, so those joins have
    one row per SKU regardless of how often it was crawled.
    """
    prices = _FEED_ORDER.slice(crawls.withColumnRenamed("gia_moi", "new_price"))
    lagged_prices = _FEED_ORDER.previous(prices, "new_price", "old_price")
    is_price_change = "NOT old_price <=> new_price"
    changes = materialize(lagged_prices.filter(is_price_change))

    first_crawls = changes.filter("old_price IS NULL")
    history = lookup_distinct(previous_points, first_crawls.select("sku"), "left_semi")
    tracked_prices = aggregate_by(
        history, ["sku"], tracked=F.max_by("new_price", "feed_offset")
    )
    warehouse_prices = books.filter(is_valid_price(F.col("gia_moi"))).selectExpr(
        "sku", "gia_moi AS stored"
    )
    enriched_crawls = lookup_distinct(
        lookup_distinct(first_crawls, warehouse_prices), tracked_prices
    )
    first_crawl_changes = enriched_crawls.withColumn(
        "old_price", F.coalesce("tracked", "stored")
    ).filter(is_price_change)
    return union_by_name(
        [changes.dropna(subset="old_price"), first_crawl_changes]
    ).select(*PRICE_POINTS.columns)
