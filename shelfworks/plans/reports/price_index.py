"""Daily selling price index per category.

A mean price would shift with the mix of books crawled, so this uses a chained Jevons index: each day
multiplies it by the geometric mean of every book's price relative to its previous day's price.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.sources.scratch import materialize


def category_price_index(crawls: DataFrame) -> DataFrame:
    """Return one row per ``the_loai`` and UTC ``crawl_day``, from the category's first crawl onward.

    ``books`` counts books with a known price as of that day, ``crawled`` those crawled that day, and
    ``repriced`` those whose price changed. ``price_index`` starts at 100. A book's price comes from
    its last message of the day and is carried forward until its next crawl; its category comes from
    its first message.

    Window functions process one row per day for each book or category, regardless of crawl frequency.
    """
    changes = materialize(
        _compute_daily_price_changes(crawls.filter("sku IS NOT NULL AND gia_moi > 0"))
    )
    days = changes.agg(F.collect_set("crawl_day")).scalar()
    first_days = aggregate_by(
        changes, ["the_loai"], first_day=F.min("crawl_day")
    ).withColumn("days", days)
    date_spine = first_days.selectExpr("*", "explode(days) AS crawl_day").filter(
        "crawl_day >= first_day"
    )
    sum_aggs = {
        name: F.zeroifnull(F.sum(name))
        for name in ("new", "crawled", "repriced", "change")
    }
    daily = aggregate_by(
        union_by_name([changes, date_spine]), ["the_loai", "crawl_day"], **sum_aggs
    )

    cumulative_window = Window.partitionBy("the_loai").orderBy("crawl_day")
    mean_log_change = F.zeroifnull(
        F.try_divide("change", F.col("books") - F.col("new"))
    )
    price_index = (100 * F.exp(F.sum(mean_log_change).over(cumulative_window))).alias(
        "price_index"
    )
    with_counts = daily.withColumn("books", F.sum("new").over(cumulative_window))
    return with_counts.select(
        "the_loai", "crawl_day", "books", "crawled", "repriced", price_index
    )


def _compute_daily_price_changes(crawls: DataFrame) -> DataFrame:
    """Count new, crawled and repriced books and sum log price changes per category and crawl day."""
    crawl_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(msg_ts) / 86400))) AS crawl_day"
    )
    daily_prices = aggregate_by(
        crawls,
        ["sku", crawl_day],
        price=F.max_by("gia_moi", "feed_offset"),
        first=F.min(F.struct("feed_offset", "the_loai")),
    )
    sku_window = Window.partitionBy("sku")
    with_previous_price = daily_prices.withColumns(
        {
            "the_loai": F.min("first").over(sku_window)["the_loai"],
            "before": F.lag("price").over(sku_window.orderBy("crawl_day")),
        }
    )
    return aggregate_by(
        with_previous_price,
        ["the_loai", "crawl_day"],
        new=F.count_if(F.isnull("before")),
        crawled=F.count("*"),
        repriced=F.count_if(F.col("price") != F.col("before")),
        change=F.sum(F.log("price") - F.log("before")),
    )
