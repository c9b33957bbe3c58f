"""Hourly health metrics for the feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import BOOK_COLLECTION, Namespace, Table
from shelfworks.operators.frames import last_per_key, aggregate_by
from shelfworks.operators.messages import decode, is_book_insert
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner

LATE_AFTER_SECONDS = 3_600

_METRIC_COLUMNS = (
    "messages",
    "malformed",
    "book_inserts",
    "ignored",
    "late",
    "max_lag_s",
)

# Each batch appends a row per hour it updates. The row with the highest message count is current.
HOURLY_METRICS = Table(
    "feed_health",
    {"hour_start": "timestamp", **dict.fromkeys(_METRIC_COLUMNS, "bigint")},
    ("hour_start", "messages"),
)


def monitor_feed(
    feed: DataFrame,
    target: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append updated feed health metrics to ``HOURLY_METRICS``.

    No watermark is used: the state is one small row per hour, and each message is counted in the
    hour of its timestamp no matter how late it arrives.
    """
    target.create(HOURLY_METRICS)
    metrics = compute_hourly_health_metrics(feed, namespace)
    return run.start_stateful(metrics, partial(target.append, HOURLY_METRICS))


def read_latest_health_metrics(target: Store) -> DataFrame:
    """Return the latest metrics for each hour."""
    metrics = last_per_key(target.read(HOURLY_METRICS), ["hour_start"], "messages")
    return metrics.select(*HOURLY_METRICS.columns)


def compute_hourly_health_metrics(
    messages: DataFrame, namespace: Namespace = BOOK_COLLECTION
) -> DataFrame:
    """Compute message counts by category and database-to-feed publish lag for each UTC hour."""
    is_malformed = F.col("status") != "ok"
    lag_seconds = F.try_subtract(F.unix_seconds("msg_ts"), "event_second")
    hourly_metrics = aggregate_by(
        decode(messages).withColumns(
            {"lag": lag_seconds, "is_insert": is_book_insert(namespace)}
        ),
        [F.window("msg_ts", "1 hour")],
        messages=F.count("*"),
        malformed=F.count_if(is_malformed),
        book_inserts=F.count_if("is_insert"),
        ignored=F.count_if(~is_malformed & ~F.col("is_insert")),
        late=F.count_if(F.col("lag") > LATE_AFTER_SECONDS),
        max_lag_s=F.max("lag"),
    )
    return hourly_metrics.selectExpr("window.start AS hour_start", *_METRIC_COLUMNS)
