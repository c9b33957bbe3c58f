"""Archive the raw feed beyond the broker's retention period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import MESSAGES_PER_BATCH, FEED, Table
from shelfworks.sources.parquet import ParquetStore
from shelfworks.streaming.runner import StreamRunner

ARCHIVE = Table("feed_archive", {**FEED.columns, "batch_no": "bigint"}, FEED.key)


def archive_feed(
    feed: DataFrame,
    archive: ParquetStore,
    run: StreamRunner,
    batch_size: int = MESSAGES_PER_BATCH,
) -> StreamingQuery:
    """Append each raw message exactly once, in numbered batches of at most ``batch_size``.

    Each archive batch covers a fixed offset range, so a backlog can be written in parallel without
    a shuffle, and a message's batch number does not depend on when it arrives.
    """
    archive.create(ARCHIVE)
    batch_no = F.expr(
        f"feed_offset DIV {batch_size} - int(feed_offset % {batch_size} < 0)"
    )

    def archive_batch(messages: DataFrame, batch: str) -> None:
        archive.append(ARCHIVE, messages.withColumn("batch_no", batch_no), batch)

    return run.start_by_ranges(feed, archive_batch)
