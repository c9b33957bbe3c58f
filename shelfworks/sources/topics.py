"""File-backed message topics stored as partitioned Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.model import FEED
from shelfworks.sources.files import SharedPath
from shelfworks.sources.parquet import create_snapshot_reader

_STORED_MESSAGE_SCHEMA = (
    "feed_offset bigint, msg_ts timestamp, msg_key string, msg_value string,"
    " topic string, batch string"
)


class TopicFolder:
    """Parquet message store with the feed schema, partitioned as ``topic=<name>/batch=<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = SharedPath(spark, root)
        self._root.make_folder()

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Write each message to its topic, skipping topics that already contain this ``batch``."""
        with self._root.temporary_folder("_pending") as temp_dir:
            partitioned_dir = temp_dir / "messages"
            messages.selectExpr(*FEED.casts()).write.partitionBy("topic").parquet(
                str(partitioned_dir)
            )
            for topic_dir in partitioned_dir.children("topic=*"):
                target_dir = self._root / topic_dir.name / f"batch={batch}"
                if not target_dir.exists():
                    topic_dir.move_to(target_dir)

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the messages published so far, optionally filtered by topic."""
        return _filter_by_topic(
            create_snapshot_reader(self.spark, _STORED_MESSAGE_SCHEMA).parquet(
                str(self._root)
            ),
            topic,
        )

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream messages from the beginning, optionally filtered by topic."""
        return _filter_by_topic(
            self.spark.readStream.schema(_STORED_MESSAGE_SCHEMA).parquet(
                str(self._root)
            ),
            topic,
        )


def _filter_by_topic(df: DataFrame, topic: str | None) -> DataFrame:
    messages = df.select(*FEED.columns)
    return messages if topic is None else messages.filter(F.col("topic") == topic)
