"""Run streaming queries with a ``foreachBatch`` writer."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.operators.frames import repartition_if_small
from shelfworks.operators.joins import absent
from shelfworks.operators.messages import deduplicate_events
from shelfworks.session import default_settings
from shelfworks.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfworks.streaming.ranges import RangeCommitLog

# Delay between polls of a live source, applied only when no new data is available.
_POLLING_CONF = {"spark.sql.streaming.pollingDelay": "1s"}

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming job with a given checkpoint location and trigger mode.

    By default, a job processes all available data and returns when it finishes. With ``follow``, it
    returns the active query and keeps running.

    Range-based jobs commit at most ``batch_size`` rows at a time, or all available rows by default.
    """

    checkpoint: str
    follow: bool = False
    batch_size: int | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, batch_size: int | None = None
    ) -> StreamRunner:
        """Create a runner with a fresh checkpoint that lasts for the application's lifetime."""
        return cls(new_scratch_path(spark, "checkpoint"), batch_size=batch_size)

    def start(self, stream: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a batch ID that is stable across replays.

        The batch ID includes the checkpoint's query ID. Batch numbers restart with a new checkpoint,
        so without it a table would mistake new batches for ones already written.
        """
        return self._await(self._launch(stream, write_batch, "append"))

    def start_by_ranges(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        offset_column: str = "feed_offset",
        needs_order: bool = False,
    ) -> StreamingQuery:
        """Like ``start``, but split each micro-batch into consecutive ranges of ``offset_column``.

        Each range is committed before the next, and a restart resumes after the last committed range.
        With ``needs_order``, the job fails on an offset at or below one from an earlier micro-batch.
        """
        commit_log = RangeCommitLog(stream.sparkSession, self.checkpoint, offset_column)

        def write_ranges(batch_df: DataFrame, batch: str) -> None:
            batch_number = int(batch.rpartition("-")[2])
            for range_df, first_offset in commit_log.pending(
                batch_df, batch_number, self.batch_size
            ):
                if needs_order:
                    commit_log.require_after_earlier(batch_number, first_offset)
                with scratch_scope(stream.sparkSession):
                    write_batch(range_df, f"{batch}-{first_offset}")

        return self.start(stream, write_ranges)

    def start_on_log(self, log: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Consume a change log, in ranges of ``event_seq`` if a batch size is set.

        A rerun with a different batch size may produce different batch IDs, so ``write_batch`` must
        deduplicate against its own output, for example with ``new_events``.
        """
        if self.batch_size:
            return self.start_by_ranges(log, write_batch, "event_seq")
        return self.start(log, write_batch)

    def start_stateful(
        self, aggregated_stream: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like ``start``, but write a streaming aggregation in update mode.

        State is kept off-heap in RocksDB unless the session configures a state store provider.
        Each batch is materialized because Spark commits state only if the batch is consumed, and
        ``write_batch`` may skip a replayed batch.
        """

        def write_updates(batch_df: DataFrame, batch: str) -> None:
            write_batch(materialize(batch_df), batch)

        with default_settings(aggregated_stream.sparkSession, _STATE_STORE_CONF):
            query = self._launch(aggregated_stream, write_updates, "update")
        return self._await(query)

    def _launch(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str
    ) -> StreamingQuery:
        query_id_future: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(stream.sparkSession):
                write_batch(batch_df, f"{query_id_future.result()}-{batch_number}")

        trigger = (
            {"processingTime": "0 seconds"} if self.follow else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(stream.sparkSession, _POLLING_CONF):
            query = writer.start(checkpointLocation=self.checkpoint)
        query_id_future.set_result(query.id)
        return query

    def _await(self, query: StreamingQuery) -> StreamingQuery:
        if not self.follow:
            query.awaitTermination()
        return query


def new_events(batch: DataFrame, processed_offsets: DataFrame) -> DataFrame:
    """Deduplicate a batch's events and exclude those already in ``processed_offsets``.

    Processed offsets come from the job's own output, so no separate state accumulates. Only the
    batch's offset range is read; Parquet statistics allow the rest to be skipped.
    """
    events = deduplicate_events(batch)
    min_seq, max_seq = batch.agg(F.min("event_seq"), F.max("event_seq")).first()
    overlapping_offsets = processed_offsets.toDF("event_seq").filter(
        F.col("event_seq").between(min_seq, max_seq)
    )
    # Most batches start after all processed offsets, so the anti join can be skipped.
    return repartition_if_small(
        (
            events
            if overlapping_offsets.isEmpty()
            else absent(events, overlapping_offsets)
        ),
        size_of=batch,
    )
