"""Split micro-batches into offset ranges and track which ranges have been committed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.ordering import number_rows
from shelfworks.sources.files import SharedPath


class OutOfOrderError(Exception):
    """Raised when an order-dependent job receives an offset at or below the last committed one."""


class RangeCommitLog:
    """Commit log of a job's offset ranges.

    Entries are empty marker directories named ``<micro-batch>/<first>_<last>_<rows>.<state>``. A
    range is marked ``begun`` before it is written and ``done`` afterwards, so a replayed micro-batch
    reprocesses at most one range, with the same rows even if the batch size has changed.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, offset_column: str):
        self._root = SharedPath(spark, checkpoint) / "ranges"
        self._position = offset_column

    def committed(self) -> list[tuple[int, int, int]]:
        """Return the first offset, last offset and row count of each committed range."""
        batches = sorted(int(batch_dir.name) for batch_dir in self._root.children("*"))
        return [
            offset_range
            for batch in batches
            for offset_range in self._ranges(batch, "done")
        ]

    def pending(
        self, batch_df: DataFrame, batch: int, batch_size: int | None
    ) -> Iterator[tuple]:
        """Yield the DataFrame and first offset of each uncommitted range in the micro-batch.

        Advancing the iterator commits the previously yielded range.
        """
        offset = F.col(self._position)
        committed_ranges = self._ranges(batch, "done")
        started_ranges = self._ranges(batch, "begun")
        for first_offset, last_offset, row_count in started_ranges[
            len(committed_ranges) :
        ]:
            yield batch_df.filter(
                offset.between(first_offset, last_offset)
            ), first_offset
            self._mark(batch, (first_offset, last_offset, row_count), "done")
        remaining_df = (
            batch_df.filter(offset > started_ranges[-1][1])
            if started_ranges
            else batch_df
        )
        for range_df, offset_range in self._cut(remaining_df, batch_size):
            self._mark(batch, offset_range, "begun")
            yield range_df, offset_range[0]
            self._mark(batch, offset_range, "done")

    def require_after_earlier(self, batch: int, first_offset: int) -> None:
        """Raise unless ``first_offset`` exceeds all offsets committed by earlier micro-batches."""
        earlier_batch_ranges = filter(
            None,
            (
                self._ranges(earlier_batch, "done")
                for earlier_batch in range(batch)[::-1]
            ),
        )
        if (
            latest_ranges := next(earlier_batch_ranges, None)
        ) and first_offset <= latest_ranges[-1][1]:
            raise OutOfOrderError(
                f"{self._position} {first_offset} arrived after {latest_ranges[-1][1]}"
            )

    def _cut(
        self, df: DataFrame, batch_size: int | None
    ) -> Iterator[tuple[DataFrame, tuple]]:
        """Split ``df`` into consecutive ranges of ``batch_size`` rows; the last may be smaller.

        Rows with the same offset stay in the range of the first occurrence, so range sizes can vary
        when there are duplicates.
        """
        offset = F.col(self._position)
        range_aggs = {
            "first": F.min(offset),
            "last": F.max(offset),
            "rows": F.count("*"),
        }
        full_range = aggregate_by(df, [], **range_aggs).first()
        if batch_size and full_range.rows > batch_size:
            # Row numbering leaves the backlog sorted, so each range reads only its own files.
            ranked_df = number_rows(df, [offset], "_rank")
            offset_counts = aggregate_by(
                ranked_df, [offset], _rank=F.min("_rank"), _copies=F.count("*")
            )
            range_aggs["rows"] = F.sum("_copies")
            offset_ranges = aggregate_by(
                offset_counts, [F.expr(f"(_rank - 1) DIV {batch_size}")], **range_aggs
            )
            for offset_range in (
                offset_ranges.select(*range_aggs).orderBy("first").toLocalIterator()
            ):
                yield ranked_df.filter(
                    offset.between(offset_range.first, offset_range.last)
                ).drop("_rank"), offset_range
        elif full_range.rows:
            yield df, full_range

    def _ranges(self, batch: int, state: str) -> list[tuple[int, int, int]]:
        markers = (self._root / str(batch)).children(f"*.{state}")
        return sorted(
            tuple(map(int, marker.name.partition(".")[0].split("_")))
            for marker in markers
        )

    def _mark(self, batch: int, offset_range: tuple, state: str) -> None:
        (
            self._root / str(batch) / f"{'_'.join(map(str, offset_range))}.{state}"
        ).make_folder()
