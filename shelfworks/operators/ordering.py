"""Row numbers, lags and running totals that avoid sending a whole table or key to one task.

A window function sends all rows of its partition to one task. Here the rows are instead
range-partitioned by key and position into *slices* of similar size, so a hot key spans many. Each
slice is processed independently, then combined with one aggregate row from the preceding slices.

Range boundaries come from a sample and differ between evaluations, so slices are materialized.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import null_safe_join, lookup
from shelfworks.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def number_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers 1..n by ``order_cols``, which together must be unique.

    If given, ``within`` is a non-null, low-cardinality string column; numbering restarts per value.
    """
    sort_cols = [within, *order_cols] if within else order_cols
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_cols))

    # Ids follow the sort order and are consecutive in a slice, so one row per slice gives its offset.
    group = F.col(within) if within else F.lit("")
    slice_stats = aggregate_by(
        indexed,
        [SLICE_COLUMN, group.alias("group")],
        first=F.min("_place"),
        rows=F.count("*"),
    )
    offsets, group_starts, row_count = {}, {}, 0
    for stats in sorted(slice_stats.collect(), key=lambda row: row.first):
        offsets.setdefault(stats[SLICE_COLUMN], stats.first - row_count)
        group_starts.setdefault(stats.group, row_count)
        row_count += stats.rows

    offset_by_slice = [
        offsets.get(index) for index in range(max(offsets, default=0) + 1)
    ]
    offset = _typed_literal(offset_by_slice, "array<bigint>")[F.col(SLICE_COLUMN)]
    group_start = _typed_literal(group_starts, "map<string, bigint>")[group]
    return indexed.withColumn(
        output_col, F.col("_place") - offset - group_start + 1
    ).drop(SLICE_COLUMN, "_place")


@dataclass(frozen=True)
class KeyOrder:
    """A skew-tolerant window over ``key``, ordered by ``position``, which is unique within a key.

    Call ``slice`` first. The other methods take its result, or any filter or projection of it
    that keeps ``SLICE_COLUMN``, and together need one more shuffle.
    """

    key: Sequence[str]
    position: str

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition and materialize the rows, with the partition id in ``SLICE_COLUMN``."""
        partitioned = df.repartitionByRange(*self.key, self.position)
        return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def previous(self, sliced: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the lag of ``value_col``, which must be non-null; null for a key's first row."""
        slice_agg = F.max_by(value_col, self.position)
        df, local_lag = self._look_back(sliced, value_col, slice_agg, F.last)
        return df.withColumn(output_col, F.coalesce(local_lag, "_carried")).drop(
            "_carried"
        )

    def total_before(
        self, sliced: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running total of ``value_col`` over preceding rows; 0 for a key's first row."""
        df, local_total = self._look_back(sliced, value_col, F.sum(value_col), F.sum)
        total = F.zeroifnull(local_total) + F.zeroifnull("_carried")
        return df.withColumn(output_col, total).drop("_carried")

    def _look_back(
        self,
        sliced: DataFrame,
        value_col: str,
        slice_agg: Column,
        agg_fn: Callable[[str], Column],
    ) -> tuple[DataFrame, Column]:
        """Return rows with earlier slices aggregated in ``_carried``, and the in-slice aggregate."""
        frame = (Window.unboundedPreceding, -1)
        slice_window = (
            Window.partitionBy(*self.key).orderBy(SLICE_COLUMN).rowsBetween(*frame)
        )
        slice_key = [*self.key, SLICE_COLUMN]
        row_window = (
            Window.partitionBy(*slice_key).orderBy(self.position).rowsBetween(*frame)
        )
        prefix_aggs = (
            aggregate_by(sliced, slice_key, _summary=slice_agg)
            .select(*slice_key, agg_fn("_summary").over(slice_window).alias("_carried"))
            .filter("_carried IS NOT NULL")
        )
        # Only a slice's first key can start in an earlier slice, so at most one row each is broadcast.
        return null_safe_join(
            sliced, F.broadcast(prefix_aggs), slice_key, "left"
        ), agg_fn(value_col).over(row_window)


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of the non-null values per key, omitting keys that have none.

    Spark's ``median`` holds all distinct values of a key in one task's memory. This instead
    computes cumulative counts over the key's histogram, slice by slice.
    """
    key_order = KeyOrder(key, value_col)
    histogram = key_order.slice(
        aggregate_by(df.dropna(subset=value_col), [*key, value_col], _n=F.count("*"))
    )
    cumulative = key_order.total_before(histogram, "_n", "_before")
    with_totals = lookup(
        cumulative, aggregate_by(histogram, key, _all=F.sum("_n")), spread_by=value_col
    )
    median_bins = with_totals.filter("_all BETWEEN 2 * _before AND 2 * (_before + _n)")
    return aggregate_by(
        median_bins, key, **{output_col: F.min(value_col) / 2 + F.max(value_col) / 2}
    )


def _typed_literal(value: list | dict, dtype: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), dtype)
