"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.session import estimate_size_bytes

# A scan can't split a Parquet row group, and input below _MIN_TASK_BYTES isn't worth a task.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 32 * 2**10


def aggregate_by(
    rows: DataFrame, group_cols: Sequence[Column | str], /, **aggs: Column
) -> DataFrame:
    """Group the rows and compute the named aggregates."""
    return rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_with_labels(
    rows: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Add an otherwise null row per label, so grouping by ``label_col`` includes every label."""
    one_row = rows.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        [rows, one_row.select(F.explode(F.lit(list(labels))).alias(label_col))]
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, using map-side aggregation."""
    return _deduplicate_by_key(
        rows, key, F.min_by(_non_key_struct(rows, key), order_col)
    )


def last_per_key(rows: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, using map-side aggregation."""
    return _deduplicate_by_key(
        rows, key, F.max_by(_non_key_struct(rows, key), order_col)
    )


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, to match what a database would store."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({name}, CAST(NULL AS double)) AS {name}"
                if dtype == "double"
                else name
            )
            for name, dtype in rows.dtypes
        )
    )


def evaluate_once(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column that is evaluated only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Spark
    can't do that with the output of a generator.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))


def repartition_if_small(
    rows: DataFrame, size_of: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive per-row work.

    Large inputs are returned unchanged. A streaming DataFrame has no size estimate, so pass its
    backlog as ``size_of``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows if size_of is None else size_of)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 2 * (size_bytes // _ROW_GROUP_BYTES + 1)
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.expr(
        f"struct({', '.join(name for name in rows.columns if name not in key)})"
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], row_selector: Column
) -> DataFrame:
    return aggregate_by(rows, key, _chosen=row_selector).select(*key, "_chosen.*")
