"""Helpers for building small tables and comparing results."""

import json
import math
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import wait
from contextlib import contextmanager, suppress
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfworks.model import Table
from shelfworks.queries import QUERIES
from shelfworks.session import meanwhile

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Without this, AQE would coalesce small test datasets into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def losing_shuffles(spark: SparkSession, seconds_between: float) -> Iterator[None]:
    """Periodically unregister all shuffle map output to force Spark to recompute stages."""
    spark_env = spark._jsc.sc().env()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(seconds_between):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size of the action's shuffle files, polling since Spark may delete them early."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    done = False
    with meanwhile(spark, [action]) as futures:
        while not done:
            done = wait(futures, timeout=0.2).done
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        futures[0].result()
    return sum(file_sizes.values())


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows in any format that ``make_arrow_table`` accepts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(folder: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    """Write a table as a single Parquet file."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.schema, rows), folder / f"{table.name}.parquet"
    )


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL defined in the query's package, if any."""
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = make_dataframe(spark, "place int, text string", enumerate(texts))
    return [row[1] for row in sorted(df.select("place", column_fn(df.text)).collect())]


def parse_json_object(text: str | None) -> dict | None:
    """Parse text as a JSON object, returning None if it is invalid or not an object."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, abs_tol=1e-12)
    return found == wanted
