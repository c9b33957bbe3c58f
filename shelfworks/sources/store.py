"""The table storage interface used by load jobs."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import Table


class PreparedAppend(NamedTuple):
    """The materialized rows and row count of an uncommitted append."""

    rows: DataFrame
    size: int


class Store(Protocol):
    """A single-writer table store, implemented by ``ParquetStore`` and ``JdbcStore``."""

    spark: SparkSession

    def create(self, *tables: Table) -> None:
        """Create any missing tables. Parent tables must be listed before their children."""

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read a snapshot of the given columns (all by default). Later writes are not visible."""

    def append(self, table: Table, df: DataFrame, batch: str | None = None) -> int:
        """Append the rows atomically and return the number written.

        Columns are matched by name. An empty DataFrame leaves the table unchanged. Appending the
        same rows again under the same ``batch`` name is a no-op.
        """

    def append_accepted(
        self,
        table: Table,
        validated_df: DataFrame,
        on_rejected: Callable[[DataFrame], object],
        batch: str | None = None,
    ) -> int:
        """Pass rejected rows to ``on_rejected``, then append the rows whose ``reason`` is null.

        The input is evaluated only once.
        """

    def appending(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> AbstractContextManager[dict[Table, PreparedAppend]]:
        """Stage appends to multiple tables, yield them for inspection, then commit them in order.

        If the ``with`` block raises, nothing is appended.
        """
