"""Parquet-backed table storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from shelfworks.model import Table
from shelfworks.session import run_concurrently
from shelfworks.sources.files import SharedPath
from shelfworks.sources.scratch import new_scratch_path
from shelfworks.sources.store import PreparedAppend

_EARLIER_BATCHES = "_earlier_batches"


class ParquetStore:
    """A store that saves each table as ``<name>.parquet`` under a root folder.

    Single-file tables can be read or replaced, but not appended to.

    Writes are staged in a hidden folder and committed with a single rename, so readers never see
    partial writes and nothing is overwritten. An append creates the subfolder ``batch=<name>``.
    A replacement creates ``<name>.v000001.parquet`` and so on; the highest version is current.
    Each version records the batches of previous versions to keep appends idempotent.

    A store with a ``base`` is a shallow clone: it inherits the base's rows without copying files,
    and its writes do not affect the base.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: ParquetStore | None = None
    ):
        self.spark = spark
        self._root = SharedPath(spark, root)
        self._base = base

    @classmethod
    def scratch(
        cls, spark: SparkSession, base: ParquetStore | None = None
    ) -> ParquetStore:
        """Create a temporary store that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "store"), base)

    def create(self, *tables: Table) -> None:
        """Create each missing table as an empty file with the table's schema."""
        missing = [table for table in tables if not self.has(table)]
        run_concurrently(
            self.spark, [partial(self._create, table) for table in missing]
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(self.locations(table))

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read a snapshot of the table, optionally selecting only the given columns."""
        locations = self._existing_locations(table)
        df = create_snapshot_reader(self.spark, table.schema).parquet(
            *locations, recursiveFileLookup=True
        )
        return df.select(*columns) if columns else df

    def stream(self, table: Table) -> DataFrame:
        """Read the table's existing and newly added files as a stream.

        Each micro-batch processes all available files, so file order doesn't matter.
        """
        reader = self.spark.readStream.schema(table.schema)
        location, *other_locations = self._existing_locations(table)
        if other_locations:
            raise ValueError(f"Can't follow {table.name} in both a copy and its base.")
        # A stream can read a single file only through a glob pattern.
        folder, _, name = location.rpartition("/")
        return reader.parquet(f"{folder}/{{{name}}}", recursiveFileLookup=True)

    def append(self, table: Table, df: DataFrame, batch: str | None = None) -> int:
        """Append the rows unless ``batch`` is already committed, and return the number written."""
        if batch and self._has_batch(table, batch):
            return 0
        with self._root.temporary_folder("_pending") as temp_dir:
            row_count = _write(table, df, temp_dir / table.name)
            if row_count or not self.has(table):
                self._commit(table, temp_dir / table.name, batch)
        return row_count

    def append_accepted(
        self,
        table: Table,
        validated_df: DataFrame,
        on_rejected: Callable[[DataFrame], object],
        batch: str | None = None,
    ) -> int:
        """Pass rejected rows to ``on_rejected``, then append the rows whose ``reason`` is null.

        A single partitioned write separates the two sets without caching or copying. Files in both
        partitions include a ``refusal`` column, which is always null in the target table.
        """
        if batch and self._has_batch(table, batch):
            return 0
        extra_columns = ", ".join(
            name for name in validated_df.columns if name not in table.columns
        )
        rejection_expr = f"IF(reason IS NULL, NULL, struct({extra_columns})) AS refusal"
        df = validated_df.selectExpr(*table.casts(), rejection_expr)
        observation = Observation()
        flagged_df = df.withColumn("accepted", F.isnull("refusal"))
        observed_df = flagged_df.observe(
            observation, F.count_if("accepted").alias("rows")
        )
        with self._root.temporary_folder("_pending") as temp_dir:
            observed_df.write.partitionBy("accepted").parquet(
                str(temp_dir / table.name)
            )
            rejected_path = temp_dir / table.name / "accepted=false"
            rejected_path.make_folder()
            rejected_df = self.spark.read.schema(df.schema).parquet(str(rejected_path))
            on_rejected(rejected_df.select(*table.columns, "refusal.*"))
            if observation.get["rows"]:
                self._commit(table, temp_dir / table.name / "accepted=true", batch)
        self.create(table)
        return observation.get["rows"]

    @contextmanager
    def appending(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> Iterator[dict[Table, PreparedAppend]]:
        """Stage appends concurrently, yield them for inspection, then commit them in order."""

        def prepare_append(table: Table, path: SharedPath) -> PreparedAppend:
            row_count = _write(table, dfs_by_table[table], path)
            return PreparedAppend(
                self.spark.read.schema(table.schema).parquet(str(path)), row_count
            )

        with self._root.temporary_folder("_pending") as temp_dir:
            writes = [
                partial(prepare_append, table, temp_dir / table.name)
                for table in dfs_by_table
            ]
            prepared = dict(zip(dfs_by_table, run_concurrently(self.spark, writes)))
            yield prepared
            for table in dfs_by_table:
                if prepared[table].size:
                    self._commit(table, temp_dir / table.name, None)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Write ``df`` as the table's next version. It may be derived from the current version."""
        versions = self._versions(table)
        latest_version = (
            int(versions[-1].name.split(".")[-2].removeprefix("v")) if versions else 0
        )
        batches = [*self._earlier_batches(table), *self.batches(table)]
        with self._root.temporary_folder("_pending") as temp_dir:
            path = temp_dir / table.name
            row_count = _write(table, df, path)
            (path / _EARLIER_BATCHES).write_text("\n".join(batches))
            path.move_to(self._root / f"{table.name}.v{latest_version + 1:06d}.parquet")
        return row_count

    def batches(self, table: Table) -> list[str]:
        """List the batch names this store has appended since the table was last replaced."""
        return [
            path.name.removeprefix("batch=")
            for path in self._current(table).children("batch=*")
        ]

    def state_mark(self, label: str, *tables: Table) -> SharedPath:
        """Return a marker path for the tables' current state. Any write changes the path."""
        paths = [
            str(path)
            for table in tables
            for location in self.locations(table)
            for path in [location, *SharedPath(self.spark, location).children("*")]
        ]
        return self._root / f"_{label}" / sha256("\n".join(paths).encode()).hexdigest()

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the table's current data, readable by any Parquet reader."""
        if versions := self._versions(table):
            return [str(versions[-1])]
        table_path = self._root / f"{table.name}.parquet"
        base_locations = self._base.locations(table) if self._base else []
        return (
            [*base_locations, str(table_path)]
            if table_path.exists()
            else base_locations
        )

    def _existing_locations(self, table: Table) -> list[str]:
        if locations := self.locations(table):
            return locations
        raise FileNotFoundError(f"There is no table {table.name} in {self._root}")

    def _versions(self, table: Table) -> list[SharedPath]:
        versions = self._root.children(f"{table.name}.v[0-9]*.parquet")
        return sorted(versions, key=lambda version: len(str(version)))

    def _current(self, table: Table) -> SharedPath:
        versions = self._versions(table)
        return versions[-1] if versions else self._root / f"{table.name}.parquet"

    def _create(self, table: Table) -> None:
        null_columns = [f"NULL AS {name}" for name in table.columns]
        self.append(table, self.spark.range(0).selectExpr(*null_columns), "schema")

    def _has_batch(self, table: Table, batch: str) -> bool:
        in_current_version = (self._current(table) / f"batch={batch}").exists()
        in_base = self._base is not None and self._base._has_batch(table, batch)
        return in_current_version or in_base or batch in self._earlier_batches(table)

    def _earlier_batches(self, table: Table) -> list[str]:
        manifest = self._current(table) / _EARLIER_BATCHES
        return manifest.read_text().splitlines() if manifest.exists() else []

    def _commit(self, table: Table, path: SharedPath, batch: str | None) -> None:
        path.move_to(self._current(table) / f"batch={batch or uuid4().hex}")


def _write(table: Table, df: DataFrame, path: SharedPath) -> int:
    observation = Observation()
    observed_df = df.selectExpr(*table.casts()).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.parquet(str(path))
    return observation.get["rows"]


def create_snapshot_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Create a reader for a snapshot of a folder that may receive more files.

    Spark treats two reads with the same path and options as equivalent, and could reuse a stale
    shuffle or cache. A unique option value prevents that reuse.
    """
    return spark.read.schema(schema).option("state", uuid4().hex)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from a folder."""
    store = ParquetStore(spark, folder)
    return [store.read(table) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table from a folder."""
    return ParquetStore(spark, folder).read(table)
