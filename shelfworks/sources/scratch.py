"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They survive the loss of any executor, cut the lineage of iterative jobs, and give the optimiser
true sizes in place of estimates.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfworks.sources.files import SharedPath

_scope: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], SharedPath] = {}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    location = str((_scope.get() or _get_application_folder(spark)).new_name("table"))
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, rather than at application shutdown.

    Jobs that write their results use this so that a stream doesn't fill the shared folder.
    """
    with _get_application_folder(spark).temporary_folder("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access until the application exits."""
    return str(_get_application_folder(spark).new_name(prefix))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfworks-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> SharedPath:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = SharedPath(
            spark, checkpoint_dir
        ).application_folder("shelfworks")
    return _application_folders[cache_key]
