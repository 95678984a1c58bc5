"""Scratch files, kept in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trailsift.session import session_settings
from trailsift.stores import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_WRITE_CONF = {
    # Split skewed join partitions in every session, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written, so free the disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_APP_DIR_NAME = f"trailsift-{uuid4().hex}"
_dir_creation_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    scratch_dir = _scope.get() or f"{_get_shared_dir(spark)}/{_APP_DIR_NAME}"
    with _dir_creation_lock:
        if not files.exists(spark, scratch_dir):
            files.make_temp_dir(spark, scratch_dir)
    return f"{scratch_dir}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete scratch files created in the block on exit, so long-running jobs do not leak them.

    Yields a ``materialize`` bound to the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    with files.temporary_folder(spark, scratch_path(spark, "scope")) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield partial(outer_context.run, materialize)
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write rows to a scratch table with the given Parquet ``options`` and read them back.

    This truncates lineage, pins non-deterministic values, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    with session_settings(spark, _WRITE_CONF):
        rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS, **options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_tables[materialized_df] = path
    return materialized_df


def materialize_buckets(
    rows: DataFrame, label: str, key: str, buckets: int, **options: str
) -> DataFrame:
    """Materialize rows bucketed by ``key``. Tables with equal ``buckets`` join without a shuffle."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    table_name = f"trailsift_{uuid4().hex}"
    writer = rows.limit(0).write.options(
        path=path, **_NO_SUCCESS_MARKER_OPTIONS, **options
    )
    writer.bucketBy(buckets, key).saveAsTable(table_name, format="parquet")
    try:
        with session_settings(spark, _WRITE_CONF):
            rows.write.insertInto(table_name)
        materialized_df = spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. It is external, so DROP keeps the files.
        spark.sql(f"DROP TABLE {table_name}")
    _materialized_tables[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize`` in this run. They must not be read afterwards."""
    for df in dfs:
        files.remove_temp_dir(df.sparkSession, _materialized_tables.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
