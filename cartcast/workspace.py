"""Scratch space on storage shared by all executors.

Intermediate results used by several steps are materialized as Parquet under
``spark.checkpoint.dir``. This truncates lineage, protects against executor loss and gives the
optimizer accurate size statistics. Only the randomly named directories created here are deleted.
"""

import tempfile
import threading
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.filesystem import resolve_path

_active_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_cleanup_writes: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not context.master.startswith(
            "local"
        ):
            warnings.warn(
                f"{checkpoint_dir} must be the same folder on every machine.",
                stacklevel=1,
            )
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="cartcast-")).as_uri()
    filesystem, hadoop_path = resolve_path(spark, temp_dir)
    filesystem.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary directory for this session."""
    return (
        output_dir.rstrip("/") if output_dir else create_session_folder(spark, "output")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory for all data materialized in the block, and delete it on exit.

    Wrap a job and its output write in one scope to free the scratch space as soon as they finish.
    """
    path = create_session_folder(spark, "scratch")
    token = _active_scratch_scope.set(path)
    try:
        yield path
    finally:
        _active_scratch_scope.reset(token)
        filesystem, hadoop_path = resolve_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted with the active scratch scope or else on application exit."""
    parent = _active_scratch_scope.get() or create_session_folder(spark, "scratch")
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion, unless the session already configures it.

    Shuffle files are no longer needed once a result is written, but would otherwise occupy executor
    disk space until a later garbage collection.
    """
    with _shuffle_cleanup_lock:
        owns_config = (
            _active_cleanup_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_config:
            _active_cleanup_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if owns_config:
                _active_cleanup_writes[spark] -= 1
                if _active_cleanup_writes[spark] == 0:
                    del _active_cleanup_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch data."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame backed by those files."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label), partition_by)


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    with releasing_shuffle_files(spark):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
