"""Paths on the cluster's shared file system, work folders and atomic writes."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, cached_property, lru_cache
from typing import Any, Protocol

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _staging_name() -> str:
    return f".draft-{uuid.uuid4().hex}"


@lru_cache(maxsize=16)
def _java_class(jvm: JVMView, class_name: str) -> JavaClass:
    return getattr(jvm, class_name)


class SharedPath:
    """A file or folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return _java_class(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def make_folder(self) -> SharedPath:
        self._file_system.mkdirs(self._path)
        return self

    def children(self) -> list[SharedPath]:
        """List this folder's non-hidden entries, sorted by name. Return an empty list if it does not exist."""
        if not self.is_folder():
            return []
        names = sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(".")]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when this file, or an entry of this folder, is saved, added or removed."""
        entries = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            self._file_system.listStatus(self._path)
        )
        return re.sub(r"access_time=\d+", "", entries)

    def read_bytes(self) -> bytes:
        """Read this file. It is transferred from the JVM as a string, which is many times faster than a byte array."""
        with closing(self._file_system.open(self._path)) as stream:
            return (
                self._java("org.apache.commons.io.IOUtils")
                .toString(stream, "ISO-8859-1")
                .encode("latin-1")
            )

    def write_bytes(self, content: bytes) -> None:
        """Create this file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def rename_to(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def move_to(self, target: SharedPath) -> None:
        """Move this path to ``target``, creating parent folders as needed."""
        self._file_system.mkdirs(target._path.getParent())
        self.rename_to(target)

    def publish(self, write: Callable[[SharedPath], None]) -> PublishedPath | None:
        """Create this file or folder atomically; do nothing if it already exists.

        ``write`` populates a hidden sibling staging path, which is then renamed. Retrying
        after a crash therefore never duplicates or overwrites rows.
        """
        if self.exists():
            return None
        staging_path = SharedPath(
            self.spark, self._location.removesuffix(self.name) + _staging_name()
        )
        try:
            write(staging_path)
            staging_path.rename_to(self)
        except Exception:
            PublishedPath(staging_path).withdraw()
            raise
        return PublishedPath(self)

    @contextmanager
    def drafting(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging path in this folder, and delete anything left there on exit."""
        staging = PublishedPath(self / _staging_name())
        try:
            yield staging.path
        finally:
            staging.withdraw()

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically, unless it exists or another job creates it concurrently."""
        self.publish_unless_beaten(
            lambda staging_path: staging_path.write_bytes(content)
        )

    def publish_unless_beaten(self, write: Callable[[SharedPath], None]) -> None:
        """Like :meth:`publish`, but tolerate another job publishing the same path concurrently."""
        try:
            self.publish(write)
        except OSError:
            if not self.exists():
                raise


class PublishedPath:
    """A handle to a path written by this run. Paths can only be deleted through such a handle."""

    def __init__(self, path: SharedPath):
        self.path = path

    def withdraw(self) -> None:
        self.path._file_system.delete(self.path._path, True)


class AppendOnlyLog(Protocol):
    """A small append-only log of JSON values that supports concurrent writers."""

    def entries(self) -> list[Any]:
        """Return all entries in order."""

    def try_to_add(self, index: int, entry: Any) -> None:
        """Write ``entry`` at ``index`` unless it is taken. Callers must re-read the log to check for success."""


class FolderAppendOnlyLog:
    """An :class:`AppendOnlyLog` with one folder per entry, because a rename never overwrites a folder."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def __str__(self) -> str:
        return str(self.folder)

    def entries(self, start: int = 0) -> list[Any]:
        return [
            json.loads((entry_dir / "entry.json").read_bytes())
            for entry_dir in self.folder.children()[start:]
        ]

    def try_to_add(self, index: int, entry: Any) -> None:
        entry_dir = self.folder / f"{index:08}"
        content = json.dumps(entry).encode()
        entry_dir.publish_unless_beaten(
            lambda staging_path: (staging_path / "entry.json").write_bytes(content)
        )


_scoped_copies: ContextVar[list[PublishedPath] | None] = ContextVar(
    "scoped_copies", default=None
)


@cache
def local_scratch() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is deleted on process exit. Only for single-machine sessions."""
    return tempfile.TemporaryDirectory(prefix="feedgate-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """A new, unused path under ``spark.checkpoint.dir``.

    If that is unset, a session on one machine uses :func:`local_scratch`.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{local_scratch().name}"
    return SharedPath(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_job_folder(
    spark: SparkSession, output: str | None, prefix: str
) -> SharedPath:
    """Return the folder for a restartable job's outputs and checkpoints: ``output``, or a new work folder."""
    return SharedPath(spark, output) if output else new_work_folder(spark, prefix)


def new_output_folder(
    spark: SparkSession, output: str | None, prefix: str
) -> SharedPath:
    """Return the output folder for a one-off job: ``output``, which must not exist yet, or a new work folder."""
    folder = resolve_job_folder(spark, output, prefix)
    if folder.exists():
        raise FileExistsError(f"{folder} exists already")
    return folder


def write_table(
    df: DataFrame,
    folder: SharedPath,
    partition_by: str | None = None,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    Spark decodes thousands of rows per batch regardless of their size, but a batch never spans row groups. For rows
    with large arrays, use ``rows_at_once`` to cap the rows per row group and so bound each task's memory use.
    """
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(str(folder), partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Write ``df`` to a work folder and read it back.

    Use this for results that are read more than once. Unlike a cache, the copy survives executor loss and
    gives the optimizer accurate size statistics.
    """
    folder = new_work_folder(df.sparkSession, prefix)
    materialized_df = write_table(df, folder, partition_by, rows_at_once)
    if (copies := _scoped_copies.get()) is not None:
        copies.append(PublishedPath(folder))
    return materialized_df


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete everything :func:`materialize` wrote within the context. Intended for per-batch work."""
    copies: list[PublishedPath] = []
    token = _scoped_copies.set(copies)
    try:
        yield
    finally:
        _scoped_copies.reset(token)
        for copy in copies:
            copy.withdraw()
