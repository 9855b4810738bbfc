"""Storage utilities for scratch tables on shared storage and committed job outputs."""

from __future__ import annotations

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cache, partial
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxsieve.frames import (
    run_concurrently,
    create_local_df,
    session_setting,
    union_all,
)
from boxsieve.functions.values import digest

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Environment variable used as a fallback for the checkpoint directory in local mode.
LOCAL_FOLDER_VARIABLE = "BOXSIEVE_LOCAL_DIR"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
REPARTITION_MIN_WORK = 32 << 20
ROW_GROUP_BYTES = 128 << 20
PAGE_ROWS = 500_000


class StoragePath:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return (size, modification time) for each entry in this directory, keyed by name."""
        return {
            status.getPath().getName(): (status.getLen(), status.getModificationTime())
            for status in self._fs.listStatus(self._path)
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, failing if it already exists."""
        target = self._new_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(
                f"cannot create {path}: is another job writing there?"
            )


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting may name its folder in ``BOXSIEVE_LOCAL_DIR`` instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not root:
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it can be read after the job without recomputation."""
    return write_table(frame, new_shared_folder(frame.sparkSession, "result"))


def create_paged_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from any number of Python rows, materializing each full page."""
    rows, pages = iter(rows), []
    while len(page := list(islice(rows, PAGE_ROWS))) == PAGE_ROWS:
        pages.append(materialize(create_local_df(spark, page, schema)))
    return union_all([*pages, create_local_df(spark, page, schema)])


def fingerprint(*frames: DataFrame) -> str:
    """Hash the DataFrames' query plans and their input files' names, sizes and modification times.

    A DataFrame with no input files is scanned to compute a content checksum instead.
    """
    parts = []
    get_file_stats = cache(
        lambda folder: StoragePath(frames[0].sparkSession, folder).stamps()
    )
    for frame in frames:
        plan = frame._jdf.queryExecution().analyzed().toJSON()
        parts.append(re.sub(r'"id":[0-9]+,"jvmId":"[^"]*"', "", plan))
        files = [unquote(file).rpartition("/") for file in sorted(frame.inputFiles())]
        parts += (
            (folder, name, get_file_stats(folder).get(name))
            for folder, _, name in files
        )
        if not files:
            parts += frame.selectExpr("sum(decimal(crc32(to_json(struct(*)))))").first()
    return digest(*parts)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back, truncating the lineage."""
    frame.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files on completion.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    return session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return a table's partition values for ``column`` as sorted strings."""
    prefix = f"{column}="
    names = StoragePath(spark, path).children()
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def repartition_small_input(frame: DataFrame, cost_per_row: int) -> DataFrame:
    """Repartition across all cores if the input is a few files that are too small to split.

    Other inputs are returned unchanged: large ones already scan in parallel, and tiny ones are not
    worth a shuffle. ``cost_per_row`` is roughly the number of values processed per row.
    """
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = frame.inputFiles()
    if len(files) >= n_cores:
        return frame
    n_bytes = sum(StoragePath(spark, unquote(file)).size() for file in files)
    should_repartition = (
        n_bytes * cost_per_row > REPARTITION_MIN_WORK
        and n_bytes < n_cores * ROW_GROUP_BYTES
    )
    return frame.repartition(n_cores) if should_repartition else frame


class ScratchDir(StoragePath):
    """A temporary shared directory for a job's intermediate tables, deleted on context exit.

    Unlike cached DataFrames, these tables survive executor loss.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_shared_folder(spark, "scratch"))

    def new_path(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"

    def write(
        self,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        return write_table(frame, self.new_path(), partition_by, options)

    def clear(self) -> None:
        """Delete all tables written so far."""
        self._fs.delete(self._path, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()


class CommitLog:
    """An output directory whose tables become visible once a numbered commit file references them.

    Tables are written to new subdirectories and the commit file is written last. A failed job
    therefore leaves the previous output intact, a rerun replaces it atomically, and no file is ever
    overwritten. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._n_commits = self._count_commits()
        self._facts = cache(
            lambda commit_id: json.loads(self._commit_file(commit_id).read_text())
        )
        self._written: dict[str, dict] = {}

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def new_version(self) -> str:
        """Return a unique subdirectory name, relative to the root, for the next commit's files."""
        return f"v{self._n_commits:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Stage a table for the next commit and read it back."""
        path = f"{self.new_version()}-{name}"
        staged_df = write_table(frame, self.path(path))
        self._written[name] = {"path": path, "schema": frame.schema.jsonValue()}
        return staged_df

    def commit(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        *,
        key: object = "",
        **metadata: Any,
    ) -> None:
        """Write ``tables``, then record all staged tables and ``metadata`` in a JSON commit file.

        ``key`` is an idempotency key that lets callers detect work that was already committed.
        """
        run_concurrently(
            self.spark,
            *(partial(self.write, *table) for table in (tables or {}).items()),
        )
        temp_file = StoragePath(self.spark, self.path(f"{self.new_version()}.json"))
        temp_file.write_text(
            json.dumps({**metadata, "key": str(key), "tables": self._written})
        )
        temp_file.move_to(self._commit_file(self._n_commits).path)
        self._n_commits += 1
        self._written = {}

    def has(self, key: object) -> bool:
        """Return whether a commit with the given idempotency key exists."""
        return any(commit["key"] == str(key) for commit in self._newest_first())

    def last(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        return next(self._newest_first(), {})

    def history(self) -> list[dict[str, Any]]:
        """Return the metadata of every commit, oldest first."""
        return [self._facts(commit_id) for commit_id in range(self._n_commits)]

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self._read(name, n_versions=1)

    def appended(self, name: str, key: object = None) -> DataFrame:
        """Read an append-only table across all commits, or only those with the given ``key``."""
        return self._read(name, n_versions=None, key=key)

    def _read(self, name: str, n_versions: int | None, key: object = None) -> DataFrame:
        commits = (
            commit
            for commit in self._newest_first()
            if key is None or commit["key"] == str(key)
        )
        versions = filter(None, (commit["tables"].get(name) for commit in commits))
        parts = list(islice(versions, n_versions))
        if not parts:
            raise FileNotFoundError(
                f"no table {name!r} has been committed in {self.root}"
            )
        reader = self.spark.read.schema(StructType.fromJson(parts[0]["schema"]))
        return reader.parquet(*(self.path(part["path"]) for part in parts))

    def _newest_first(self) -> Iterator[dict[str, Any]]:
        return map(self._facts, reversed(range(self._n_commits)))

    def _commit_file(self, commit_id: int) -> StoragePath:
        return StoragePath(self.spark, self.path(f"commits/{commit_id:010d}.json"))

    def _count_commits(self) -> int:
        """Count commits in O(log n) lookups by exponential search, as commit ids are contiguous."""
        upper_bound = 0
        while self._commit_file(upper_bound).exists():
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, key=lambda n: not self._commit_file(n).exists()
        )
