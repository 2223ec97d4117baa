"""Utilities for directories and small marker files on the cluster's shared file system."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.arguments import ArgumentError

_log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return `out_dir`, defaulting to a unique path under the shared root."""
    output_dir = out_dir or f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    _log.info("%s: writing to %s", label, output_dir)
    return output_dir


def require_distinct_dirs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Raise if the input and output directories are the same, to avoid overwriting input tables."""
    if Folder(spark, data_dir).address == Folder(spark, out_dir).address:
        raise ArgumentError(
            f"The output folder must differ from the data folder {data_dir}."
        )


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def address(self) -> str:
        """The directory's normalised, fully qualified URI."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a file rather than a directory."""
        return self._files.isFile(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """List a subdirectory, excluding entries Spark treats as hidden. Empty if it is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def create(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(self / target)
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self / source} to {self / target}.")

    def write_marker(self, name: str, metadata: dict | None = None) -> None:
        """Atomically write a small JSON marker file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name))
        try:
            stream.write(json.dumps(metadata or {}).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_marker(self, name: str) -> dict:
        """Read the metadata stored by `write_marker`."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, name: str) -> str:
        """Return a path to write to, taking ownership if it is new so `release` can delete it."""
        if not self.exists(name):
            self._own.add(name)
        return self / name

    def release(self, name: str) -> None:
        """Delete an entry, but only if this instance claimed it before it existed."""
        if name in self._own:
            self._own.remove(name)
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(self / name)
