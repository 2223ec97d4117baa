"""An append-only table with exactly-once loads."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from footfall.functions.columns import MICROSECOND_JSON_OPTIONS
from footfall.sources.schemas import TEXT, build_schema
from footfall.sources.storage import Folder
from footfall.sources.tables import create_empty_df


class AppendTable:
    """A table of plain files under `PARTITION=VALUE/load=ID/`, readable by any Spark reader.

    Each load is written to a hidden staging directory, committed with a marker, and only then
    moved into place. Appends are idempotent: retrying a committed load never rewrites its rows,
    so published files are immutable and the table is safe to use as a streaming file source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] = MICROSECOND_JSON_OPTIONS,
    ):
        self.path = path
        self.schema = schema
        self._spark = spark
        self._partition_by = [partition_by] if partition_by else []
        self._format, self._options = file_format, options
        self._folder = Folder(spark, path)
        self._folder.create()
        self._require_own_layout()

    def read(self, load_id: str | int | None = None) -> DataFrame:
        """Read the whole table, or a single load without listing other loads' directories."""
        if load_id is None:
            return self._read_folders([""])
        metadata = self.note(load_id)
        if metadata is None or not self._partition_by:
            return self._read_folders([f"load={load_id}"])
        partitions = (
            metadata["partitions"]
            if "partitions" in metadata
            else self._folder.names_in("")
        )
        return self._read_folders(
            f"{partition}/load={load_id}" for partition in partitions
        )

    def read_before(
        self, load_id: int, partition_values: Iterable[object]
    ) -> DataFrame:
        """Read the rows in the given partitions from loads with an ID below `load_id`."""
        partition_dirs = (
            f"{self._partition_by[0]}={value}" for value in partition_values
        )
        return self._read_folders(partition_dirs, col("load").cast("bigint") < load_id)

    def note(self, load_id: str | int) -> dict | None:
        """Return a load's commit metadata, or None if the load has not been committed."""
        marker = f"_loads/{load_id}"
        return self._folder.read_marker(marker) if self._folder.exists(marker) else None

    def append(
        self, load_id: str | int, df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Append `df` as the given load, or finish publishing it if it is already committed."""
        staging_dir = f"_staging/{load_id}"
        is_new = self.note(load_id) is None
        if is_new:
            writer = (
                df.select(*self.schema.names)
                .write.format(self._format)
                .mode("overwrite")
            )
            writer.options(partitionOverwriteMode="static", **self._options)
            writer.partitionBy(*self._partition_by).save(
                self._folder.claim(staging_dir)
            )
        partitions = self._folder.names_in(staging_dir) if self._partition_by else []
        if is_new:
            self._folder.write_marker(
                f"_loads/{load_id}", {**(metadata or {}), "partitions": partitions}
            )
        for partition in partitions:
            self._folder.move(
                f"{staging_dir}/{partition}", f"{partition}/load={load_id}"
            )
        if not self._partition_by and self._folder.exists(staging_dir):
            self._folder.move(staging_dir, f"load={load_id}")
        self._folder.release(staging_dir)

    def append_except(
        self,
        load_id: str | int,
        df: DataFrame,
        is_invalid: Column,
        quarantine_table: "AppendTable",
    ) -> None:
        """Append to an unpartitioned table, routing `is_invalid` rows to `quarantine_table`.

        Valid and invalid rows are staged in a single pass. Valid rows are moved into place;
        invalid rows are copied, since the quarantine table may be on another file system.
        """
        is_invalid = is_invalid.eqNullSafe(True)
        staging_dir = f"_parts/{load_id}"
        invalid_df = df.filter(is_invalid)
        valid_dir = f"{staging_dir}/unfit=false"
        if self.note(load_id) is None:
            writer = df.select(*self.schema.names, is_invalid.alias("unfit")).write
            writer.options(partitionOverwriteMode="static", **self._options).mode(
                "overwrite"
            )
            writer.format(self._format).partitionBy("unfit").save(
                self._folder.claim(staging_dir)
            )
            invalid_df = self._read_folders([f"{staging_dir}/unfit=true"])
            if self._folder.exists(valid_dir):
                self._folder.write_marker(f"_loads/{load_id}", {"partitions": []})
        if self._folder.exists(valid_dir):
            self._folder.move(valid_dir, f"load={load_id}")
        else:
            self.append(load_id, create_empty_df(self._spark, self.schema))
        quarantine_table.append(load_id, invalid_df)
        self._folder.release(staging_dir)

    def _read_folders(
        self, dir_names: Iterable[str], load_filter: Column | None = None
    ) -> DataFrame:
        paths = [self._folder / name for name in dir_names if self._folder.exists(name)]
        if not paths:
            return create_empty_df(self._spark, self.schema)
        reader = self._spark.read.format(self._format).schema(
            build_schema(self.schema, load=TEXT)
        )
        df = reader.option("basePath", self.path).load(paths)
        return (df if load_filter is None else df.filter(load_filter)).select(
            *self.schema.names
        )

    def _require_own_layout(self) -> None:
        """Validate the partition layout along one branch of the directory tree.

        Spark would silently ignore files stored above the load directories.
        """
        prefix = ""
        for partition_column in (*self._partition_by, "load"):
            names = self._folder.names_in(prefix)
            if not all(name.startswith(f"{partition_column}=") for name in names):
                raise FileExistsError(f"{self.path} holds a table of another layout.")
            if not names:
                return
            prefix = f"{prefix}{names[0]}/"
