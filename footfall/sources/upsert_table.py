"""A keyed Parquet table that supports incremental upserts from a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from footfall.sources.schemas import BOOLEAN, TEXT, build_schema
from footfall.sources.storage import Folder
from footfall.sources.tables import SMALL_PAGES, create_empty_df

FOLD_EVERY = 8

# Filters on key columns only, so all versions of a key are kept or dropped together.
KeyFilter = Callable[[DataFrame], DataFrame]


class UpsertTable:
    """A merge-on-read table with one delta directory per batch; reads take the latest row per key.

    A directory is visible only once its commit marker exists, so batches are atomic and replays
    are idempotent. Every 8th batch is compacted with the previous seven, every 64th with the
    previous 63, and so on: readers open few directories, and write amplification is
    logarithmic. Files are sorted by key, so Parquet statistics can prune reads that filter on
    the first key column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema = schema
        self.keys = list(keys)
        self._spark = spark
        self._values = [name for name in schema.names if name not in keys]
        self._folder = Folder(spark, path)

    def read(
        self, where: Column | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table.

        `where` is a predicate on key columns. Like `only`, it is applied before versions are
        merged, so only matching rows are shuffled.
        """
        return self._rows(self._commits(), where, only)

    def before(
        self, batch_id: int, where: Column | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Like `read`, but return the snapshot before `batch_id`, even if the batch is a replay."""
        prior_commits = [
            commit for commit in self._commits() if commit.stop <= batch_id
        ]
        return self._rows(prior_commits, where, only)

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed`.

        Keys in `df` must be unique and must not appear in `removed`.
        """
        changes = df.select(*self.schema.names, lit(False).alias("_removed"))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(batch_id, changes)

    def swap(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences."""

        def to_key_value_structs(df: DataFrame, value_alias: str) -> DataFrame:
            key = struct(*self.keys)
            value = struct(*self._values)
            return df.select(key.alias("_key"), value.alias(value_alias))

        joined_df = to_key_value_structs(new_df, "_new").join(
            to_key_value_structs(old_df, "_old"), "_key", "full"
        )
        changed_df = joined_df.filter(~col("_new").eqNullSafe(col("_old")))
        is_removed = col("_new").isNull().alias("_removed")
        self._commit(batch_id, changed_df.select("_key.*", "_new.*", is_removed))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Atomically overwrite the entire table with `df`."""
        changes = df.select(*self.schema.names, lit(False).alias("_removed"))
        if batch_id >= self.next_batch_id():
            self._write(range(batch_id + 1), changes)

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max((commit.stop for commit in self._commits()), default=0)

    def _commit(self, batch_id: int, changes: DataFrame) -> None:
        active_commits = _get_active_commits(self._commits())
        if active_commits and batch_id < active_commits[0].stop:
            return
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        commits_to_compact = [
            commit
            for commit in active_commits
            if commit.start > batch_id - compaction_span
        ]
        if commits_to_compact:
            batch_changes = changes.withColumn(
                "batches", lit(_format_commit_label(range(batch_id, batch_id + 1)))
            )
            changes = self._newest(
                self._scan(commits_to_compact).unionByName(batch_changes)
            )
            if commits_to_compact == active_commits:
                changes = changes.filter(~col("_removed"))
            changes = changes.repartitionByRange(*self.keys)
        self._write(
            range(
                commits_to_compact[-1].start if commits_to_compact else batch_id,
                batch_id + 1,
            ),
            changes,
        )

    def _write(self, commit: range, changes: DataFrame) -> None:
        prior_commits = self._commits()
        data_dir = f"batches={_format_commit_label(commit)}"
        marker = f"_commits/{_format_commit_label(commit)}"
        sorted_df = changes.to(
            build_schema(self.schema, _removed=BOOLEAN)
        ).sortWithinPartitions(*self.keys)
        sorted_df.write.mode("overwrite").options(**SMALL_PAGES).parquet(
            self._folder.claim(data_dir)
        )
        self._folder.claim(marker)
        self._folder.write_marker(marker)
        # Retain commits superseded by this batch: its replay or in-flight readers may need them.
        for stale_commit in set(prior_commits) - set(
            _get_active_commits(prior_commits)
        ):
            self._folder.release(f"_commits/{_format_commit_label(stale_commit)}")
            self._folder.release(f"batches={_format_commit_label(stale_commit)}")

    def _commits(self) -> list[range]:
        bounds = (name.split("-") for name in self._folder.names_in("_commits"))
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _rows(
        self, commits: list[range], where: Column | None, only: KeyFilter | None
    ) -> DataFrame:
        active_commits = _get_active_commits(commits)
        if not active_commits:
            return create_empty_df(self._spark, self.schema)
        df = self._scan(active_commits)
        if where is not None:
            df = df.filter(where)
        if only is not None:
            df = only(df)
        if len(active_commits) > 1:
            df = self._newest(df)
        return df.filter(~col("_removed")).select(*self.schema.names)

    def _scan(self, commits: list[range]) -> DataFrame:
        reader = self._spark.read.schema(
            build_schema(self.schema, _removed=BOOLEAN, batches=TEXT)
        )
        paths = (
            self._folder / f"batches={_format_commit_label(commit)}"
            for commit in commits
        )
        return reader.option("basePath", self._folder.path).parquet(*paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key, using one aggregate per column to allow column pruning."""
        last_batch_id = substring_index("batches", "-", -1).cast("bigint")
        latest_values = (
            max_by(name, "_version").alias(name) for name in (*self._values, "_removed")
        )
        return (
            versions.withColumn("_version", last_batch_id)
            .groupBy(*self.keys)
            .agg(*latest_values)
        )


def _format_commit_label(commit: range) -> str:
    return f"{commit.start:010d}-{commit.stop - 1:010d}"


def _get_active_commits(commits: list[range]) -> list[range]:
    """Return the commits not superseded by a later commit, newest first."""
    active_commits: list[range] = []
    for commit in sorted(commits, key=lambda commit: commit.stop, reverse=True):
        if not active_commits or commit.stop <= active_commits[-1].start:
            active_commits.append(commit)
    return active_commits
