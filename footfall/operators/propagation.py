"""Iterative propagation of values along graph edges until convergence."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from footfall.functions.columns import alias_columns
from footfall.operators.joins import HotKeys, salted_join
from footfall.session import reusing_generated_code
from footfall.sources.storage import Folder, resolve_output_dir
from footfall.sources.tables import write_table

_log = logging.getLogger(__name__)

STEPS_PER_PASS = 8

# Maximum in-degree of a node after its edges are replaced with two-hop shortcuts.
SHORTCUT_BUDGET = 256


class ConvergenceError(Exception):
    """Raised when an iterative algorithm stops before reaching the requested tolerance."""


class Edges:
    """An edge list of `target`, `source` and optional weights. Values flow from source to target."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._hubs = HotKeys(df, ["source"])

    def propagate(
        self, values: DataFrame, steps: int = STEPS_PER_PASS, **folds: Column
    ) -> DataFrame:
        """Update the values of each `node` for `steps` iterations, in a single query plan.

        Each of `folds` is an aggregate over a target's edges, joined with their sources' values.
        """
        for _ in range(steps):
            source_values = values.withColumnRenamed("node", "source").hint(
                "shuffle_hash"
            )
            messages = self._hubs.join(self.rows, source_values, ["target"])
            values = messages.groupBy(col("target").alias("node")).agg(
                *alias_columns(**folds)
            )
        return values

    def contract(self, node_mapping: DataFrame) -> DataFrame:
        """Contract symmetric edges by replacing each endpoint with its `merged` node."""
        source_mapping = node_mapping.withColumnRenamed("node", "source")
        edges = self.rows.select("source", "target")
        # Reverse the edges after each join so both joins can reuse the hot keys of `source`.
        for _ in range(2):
            mapped = self._hubs.join(edges, source_mapping, ["target"])
            edges = mapped.select(
                *alias_columns(source="target", target="merged")
            ).distinct()
        return edges

    def shortcuts(
        self,
        combine_weights: Callable[[Column, Column], Column],
        aggregate_paths: Callable[[str], Column],
    ) -> DataFrame:
        """Return edges that converge to the same values in fewer steps.

        A target's incoming edges are replaced with two-hop edges if it stays within
        `SHORTCUT_BUDGET`. Weights are merged by `combine_weights` along a path and by
        `aggregate_paths` across parallel paths. Each application halves long chains and tight
        cycles, which make plain propagation slow, and leaves well-connected nodes unchanged.
        """
        in_degrees = self.rows.groupBy(col("target").alias("source")).count()
        sparse_flags = (
            self._hubs.join(self.rows, in_degrees, ["target"], "left")
            .groupBy("target")
            .agg((zeroifnull(F.sum("count")) <= SHORTCUT_BUDGET).alias("sparse"))
        )
        flagged_edges = salted_join(self.rows, sparse_flags, ["target"], ["source"])
        upstream_edges = self.rows.select(
            *alias_columns(source="target", origin="source", onward="weight")
        )
        two_hop_edges = (
            self._hubs.join(flagged_edges.filter("sparse"), upstream_edges, ["target"])
            .select(
                "target",
                *alias_columns(
                    source="origin",
                    weight=combine_weights(col("weight"), col("onward")),
                ),
            )
            .groupBy("target", "source")
            .agg(aggregate_paths("weight").alias("weight"))
        )
        return (
            flagged_edges.filter(~col("sparse"))
            .drop("sparse")
            .unionByName(two_hop_edges)
        )


class IterationStateStore:
    """Persists the state of an iterative algorithm between passes, as tables in shared storage.

    The tables truncate lineage and survive executor loss. Unlike a checkpoint, they also give the
    planner accurate size statistics; its estimates would otherwise compound from pass to pass.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, resolve_output_dir(spark, None, label))
        self._versions: dict[str, int] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the next version of a table and delete the previous version."""
        version = self._versions[name] = self._versions.get(name, 0) + 1
        with reusing_generated_code(df.sparkSession):
            saved = write_table(df, self._folder.claim(f"{name}-{version}"))
        self._folder.release(f"{name}-{version - 1}")
        _log.info("saved version %d of %s", version, name)
        return saved
