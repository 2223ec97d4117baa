"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, xxhash64

from footfall.functions.columns import alias_columns, record
from footfall.operators.joins import salted_join
from footfall.operators.propagation import Edges, IterationStateStore

_MAX_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `source`-`target` edges with its `component`.

    Each node picks the nearby node with the lowest hash as its representative, and nodes with the
    same representative are contracted into one. Hashes are random, so even a long chain shrinks by
    a constant factor per iteration.
    """
    state_store = IterationStateStore(edges.sparkSession, "components")
    level_mappings: list[DataFrame] = []
    for level in count():
        edges = state_store.save("edges", _symmetrize_edges(edges))
        if level_mappings and edges.isEmpty():
            break
        graph = Edges(edges)
        priority = record(hash=xxhash64(lit(level), "source"), node="source")
        neighbor_minima = edges.groupBy(col("target").alias("node")).agg(
            F.min(priority).alias("lot")
        )
        representatives = graph.propagate(
            neighbor_minima, _MAX_HOPS - 1, lot=F.min("lot")
        )
        mapping = state_store.save(
            f"level-{level}",
            representatives.select("node", *alias_columns(component="lot.node")),
        )
        level_mappings.append(mapping)
        edges = graph.contract(mapping.withColumnRenamed("component", "merged"))
    labels = level_mappings.pop()
    for mapping in reversed(level_mappings):
        parent_labels = labels.select(
            *alias_columns(component="node", final="component")
        )
        labels = salted_join(
            mapping, parent_labels, ["component"], ["node"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct non-loop edge in both directions, plus a self-loop for each endpoint."""
    endpoints = ("source", "target")
    edge_structs = array(
        *(record(source=src, target=dst) for src in endpoints for dst in endpoints)
    )
    return (
        edges.filter(col("source") != col("target"))
        .select(inline(edge_structs))
        .distinct()
    )
