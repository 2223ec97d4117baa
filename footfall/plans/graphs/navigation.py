"""PageRank and click depth on the graph of observed referrer-to-page transitions."""

from itertools import count
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from footfall.arguments import require_fraction
from footfall.catalog import job
from footfall.functions.columns import alias_columns, record
from footfall.functions.text import is_event_type
from footfall.operators.joins import salted_join, union_by_name
from footfall.operators.payload import with_payload_fields
from footfall.operators.propagation import Edges, ConvergenceError, IterationStateStore
from footfall.operators.ranking import top_n
from footfall.sources.event_table import read_events

_MAX_PAGERANK_ITERATIONS = 100

# Most sites are traversed within this many iterations. Only deeper ones incur the cost of
# shortcut edges.
_SIMPLE_DEPTH_ITERATIONS = 2


@job
def page_importance(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank for every page and referrer, weighting edges by transition count."""
    return page_ranks(read_events(spark, data_dir), damping, tolerance)


@job
def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's shortest-path distance from the most viewed page, and its predecessor."""
    return click_depths(read_events(spark, data_dir))


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count the `views` of each page (`target`) per referrer (`source`), which may be null."""
    views = with_payload_fields(
        events.filter(is_event_type("PAGE_VIEW")), "page", "referrer"
    )
    return (
        views.dropna(subset="page")
        .groupBy(*alias_columns(target="page", source="referrer"))
        .agg(F.count("*").alias("views"))
    )


def page_ranks(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank, with each `importance` within relative `tolerance` of its exact value.

    Teleportation is uniform, so ranks are proportional to the solution of
    score = 1 + sum(damped incoming scores). If no node's residual exceeds e, no score has a
    relative error above e, so the stopping criterion guarantees the accuracy.
    """
    require_fraction(damping=damping, tolerance=tolerance)
    state_store = IterationStateStore(events.sparkSession, "page-ranks")
    transitions = state_store.save("moves", count_page_transitions(events))
    endpoints = array(
        record(node="target", views="views"), record(node="source", views=lit(0))
    )
    nodes = (
        transitions.select(inline(endpoints))
        .dropna()
        .groupBy("node")
        .agg(F.sum("views").alias("views"))
    )
    edges = Edges(
        state_store.save("links", _build_pagerank_edges(transitions, nodes, damping))
    )
    is_self_loop = col("source") == col("target")
    new_score = 1 + F.sum(col("weight") * col("score"))
    scores = nodes.select("node", lit(1.0).alias("score"))
    for _ in range(_MAX_PAGERANK_ITERATIONS):
        propagated = edges.propagate(
            scores, score=new_score, before=F.sum(when(is_self_loop, col("score")))
        )
        propagated = state_store.save("scores", propagated)
        delta = col("score") - col("before")
        mean_delta, min_delta, max_delta = (
            propagated.agg(avg(delta), F.min(delta), F.max(delta)).fillna(0).first()
        )
        # The slowest-decaying error is an underestimate common to all scores. Rescaling removes it.
        scale = 1 / (1 - mean_delta)
        scores = propagated.select(
            "node", (1 + scale * (col("score") - 1)).alias("score")
        )
        residual = scale * max(max_delta - mean_delta, mean_delta - min_delta)
        if 2 * residual <= tolerance * (1 - residual):
            importance = col("score") / scores.agg(F.sum("score")).first()[0]
            output_columns = alias_columns(
                page="node", view_count="views", importance=importance
            )
            return nodes.join(scores, "node").select(*output_columns)
    raise ConvergenceError(f"PageRank has not come within {tolerance} of its limit.")


def click_depths(events: DataFrame) -> DataFrame:
    """Return each viewed page's `depth` and `via_page`; both are null for unreachable pages."""
    state_store = IterationStateStore(events.sparkSession, "click-depths")
    transitions = state_store.save("moves", count_page_transitions(events))
    pages = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("views").alias("views")
    )
    self_loops = pages.select(
        *alias_columns(target="node", source="node", weight=lit(0))
    )
    click_edges = _filter_inter_page_transitions(transitions).select(
        "target", "source", lit(1).alias("weight")
    )
    direct_edges = edges = Edges(
        state_store.save("links", self_loops.unionByName(click_edges))
    )
    depths = top_n(pages, ["views", "node"], 1).select("node", lit(0).alias("depth"))
    distance = col("depth") + col("weight")
    prev_depth = F.min(when(col("source") == col("target"), col("depth")))
    for iteration in count(1):
        propagated = state_store.save(
            "depths", edges.propagate(depths, depth=F.min(distance), before=prev_depth)
        )
        depths = propagated.select("node", "depth")
        if propagated.filter(~col("depth").eqNullSafe(col("before"))).isEmpty():
            break
        if iteration >= _SIMPLE_DEPTH_ITERATIONS:
            edges = Edges(state_store.save("shortcuts", edges.shortcuts(add, F.min)))
    predecessor = F.min(when(col("weight") == 1, struct("depth", "source")))
    via_page = when(F.min(distance) > 0, predecessor["source"])
    reachable = direct_edges.propagate(
        depths, 1, depth=F.min(distance), via_page=via_page
    )
    return pages.join(reachable, "node", "left").select(
        col("node").alias("page"), "depth", "via_page"
    )


def _filter_inter_page_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.filter(col("source") != col("target"))


def _build_pagerank_edges(
    transitions: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build edges weighted by damped transition probability.

    Zero-weight self-loops keep every node in the result.
    """
    edges = _filter_inter_page_transitions(transitions)
    totals = edges.groupBy("source").agg(F.sum("views").alias("total"))
    weighted_edges = salted_join(edges, totals, ["source"], ["target"]).select(
        "target", "source", (damping * col("views") / col("total")).alias("weight")
    )
    return union_by_name(
        weighted_edges,
        nodes.select(*alias_columns(target="node", source="node", weight=lit(0.0))),
    )
