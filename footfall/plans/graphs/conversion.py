"""Per-page probability that a session ends in a purchase."""

from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
    substr,
    zeroifnull,
)

from footfall.arguments import require_fraction
from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_event_type
from footfall.operators.joins import salted_join, union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.payload import filter_by_payload_fields
from footfall.operators.propagation import Edges, ConvergenceError, IterationStateStore
from footfall.operators.ranking import EVENT_TIME_ORDER
from footfall.plans.behaviour.sessions import filter_session_events
from footfall.sources.event_table import read_events

# Markov states: the purchase state and one per page, prefixed to avoid colliding with it.
_PURCHASE_STATE = "purchase"
_PAGE_PREFIX = "page "

# Most sessions end within this many iterations. Only longer paths incur the cost of shortcut edges.
_SIMPLE_ITERATIONS = 5
_MAX_ITERATIONS = 1000


@job
def page_conversion_probability(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each page's purchase probability from the observed page transitions."""
    return compute_conversion_probabilities(read_events(spark, data_dir), tolerance)


def compute_conversion_probabilities(
    events: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compute each viewed page's conversion `probability` in a Markov chain, within `tolerance`.

    After k steps, `won` is the probability of having purchased and `undecided` that of still
    browsing. The exact value lies between `won` and `won + undecided`, so the stopping criterion
    guarantees the error bound.
    """
    require_fraction(tolerance=tolerance)
    state_store = IterationStateStore(events.sparkSession, "conversion")
    transitions = state_store.save(
        "outcomes",
        _count_transitions(state_store.save("steps", _extract_session_states(events))),
    )
    states = transitions.groupBy("target").agg(F.sum("views").alias("view_count"))
    edges = Edges(
        state_store.save("links", _compute_transition_probabilities(transitions))
    )
    is_purchase = (col("target") == _PURCHASE_STATE).cast("double")
    probabilities = states.select(
        *alias_columns(node="target", won=is_purchase, undecided=1 - is_purchase)
    )
    aggregations = {
        name: F.sum(col("weight") * col(name)) for name in ("won", "undecided")
    }
    for iteration in range(1, _MAX_ITERATIONS + 1):
        probabilities = state_store.save(
            "chances", edges.propagate(probabilities, **aggregations)
        )
        if probabilities.filter(col("undecided") > tolerance).isEmpty():
            break
        if iteration >= _SIMPLE_ITERATIONS:
            edges = Edges(state_store.save("links", edges.shortcuts(mul, F.sum)))
    else:
        raise ConvergenceError(
            f"The conversion chances have not come within {tolerance}."
        )
    conditional_probability = least(
        zeroifnull(col("won") / (1 - col("undecided"))), lit(1.0)
    )
    page = substr("target", lit(len(_PAGE_PREFIX) + 1))
    return (
        states.filter(col("target") != _PURCHASE_STATE)
        .join(probabilities.withColumnRenamed("node", "target"), "target", "left")
        .select(
            page.alias("page"),
            "view_count",
            conditional_probability.alias("probability"),
        )
    )


def _extract_session_states(events: DataFrame) -> DataFrame:
    """Return the page views and purchases within sessions, each with its Markov `state`."""
    session_events = filter_session_events(events)
    views = filter_by_payload_fields(
        session_events.filter(is_event_type("PAGE_VIEW")), "page"
    )
    state = coalesce(concat(lit(_PAGE_PREFIX), "page"), lit(_PURCHASE_STATE))
    steps = union_by_name(views, session_events.filter(is_event_type("PURCHASE")))
    return steps.select("session_id", *EVENT_TIME_ORDER, state.alias("state"))


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions from each state (`target`) to the next (`source`; null for an exit)."""
    descending_window = SlicedWindow(
        steps, ["session_id"], EVENT_TIME_ORDER, descending=True
    )
    transitions = descending_window.preceding("state", "source").withColumnRenamed(
        "state", "target"
    )
    return transitions.groupBy("target", "source").agg(count("*").alias("views"))


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probability of each transition, treating a purchase as an absorbing state.

    Page reloads (self-loops) are dropped because they only delay the next transition.
    """
    is_purchase = col("target") == _PURCHASE_STATE
    outgoing = transitions.filter(
        ~is_purchase & ~col("source").eqNullSafe(col("target"))
    )
    totals = outgoing.groupBy("target").agg(F.sum("views").alias("total"))
    weighted_edges = salted_join(
        outgoing.dropna(subset="source"), totals, ["target"], ["source"]
    ).select("target", "source", (col("views") / col("total")).alias("weight"))
    absorbing_edges = transitions.filter(is_purchase).select(
        "target", *alias_columns(source="target", weight=lit(1.0))
    )
    return weighted_edges.unionByName(absorbing_edges.distinct())
