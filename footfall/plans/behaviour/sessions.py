"""Analytics for client-reported sessions. Rows with a null or empty session id are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import elapsed
from footfall.functions.columns import alias_columns, percent, record
from footfall.functions.text import normalize_event_type, is_non_empty, is_event_type
from footfall.operators.joins import HotKeys, union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import EVENT_TIME_ORDER, top_n
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise

PURCHASE_STEPS = ("PRODUCT_VIEW", "ADD_TO_CART", "CHECKOUT", "PURCHASE")


@job
def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session: duration, counts, first and last event, and any purchase."""
    return summarise_sessions(read_events(spark, data_dir))


@job
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per source at each funnel step: product view, cart, checkout and purchase."""
    return compute_funnel(read_events(spark, data_dir), PURCHASE_STEPS)


@job
def top_session_paths(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Rank the most common sequences of three consecutive event types within sessions."""
    return find_common_paths(read_events(spark, data_dir), size)


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-empty session id."""
    return events.filter(is_non_empty("session_id"))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one summary row per session.

    Uses only aggregations, so a session's raw rows are never shuffled to a single task. Grouping
    sets count each session's events by type and by user in one pass. A second aggregation
    combines these partial results, avoiding both a distinct count and a join.
    """
    by_type = ["session_id", "event_type"]
    by_user = ["session_id", "user_id"]
    sort_key = struct(*EVENT_TIME_ORDER)
    aggregations = alias_columns(
        events=F.count("*"), first=F.min(sort_key), last=F.max(sort_key)
    )
    partial_aggregates = (
        filter_session_events(events)
        .groupingSets([by_type, by_user], *by_type, "user_id")
        .agg((grouping("user_id") == 0).alias("of_user"), *aggregations)
    )
    is_type_row = ~col("of_user")
    is_user_row = col("of_user")
    started_at = F.min("first.event_time")
    ended_at = F.max("last.event_time")
    return partial_aggregates.groupBy("session_id").agg(
        *alias_columns(
            started_at=started_at,
            ended_at=ended_at,
            duration_us=elapsed(started_at, ended_at),
            event_count=F.sum(when(is_type_row, col("events"))),
            user_count=F.count("user_id"),
            distinct_types=count_if(is_type_row),
            first_type=min_by("event_type", when(is_type_row, col("first"))),
            last_type=max_by("event_type", when(is_type_row, col("last"))),
            last_user=max_by("user_id", when(is_user_row, col("last"))),
            purchased=bool_or(is_event_type("PURCHASE")),
        )
    )


def compute_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count, per source and funnel step, the sessions that completed all steps up to it in order.

    A session reaches a step at its earliest matching event after reaching the previous step.
    Each step therefore joins only its own events to one row per session.
    """
    session_keys = ["source", "session_id"]
    funnel_events = filter_session_events(events).filter(is_event_type(*steps))
    step_events = materialise(
        funnel_events.select(
            *session_keys, "event_type", struct(*EVENT_TIME_ORDER).alias("at")
        )
    )
    hot_sessions = HotKeys(step_events, session_keys)
    reached, step_results = None, []
    for step_no, step in enumerate(steps, start=1):
        candidates = step_events.filter(is_event_type(step))
        if reached is not None:
            candidates = hot_sessions.join(candidates, reached, ["at"])
            candidates = candidates.filter(col("at") > col("reached_at"))
        reached = candidates.groupBy(*session_keys).agg(F.min("at").alias("reached_at"))
        step_results.append(reached.select("source", lit(step_no).alias("step_no")))
    counts = [
        count_if(col("step_no") == step_no) for step_no in range(1, len(steps) + 1)
    ]
    step_metrics = (
        record(
            step_no=lit(step_no),
            step_type=lit(step),
            session_count=count,
            conversion_pct=percent(count, prev_count),
        )
        for step_no, (step, count, prev_count) in enumerate(
            zip(steps, counts, [lit(0), *counts]), 1
        )
    )
    by_source = union_by_name(
        filter_session_events(events).select("source"), *step_results
    ).groupBy("source")
    return by_source.agg(array(*step_metrics).alias("lines")).select(
        "source", inline("lines")
    )


def find_common_paths(events: DataFrame, size: int) -> DataFrame:
    """Return the top paths by `occurrences`, each with its distinct session count."""
    path_columns = ["first_type", "second_type", "third_type"]
    session_events = filter_session_events(events).select(
        "session_id",
        *EVENT_TIME_ORDER,
        *alias_columns(third_type=normalize_event_type())
    )
    counts = (
        SlicedWindow(materialise(session_events), ["session_id"], EVENT_TIME_ORDER)
        .preceding("third_type", "second_type", "first_type")
        .dropna(subset="first_type")
        .groupBy(*path_columns)
        .agg(
            *alias_columns(
                occurrences=F.count("*"), session_count=count_distinct("session_id")
            )
        )
    )
    return top_n(counts, ["occurrences", *path_columns], size)
