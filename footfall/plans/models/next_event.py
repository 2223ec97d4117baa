"""Predict a session's next event type from the previous two."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    isnotnull,
    size,
    struct,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.functions.text import normalize_event_type
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import lookup_join, union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import EVENT_TIME_ORDER, count_by
from footfall.plans.behaviour.sessions import filter_session_events
from footfall.plans.models.holdout import get_default_cutoff, is_before_cutoff
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table

# Preceding event types, most recent first. A context of order n (0 to 2) uses the first n.
_CONTEXT_COLUMNS = ("previous_type", "second_previous_type")

# Pseudo-count given to the first-order distribution when smoothing second-order counts.
_LOWER_ORDER_WEIGHT = 50


@job
def next_event_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the type of each event at or after the cutoff, except the first in its session.

    The model is trained on events before the cutoff and saved as `next_event_model`, unless
    `model_path` points to a previously saved model.
    """
    events = read_events(spark, data_dir)
    cut = cut or get_default_cutoff(events)
    if model_path:
        model = spark.read.parquet(model_path)
    else:
        path = f"{resolve_output_dir(spark, out_dir, 'next-event')}/next_event_model"
        model = write_table(
            fit_transition_model(events.filter(is_before_cutoff(cut))), path
        )
    return predict_next(events, ~is_before_cutoff(cut), model)


def fit_transition_model(history: DataFrame) -> DataFrame:
    """Fit an interpolated Markov model that gives the most likely `next_type` for each `context`.

    Second-order transition counts are smoothed with the corresponding first-order distribution.
    """
    contexts = explode(array(_build_context(1), _build_context(2)))
    transitions = _build_sequences(history).withColumn("context", contexts)
    observations = union_by_name(
        transitions.filter(isnotnull(element_at("context", -1))),
        history.select(
            _build_context(0).alias("context"),
            normalize_event_type().alias("actual_type"),
        ),
    )
    counts = materialise(count_by(observations, "context", "actual_type"))
    probability = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("context")
    )
    lower_order = materialise(
        counts.filter(size("context") < 2).withColumn("weight", probability)
    )
    second_order = counts.filter(size("context") == 2).withColumn(
        "shorter", F.slice("context", 1, 1)
    )

    # Among types unseen after a second-order context, only the first-order prediction can rank first.
    backoff_predictions = _select_most_likely_type(lower_order).select(
        *alias_columns(shorter="context", actual_type="next_type")
    )
    seen_contexts = second_order.select("context", "shorter").distinct()
    candidates = union_by_name(
        second_order,
        lookup_join(seen_contexts, backoff_predictions, ["shorter"], ["context"]),
    )
    lower_order_probs = lower_order.select(
        col("context").alias("shorter"), "actual_type", "weight"
    )
    weighted_candidates = lookup_join(
        candidates, lower_order_probs, ["shorter", "actual_type"], ["context"]
    )
    smoothed_count = zeroifnull("event_count") + _LOWER_ORDER_WEIGHT * col("weight")
    return _select_most_likely_type(
        union_by_name(
            lower_order, weighted_candidates.withColumn("weight", smoothed_count)
        )
    )


def predict_next(events: DataFrame, is_target: Column, model: DataFrame) -> DataFrame:
    """Predict the type of each target event that has a predecessor, using its longest known context."""
    session_events = bloom_prefilter(
        events, materialise(events.filter(is_target).select("session_id").distinct())
    )
    output_columns = ["id", "session_id", "previous_type", "actual_type"]
    transitions = (
        _build_sequences(session_events)
        .filter(is_target)
        .dropna(subset="previous_type")
    )
    targets = materialise(transitions.select(*output_columns, *_CONTEXT_COLUMNS[1:]))
    for order in (2, 1):
        predictions = model.select("context", col("next_type").alias(f"after_{order}"))
        targets = lookup_join(
            targets.withColumn("context", _build_context(order)),
            predictions,
            ["context"],
            ["id"],
            "left",
        )
    most_frequent_type = (
        model.filter(size("context") == 0).agg(F.max("next_type")).scalar()
    )
    return targets.select(
        *output_columns,
        coalesce("after_2", "after_1", most_frequent_type).alias("predicted_type"),
    )


def _select_most_likely_type(candidates: DataFrame) -> DataFrame:
    top_type = F.max(struct("weight", "actual_type"))["actual_type"]
    return candidates.groupBy("context").agg(
        *alias_columns(next_type=top_type, sightings=F.sum("event_count"))
    )


def _build_sequences(events: DataFrame) -> DataFrame:
    columns = [
        "session_id",
        *EVENT_TIME_ORDER,
        "processed_time",
        normalize_event_type().alias("actual_type"),
    ]
    session_events = materialise(filter_session_events(events).select(*columns))
    return SlicedWindow(session_events, ["session_id"], EVENT_TIME_ORDER).preceding(
        "actual_type", *_CONTEXT_COLUMNS
    )


def _build_context(order: int) -> Column:
    return array(*_CONTEXT_COLUMNS[:order]).cast("array<string>")
