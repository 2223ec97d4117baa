"""Estimate each user's probability of purchasing within a week."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    when,
)

from footfall.arguments import require_positive
from footfall.catalog import job
from footfall.functions.clock import WEEK, date_literal, date_of
from footfall.functions.columns import alias_columns, record
from footfall.functions.text import is_event_type
from footfall.plans.models.holdout import get_default_cutoff
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_report

SIGNAL_TYPES = (
    "PAGE_VIEW",
    "SEARCH",
    "PRODUCT_VIEW",
    "ADD_TO_CART",
    "CHECKOUT",
    "PURCHASE",
)
FEATURES = (
    "recent_events",
    "recent_days",
    "days_since_last",
    "days_since_first",
    *(f"recent_{event_type.lower()}" for event_type in SIGNAL_TYPES),
    *(f"{event_type.lower()}_share" for event_type in SIGNAL_TYPES),
)

_DECAY_DAYS = 14
_SHARE_PRIOR_EVENTS = 5
_REGULARISATION = 0.01

# Floating-point sums depend on summation order. Rounding keeps the scores reproducible.
_WEIGHT_DIGITS = 6
_SCORE_DIGITS = 9


@job
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime | None = None,
    model_path: str | None = None,
    training_weeks: int = 3,
) -> DataFrame:
    """Return each user's purchase probability and actual outcome for the week from the cutoff.

    The model is trained on events before the cutoff and saved as `propensity_model`, unless
    `model_path` points to a previously saved model. Training examples are snapshots of all users at
    the start of each of the last `training_weeks`, with features built from all prior history.
    """
    require_positive(training_weeks=training_weeks)
    events = read_events(spark, data_dir)
    cut = cut or get_default_cutoff(events)
    weeks_back = range(1 if model_path else training_weeks + 1)
    features = materialise(build_user_features(events, cut, weeks_back))
    if model_path:
        model = PropensityModel.load(spark, model_path)
    else:
        model = PropensityModel.fit(features.filter(col("weeks_back") > 0))
        model.save(
            spark,
            f"{resolve_output_dir(spark, out_dir, 'propensity')}/propensity_model",
        )
    return features.filter(col("weeks_back") == 0).select(
        "user_id", "history_events", "purchased", model.score().alias("score")
    )


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression on the features from `build_user_features`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "PropensityModel":
        """Fit on labelled examples, falling back to a smoothed base rate if all labels are equal."""
        num_examples, num_positives = examples.agg(
            count("*"), count_if("purchased")
        ).first()
        if num_positives in (0, num_examples):
            return cls(
                math.log((num_positives + 1) / (num_examples - num_positives + 1)),
                dict.fromkeys(FEATURES, 0.0),
            )
        features = array_to_vector(array(*FEATURES))
        label = col("purchased").cast("double")
        estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-5)
        model = estimator.fit(
            examples.select(*alias_columns(features=features, label=label))
        )
        weights = (
            round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients
        )
        return cls(round(model.intercept, _WEIGHT_DIGITS), dict(zip(FEATURES, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        """Load a model written by `save`."""
        return cls(**spark.read.json(path).first().asDict(recursive=True))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON."""
        weights = record(**{name: lit(weight) for name, weight in self.weights.items()})
        write_report(
            spark.range(1).select(
                *alias_columns(intercept=lit(self.intercept), weights=weights)
            ),
            path,
        )

    def score(self) -> Column:
        """Return the purchase probability as an expression over the feature columns."""
        log_odds = self.intercept + sum(
            col(name) * self.weights[name] for name in FEATURES
        )
        return F.round(1 / (1 + exp(-log_odds)), _SCORE_DIGITS)


def build_user_features(
    events: DataFrame, cut: datetime, weeks_back: Sequence[int]
) -> DataFrame:
    """Build point-in-time user features and a next-week `purchased` label for each of `weeks_back`.

    Events are pre-aggregated by user and day, so only the daily counts are exploded per week.
    Exponential time decay keeps the features comparable across histories of different lengths.
    """
    type_counts = {
        event_type.lower(): count_if(is_event_type(event_type))
        for event_type in SIGNAL_TYPES
    }
    daily_counts = events.groupBy(
        "user_id", date_of("processed_time").alias("day")
    ).agg(*alias_columns(events=count("*"), **type_counts))
    age_days = date_diff(date_literal(cut.date()), "day") - WEEK.days * col(
        "weeks_back"
    )
    history_age_days = when(age_days > 0, age_days)

    def history_sum(column: str) -> Column:
        return F.sum(when(age_days > 0, col(column)))

    def log_decayed_sum(value: Column) -> Column:
        return log1p(F.sum(value * exp(-history_age_days / _DECAY_DAYS)))

    features = alias_columns(
        recent_events=log_decayed_sum(col("events")),
        recent_days=log_decayed_sum(lit(1)),
        days_since_last=log(F.min(history_age_days)),
        days_since_first=log(least(F.max(history_age_days), lit(_DECAY_DAYS))),
        **{
            f"recent_{event_type}": log_decayed_sum(col(event_type))
            for event_type in type_counts
        },
        **{
            f"{event_type}_share": history_sum(event_type)
            / (history_sum("events") + _SHARE_PRIOR_EVENTS)
            for event_type in type_counts
        },
    )
    purchased = bool_or(age_days.between(1 - WEEK.days, 0) & (col("purchase") > 0))
    return (
        daily_counts.withColumn("weeks_back", explode(lit(list(weeks_back))))
        .groupBy("user_id", "weeks_back")
        .agg(
            *alias_columns(history_events=history_sum("events"), purchased=purchased),
            *features,
        )
        .dropna(subset="history_events")
    )
