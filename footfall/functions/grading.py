"""Classification rules for event type popularity, user activity and trends."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from footfall.functions.columns import ColumnOrName, to_column, percent

SCORE_PER_DISTINCT_TYPE = 10


@dataclass(frozen=True)
class GradingThresholds:
    """Grading thresholds. Each level's threshold is an inclusive lower bound."""

    hot: int = 100
    trending: int = 50
    very_high: int = 1000
    high: int = 500
    medium: int = 100
    trend_pct: int = 20

    def hot_level(self, event_count: ColumnOrName) -> Column:
        """Classify an event type as HOT, TRENDING or NORMAL by its event count."""
        event_count = to_column(event_count)
        return (
            when(event_count >= self.hot, "HOT")
            .when(event_count >= self.trending, "TRENDING")
            .otherwise("NORMAL")
        )

    def activity_level(self, score: ColumnOrName) -> Column:
        """Classify a user as VERY_HIGH, HIGH, MEDIUM or LOW by event count or activity score."""
        score = to_column(score)
        return (
            when(score >= self.very_high, "VERY_HIGH")
            .when(score >= self.high, "HIGH")
            .when(score >= self.medium, "MEDIUM")
            .otherwise("LOW")
        )

    def is_trend(self, current: ColumnOrName, previous: ColumnOrName) -> Column:
        """Check whether the absolute `growth_pct` exceeds `trend_pct`, using integer arithmetic."""
        current = to_column(current)
        previous = to_column(previous)
        return when(previous == 0, lit(100 > self.trend_pct)).otherwise(
            100 * F.abs(current - previous) > self.trend_pct * previous
        )


DEFAULT_GRADING_THRESHOLDS = GradingThresholds()


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from `previous` to `current`, or 100 if `previous` is 0."""
    return coalesce(
        percent(to_column(current) - to_column(previous), previous), lit(100.0)
    )


def activity_score(event_count: ColumnOrName, distinct_types: ColumnOrName) -> Column:
    """Score a user's activity by event count and number of distinct event types."""
    return (
        to_column(event_count) + SCORE_PER_DISTINCT_TYPE * to_column(distinct_types)
    ).cast("double")
