"""Time-based train/test split that prevents holdout data from leaking into training."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from footfall.functions.clock import WEEK, moment
from footfall.sources.event_table import get_latest_processed_time


def get_default_cutoff(events: DataFrame) -> datetime:
    """Return midnight seven days before the latest processing date."""
    return datetime.combine(get_latest_processed_time(events).date() - WEEK, time.min)


def is_before_cutoff(cutoff: datetime) -> Column:
    """Return whether an event precedes the cutoff, by processing time rather than event time."""
    return col("processed_time") < moment(cutoff)
