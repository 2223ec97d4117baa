"""Query filters for the event table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.sources.event_table import filter_by_event_time

# Columns exposed by the query service: everything the client sent except the payload.
EVENT_VIEW_COLUMNS = (
    "user_id",
    "event_type",
    "source",
    "event_time",
    "session_id",
    "device_info",
    "ip_address",
)


@dataclass(frozen=True)
class EventFilter:
    """Event query criteria. String comparisons are exact and both time bounds are inclusive."""

    user_id: str | None = None
    user_prefix: str | None = None
    event_type: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    has_payload: bool = False

    def apply(self, events: DataFrame) -> DataFrame:
        """Return the matching events. Every predicate can be pushed down to the scan."""
        if self.user_id is not None:
            events = events.filter(col("user_id") == self.user_id)
        if self.user_prefix is not None:
            events = events.filter(col("user_id").startswith(self.user_prefix))
        if self.event_type is not None:
            events = events.filter(col("event_type") == self.event_type)
        if self.has_payload:
            events = events.filter(col("event_data").isNotNull())
        return filter_by_event_time(events, self.start, self.end)


ALL_EVENTS = EventFilter()
