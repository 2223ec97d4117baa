"""Collector rules for topic routing, critical events and client address resolution."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substring_index,
    try_element_at,
    when,
)

from footfall.functions.columns import ColumnOrName, to_column
from footfall.functions.text import normalize_event_type, is_non_empty, trim_blanks

# Event type to topic mappings for the two publishers, which differ only on click events.
STANDARD_ROUTES = {
    "PAGE_VIEW": "pageview",
    "BUTTON_CLICK": "click",
    "LINK_CLICK": "click",
    "SEARCH": "search",
    "PURCHASE": "purchase",
}
COMPACT_ROUTES = {
    "PAGE_VIEW": "pageview",
    "CLICK": "click",
    "SEARCH": "search",
    "PURCHASE": "purchase",
}
UNLISTED_TOPIC = "other"
UNTYPED_TOPIC = "base"

# Event types that require a delivery acknowledgement.
CRITICAL_TYPES = ("PURCHASE", "CHECKOUT", "LOGIN_FAILURE")


def route_to_topic(
    event_type: ColumnOrName, routes: Mapping[str, str] = STANDARD_ROUTES
) -> Column:
    """Look up the topic for an event type in `routes`, ignoring the type's case."""
    route_map = create_map(*(lit(text) for route in routes.items() for text in route))
    topic = try_element_at(route_map, normalize_event_type(event_type))
    return when(to_column(event_type).isNull(), UNTYPED_TOPIC).otherwise(
        coalesce(topic, lit(UNLISTED_TOPIC))
    )


def is_critical(event_type: ColumnOrName) -> Column:
    """Check whether the event type requires a delivery acknowledgement. False for a null type."""
    return coalesce(normalize_event_type(event_type).isin(*CRITICAL_TYPES), lit(False))


def client_address(forwarded_for: ColumnOrName, remote_addr: ColumnOrName) -> Column:
    """Return the first X-Forwarded-For entry, or `remote_addr` if the header is null or empty."""
    first_hop = trim_blanks(substring_index(forwarded_for, ",", 1))
    return when(is_non_empty(forwarded_for), first_hop).otherwise(
        to_column(remote_addr)
    )
