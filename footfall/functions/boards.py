"""Sizes and TTLs of the leaderboards that count events per type and per user."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit

from footfall.functions.columns import record

TOP_TYPES = 10
TOP_USERS = 20

# Retention of hourly and daily leaderboards, measured from the last write.
HOURLY_TTL = timedelta(hours=24)
DAILY_TTL = timedelta(days=7)

# How long the snapshot of the top event types stays valid.
SNAPSHOT_TTL = timedelta(hours=1)

# Maps each overall leaderboard to the column that supplies its members.
LEADERBOARD_MEMBER_COLUMNS = {"type": "event_type", "user": "user_id"}


def explode_leaderboard_entries() -> Column:
    """Explode each event into two (`board`, `member`) rows: one for its type, one for its user."""
    entries = (
        record(board=lit(board), member=col_name)
        for board, col_name in LEADERBOARD_MEMBER_COLUMNS.items()
    )
    return inline(array(*entries))
