"""Top-N rankings that emulate a case-insensitive database collation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.catalog import job
from footfall.functions.boards import TOP_TYPES, TOP_USERS
from footfall.functions.columns import alias_columns
from footfall.functions.text import fold_case
from footfall.operators.ranking import count_by, top_n_by_count
from footfall.operators.reports import union_sections
from footfall.sources.event_table import read_events


@job
def top_lists_ignoring_case(
    spark: SparkSession, data_dir: str, types: int = TOP_TYPES, users: int = TOP_USERS
) -> DataFrame:
    """Rank the top event types and users, ignoring case and trailing spaces."""
    events = read_events(spark, data_dir)
    return union_sections(
        "board",
        type=get_top_normalised_values(events, "event_type", types),
        user=get_top_normalised_values(events, "user_id", users),
    )


def get_top_normalised_values(
    events: DataFrame, column_name: str, size: int
) -> DataFrame:
    """Return a column's top case-folded values, each with its number of distinct `spellings`.

    Aggregates first, so case folding runs once per distinct value instead of once per event.
    """
    normalised_counts = (
        count_by(events, column_name)
        .groupBy(fold_case(column_name).alias("member"))
        .agg(*alias_columns(event_count=F.sum("event_count"), spellings=count("*")))
    )
    return top_n_by_count(normalised_counts, "member", size)
