"""Engagement analytics: search terms and click heatmaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    split_part,
    when,
)

from footfall.arguments import require_positive
from footfall.catalog import job
from footfall.functions.columns import alias_columns, percent
from footfall.functions.text import is_event_type, normalize_search_query
from footfall.operators.joins import lookup_join
from footfall.operators.payload import filter_by_payload_fields, with_payload_fields
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise

CLICK_TYPES = ("CLICK", "BUTTON_CLICK", "LINK_CLICK")

_RESULT_COUNT_PATTERN = r"\A\d{1,9}\z"
_POSITION_PATTERN = r"\A-?\d{1,6},-?\d{1,6}\z"


@job
def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report searches, distinct users, zero-result searches and mean result count per search term."""
    return summarise_search_terms(read_events(spark, data_dir))


@job
def click_position_grid(
    spark: SparkSession, data_dir: str, cell_pixels: int = 50
) -> DataFrame:
    """Count the clicks on each element per square cell of the screen."""
    return build_click_grid(read_events(spark, data_dir), cell_pixels)


def summarise_search_terms(events: DataFrame) -> DataFrame:
    """Aggregate searches per term. Result counts that are not plain unsigned integers become null."""
    searches = with_payload_fields(
        events.filter(is_event_type("SEARCH")), "query", "results"
    )
    result_count = when(
        col("results").rlike(_RESULT_COUNT_PATTERN), col("results").try_cast("bigint")
    )
    return (
        searches.select(
            "user_id",
            *alias_columns(term=normalize_search_query("query"), results=result_count)
        )
        .groupBy("term")
        .agg(
            *alias_columns(
                searches=count("*"),
                user_count=count_distinct("user_id"),
                zero_result_searches=count_if(col("results") == 0),
                mean_results=avg("results"),
            )
        )
        .filter(col("term") != "")
    )


def build_click_grid(events: DataFrame, cell_pixels: int) -> DataFrame:
    """Count clicks per element and grid cell, with each cell's percentage of the element's clicks."""
    require_positive(cell_pixels=cell_pixels)

    def get_cell_index(axis: int) -> Column:
        coordinate = split_part("position", lit(","), lit(axis)).cast("int")
        return floor(coordinate / cell_pixels).cast("int")

    clicks = filter_by_payload_fields(
        events.filter(is_event_type(*CLICK_TYPES)), "element", "position"
    )
    cell_counts = materialise(
        clicks.filter(col("position").rlike(_POSITION_PATTERN))
        .groupBy(
            "element",
            *alias_columns(cell_x=get_cell_index(1), cell_y=get_cell_index(2))
        )
        .agg(
            *alias_columns(click_count=count("*"), user_count=count_distinct("user_id"))
        )
    )
    element_totals = cell_counts.groupBy("element").agg(
        F.sum("click_count").alias("total")
    )
    with_totals = lookup_join(
        cell_counts, element_totals, ["element"], ["cell_x", "cell_y"]
    )
    return with_totals.withColumn("share_pct", percent("click_count", "total")).drop(
        "total"
    )
