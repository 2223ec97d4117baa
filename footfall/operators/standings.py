"""Top-N leaderboard snapshots at each time step, ranked by cumulative count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    posexplode,
    sort_array,
    struct,
)

from footfall.functions.clock import date_of
from footfall.operators.joins import repartition_for_fanout
from footfall.operators.ranking import top_n_per_group
from footfall.sources.storage import materialise


def standings_over_time(increments: DataFrame, step_col: str, size: int) -> DataFrame:
    """Return each board's top `size` members by running total at each time in `step_col`.

    `increments` has one row per `board`, step and `member`, with that step's `event_count`.
    The result has `step_col`, `board`, `rank`, `member` and the cumulative `event_count`.

    Totals never decrease, so each step's top N is a subset of the previous top N and the top N
    members updated in that step. Only `size` entries per step are needed, regardless of member
    count. They are merged per day, starting from the merged result of all earlier days.
    """

    def merge_top_n(leaderboard: Column, updates: Column) -> Column:
        unchanged = F.filter(
            leaderboard, lambda entry: ~array_contains(updates.member, entry.member)
        )
        return F.slice(sort_array(concat(updates, unchanged), asc=False), 1, size)

    def append_snapshot(history: Column, updates: Column) -> Column:
        return concat(history, array(merge_top_n(element_at(history, -1), updates)))

    entry_type = "struct<event_count: bigint, member: string>"
    empty_leaderboard = array().cast(f"array<{entry_type}>")
    member_window = Window.partitionBy("board", "member").orderBy(step_col)
    running_totals = increments.withColumn(
        "event_count", F.sum("event_count").over(member_window)
    )
    top_updates = (
        top_n_per_group(
            running_totals, ["board", step_col], ["event_count", "member"], size
        )
        .groupBy("board", step_col)
        .agg(collect_list(struct("event_count", "member")).alias("movers"))
    )
    daily_updates = materialise(
        repartition_for_fanout(
            top_updates.withColumn("day", date_of(step_col)), "board", "day"
        )
        .groupBy("board", "day")
        .agg(sort_array(collect_list(struct(step_col, "movers"))).alias("steps"))
        .withColumn("movers", aggregate("steps.movers", empty_leaderboard, merge_top_n))
    )
    # The scalar subquery holds only one top-N list per board and day, regardless of member count.
    all_days = daily_updates.agg(
        sort_array(collect_list(struct("board", "day", "movers")))
    ).scalar()
    earlier_days = F.filter(
        "calendar",
        lambda other: (other["board"] == col("board")) & (other["day"] < col("day")),
    )
    start_of_day = array(
        aggregate(earlier_days["movers"], empty_leaderboard, merge_top_n)
    )
    initial_history = start_of_day.cast(f"array<array<{entry_type}>>")
    snapshots = F.slice(
        aggregate("steps.movers", initial_history, append_snapshot), 2, F.size("steps")
    )
    return (
        daily_updates.withColumn("calendar", all_days)
        .select(
            "board",
            col(f"steps.{step_col}").alias(step_col),
            snapshots.alias("entries"),
        )
        .select("board", inline(arrays_zip(step_col, "entries")))
        .select(step_col, "board", posexplode("entries").alias("place", "entry"))
        .withColumn("rank", col("place") + 1)
        .select(step_col, "board", "rank", "entry.member", "entry.event_count")
    )
