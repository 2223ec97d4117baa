"""Top-N rankings. All sorts are descending, so ties go to the greater value of the next column."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from footfall.arguments import require_positive
from footfall.functions.columns import ColumnOrName
from footfall.session import get_shuffle_partitions

# Sort keys for newest first, by client event time and by consumer processing time.
EVENT_TIME_ORDER = ("event_time", "id")
PROCESSED_TIME_ORDER = ("processed_time", "id")

# Target number of rows per salt bucket when ranking a skewed group.
ROWS_PER_SHARE = 4000


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count the rows per key, as `event_count`."""
    return df.groupBy(*keys).agg(count("*").alias("event_count"))


def sum_counts_by(counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum `event_count` per key."""
    return counts.groupBy(*keys).agg(F.sum("event_count").alias("event_count"))


def top_n(
    df: DataFrame, order_by: Sequence[str], size: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `size` rows, ranked from 1. Each task emits only its local top rows."""
    require_positive(size=size)
    other_cols = [name for name in df.columns if name not in order_by]
    top_rows = df.orderBy(*map(desc, order_by)).limit(size)
    sorted_rows = sort_array(collect_list(struct(*order_by, *other_cols)), asc=False)
    ranked = top_rows.agg(sorted_rows.alias("_rows")).select(
        posexplode("_rows").alias("_place", "_row")
    )
    return ranked.select(
        (col("_place") + 1).alias(rank),
        *(col("_row")[name].alias(name) for name in df.columns),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `size` rows of each group, ranked from 1.

    For sizes up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits each group
    before the shuffle, so a skewed group shuffles only `size` rows per map task.
    """
    require_positive(size=size)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    )
    return df.withColumn(rank, row_number).filter(col(rank) <= size)


def top_n_per_skewed_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    rank: str = "rank",
) -> DataFrame:
    """Like `top_n_per_group`, for when one group may have rows in every partition.

    Every partition's top rows would still be shuffled to one task. If that would be many rows,
    they are first ranked within salt buckets. The shuffle partition count approximates table size.
    """
    require_positive(size=size)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = min(
        size * num_partitions // ROWS_PER_SHARE, math.isqrt(64 * num_partitions)
    )
    if num_salts > 1:
        salted = df.withColumn("_share", spark_partition_id() % num_salts)
        df = top_n_per_group(salted, [*keys, "_share"], order_by, size, rank).drop(
            "_share"
        )
    return top_n_per_group(df, keys, order_by, size, rank)


def top_n_by_count(counts: DataFrame, member: str, size: int) -> DataFrame:
    """Return the top `size` members by `event_count`, breaking ties by `member` descending."""
    return top_n(counts, ["event_count", member], size)
