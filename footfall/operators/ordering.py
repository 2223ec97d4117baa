"""Window functions for partitions that are too large for one task.

`Window.partitionBy(user)` sends all rows of a user to one task, and an unpartitioned window
sends the whole table there. `SlicedWindow` range-partitions the rows into slices of similar size
and runs the window within each slice. Slice boundaries fall between small groups and inside large
ones. Results for the few split groups are completed from a summary of the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from footfall.functions.columns import (
    MICROSECOND_JSON_OPTIONS,
    ColumnOrName,
    to_column,
    alias_columns,
    record,
)
from footfall.session import get_task_slots

ROWS_PER_SLICE = 4_000_000

# Caps the number of boundaries, and so the broadcast summary: at most two rows per slice.
MAX_SLICES = 32_768

_SAMPLES_PER_SLICE = 50

# A boundary snaps back to its group's start if that is less than this fraction of a slice away.
_BOUNDARY_TOLERANCE = 0.2


class SlicedWindow:
    """A window partitioned by `keys` (global if there are none) and sorted by `order_by`.

    Rows that tie on `keys` and `order_by` cannot be split, so `order_by` should end with a
    unique column. Creating the window counts and samples `df`, and split groups are scanned
    again for their summary: checkpoint `df` first if it is expensive to compute. If it is
    also wide, pass as `outline` a checkpoint of only the columns that the window uses.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
        outline: DataFrame | None = None,
    ):
        position = struct(*keys, *order_by)
        with_position = (df if outline is None else outline).withColumn(
            "_position", position
        )
        self.row_count = with_position.count()
        target_slices = max(
            get_task_slots(df.sparkSession), math.ceil(self.row_count / ROWS_PER_SLICE)
        )
        self._slices = min(target_slices, MAX_SLICES)
        self._columns = df.columns
        self._group = _group_key(col, keys)
        boundaries = self._cuts(with_position, keys)
        positions = [boundary.position for boundary in boundaries]
        self._rows = sliced = _with_slices(with_position, positions)
        if outline is not None:
            self._rows = _with_slices(df.withColumn("_position", position), positions)
        split_groups = sorted(
            {boundary.divided_group for boundary in boundaries} - {None}
        )
        self._divided = sliced.filter(xxhash64(self._group).isin(split_groups))
        sort_order, reverse_order = (desc, asc) if descending else (asc, desc)
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(
            *map(sort_order, order_by)
        )
        self._from_end = Window.partitionBy(*keys, "_slice").orderBy(
            *map(reverse_order, order_by)
        )
        self._across_slices = Window.partitionBy("_group").orderBy(sort_order("_slice"))

    def numbered(self, name: str) -> DataFrame:
        """Add the 1-based row number within each group, as a bigint."""
        return self.running(sums={name: lit(1)})

    def running(
        self,
        sums: Mapping[str, ColumnOrName] | None = None,
        maxima: Mapping[str, ColumnOrName] | None = None,
        minima: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add running sums, maxima and minima within each group, including the current row.

        Nulls are ignored, and an empty sum is 0. The maximum of a struct that starts with the
        ordering columns is the latest such struct, so this can also serve as an as-of join.
        """
        running_window = self._in_slice.rowsBetween(Window.unboundedPreceding, 0)
        prior_slices_window = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        agg_specs = (
            (sums, F.sum, _null_safe_add),
            (maxima, F.max, greatest),
            (minima, F.min, least),
        )
        local_exprs = {}
        slice_aggs = {}
        carry_exprs = {}
        results = {}
        for columns, aggregate, combine in agg_specs:
            for name, value in (columns or {}).items():
                local_col = f"_local_{name}"
                carry_col = f"_carried_{name}"
                local_exprs[local_col] = aggregate(value).over(running_window)
                slice_aggs[carry_col] = aggregate(value)
                carry_exprs[carry_col] = aggregate(carry_col).over(prior_slices_window)
                results[name] = combine(local_col, carry_col)
        summary = self._per_slice(self._divided, slice_aggs).withColumns(carry_exprs)
        return self._combined(local_exprs, summary, results)

    def preceding(self, value: ColumnOrName, *names: str) -> DataFrame:
        """Add lags of `value`: lag 1 under the first name, lag 2 under the second, and so on."""
        max_lag = len(names)
        tail_exprs = {
            "_value": to_column(value),
            "_back": row_number().over(self._from_end),
        }
        last_rows = self._divided.withColumns(tail_exprs).filter(
            col("_back") <= max_lag
        )
        tail_values = sort_array(collect_list(struct("_back", "_value")))["_value"]
        prior_tails = collect_list("_tail").over(
            self._across_slices.rowsBetween(-max_lag, -1)
        )
        summary = self._per_slice(last_rows, {"_tail": tail_values}).withColumn(
            "_tail", F.slice(flatten(reverse(prior_tails)), 1, max_lag)
        )
        local_exprs = {"_place": row_number().over(self._in_slice)}
        results = {}
        for offset, name in enumerate(names, start=1):
            local_col = f"_local_{name}"
            carry_value = get("_tail", offset - col("_place"))
            local_exprs[local_col] = lag(value, offset).over(self._in_slice)
            results[name] = when(col("_place") > offset, col(local_col)).otherwise(
                carry_value
            )
        return self._combined(local_exprs, summary, results)

    def _cuts(self, df: DataFrame, keys: Sequence[str]) -> list[Row]:
        """Choose evenly spaced slice boundaries from a sample, fewer than there are slices.

        Each has its `position` as JSON and, if it splits a group, that group's hash as
        `divided_group`. A position that has only keys sorts before all rows of their group.
        """
        fraction = min(1.0, self._slices * _SAMPLES_PER_SLICE / max(self.row_count, 1))
        sample = df.select("_position").sample(fraction, seed=0)
        sorted_sample = sample.agg(
            sort_array(collect_list("_position")).alias("positions")
        )
        stride = ceil(size("positions") / self._slices)

        def build_boundary(position: Column, index: Column) -> Column:
            lookback = get(
                "positions", (index - ceil(stride * _BOUNDARY_TOLERANCE)).cast("int")
            )
            group = _group_key(position.getField, keys)
            splits_group = group == _group_key(lookback.getField, keys)
            boundary = record(
                position=when(splits_group, _as_json(position)).otherwise(
                    _as_json(group)
                ),
                divided_group=when(splits_group, xxhash64(group)),
            )
            return when((index > 0) & (index % stride == 0), boundary)

        return sorted_sample.select(
            array_compact(transform("positions", build_boundary))
        ).first()[0]

    def _per_slice(
        self, df: DataFrame, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        return df.groupBy("_slice", self._group.alias("_group")).agg(
            *alias_columns(**aggregations)
        )

    def _combined(
        self,
        local_exprs: Mapping[str, Column],
        summary: DataFrame,
        results: Mapping[str, Column],
    ) -> DataFrame:
        return (
            self._rows.repartitionById(self._slices, "_slice")
            .withColumns({**local_exprs, "_group": self._group})
            .join(broadcast(summary), ["_slice", "_group"], "left")
            .select(*self._columns, *alias_columns(**results))
        )


def _with_slices(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before the row's `_position`.

    The binary search is unrolled into one projection per level, which keeps it in generated
    code. The boundaries are literals, so slicing is deterministic across task retries.
    """
    boundaries_type = ArrayType(df.schema["_position"].dataType)
    child_index = 2 * col("_slice") + when(
        col("_cut") <= col("_position"), 1
    ).otherwise(0)
    df = df.withColumn("_slice", lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        level_json = f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        candidates = from_json(
            lit(level_json), boundaries_type, MICROSECOND_JSON_OPTIONS
        )
        df = df.withColumn("_cut", get(candidates, "_slice")).withColumn(
            "_slice", child_index
        )
    return df


def _group_key(field: Callable[[str], Column], keys: Sequence[str]) -> Column:
    return (
        record(**{key: field(key) for key in keys})
        if keys
        else record(_whole_table=lit(True))
    )


def _null_safe_add(one: str, other: str) -> Column:
    return zeroifnull(one) + zeroifnull(other)


def _as_json(position: Column) -> Column:
    return to_json(position, MICROSECOND_JSON_OPTIONS)
