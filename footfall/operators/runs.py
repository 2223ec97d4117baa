"""Gap-based sessionization: split each key's rows into sessions at inactivity gaps."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from footfall.functions.clock import time_bucket_index
from footfall.functions.columns import alias_columns


@dataclass(frozen=True)
class SessionizationRule:
    """Start a new session after a gap of at least `pause` in column `time`.

    A session has its `keys`, `started_at`, `ended_at` and one column per entry in `folds`. Each
    entry must be an aggregate that can be reapplied to partial results, such as sum or min.
    """

    keys: Sequence[str]
    time: str
    pause: timedelta
    folds: Mapping[str, Callable[[str], Column]]

    def pieces(self, df: DataFrame) -> DataFrame:
        """Build one partial session per key and time bucket; a bucket is too short to span a gap.

        This aggregates before the shuffle, reducing even a hot key to one row per bucket.
        """
        intervals = df.withColumns({"started_at": self.time, "ended_at": self.time})
        return self._folded(
            intervals.withColumn("_run", time_bucket_index(self.time, self.pause))
        )

    def merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial or previously merged sessions, which may overlap or contain each other."""
        key_window = Window.partitionBy(*self.keys).orderBy("started_at", "ended_at")
        max_prior_end = F.max("ended_at").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._folded(
            partial_sessions.withColumn(
                "_opens", col("started_at") - max_prior_end >= self.pause
            ).withColumn("_run", count_if("_opens").over(key_window))
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        agg_funcs = {"started_at": F.min, "ended_at": F.max, **self.folds}
        agg_exprs = alias_columns(
            **{name: agg_func(name) for name, agg_func in agg_funcs.items()}
        )
        return df.groupBy(*self.keys, "_run").agg(*agg_exprs).drop("_run")
