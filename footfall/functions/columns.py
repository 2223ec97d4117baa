"""Small helpers for writing column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
)

ColumnOrName = Column | str

# Options for Spark's JSON writers, which truncate timestamps to milliseconds by default.
MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in `select`, `groupBy`, `agg` and `struct`."""
    return [to_column(col).alias(name) for name, col in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs compare field by field, in argument order."""
    return struct(*alias_columns(**fields))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, exact for any bigint."""
    return call_function("div", to_column(dividend), lit(divisor))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * to_column(part), to_column(total))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a SHA-256 digest over the columns. Null hashes differently from any string."""
    return unhex(sha2(to_json(struct(*columns), MICROSECOND_JSON_OPTIONS), 256))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once however often `func` references it."""
    return transform(array(expr), func)[0]


def with_columns_no_pushdown(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add expensive columns and block pushdown of later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do this with the output of a generator.
    """
    return df.select("*", inline(array(record(**columns))))
