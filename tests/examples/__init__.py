"""Small synthetic input tables with hand-calculated expected rows for each job."""

from datetime import timedelta
from typing import NamedTuple

ONE_MICROSECOND = timedelta(microseconds=1)


class Example(NamedTuple):
    """A job's input `tables` and `expected` rows. Set `columns` to compare only those columns."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = ""
