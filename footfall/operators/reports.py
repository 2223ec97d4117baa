"""Combine report sections into a single DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.operators.joins import union_by_name


def union_sections(label: str, /, **sections: DataFrame) -> DataFrame:
    """Union the sections, with each section's name in column `label` and nulls for missing columns."""
    return union_by_name(
        *(df.select(lit(name).alias(label), "*") for name, df in sections.items())
    )
