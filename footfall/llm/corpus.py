"""Helpers for reading corpus tables and joining results back to documents.

A document is keyed by its `doc_id` and a hash of its text. Rows that match on both are duplicates.
Rows with different text are distinct documents, even if their ids are equal or null. Documents are
ordered by id (nulls last), then by text hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, row_number, struct, to_json, xxhash64

from footfall.functions.columns import with_columns_no_pushdown, record
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import broadcast_if_small
from footfall.sources.storage import materialise
from footfall.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table such as `documents`, `pages` or `benchmark`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def document_key(*extra_cols: str) -> Column:
    """Build the key that identifies and sorts documents. Never null, so joins lose no rows."""
    content_hash = xxhash64("text", *extra_cols)
    return record(unnamed=col("doc_id").isNull(), doc_id="doc_id", content=content_hash)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = temp_column_name(df)
    struct_df = with_columns_no_pushdown(df, **{temp_col: struct_col})
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if it is present."""
    docs = with_struct_fields(docs, record(text=text))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def join_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    how: str,
    transform: Callable[
        [DataFrame, Column], DataFrame
    ] = lambda joined_df, result: joined_df,
) -> DataFrame:
    """Join `df` on `join_key` to the unique first column of `results_df`, then apply `transform`.

    `transform` receives the joined DataFrame and the result as a struct, which avoids column name
    collisions with `df`. The results are broadcast only if their measured size is small enough.
    """
    temp_col = temp_column_name(df)
    right_df = broadcast_if_small(
        materialise(results_df.select(struct("*").alias(temp_col)))
    )
    joined_df = df.join(right_df, join_key == col(temp_col)[results_df.columns[0]], how)
    return transform(joined_df, col(temp_col)).drop(temp_col)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose key matches a `doc_key` in `excluded_df`."""
    return join_results(
        docs, document_key(), excluded_df.select("doc_key").distinct(), "left_anti"
    )


def deduplicate_by_key(docs: DataFrame, key: Column, all_keys: DataFrame) -> DataFrame:
    """Keep one row per key, shuffling only duplicates. `all_keys` holds every row's `doc_key`."""
    duplicate_keys = materialise(
        all_keys.groupBy("doc_key").count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return docs
    row_num_col = temp_column_name(docs)
    window = Window.partitionBy(key).orderBy(xxhash64(to_json(struct(docs["*"]))))
    duplicates_df = join_results(docs, key, duplicate_keys, "left_semi")
    deduped_df = duplicates_df.withColumn(
        row_num_col, row_number().over(window)
    ).filter(col(row_num_col) == 1)
    return join_results(docs, key, duplicate_keys, "left_anti").union(
        deduped_df.drop(row_num_col)
    )


def join_document_text(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto rows with a unique `doc_key`, returning one row per match in `docs`.

    A Bloom filter drops unneeded documents before the shuffle.
    """
    texts_df = docs.select(document_key().alias("doc_key"), "text")
    return bloom_prefilter(texts_df, keys_df.select("doc_key")).join(
        broadcast_if_small(keys_df), "doc_key"
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name longer than any in `df`, so that it cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))
