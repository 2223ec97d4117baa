"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Every
stage preserves its input columns, and the last also adds `copy_no`. See the individual operators
for how null text, duplicate rows and other edge cases are handled.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_corpus_table
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jobs import SOURCE_WEIGHTS
from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.mixing import mix_sources
from footfall.llm.quality import filter_by_quality
from footfall.llm.simhash import drop_near_duplicates
from footfall.sources.storage import Folder, resolve_output_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents that are too short, repetitive or mostly low quality."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and any documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by a SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to three times so that every source meets its target word share."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix.

    Each stage writes Parquet to a directory named after it, under `out_dir` or, by default, under
    a new directory in `spark.checkpoint.dir`. Pass the `out_dir` of an interrupted run to resume
    after its last fully written stage.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, out_dir, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.exists(name):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_folder / staging_dir)
            output_folder.move(staging_dir, name)
        docs = spark.read.parquet(output_folder / name)
    return docs
