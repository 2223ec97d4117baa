"""Jobs that run each operator on its full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from footfall.functions.columns import alias_columns
from footfall.llm.corpus import read_corpus_table
from footfall.llm.decontamination import find_benchmark_overlap
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.license_templates import BASE_PHRASES
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from footfall.llm.mixing import plan_mixture
from footfall.llm.quality import QualityRules, assess_quality
from footfall.llm.simhash import group_near_duplicates
from footfall.llm.tokens import count_tokens, load_vocabulary
from footfall.llm.url_lists import classify_captures
from footfall.llm.words import null_to_empty

# Weights assigned round-robin to the sources, ordered by name.
SOURCE_WEIGHTS = (1, 2, 3)


def document_languages(
    spark: SparkSession, data_dir: str, texts_per_language: int = 2000
) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out), texts_per_language)
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Count the contaminated words and the matching benchmark items for each document."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, items, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=size("item_ids").cast("bigint"),
            items_sha256=sha2(array_join("item_ids", ","), 256),
            contaminated=col("n_hit") > 0,
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes, scored by the best match."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match.template_no < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=size(base_matches).cast("bigint"),
            first_word=array_min(base_matches.start).cast("bigint"),
            last_word=array_max(base_matches.start).cast("bigint"),
            base_labels=_join_distinct_labels(base_matches.label),
            labels=_join_distinct_labels(col("matches.label")),
            score=zeroifnull(array_max("matches.similarity")),
        ),
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of `captures` using the `url_list` entries in effect at fetch time."""
    captures, entries = (
        read_corpus_table(spark, data_dir, name) for name in ("captures", "url_list")
    )
    return classify_captures(captures, entries)


def page_articles(
    spark: SparkSession, data_dir: str, sample_pages: int = 2000
) -> DataFrame:
    """Extract each page's main text, using a model trained on pages labelled by their markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_content_model(label_by_markup(pages), sample_pages)
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def document_quality(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flag the documents to keep after removing failed lines."""
    return assess_quality(
        read_corpus_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("failed_lines").cast("bigint").alias("n_failed_lines"),
        "lost_share",
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = 1
) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, max_edits, count_as="n_removed_lines")


def source_mixture(
    spark: SparkSession, data_dir: str, length_tilt: float = 1.0
) -> DataFrame:
    """Plan how many words each document contributes to a mixture weighted by `SOURCE_WEIGHTS`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mixture(docs, SOURCE_WEIGHTS, length_tilt=length_tilt).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words, radius).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, load_vocabulary(model)).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


JOBS = {
    job.__name__: job
    for job in (
        capture_verdicts,
        page_articles,
        document_languages,
        document_quality,
        document_licenses,
        deduplicated_lines,
        near_duplicate_groups,
        benchmark_contamination,
        source_mixture,
        document_token_counts,
    )
}
