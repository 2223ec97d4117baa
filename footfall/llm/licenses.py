"""License detection by diagonal voting, using only built-in Spark functions.

A word k-gram at position i in a document and position j in a template votes for diagonal
i - j. An exact copy of the template puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Nearby diagonals with enough votes
form a candidate span, which is verified by its word-level edit distance from the template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from footfall.arguments import ArgumentError, require_positive
from footfall.functions.columns import (
    with_columns_no_pushdown,
    bind_once,
    alias_columns,
    record,
)
from footfall.llm.corpus import document_key, join_document_text
from footfall.llm.license_templates import TEMPLATES, Template
from footfall.llm.words import grams, split_normalized_words
from footfall.operators.joins import never_broadcast
from footfall.sources.storage import materialise

# Templates are broadcast, so their size is limited. The first limit also lets each template word
# be encoded as a single character below the Unicode surrogate range.
MAX_TEMPLATE_WORDS = 50_000
MAX_TOTAL_TEMPLATE_WORDS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return, for each row of `docs`, the spans of its `text` that match one of `templates`.

    Case (A-Z) and ASCII punctuation are ignored. A match may insert or delete up to `max_drift`
    words at one position, subject to the template's similarity threshold. For exact-match
    templates, every occurrence is found.

    The output columns are `doc_id`, `doc_key`, `n_words` and `matches`. Matches are in text order,
    each with `start` and `end` (zero-based word positions, end exclusive), `template_no`,
    `label` and `similarity`. Null and empty texts have no words and no matches, duplicate rows
    get identical results, and other columns are not read.
    """
    require_positive(gram_words=gram_words, templates=len(templates))
    templates_df = _build_templates_df(docs.sparkSession, templates, gram_words)
    votes = materialise(_match_kgrams(docs, templates_df))
    candidates = materialise(_find_candidate_spans(votes, templates_df, max_drift))
    matches = _verify_candidates(join_document_text(candidates, docs), templates_df)
    word_counts = votes.filter(col("template_no").isNull())
    return word_counts.join(never_broadcast(matches), "doc_key", "left").select(
        "doc_key.doc_id",
        "doc_key",
        *alias_columns(
            n_words=col("n_words").cast("bigint"), matches=coalesce("matches", array())
        ),
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Build a DataFrame of templates with their words, k-gram size and maximum edit distance."""
    if not all(0.5 < template.min_similarity <= 1 for template in templates):
        raise ArgumentError("A template's similarity must be above 0.5 and at most 1.")
    labels, texts, similarities = (lit(list(values)) for values in zip(*templates))
    template_structs = arrays_zip(
        *alias_columns(label=labels, text=texts, min_similarity=similarities)
    )
    length = F.size("wording")
    templates_df = materialise(
        spark.range(1, numPartitions=1)
        .select(posexplode(template_structs).alias("template_no", "template"))
        .select(
            "template_no",
            "template.*",
            split_normalized_words("template.text").alias("wording"),
        )
        .select(
            "template_no",
            "label",
            "wording",
            *alias_columns(
                length=length,
                gram_size=least(length, lit(gram_words)),
                max_edits=floor(length * (1 - col("min_similarity")) + 1e-9).cast(
                    "int"
                ),
            ),
        )
    )
    min_words, max_words, total_words = templates_df.agg(
        F.min("length"), F.max("length"), F.sum("length")
    ).first()
    if (
        min_words < 1
        or max_words > MAX_TEMPLATE_WORDS
        or total_words > MAX_TOTAL_TEMPLATE_WORDS
    ):
        raise ArgumentError(
            f"Templates need 1 to {MAX_TEMPLATE_WORDS} words each, "
            f"and at most {MAX_TOTAL_TEMPLATE_WORDS} in all."
        )
    return templates_df


def _rolling_hashes(df: DataFrame, words_col: str, sizes: Sequence[int]) -> DataFrame:
    """Return one row per position (`place`) and k-gram `size`, with the k-gram hash as `gram`.

    The word array is padded with spaces, so even a row with no words has position 0.
    """
    padded = concat(words_col, array_repeat(lit(" "), max(sizes)))
    other_cols = [name for name in df.columns if name != words_col]
    exploded = df.withColumn(words_col, padded).select(
        *other_cols, posexplode(grams(col(words_col), max(sizes))).alias("place", "run")
    )
    hashes = (
        record(size=lit(size), gram=xxhash64(*(f"run.w{n}" for n in range(size))))
        for size in sizes
    )
    return exploded.select(*other_cols, "place", inline(array(*hashes)))


def _match_kgrams(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the k-grams shared by documents and templates, plus one sentinel row per input row.

    Sentinel rows have a null template and avoid a second scan of the texts to count words.
    """
    sizes = sorted(
        row.gram_size for row in templates_df.select("gram_size").distinct().collect()
    )
    inverted_index = (
        _rolling_hashes(templates_df, "wording", sizes)
        .filter("size = gram_size AND place + size <= length")
        .groupBy("gram")
        .agg(
            collect_list(record(template_no="template_no", offset="place")).alias(
                "uses"
            )
        )
    )
    tokenized = with_columns_no_pushdown(
        docs.select("doc_id", "text"), words=split_normalized_words("text")
    ).select("words", *alias_columns(doc_key=document_key(), n_words=F.size("words")))
    is_first_gram = (col("place") == 0) & (col("size") == sizes[0])
    postings = coalesce("uses", array())
    return (
        _rolling_hashes(tokenized, "words", sizes)
        .join(broadcast(inverted_index), "gram", "left")
        .filter(col("uses").isNotNull() | is_first_gram)
        .withColumn(
            "uses",
            when(is_first_gram, concat(postings, array(lit(None)))).otherwise(postings),
        )
        .select("doc_key", "n_words", "place", explode("uses").alias("use"))
        .select("doc_key", "n_words", "place", "use.*")
    )


def _find_candidate_spans(
    votes: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    """Return each document's candidate `spans`: bands of nearby diagonals with enough votes."""
    limits = broadcast(
        templates_df.select("template_no", "length", "gram_size", "max_edits")
    )
    diagonals = (
        votes.filter(col("template_no").isNotNull())
        .groupBy(
            "doc_key", "template_no", (col("place") - col("offset")).alias("diagonal")
        )
        .agg(collect_set("offset").alias("offsets"))
        .join(limits, "template_no")
    )
    window_spec = Window.partitionBy("doc_key", "template_no").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window_spec)
    is_new_band = drift > least("max_edits", lit(max_drift))
    bands = (
        diagonals.withColumn("band", count_if(is_new_band).over(window_spec))
        .groupBy("doc_key", "band", *limits.columns)
        .agg(
            F.size(array_distinct(flatten(collect_list("offsets")))).alias("votes"),
            F.min(struct(array_min("offsets"), "diagonal"))["diagonal"].alias(
                "opening"
            ),
            F.max(struct(array_max("offsets"), "diagonal"))["diagonal"].alias(
                "closing"
            ),
        )
    )
    # A single edit invalidates at most `gram_size` of the template's k-grams.
    candidate_bands = bands.filter(
        "votes >= length - gram_size + 1 - gram_size * max_edits"
    )
    span = record(
        start=greatest("opening", lit(0)),
        end=col("closing") + col("length"),
        template_no="template_no",
    )
    return candidate_bands.groupBy("doc_key").agg(collect_set(span).alias("spans"))


def _verify_candidates(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each document's `matches`: the spans within their template's maximum edit distance."""

    def add_words_to_spans(words: Column) -> Column:
        def add_word_slice(span: Column) -> Column:
            width = greatest(span.end - span.start, lit(0))
            return span.withField("quote", F.slice(words, span.start + 1, width))

        return transform("spans", add_word_slice)

    spans = candidates.select(
        "doc_key", inline(bind_once(split_normalized_words("text"), add_words_to_spans))
    )
    scored_spans = with_columns_no_pushdown(
        spans.join(broadcast(templates_df), "template_no"),
        edits=_word_edit_distance(col("quote"), col("wording")),
    )
    match = record(
        start="start",
        end=col("start") + F.size("quote"),
        template_no="template_no",
        label="label",
        similarity=1 - col("edits") / col("length"),
    )
    verified_spans = scored_spans.filter("edits <= max_edits")
    return verified_spans.groupBy("doc_key").agg(
        sort_array(collect_set(match)).alias("matches")
    )


def _word_edit_distance(span_words: Column, template_words: Column) -> Column:
    """Compute word-level edit distance by encoding each word's template position as a character."""

    def encode(words: Column) -> Column:
        hex_codes = transform(
            words, lambda word: F.hex(array_position(template_words, word))
        )
        utf16_hex = array_join(
            transform(hex_codes, lambda code: lpad(code, 4, "0")), ""
        )
        return decode(unhex(utf16_hex), "UTF-16BE")

    return when(span_words == template_words, 0).otherwise(
        levenshtein(encode(span_words), encode(template_words))
    )
