"""Line-level deduplication with a deletion-neighbourhood join, using only built-in Spark functions.

A deletion variant of a line has k marked gaps, each deleting zero or one character. Two lines share
a variant if and only if their edit distance is at most k (FastSS; Bocek, Hunt and Stiller, 2007).
All lines that share a variant are therefore near-duplicates, so each is compared only with the
earliest line in the group instead of pairwise.

Two lossless steps prune most of the work first. Exact duplicates are collapsed, and variants are
generated only for lines that share a long segment with another line, as all near-duplicates do.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    floor,
    inline,
    levenshtein,
    lit,
    log2,
    posexplode,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from footfall.arguments import ArgumentError
from footfall.functions.columns import (
    with_columns_no_pushdown,
    bind_once,
    alias_columns,
    integer_divide,
    record,
)
from footfall.llm.corpus import (
    document_key,
    join_document_text,
    join_results,
    with_text,
)
from footfall.llm.words import has_word, split_lines
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import (
    never_broadcast,
    salted_join,
    repartition_for_fanout,
)
from footfall.sources.storage import materialise

# Exact duplicate lines are identified by these two hashes, 128 bits in total.
_DIGEST_COLUMNS = ("digest", "second_digest")


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, fuzzy_from: int = 20
) -> DataFrame:
    """Find the `text` lines within edit distance `max_edits` of an earlier line in the corpus.

    Lines are ordered by document, then by line number, and the earlier line may itself be a
    duplicate. Leading and trailing spaces, tabs and carriage returns are ignored. Lines shorter
    than `fuzzy_from` characters must match exactly. A line of n characters has about
    (2n)^k / k! variants for k edits, so `max_edits` above 1 only suits corpora of short lines.

    Returns `doc_id`, `doc_key`, `line_no` (0-based), and the `earlier_doc_id`, `earlier_line_no`
    and `edits` of the first exact match, falling back to the first fuzzy match. Blank lines are
    ignored, as are null and empty texts. Duplicate rows are treated as one document, and other
    columns are not read.
    """
    if not 0 <= max_edits < fuzzy_from:
        raise ArgumentError(
            f"max_edits must be from 0 to below fuzzy_from, not {max_edits}."
        )
    lines = materialise(_hash_lines(docs, max_edits, fuzzy_from))
    distinct_lines = materialise(
        lines.groupBy(*_DIGEST_COLUMNS).agg(
            *alias_columns(
                place=F.min("place"), copies=count("*"), segments=first("segments")
            )
        )
    )
    first_occurrences = distinct_lines.filter("copies > 1").select(
        *_DIGEST_COLUMNS, *alias_columns(earlier="place")
    )
    duplicates = (
        _bloom_join(lines.drop("segments"), first_occurrences, _DIGEST_COLUMNS)
        .filter("earlier < place")
        .select("place", "earlier", lit(0).alias("edits"))
        .distinct()
    )
    if max_edits:
        duplicates = duplicates.unionByName(
            _find_near_duplicate_lines(
                _find_candidate_lines(distinct_lines, docs), max_edits
            )
        )
    return duplicates.select(
        "place.doc_key.doc_id",
        "place.*",
        *alias_columns(
            earlier_doc_id="earlier.doc_key.doc_id", earlier_line_no="earlier.line_no"
        ),
        "edits",
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    fuzzy_from: int = 20,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` from `docs` and update `n_chars`.

    A document that loses all its words is dropped. If `count_as` names a column for the number of
    removed lines, it is kept instead, with its remaining blank text. Null and blank texts are
    unchanged, duplicate rows are kept with identical texts, and all other columns pass through.
    """
    duplicates = find_repeated_lines(docs, max_edits, fuzzy_from)
    removals = duplicates.groupBy("doc_key").agg(
        collect_list("line_no").alias("line_nos")
    )

    def remove_lines(joined: DataFrame, removal: Column) -> DataFrame:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), removal.line_nos
            )
            return array_join(
                transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = when(removal.isNull(), col("text")).otherwise(
            bind_once(split_lines("text"), join_remaining_lines)
        )
        cleaned = with_text(joined, text)
        if count_as is None:
            return cleaned.filter(removal.isNull() | has_word("text"))
        removed_count = zeroifnull(array_size(removal.line_nos))
        return cleaned.withColumn(count_as, removed_count.cast("bigint"))

    return join_results(docs, document_key(), removals, "left", remove_lines)


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_lines(docs: DataFrame, max_edits: int, fuzzy_from: int) -> DataFrame:
    """Compute each line's `place`, digests and `segments`, so the text need not be shuffled."""
    keyed = docs.select(document_key().alias("doc_key"), "text")
    numbered = keyed.select(
        "doc_key", posexplode(split_lines("text")).alias("line_no", "raw")
    )
    lines = numbered.filter(has_word("raw")).withColumn("line", _trim_line(col("raw")))
    segments = _segment_hashes(col("line"), col("length"), max_edits)
    return lines.withColumn("length", F.length("line")).select(
        *alias_columns(
            place=record(doc_key="doc_key", line_no="line_no"),
            digest=xxhash64("line"),
            second_digest=xxhash64("length", "line"),
            segments=when(col("length") >= fuzzy_from, segments),
        )
    )


def _segment_hashes(line: Column, length: Column, max_edits: int) -> Column:
    """Compute blocking keys such that any two lines within `max_edits` share at least one.

    If the shorter line is split into k + 1 segments, at least one appears unchanged in the longer
    line, at an offset bounded by the edits on either side of it (Li et al., VLDB 2012).
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        for index in range(max_edits + 1):
            start, end = (
                integer_divide(shorter_length * n, max_edits + 1)
                for n in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = substring(line, start + shift + 1, end - start)
                hashes.append(xxhash64(shorter_length, lit(index), segment))
    return array(*hashes)


def _find_candidate_lines(distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the `place` and text of each `line` that shares a segment with another line."""
    segments = distinct_lines.select("place", explode("segments").alias("key"))
    line_nos_by_doc = materialise(
        _keep_duplicate_keys(segments)
        .groupBy("place.doc_key")
        .agg(collect_set("place.line_no").alias("line_nos"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda n: record(line_no=n, line=_trim_line(lines[n]))
        )

    line_texts = join_document_text(line_nos_by_doc, docs).select(
        "doc_key", inline(bind_once(split_lines("text"), select_lines))
    )
    candidates = line_texts.select(
        record(doc_key="doc_key", line_no="line_no").alias("place"), "line"
    )
    return materialise(repartition_for_fanout(candidates.distinct(), "place"))


def _keep_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep the rows whose `key` occurs more than once. Only the keys are shuffled for the count."""
    duplicate_keys = materialise(
        df.groupBy("key").count().filter("count > 1").select("key")
    )
    return _bloom_join(df, duplicate_keys, ["key"])


def _bloom_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a selective inner join. A Bloom filter drops most unmatched rows before the shuffle."""
    candidates = materialise(bloom_prefilter(df, lookup.select(*join_keys)))
    return salted_join(candidates, never_broadcast(lookup), join_keys, ["place"])


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return each near-duplicate's `place`, first `earlier` match and edit distance (`edits`)."""
    variants = materialise(
        _keep_duplicate_keys(_hash_deletion_variants(candidates, max_edits))
    )
    first_occurrences = variants.groupBy("key").agg(F.min("place").alias("earlier"))
    pairs = materialise(
        salted_join(variants, never_broadcast(first_occurrences), ["key"], ["place"])
        .filter("earlier < place")
        .select("place", "earlier")
        .distinct()
        .join(never_broadcast(candidates), "place")
    )
    originals = candidates.select(*alias_columns(earlier="place", original="line"))
    verified = with_columns_no_pushdown(
        salted_join(pairs, never_broadcast(originals), ["earlier"], ["place"]),
        edits=_bounded_edit_distance(col("line"), col("original"), max_edits),
    ).filter("edits >= 0")
    first_match = F.min(struct("earlier", "edits")).alias("first")
    return verified.groupBy("place").agg(first_match).select("place", "first.*")


def _hash_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Compute the hash `key` of every deletion variant of each line, in constant time per variant.

    A key is the XOR of the (character, position) hashes of the remaining characters, where a gap
    occupies one position. `suffix_hashes[s][i]` is that XOR for the suffix starting at i, shifted
    right by s positions. Inserting a gap replaces one suffix hash with another.
    """
    chars = split("line", "")
    suffix_hashes = array(
        *(_suffix_hashes(chars, shift) for shift in range(max_edits + 1))
    )
    zero = lit(0)

    def build_variant_keys(suffix_hashes: Column) -> Column:
        last_index = size(suffix_hashes[0]) - 1

        def expand_variant(
            variant: Column, build_result: Callable[..., Column]
        ) -> Column:
            def insert_gap(encoded_gap: Column) -> Column:
                position = shiftright(encoded_gap, 1)
                n_deleted = encoded_gap.bitwiseAND(1)
                suffix_start = position + n_deleted
                shift = variant.shift + 1 - n_deleted
                hash_delta = suffix_hashes[variant.shift][position].bitwiseXOR(
                    suffix_hashes[shift][suffix_start]
                )
                return build_result(
                    key=variant.key.bitwiseXOR(hash_delta),
                    rest=suffix_start,
                    shift=shift,
                )

            return transform(sequence(2 * variant.rest, 2 * last_index), insert_gap)

        def expand_all_variants(
            variants: Column, build_result: Callable[..., Column]
        ) -> Column:
            return flatten(
                transform(
                    variants, lambda variant: expand_variant(variant, build_result)
                )
            )

        variants = array(record(key=suffix_hashes[0][0], rest=zero, shift=zero))
        for _ in range(max_edits - 1):
            variants = expand_all_variants(variants, record)
        return expand_all_variants(variants, lambda key, **_: key)

    return lines.select(
        "place", explode(bind_once(suffix_hashes, build_variant_keys)).alias("key")
    )


def _suffix_hashes(chars: Column, shift: int) -> Column:
    """Compute the XOR of the character hashes in every suffix, including the empty one."""
    hashes = transform(chars, lambda char, position: xxhash64(char, position + shift))
    zero = lit(0).cast("bigint")

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        shifted = F.slice(acc, stride + 1, size(acc))
        return zip_with(acc, shifted, lambda a, b: a.bitwiseXOR(coalesce(b, zero)))

    levels = sequence(lit(0), floor(log2(size(chars))).cast("int"))
    return aggregate(levels, array_append(hashes, zero), scan_step)


def _bounded_edit_distance(left: Column, right: Column, threshold: int) -> Column:
    """Return the edit distance, or -1 if it exceeds `threshold`.

    The common prefix and suffix are stripped first, since that takes only linear time.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        char_matches = zip_with(
            split(pair[0], ""), split(pair[1], ""), lambda a, b: a.eqNullSafe(b)
        )
        first_mismatch = array_position(array_append(char_matches, lit(False)), False)
        return bind_once(
            first_mismatch,
            lambda start: transform(pair, lambda s: reverse(substr(s, start))),
        )

    pair = bind_once(
        bind_once(array(left, right), strip_prefix_and_reverse),
        strip_prefix_and_reverse,
    )
    return bind_once(
        pair, lambda stripped: levenshtein(stripped[0], stripped[1], threshold)
    )
