"""Point-in-time filtering of captures against URL blocklists and allowlists.

A list is a changelog of timestamped entries. Each entry is valid from its effective time until it
expires or is superseded by the next entry for the same rule. Each capture is expanded into every
rule key that could match its URL, and an as-of join finds the entry that was valid at fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    md5,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from footfall.functions.columns import bind_once, alias_columns, record
from footfall.llm.corpus import join_results
from footfall.llm.words import null_to_empty
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.sources.storage import materialise

# In ascending precedence, to break ties between entries with the same rule and effective time.
ACTIONS = ("remove", "allow", "block")

# Extracts the host and path of a URL. The scheme, user and port are optional.
_URL_PATTERN = (
    r"^\s*+(?:[\w+.-]++://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's `url` against the list as of `fetched_at`.

    An entry has a `pattern`, an `action` (block, allow or remove), an `effective_at` timestamp and
    an optional, exclusive `expires_at`. A pattern such as `example.com/shop` matches that host and
    its subdomains, and that path and its subpaths. Schemes, ports, queries and host case are
    ignored. Among the valid entries that match a URL, the longest host takes precedence, then the
    longest path.

    Adds or overwrites `blocked` and the winning entry's `rule`, `action`, `valid_from` and
    `valid_to`; the last four are null if no entry matches. A capture without a host or fetch time
    matches nothing. Entries without a host, an effective time or a known action are ignored. Ties
    are broken by action (block, then allow, then remove) and then by latest expiry. Duplicate
    captures get identical results, and duplicate entries count once.
    """

    def add_match_columns(joined: DataFrame, matched: Column) -> DataFrame:
        fields = {
            name: matched[name] for name in ("rule", "action", "valid_from", "valid_to")
        }
        return joined.withColumns(
            {"blocked": matched.action.eqNullSafe("block"), **fields}
        )

    return join_results(
        captures,
        _capture_key(),
        _match_captures_to_rules(captures, entries),
        "left",
        add_match_columns,
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that `classify_captures` marks as blocked, leaving the rest unchanged."""
    blocked = (
        _match_captures_to_rules(captures, entries)
        .filter("action = 'block'")
        .select("capture")
    )
    return join_results(captures, _capture_key(), blocked, "left_anti")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the time intervals during which each `rule` had an `action` of block or allow.

    Intervals are half-open, [`valid_from`, `valid_to`), with a null `valid_to` if unbounded.
    `labels` and `segments` are the rule's number of host labels and path segments.
    """
    no_expiry = lit(None).cast(entries.schema["effective_at"].dataType)
    expiry = col("expires_at") if "expires_at" in entries.columns else no_expiry
    entry = record(
        precedence=array_position(lit(list(ACTIONS)), col("action")),
        lasts=expiry.isNull(),
        expires_at=expiry,
        action="action",
    )
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    rule_columns = alias_columns(
        rule=_rule(labels, segments), labels=size(labels), segments=size(segments)
    )
    changes = materialise(
        entries.select(
            *rule_columns, *alias_columns(valid_from="effective_at", entry=entry)
        )
        .filter("labels > 0 AND valid_from IS NOT NULL AND entry.precedence > 0")
        .groupBy("rule", "labels", "segments", "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    descending_window = SlicedWindow(changes, ["rule"], ["valid_from"], descending=True)
    return (
        descending_window.preceding("valid_from", "replaced_at")
        .withColumn("valid_to", least("replaced_at", "entry.expires_at"))
        .filter(
            "entry.action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
        )
        .select("rule", "labels", "segments", "entry.action", "valid_from", "valid_to")
    )


def _match_captures_to_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific rule interval valid at fetch time for each matched `capture`."""
    intervals = materialise(validity_intervals(entries))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    rule_keys = _candidate_rule_keys(max_labels or 0, max_segments or 0)
    probes = captures.filter(col("fetched_at").isNotNull()).select(
        *alias_columns(
            capture=_capture_key(),
            time="fetched_at",
            rule=explode(rule_keys),
            asks=lit(True),
        )
    )
    fields = ("valid_from", "valid_to", "action", "labels", "segments")
    interval_starts = intervals.select(
        "rule",
        *alias_columns(time="valid_from", interval=struct(*fields), asks=lit(False))
    )
    events = materialise(
        union_by_name(
            bloom_prefilter(probes, intervals.select("rule")).distinct(),
            interval_starts,
        )
    )
    # Slicing the window by time avoids skew, even if one host has a third of all captures.
    window = SlicedWindow(events, ["rule"], ["time", "asks", "capture"])
    matches = window.running(maxima={"latest": "interval"}).filter(
        "asks AND latest IS NOT NULL AND (latest.valid_to IS NULL OR time < latest.valid_to)"
    )
    by_specificity = struct(
        "labels", "segments", "rule", "action", "valid_from", "valid_to"
    )
    return (
        matches.select("capture", "rule", "latest.*")
        .groupBy("capture")
        .agg(F.max(by_specificity).alias("decision"))
        .select("capture", "decision.*")
    )


def _capture_key() -> Column:
    return record(url=unhex(md5("url")), fetched_at="fetched_at")


def _candidate_rule_keys(max_labels: int, max_segments: int) -> Column:
    """Combine every host suffix with every path prefix, up to the list's maximum rule depths."""

    def build_url_keys(url: Column) -> Column:
        def build_suffix_keys(num_labels: Column) -> Column:
            host = F.slice(url.labels, size(url.labels) - num_labels + 1, num_labels)
            depths = sequence(lit(0), least(size(url.segments), lit(max_segments)))
            return transform(
                depths, lambda depth: _rule(host, F.slice(url.segments, 1, depth))
            )

        label_limit = least(size(url.labels), lit(max_labels))
        return when(
            label_limit > 0,
            flatten(transform(sequence(lit(1), label_limit), build_suffix_keys)),
        )

    return bind_once(
        record(labels=_host_labels("url"), segments=_path_segments("url")),
        build_url_keys,
    )


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(null_to_empty(url_col), _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(
        split(trim(regexp_extract(null_to_empty(url_col), _URL_PATTERN, 2)), "/"), ""
    )


def _rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
