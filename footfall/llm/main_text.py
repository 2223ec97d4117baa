"""Main content extraction by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words have positive scores and tags negative scores, with weights learned from labelled pages. A
word's score is the probability that text in its element type is content, and a tag's penalty is
proportional to the probability that it is not. A single pass then finds the highest-scoring span.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_instr,
    regexp_substr,
    when,
)

from footfall.arguments import require_positive
from footfall.functions.columns import with_columns_no_pushdown, alias_columns, record
from footfall.llm.batches import map_texts
from footfall.llm.corpus import with_struct_fields
from footfall.llm.html_tokens import (
    CONTAINER_TAGS,
    BOILERPLATE,
    INNER,
    PROSE_TAGS,
    Token,
    tokenize,
)
from footfall.llm.sampling import sample_rows
from footfall.operators.joins import repartition_for_fanout

# Penalty, in words, for a tag that is certainly not content. The value comes from the paper.
TAG_COST = 3.25

# An explicit `article` or `main` boundary is penalised as this many tags.
_BORDER_TAGS = 10

# Custom elements make the feature set unbounded, so cap the number of learned weights.
MAX_FEATURES = 1000

# Elements that often structure an article but may also be used for page layout.
_STRUCTURAL_TAGS = set(
    "caption dd dl dt figcaption figure hr section table tbody td th thead tr".split()
)

# Weight of the prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 5


@dataclass(frozen=True)
class ContentModel:
    """Learned per-feature probabilities that a token belongs to the main content."""

    chances: Mapping[str, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words, negative for a tag."""
        probability = self.chances.get(token.feature) or _prior(token.feature)
        if not token.feature.startswith("<"):
            return probability * token.words
        return (
            -TAG_COST
            * (1 - probability)
            * (_BORDER_TAGS if token.feature[1:-1] in CONTAINER_TAGS else 1)
        )

    def main_text(self, html: str) -> str:
        """Extract the full blocks overlapping the highest-scoring span, excluding boilerplate."""
        tokens = list(tokenize(html))
        block_ids = list(accumulate(int(token.ends_block) for token in tokens))
        span = _extend_to_headline(tokens, find_max_subarray(map(self.score, tokens)))
        blocks = {block_id: [] for block_id in block_ids[span]}
        for block_id, token in zip(block_ids, tokens):
            if block_id in blocks and token.feature != BOILERPLATE:
                blocks[block_id].append(token.text)
        texts = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(filter(None, texts))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice of `scores`, or an empty slice if no sum is positive."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span = slice(start, index + 1)
            best_total = total
    return best_span


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages by their single `article` element, or else single `main`, and drop the rest."""

    def find_element_span(tag: str) -> Column:
        open_pattern = lit(rf"(?i)<{tag}\b[^<>]*+>")
        close_pattern = lit(rf"(?i)</{tag}\s*+>")
        start = (
            regexp_instr("html", open_pattern)
            - 1
            + length(regexp_substr("html", open_pattern))
        )
        span = record(start=start, end=regexp_instr("html", close_pattern) - 1)
        return when(regexp_count("html", open_pattern) == 1, span)

    spans = with_columns_no_pushdown(
        pages.select("html"),
        span=coalesce(find_element_span("article"), find_element_span("main")),
    )
    labelled = spans.select(
        "html", *alias_columns(content_start="span.start", content_end="span.end")
    )
    return labelled.filter("content_start < content_end")


def fit_content_model(labelled: DataFrame, sample_pages: int = 2000) -> ContentModel:
    """Fit the feature weights on at most `sample_pages` distinct labelled pages.

    A page's main content is its `html` from `content_start` (inclusive) to `content_end`
    (exclusive). Offsets are 0-based UTF-16 code units, as in browsers and Spark's regex functions.
    Rows with a null in these columns are skipped. With no pages, the model uses its priors.
    """
    require_positive(sample_pages=sample_pages)
    html = make_valid_utf8("html").alias("html")
    examples = labelled.select(html, "content_start", "content_end").dropna()
    sample = repartition_for_fanout(sample_rows(examples, sample_pages))
    counts = (
        sample.mapInArrow(
            _count_features, "feature string, inside bigint, total bigint"
        )
        .groupBy("feature")
        .agg(*alias_columns(inside=F.sum("inside"), total=F.sum("total")))
        .orderBy(desc("total"), "feature")
        .limit(MAX_FEATURES)
    )
    return ContentModel(
        {
            feature: (content_count + _PRIOR_TOKENS * _prior(feature))
            / (total_count + _PRIOR_TOKENS)
            for feature, content_count, total_count in counts.collect()
        }
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add the main content of each full `html` as `text`, and its code point count as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by two newlines. Null, empty and boilerplate-only pages yield an empty string. If spans tie,
    the first is used. Rows are processed independently, and existing `text` and `n_chars` columns
    are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(model.main_text, html_batch.to_pylist()), pa.string())

    extracted = with_struct_fields(
        pages, record(text=map_texts("html", extract_batch, "string"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _extend_to_headline(tokens: Sequence[Token], span: slice) -> slice:
    """Extend a span with no `h1` back to the preceding one, if only layout tags separate them."""
    if all(token.feature != "h1" for token in tokens[span]):
        for index in reversed(range(span.start)):
            token = tokens[index]
            if token.words and token.feature == "h1":
                return slice(index, span.stop)
            if token.words or token.feature.strip("<>") in (
                BOILERPLATE,
                *CONTAINER_TAGS,
            ):
                break
    return span


def _prior(feature: str) -> float:
    name = feature.strip("<>")
    if name == BOILERPLATE:
        return 0.01
    if name == "a":
        return 0.8 if feature == "<a>" else 0.1
    if name == INNER:
        return 0.95
    if name in PROSE_TAGS:
        return 0.9
    return 0.3 if feature.startswith("<") and name not in _STRUCTURAL_TAGS else 0.7


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        utf16_bytes = page["html"].encode("utf-16-le")
        start, end = (
            len(utf16_bytes[: 2 * page[offset_col]].decode("utf-16-le", "ignore"))
            for offset_col in ("content_start", "content_end")
        )
        for token in tokenize(page["html"]):
            if token.words or token.feature.startswith("<"):
                total_counts[token.feature] += 1
                content_counts[token.feature] += start <= token.start < end
    if total_counts:
        rows = [
            dict(feature=name, inside=content_counts[name], total=total_counts[name])
            for name in total_counts
        ]
        yield pa.RecordBatch.from_pylist(rows)
