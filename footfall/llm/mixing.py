"""Source mixing to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, the mixture uses those closest
in relative entropy to sampling every document once. They have the form
min(cap, exp(multiplier * size)), with one multiplier per source. The multipliers minimise a convex
dual and are found by Newton's method, with Spark aggregating the gradient and curvature in each
iteration. The rates are then rounded to integer copy counts.

Documents with the same source and size share a rate, so the solver iterates over (source, size)
cells rather than documents. No per-source data is collected to the driver, since there may be as
many sources as hosts.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.arguments import ArgumentError, require_positive
from footfall.functions.columns import alias_columns, record
from footfall.llm.corpus import document_key, deduplicate_by_key, join_results
from footfall.llm.words import null_to_empty, split_on_whitespace
from footfall.operators.joins import fits_broadcast, lookup_join, never_broadcast
from footfall.operators.ordering import SlicedWindow
from footfall.operators.propagation import ConvergenceError, IterationStateStore
from footfall.sources.storage import materialise

Weights = Mapping[str | None, float] | Sequence[float]

# Newton's method stops when every source's word count is within this relative error of its target.
TOLERANCE = 1e-4
_MAX_ITERATIONS = 100


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of `docs` so that each `source` meets its target.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a list assigned
    round-robin to the sources in code point order, nulls last. The corpus's total word count is
    split among the sources by weight. Each target is capped at `max_copies` times the source size,
    and the excess is redistributed to the other sources.

    With `length_tilt` 1, entropy is measured per document: as few documents as possible are
    dropped or duplicated, and these are the long ones. With 0 it is measured per word, and all
    documents in a source have the same rate.

    Returns `doc_id`, `doc_key`, `source`, `size` (in words), `source_size`, `target`, `rate` and
    `copies`. A source's word count deviates from its target by little more than half its longest
    document at worst, and usually by far less. A null source is treated as its own source. Null
    texts and texts with no words get zero copies. Duplicate rows are planned independently, ties
    are broken by a hash seeded with `seed`, results are deterministic, and other columns are not
    read.
    """
    require_positive(max_copies=max_copies, weights=len(weights))
    if not 0 <= length_tilt <= 1:
        raise ArgumentError(f"length_tilt must be from 0 to 1, not {length_tilt}.")
    source = col("source").cast("string")
    doc_sizes = materialise(
        docs.select(
            *alias_columns(
                doc_key=document_key("source"),
                group=record(unnamed=source.isNull(), name=null_to_empty(source)),
                size=F.size(split_on_whitespace("text")).cast("bigint"),
            )
        )
    )
    cells = materialise(
        doc_sizes.groupBy("group", "size").agg(count("*").alias("documents"))
    )
    targets = _compute_source_targets(
        _assign_source_weights(cells, weights), max_copies
    )
    rates = _solve_sampling_rates(
        cells, targets, max_copies, F.pow("size", length_tilt)
    )
    quotas = materialise(_allocate_extra_copies(rates))

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_key"))
    ranked = SlicedWindow(hashed, ["group", "size"], ["draw"]).numbered("place")
    copies = floor("rate") + (col("place") <= col("extra_copies")).cast("bigint")
    return lookup_join(ranked, quotas, ["group", "size"], ["place"]).select(
        "doc_key.doc_id",
        "doc_key",
        when(~col("group.unnamed"), col("group.name")).alias("source"),
        "size",
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to `plan_mixture`, with one row per copy and a 1-based `copy_no`.

    Other columns pass through. The copy counts of duplicate rows are summed.
    """
    plan = materialise(plan_mixture(docs, weights, max_copies, length_tilt, seed))
    copy_counts = (
        plan.groupBy("doc_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    def explode_copies(joined: DataFrame, doc_plan: Column) -> DataFrame:
        return joined.withColumn("copy_no", explode(sequence(lit(1), doc_plan.copies)))

    key = document_key("source")
    return join_results(
        deduplicate_by_key(docs, key, plan), key, copy_counts, "inner", explode_copies
    )


def _assign_source_weights(cells: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's `group`, `source_size` and `weight`."""
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not all(0 <= value < math.inf for value in values):
        raise ArgumentError("Weights must be finite and not negative.")
    word_count = F.sum(col("size") * col("documents"))
    sources = materialise(cells.groupBy("group").agg(word_count.alias("source_size")))
    if isinstance(weights, Mapping):
        groups = (
            record(unnamed=lit(name is None), name=lit(name or "")) for name in weights
        )
        weight_index = array_position(array(*groups), col("group")) - 1
    else:
        sources = SlicedWindow(sources, [], ["group"]).numbered("number")
        weight_index = (col("number") - 1) % len(values)
    weight = zeroifnull(get(lit(values), weight_index.cast("int")))
    return materialise(sources.select("group", "source_size", weight.alias("weight")))


def _compute_source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Increase the words per unit of weight until the capped `target`s sum to the corpus size."""
    cap = max_copies * col("source_size")
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            F.sum(col("source_size") - when(is_capped, cap).otherwise(0)).alias(
                "words"
            ),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.capped == prev_capped_count or not totals.weight:
            target = least(col("weight") * words_per_weight, cap.cast("double"))
            return sources.select("group", "source_size", target.alias("target"))
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        prev_capped_count = totals.capped


def _solve_sampling_rates(
    cells: DataFrame, targets: DataFrame, max_copies: int, tilt: Column
) -> DataFrame:
    """Solve for each cell's sampling `rate` and add it along with `source_size` and `target`."""
    uncapped_rate = exp(col("multiplier") * tilt)
    is_empty = (col("size") == 0) | (col("target") == 0)
    is_capped = (uncapped_rate > max_copies) | (
        col("target") >= max_copies * col("source_size")
    )
    rate = when(is_empty, 0.0).when(is_capped, max_copies).otherwise(uncapped_rate)
    expected_words = col("documents") * col("size") * rate
    agg_exprs = alias_columns(
        words=_exact_sum(expected_words),
        slope=_exact_sum(when(~is_capped, expected_words * tilt)),
    )
    join_hint = broadcast if fits_broadcast(targets) else never_broadcast

    # The tilt is at least 1, so the multiplier lies between 0 and the log of the mean rate.
    log_mean_rate = zeroifnull(log(try_divide("target", "source_size")))
    zero = lit(0.0)
    state = targets.withColumns(
        dict(
            multiplier=zero,
            low=least(log_mean_rate, zero),
            high=greatest(log_mean_rate, zero),
        )
    )
    state_store = IterationStateStore(cells.sparkSession, "balancing")
    for _ in range(_MAX_ITERATIONS):
        by_source = cells.join(join_hint(state), "group").groupBy(*state.columns)
        source_totals = state_store.save("sums", by_source.agg(*agg_exprs))
        if source_totals.filter(~_has_converged()).isEmpty():
            solved_cells = cells.join(join_hint(source_totals), "group")
            return solved_cells.select(
                *cells.columns, "source_size", "target", rate.alias("rate")
            )
        state = _newton_step(source_totals).select(*state.columns)
    raise ConvergenceError(
        f"The rates did not meet their targets within {_MAX_ITERATIONS} steps."
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result, unlike a sum of doubles, is independent of row order."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _has_converged() -> Column:
    return F.abs(col("words") - col("target")) <= TOLERANCE * greatest(
        "target", lit(1.0)
    )


def _newton_step(source_totals: DataFrame) -> DataFrame:
    """Take one bracketed Newton step towards log(words) = log(target).

    The rate cap can make a step overshoot the bracket, in which case it falls back to bisection.
    """
    multiplier = col("multiplier")
    is_below_target = col("words") < col("target")
    low = when(is_below_target, multiplier).otherwise(col("low"))
    high = when(is_below_target, col("high")).otherwise(multiplier)
    proposal = multiplier + log(try_divide("target", "words")) * try_divide(
        "words", "slope"
    )
    epsilon = 1e-9 * (high - low)
    is_in_bracket = proposal.between(low - epsilon, high + epsilon)
    next_multiplier = when(is_in_bracket, proposal).otherwise((low + high) / 2)
    return source_totals.withColumns(
        dict(
            multiplier=when(_has_converged(), multiplier).otherwise(next_multiplier),
            low=low,
            high=high,
        )
    )


def _allocate_extra_copies(rates: DataFrame) -> DataFrame:
    """Add `extra_copies`, the number of documents in each cell whose rate is rounded up.

    Each cell's rounding error carries over to the next smaller document size, which can correct it
    more precisely. A source of n words has fewer than sqrt(2n) + 1 cells, so they fit in one task.
    """

    def round_source_rates(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("size", "descending")])
        residual_words, extra_copies = 0.0, []
        columns = (cells[name].to_pylist() for name in ("size", "documents", "rate"))
        for size, doc_count, rate in zip(*columns):
            residual_words += doc_count * size * (rate % 1)
            extra_copies.append(
                min(max(round(residual_words / size), 0), doc_count) if rate % 1 else 0
            )
            residual_words -= extra_copies[-1] * size
        return cells.append_column("extra_copies", pa.array(extra_copies, pa.int64()))

    schema = rates.withColumn("extra_copies", lit(None).cast("bigint")).schema
    return rates.groupBy("group").applyInArrow(round_source_rates, schema)
