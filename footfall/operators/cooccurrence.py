"""Top co-occurring items for each item, by shared basket count. Exact for baskets of any size.

A small basket adds a bounded number of partners to each of its items. A large one, such as a
crawler's session, would add a quadratic number of pairs, so it is never exploded into rows:

* Items that occur in exactly the same large baskets form an equivalence class, called a *kind*.
  Overlaps are counted between kinds instead of items.
* Kinds are compared one pair of blocks at a time, in arrays. Each block pair emits only the top
  partners of each kind, plus the counts needed by pairs from small baskets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.columns import alias_columns, integer_divide
from footfall.operators.joins import (
    lookup_join,
    never_broadcast,
    salted_join,
    repartition_for_fanout,
    union_by_name,
)
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import top_n_per_group
from footfall.session import register_module_by_value
from footfall.sources.storage import materialise

MAX_SMALL_BASKET_SIZE = 64

# Bounds memory use: a task holds at most about 2 * KINDS_PER_BLOCK**2 counts.
KINDS_PER_BLOCK = 1024

_BLOCK_PAIR_KEYS = ("block", "partner_block")
_KIND_PAIR_KEYS = ["kind", "partner_kind"]


def top_cooccurring_items(
    contents: DataFrame, size: int, basket_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the top `size` partners of each item in `contents`, a table of `basket` and `item`.

    The result has `item`, `rank`, `partner`, the number of baskets `shared` and the item's own
    number of `baskets`. Ties go to the greater partner. Baskets with more than `basket_threshold`
    items are treated as large, which affects only performance.
    """
    contents = materialise(contents.select("basket", "item").distinct())
    basket_sizes = contents.groupBy("basket").agg(count("*").alias("width"))
    large_baskets = materialise(basket_sizes.filter(col("width") > basket_threshold))
    if large_baskets.isEmpty():
        pairs = _count_small_basket_pairs(contents)
    else:
        with_sizes = materialise(
            salted_join(contents, large_baskets, ["basket"], ["item"], "left")
        )
        small_basket_pairs = _count_small_basket_pairs(
            with_sizes.filter(isnull("width"))
        )
        pairs = _add_large_basket_counts(
            small_basket_pairs, with_sizes.filter(isnotnull("width")), size
        )
    basket_counts = contents.groupBy("item").agg(count("*").alias("baskets"))
    return top_n_per_group(pairs, ["item"], ["shared", "partner"], size).join(
        basket_counts, "item"
    )


def _count_small_basket_pairs(contents: DataFrame) -> DataFrame:
    return (
        repartition_for_fanout(contents, "basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .withColumn("item", explode("items"))
        .select("item", explode(array_remove("items", col("item"))).alias("partner"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )


def _add_large_basket_counts(
    small_basket_pairs: DataFrame, large_basket_items: DataFrame, size: int
) -> DataFrame:
    """Return exact counts for candidate pairs guaranteed to include each item's top partners.

    A partner that shares no small basket can qualify only if it ranks top on large baskets alone.
    """
    item_kinds = materialise(_assign_item_kinds(large_basket_items))
    partner_kinds = item_kinds.select(
        *alias_columns(partner="item", partner_kind="kind")
    )
    pairs = small_basket_pairs.join(item_kinds, "item", "left").join(
        partner_kinds, "partner", "left"
    )
    pairs = materialise(pairs.select("item", "partner", "shared", *_KIND_PAIR_KEYS))
    requested_pairs = pairs.select(*_KIND_PAIR_KEYS).dropna().distinct()
    basket_kinds = large_basket_items.join(item_kinds.filter("is_greatest"), "item")
    overlaps = materialise(
        _count_shared_baskets(basket_kinds, requested_pairs, size + 1)
    )

    pairs_with_overlap = lookup_join(
        pairs, overlaps.filter("was_asked"), _KIND_PAIR_KEYS, ["item"], "left"
    )
    top_items_per_kind = top_n_per_group(
        partner_kinds, ["partner_kind"], ["partner"], size + 1
    ).drop("rank")
    candidates = salted_join(
        overlaps.filter("NOT was_asked"), top_items_per_kind, ["partner_kind"], ["kind"]
    )
    top_candidates = materialise(
        top_n_per_group(candidates, ["kind"], ["overlap", "partner"], size + 1)
    )
    candidate_pairs = lookup_join(
        repartition_for_fanout(item_kinds, "item"), top_candidates, ["kind"], ["item"]
    )
    return (
        union_by_name(pairs_with_overlap, candidate_pairs.filter("item != partner"))
        .groupBy("item", "partner")
        .agg(F.max(zeroifnull("shared") + zeroifnull("overlap")).alias("shared"))
    )


def _assign_item_kinds(large_basket_items: DataFrame) -> DataFrame:
    """Assign each item a `kind`. Kinds are numbered in the order of their greatest items."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "basket").cast("decimal(20,0)")) for seed in (1, 2)
    )
    fingerprints = materialise(
        large_basket_items.groupBy("item").agg(
            concat_ws(":", *hash_sums).alias("baskets")
        )
    )
    basket_sets = materialise(
        fingerprints.groupBy("baskets").agg(F.max("item").alias("greatest"))
    )
    kinds = SlicedWindow(basket_sets, [], ["greatest"]).numbered("kind")
    return salted_join(
        fingerprints, never_broadcast(kinds), ["baskets"], ["item"]
    ).select("item", "kind", (col("item") == col("greatest")).alias("is_greatest"))


def _count_shared_baskets(
    basket_kinds: DataFrame, requested_pairs: DataFrame, size: int
) -> DataFrame:
    """Count shared baskets for requested kind pairs (`was_asked`) and each kind's top partners."""
    register_module_by_value(__name__)
    width = KINDS_PER_BLOCK
    blocks = basket_kinds.groupBy(
        "basket", integer_divide("kind", width).alias("block")
    )
    blocks = materialise(blocks.agg(collect_list(col("kind") % width).alias("slots")))
    partner_blocks = blocks.select(
        "basket", *alias_columns(partner_block="block", partner_slots="slots")
    )
    block_pairs = salted_join(
        blocks, never_broadcast(partner_blocks), ["basket"], ["block"]
    ).drop("basket")
    cell_requests = requested_pairs.select(
        *(
            integer_divide(kind, width).alias(block)
            for kind, block in zip(_KIND_PAIR_KEYS, _BLOCK_PAIR_KEYS)
        ),
        (col("kind") % width * width + col("partner_kind") % width).alias("asked_cell"),
    )

    def count_block_overlaps(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells, counts, requested_cells = _count_cells(batches, width)
        block, partner_block = (scalar.as_py() for scalar in key)
        selectors = {
            False: _top_indices_per_row(cells, counts, width, size),
            True: np.isin(cells, requested_cells),
        }
        for is_requested, selector in selectors.items():
            slots, partner_slots = np.divmod(cells[selector], width)
            kinds = [block * width + slots, partner_block * width + partner_slots]
            columns = [*kinds, counts[selector], np.full(len(slots), is_requested)]
            yield pa.record_batch(
                columns, names=[*_KIND_PAIR_KEYS, "overlap", "was_asked"]
            )

    grouped = repartition_for_fanout(
        union_by_name(block_pairs, cell_requests), *_BLOCK_PAIR_KEYS
    ).groupBy(*_BLOCK_PAIR_KEYS)
    schema = "kind bigint, partner_kind bigint, overlap bigint, was_asked boolean"
    requested_partner = when(col("was_asked"), col("partner_kind"))
    overlaps = grouped.applyInArrow(count_block_overlaps, schema).withColumn(
        "answer", requested_partner
    )
    top_overlaps = top_n_per_group(
        overlaps, ["kind", "answer"], ["overlap", "partner_kind"], size
    )
    return top_overlaps.select(*_KIND_PAIR_KEYS, "overlap", "was_asked")


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[np.ndarray, ...]:
    """Return a block pair's nonzero cells, their shared basket counts and the requested cells."""
    cells = counts = np.zeros(0, np.int64)
    requested_cells = []
    pending = []
    pending_count = 0
    for batch in batches:
        requested_cells.append(batch["asked_cell"].drop_null().to_numpy())
        for slots, partner_slots in zip(
            batch["slots"].drop_null(), batch["partner_slots"].drop_null()
        ):
            pending.append(
                np.add.outer(
                    slots.values.to_numpy() * width, partner_slots.values
                ).ravel()
            )
            pending_count += len(pending[-1])
            if pending_count > width**2:
                (cells, counts), pending, pending_count = (
                    _merge_cell_counts(cells, counts, pending),
                    [],
                    0,
                )
    return *_merge_cell_counts(cells, counts, pending), np.concatenate(requested_cells)


def _merge_cell_counts(
    cells: np.ndarray, counts: np.ndarray, pending: list
) -> tuple[np.ndarray, np.ndarray]:
    merged, totals = np.unique(np.concatenate([cells, *pending]), return_counts=True)
    totals[np.searchsorted(merged, cells)] += counts - 1
    return merged, totals


def _top_indices_per_row(
    cells: np.ndarray, counts: np.ndarray, width: int, size: int
) -> np.ndarray:
    """Return the indices of each row's `size` highest counts. Ties go to the higher column."""
    rows = cells // width
    rank_from_end = np.searchsorted(rows, rows, "right") - np.arange(len(rows))
    return np.lexsort((counts, rows))[rank_from_end <= size]
