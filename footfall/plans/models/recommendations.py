"""Recommend products to users with collaborative filtering."""

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, posexplode, sqrt

from footfall.arguments import require_positive
from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_event_type
from footfall.operators.joins import (
    never_broadcast,
    salted_join,
    repartition_for_fanout,
    union_by_name,
)
from footfall.operators.ordering import SlicedWindow
from footfall.operators.payload import filter_by_payload_fields
from footfall.operators.ranges import join_span_entries
from footfall.operators.ranking import top_n_per_group
from footfall.plans.models.holdout import get_default_cutoff, is_before_cutoff
from footfall.session import get_task_slots
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table

INTERACTION_TYPES = ("PRODUCT_VIEW", "ADD_TO_CART", "PURCHASE")
NUM_LATENT_FACTORS = 64

# Sentinel factor for the popularity fallback, used when the latent factors yield too few candidates.
_POPULARITY_FACTOR_ID = -1


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime | None = None,
    size: int = 10,
    tastes: int = NUM_LATENT_FACTORS,
) -> DataFrame:
    """Recommend ranked products that each user had not interacted with before the cutoff."""
    events = read_events(spark, data_dir)
    history = events.filter(is_before_cutoff(cut or get_default_cutoff(events)))
    path = f"{resolve_output_dir(spark, out_dir, 'recommendations')}/recommendations"
    return write_table(recommend(history, size, tastes), path)


def recommend(
    history: DataFrame, size: int, tastes: int = NUM_LATENT_FACTORS
) -> DataFrame:
    """Factorise interactions into `tastes` latent factors and return each user's top products.

    A product's score is the maximum over all factors of user weight times product weight, with the
    product weight scaled by the square root of its user count. All users share the same product
    ranking within a factor, so the exact top `size` can be taken from the head of each ranking
    without cross joining users with the full catalogue.
    """
    require_positive(size=size, tastes=tastes)
    product_events = filter_by_payload_fields(
        history.filter(is_event_type(*INTERACTION_TYPES)), "product_id"
    )
    interactions = materialise(
        product_events.select("user_id", "product_id").distinct()
    )
    users = _assign_numeric_ids(interactions, "user_id")
    products = _assign_numeric_ids(interactions, "product_id")
    user_weights = users.withColumns(
        {"taste": lit(_POPULARITY_FACTOR_ID), "weight": lit(0.0)}
    )
    product_weights = products.withColumns(
        {"taste": lit(_POPULARITY_FACTOR_ID), "weight": lit(0.0)}
    )
    if not interactions.isEmpty():
        user_factors, product_factors = _factorise(
            interactions, users, products, tastes
        )
        user_weights = union_by_name(
            user_weights, _explode_factors(users, user_factors)
        )
        product_weights = union_by_name(
            product_weights, _explode_factors(products, product_factors)
        )
        product_weights = product_weights.withColumn(
            "weight", col("weight") * sqrt("count")
        )

    sort_columns = ["weight", "count", "product_id"]
    factor_window = SlicedWindow(
        materialise(product_weights), ["taste"], sort_columns, descending=True
    )
    # A user has seen `count` products, so the top `count + size` include at least `size` unseen ones.
    rank_ranges = user_weights.select(
        "user_id",
        "taste",
        *alias_columns(leaning="weight", first_no=lit(1), last_no=col("count") + size),
    )
    factor_candidates = join_span_entries(
        rank_ranges, factor_window.numbered("list_no"), ["taste"], block=8
    )
    score = F.max(col("leaning") * col("weight"))
    candidates = (
        union_by_name(factor_candidates, interactions.withColumn("is_own", lit(True)))
        .groupBy("user_id", "product_id")
        .agg(*alias_columns(score=score, users=F.max("count"), is_own=F.max("is_own")))
        .filter(isnull("is_own"))
    )
    top_products = top_n_per_group(
        candidates, ["user_id"], ["score", "users", "product_id"], size
    )
    return top_products.select("user_id", "rank", "product_id")


def _assign_numeric_ids(interactions: DataFrame, key: str) -> DataFrame:
    """Return each user or product with its interaction `count` and a numeric `id`."""
    counts = materialise(interactions.groupBy(key).count())
    return materialise(SlicedWindow(counts, [], [key]).numbered("id"))


def _factorise(
    interactions: DataFrame, users: DataFrame, products: DataFrame, tastes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit non-negative user and item factors by implicit ALS (Hu, Koren and Volinsky, ICDM 2008)."""
    for key, id_lookup, als_column in (
        ("user_id", users, "user"),
        ("product_id", products, "item"),
    ):
        id_lookup = never_broadcast(id_lookup.select(key, col("id").alias(als_column)))
        interactions = materialise(
            salted_join(interactions, id_lookup, [key], ["user_id", "product_id"])
        )
    ratings = repartition_for_fanout(
        interactions.select("user", "item", lit(1.0).alias("rating")), "user", "item"
    )
    estimator = ALS(
        rank=tastes,
        maxIter=8,
        regParam=3,
        implicitPrefs=True,
        alpha=10,
        nonnegative=True,
        seed=0,
    )
    estimator.setNumBlocks(get_task_slots(interactions.sparkSession))
    model = estimator.fit(ratings.sortWithinPartitions("user", "item"))
    return model.userFactors, model.itemFactors


def _explode_factors(entities: DataFrame, factors: DataFrame) -> DataFrame:
    weights = entities.join(never_broadcast(factors), "id").select(
        *entities.columns, posexplode("features").alias("taste", "weight")
    )
    return weights.filter("weight > 0")
