"""E-commerce analytics for products, carts and purchases."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions import strict_json
from footfall.functions.clock import date_of, moment
from footfall.functions.columns import alias_columns, record
from footfall.functions.text import normalize_event_type, is_event_type
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.joins import salted_join
from footfall.operators.ordering import SlicedWindow
from footfall.operators.payload import filter_by_payload_fields, with_payload_fields
from footfall.plans.behaviour.sessions import filter_session_events
from footfall.sources.event_table import (
    get_snapshot_as_of,
    filter_by_event_time,
    read_events,
)
from footfall.sources.storage import materialise

TOUCHPOINT_TYPES = ("SEARCH", "LINK_CLICK", "NOTIFICATION_CLICKED")

_AMOUNT_PATTERN = r"\A-?\d+(\.\d+)?\z"
_AMOUNT_LIMIT = 10**12


@job
def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue per product and day."""
    return compute_product_revenue(read_events(spark, data_dir))


@job
def purchase_attribution(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Attribute each purchase to the user's last prior search, link click or notification click."""
    return attribute_last_touch(read_events(spark, data_dir), timedelta(hours=hours))


@job
def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """List products left unpurchased in a user's cart for at least `hours` hours."""
    events, now = get_snapshot_as_of(read_events(spark, data_dir), as_of)
    return find_open_cart_additions(events, now).filter(
        col("last_added_at") <= moment(now) - timedelta(hours=hours)
    )


@job
def products_viewed_together(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Find the products most often viewed in the same session as each product, using exact counts."""
    return rank_co_viewed_products(read_events(spark, data_dir), size)


def compute_product_revenue(events: DataFrame) -> DataFrame:
    """Aggregate revenue per date and product, deduplicating purchases resent by the client."""
    purchases = (
        events.filter(is_event_type("PURCHASE"))
        .select("user_id", "event_time", "session_id", "event_data")
        .distinct()
    )
    return (
        with_payload_fields(purchases, "product_id", as_json=["amount"])
        .dropna(subset="product_id")
        .withColumn("amount", parse_amount("amount"))
        .groupBy(date_of("event_time").alias("purchase_date"), "product_id")
        .agg(
            *alias_columns(
                purchases=count("*"),
                buyers=count_distinct("user_id"),
                revenue=zeroifnull(F.sum("amount")).cast("decimal(28,2)"),
                unpriced=count_if(isnull("amount")),
            )
        )
    )


def parse_amount(amount_col: str) -> Column:
    """Parse a JSON number or plain decimal string to two decimals (HALF_UP), or null if invalid."""
    text = strict_json.scalar_text(amount_col)
    is_number = ~strict_json.is_string(amount_col) | text.rlike(_AMOUNT_PATTERN)
    # Only the third decimal place affects rounding. Truncate there to avoid double rounding in the cast.
    amount = regexp_replace(text, r"(\.\d{3})\d+\z", "$1").try_cast("decimal(38,24)")
    is_valid = is_number & (F.abs(amount) < lit(_AMOUNT_LIMIT).cast("decimal(38,24)"))
    return when(is_valid, F.round(amount, 2).cast("decimal(18,2)"))


def attribute_last_touch(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each purchase with the user's latest strictly earlier touchpoint, if within `lookback`."""
    candidates = events.filter(is_event_type("PURCHASE", *TOUCHPOINT_TYPES)).select(
        "user_id",
        "event_time",
        "id",
        *alias_columns(
            kind=normalize_event_type(), is_touch=is_event_type(*TOUCHPOINT_TYPES)
        )
    )
    buyer_events = materialise(
        bloom_prefilter(
            candidates, events.filter(is_event_type("PURCHASE")).select("user_id")
        )
    )
    touchpoint = when(col("is_touch"), record(time="event_time", id="id", kind="kind"))
    # Purchases sort first on timestamp ties, which excludes simultaneous touchpoints.
    user_window = SlicedWindow(
        buyer_events, ["user_id"], ["event_time", "is_touch", "id"]
    )
    purchases = user_window.running(maxima={"touch": touchpoint}).filter(
        ~col("is_touch")
    )
    attributed_touch = when(
        col("touch.time") >= col("event_time") - lookback, col("touch")
    )
    return purchases.select(
        *alias_columns(
            purchase_id="id",
            user_id="user_id",
            purchased_at="event_time",
            touch_id=attributed_touch["id"],
            touch_type=attributed_touch["kind"],
            touched_at=attributed_touch["time"],
        )
    )


def find_open_cart_additions(events: DataFrame, now: datetime) -> DataFrame:
    """Aggregate cart additions after the last purchase and up to `now`, per user and product."""
    keys = ["user_id", "product_id"]
    candidates = filter_by_event_time(events, None, now).filter(
        is_event_type("ADD_TO_CART", "PURCHASE")
    )
    cart_events = materialise(
        filter_by_payload_fields(candidates, "product_id").select(
            *keys, "event_time", "id", is_event_type("PURCHASE").alias("bought")
        )
    )
    last_purchases = (
        cart_events.filter("bought")
        .groupBy(*keys)
        .agg(F.max("event_time").alias("bought_at"))
    )
    return (
        salted_join(
            cart_events.filter(~col("bought")), last_purchases, keys, ["id"], "left"
        )
        .filter(isnull("bought_at") | (col("event_time") > col("bought_at")))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                open_additions=count("*"),
                first_added_at=F.min("event_time"),
                last_added_at=F.max("event_time"),
            )
        )
    )


def rank_co_viewed_products(events: DataFrame, size: int) -> DataFrame:
    """Rank each product's top co-viewed products; `confidence` is the share of its sessions with both."""
    views = filter_by_payload_fields(
        filter_session_events(events).filter(is_event_type("PRODUCT_VIEW")),
        "product_id",
    )
    top_pairs = top_cooccurring_items(
        views.select(*alias_columns(basket="session_id", item="product_id")), size
    )
    return top_pairs.select(
        *alias_columns(
            product_id="item",
            rank="rank",
            other_product_id="partner",
            shared_sessions="shared",
            confidence=col("shared") / col("baskets"),
        )
    )
