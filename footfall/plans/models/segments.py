"""Cluster users into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count_if, lit

from footfall.arguments import require_positive
from footfall.catalog import job
from footfall.functions.columns import alias_columns, record
from footfall.functions.text import is_event_type
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table

MIX_TYPES = (
    "PAGE_VIEW",
    "PRODUCT_VIEW",
    "SEARCH",
    "BUTTON_CLICK",
    "ADD_TO_CART",
    "PURCHASE",
)
SHARE_COLUMNS = tuple(f"{event_type.lower()}_share" for event_type in MIX_TYPES)


@job
def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster users by event type shares and write centroids and sizes to the `segments` table."""
    users = segment_users(read_events(spark, data_dir), segments)
    centroids = users.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(avg(column).alias(column) for column in SHARE_COLUMNS),
    )
    write_table(centroids, f"{resolve_output_dir(spark, out_dir, 'segments')}/segments")
    return users


def compute_event_type_shares(events: DataFrame) -> DataFrame:
    """Return each user's `event_count` and the share of each event type in `MIX_TYPES`."""
    count = F.count("*")
    shares = {
        column: count_if(is_event_type(event_type)) / count
        for column, event_type in zip(SHARE_COLUMNS, MIX_TYPES)
    }
    return events.groupBy("user_id").agg(*alias_columns(event_count=count, **shares))


def segment_users(events: DataFrame, segments: int) -> DataFrame:
    """Return each user's event type shares and k-means `segment`, weighting all users equally."""
    require_positive(segments=segments)
    user_shares = materialise(compute_event_type_shares(events))
    # k-means fails if k exceeds the number of distinct points.
    segments = user_shares.select(*SHARE_COLUMNS).distinct().limit(segments).count()
    if segments < 2:
        return user_shares.withColumn("segment", lit(0))
    features = user_shares.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(k=segments, seed=0, maxIter=100, tol=1e-3).fit(features)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return user_shares.withColumn("segment", _find_nearest_centroid(centroids))


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = (
        record(
            distance=sum(
                (col(column) - value) ** 2
                for column, value in zip(SHARE_COLUMNS, centroid)
            ),
            segment=lit(segment),
        )
        for segment, centroid in enumerate(centroids)
    )
    return array_min(array(*distances))["segment"]
