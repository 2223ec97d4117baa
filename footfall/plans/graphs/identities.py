"""Identity resolution: link the visitor ids and accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.operators.components import connected_components
from footfall.operators.joins import salted_join
from footfall.operators.ranking import count_by, sum_counts_by
from footfall.plans.behaviour.sessions import filter_session_events
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise

# All anonymous users share this id, so it cannot be used to link identities.
SHARED_USER_ID = "guest"


@job
def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids connected through shared sessions into identities."""
    return resolve_identities(read_events(spark, data_dir))


def resolve_identities(
    events: DataFrame, shared_user_id: str = SHARED_USER_ID
) -> DataFrame:
    """Return each user with their identity's minimum user id, user id count and event count.

    Linking each user in a session to its minimum user id connects them all without generating
    pairwise edges.
    """
    user_session_counts = materialise(count_by(events, "user_id", "session_id"))
    session_users = filter_session_events(user_session_counts).filter(
        col("user_id") != shared_user_id
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(*alias_columns(target=F.min("user_id"), users=count("*")))
        .filter(col("users") > 1)
    )
    edges = salted_join(session_users, shared_sessions, ["session_id"], ["user_id"])
    components = connected_components(
        edges.select(col("user_id").alias("source"), "target")
    )
    users = materialise(
        sum_counts_by(user_session_counts, "user_id")
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    totals = users.groupBy("component").agg(
        *alias_columns(
            identity_id=F.min("user_id"),
            identity_size=count("*"),
            identity_events=F.sum("event_count"),
        )
    )
    return salted_join(users, totals, ["component"], ["user_id"]).drop(
        "component", "event_count"
    )
