"""Sessionization of user events into visits, split by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_event_type
from footfall.operators.runs import SessionizationRule
from footfall.sources.schemas import BIGINT, TEXT, TIME, build_schema
from footfall.sources.storage import resolve_output_dir
from footfall.streaming.memory import RunTable
from footfall.streaming.runner import DRAIN_TRIGGER, TriggerConfig, run, stream_table

VISIT_RULE = SessionizationRule(
    keys=["user_id"],
    time="event_time",
    pause=timedelta(minutes=30),
    folds={"event_count": F.sum, "purchases": F.sum},
)
_VISIT_SCHEMA = build_schema(
    user_id=TEXT, started_at=TIME, ended_at=TIME, event_count=BIGINT, purchases=BIGINT
)


@job
def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Sessionize each user's events into the `visits` table using a 30-minute inactivity gap.

    Late events are never dropped: they can extend a stored visit or merge two visits.
    """
    output_dir = resolve_output_dir(spark, out_dir, "visits")
    visits_table = RunTable(spark, f"{output_dir}/visits", VISIT_RULE, _VISIT_SCHEMA)
    metric_cols = alias_columns(
        event_count=lit(1), purchases=is_event_type("PURCHASE").cast("int")
    )
    events_df = stream_table(spark, data_dir, "stored_events", pace)
    run(
        events_df.select("user_id", "event_time", *metric_cols),
        visits_table.add,
        output_dir,
        "visits",
        pace,
    )
    return visits_table.read()
