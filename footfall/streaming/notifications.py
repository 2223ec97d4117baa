"""Match received notifications to their clicks."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footfall.catalog import job
from footfall.functions.clock import date_of
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_event_type
from footfall.operators.ordering import SlicedWindow
from footfall.operators.payload import filter_by_payload_fields
from footfall.sources.schemas import BOOLEAN, DATE, TEXT, TIME, build_schema
from footfall.sources.storage import cached, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.memory import near_days, build_approximate_key_filter
from footfall.streaming.runner import DRAIN_TRIGGER, TriggerConfig, run, stream_table

CLICK_WINDOW = timedelta(hours=1)

_NOTIFICATION_KEY = ["user_id", "notice_id"]
_SIGNAL_SCHEMA = build_schema(
    day=DATE, user_id=TEXT, notice_id=TEXT, event_time=TIME, is_click=BOOLEAN
)
_RECEIPT_SCHEMA = build_schema(user_id=TEXT, notice_id=TEXT, received_at=TIME)


@job
def stream_notification_clicks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Upsert each notification into `notifications` with its first click within an hour, if any.

    Receipts and clicks are persisted in a state table, so they can arrive in any order, however late.
    """
    output_dir = resolve_output_dir(spark, out_dir, "notifications")
    signals_table = UpsertTable(
        spark,
        f"{output_dir}/notification_signals",
        _SIGNAL_SCHEMA,
        _SIGNAL_SCHEMA.names,
    )
    output_schema = build_schema(_RECEIPT_SCHEMA, clicked_at=TIME)
    notifications_table = UpsertTable(
        spark, f"{output_dir}/notifications", output_schema, _RECEIPT_SCHEMA.names
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as new_signals:
            within_days = partial(near_days, new_signals, "event_time", batch_id)
            # Read the receipts that a new click could match, plus all candidate clicks for them.
            date_filter = within_days(-1, 0) | (col("is_click") & within_days(1, 1))
            stored_signals = signals_table.before(
                batch_id,
                date_filter,
                build_approximate_key_filter(new_signals.select(*_NOTIFICATION_KEY)),
            )
            with cached(new_signals.unionByName(stored_signals).distinct()) as signals:
                notifications_table.upsert(batch_id, match_first_clicks(signals))
            signals_table.upsert(batch_id, new_signals)

    events = stream_table(spark, data_dir, "stored_events", pace)
    run(notification_signals(events), process_batch, output_dir, "notifications", pace)
    return notifications_table.read()


def notification_signals(events: DataFrame) -> DataFrame:
    """Extract notification receipt and click events."""
    is_click = is_event_type("NOTIFICATION_CLICKED")
    notification_events = events.filter(
        is_click | is_event_type("NOTIFICATION_RECEIVED")
    )
    return (
        filter_by_payload_fields(notification_events, "notice_id")
        .withColumns({"day": date_of("event_time"), "is_click": is_click})
        .select(*_SIGNAL_SCHEMA.names)
    )


def match_first_clicks(signals: DataFrame) -> DataFrame:
    """Match each receipt to its first click within `CLICK_WINDOW`, if any. Expects distinct rows."""
    descending_window = SlicedWindow(
        signals, _NOTIFICATION_KEY, ["event_time", "is_click"], descending=True
    )
    matched = descending_window.running(
        minima={"click": when(col("is_click"), col("event_time"))}
    )
    in_click_window = col("click") <= col("event_time") + CLICK_WINDOW
    return matched.filter(~col("is_click")).select(
        *_NOTIFICATION_KEY,
        *alias_columns(
            received_at="event_time", clicked_at=when(in_click_window, col("click"))
        ),
    )
