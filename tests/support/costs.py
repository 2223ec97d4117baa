"""Collect Spark input, shuffle and query plan metrics from an event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Yield an object populated on exit with the block's `rows_read`, `rows_shuffled` and `plans`.

    `most_rows_made` is the largest output row count of any single operator in those plans.
    """
    cost = SimpleNamespace()
    with tempfile.TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield cost
        events = list(
            map(json.loads, Path(folder, "measured").read_bytes().splitlines())
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    cost.rows_read = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    shuffle_metrics = (task["Shuffle Write Metrics"] for task in task_metrics)
    cost.rows_shuffled = sum(
        metrics["Shuffle Records Written"] for metrics in shuffle_metrics
    )
    cost.plans = "\n".join(event.get("physicalPlanDescription", "") for event in events)
    output_row_counts = Counter()
    for event in events:
        for metric in event.get("Task Info", {}).get("Accumulables", []):
            if metric.get("Name") == "number of output rows":
                output_row_counts[metric["ID"]] += int(metric["Update"])
    cost.most_rows_made = max(output_row_counts.values(), default=0)


@contextmanager
def _capture_event_log(spark, folder):
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
