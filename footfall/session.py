"""Spark session setup and recommended configuration for the jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, generated class names include the codegen stage ID, so identical stages recompile.
_CODEGEN_CLASS_ID_SETTING = "spark.sql.codegen.useIdInClassName"

# Spark cannot read this file from a zipped package; the pools then share task slots equally.
_SCHEDULER_POOLS_FILE = Path(__file__).resolve().with_name("pools.xml")

# These settings tune performance and memory usage; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    **(
        {"spark.scheduler.allocation.file": _SCHEDULER_POOLS_FILE.as_uri()}
        if _SCHEDULER_POOLS_FILE.is_file()
        else {}
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    _CODEGEN_CLASS_ID_SETTING: "false",
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def uses_fair_scheduler(spark: SparkSession) -> bool:
    """Return whether the scheduler mode is FAIR rather than FIFO."""
    return (
        spark.sparkContext.getConf().get("spark.scheduler.mode", "FIFO").upper()
        == "FAIR"
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def reusing_generated_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily let identical codegen stages share one compiled class across iterations."""
    previous_value = spark.conf.get(_CODEGEN_CLASS_ID_SETTING)
    spark.conf.set(_CODEGEN_CLASS_ID_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_CODEGEN_CLASS_ID_SETTING, previous_value)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
