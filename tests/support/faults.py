"""Fault injection helpers that simulate job crashes and executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Crash(Exception):
    """A simulated process crash."""


def inject_crash(target, method_name, after=0):
    """Return a patch that lets the first `after` calls to a method through, then raises `Crash`."""
    original = getattr(target, method_name)
    call_counter = count()

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) >= after:
            raise Crash
        return original(*args, **kwargs)

    return patch.object(target, method_name, crashing_wrapper)


@contextmanager
def losing_executors(spark, first_pause=0.3):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    The delay between losses increases so that jobs can still finish on a slow machine.
    """
    context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = context.sc().env()

    def simulate_executor_loss():
        delays = count(first_pause, 0.03)
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in context.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
