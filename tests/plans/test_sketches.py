"""Compare sketch estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from footfall.operators.bloom import build_filter, probe_filter
from footfall.plans.sketches.estimates import (
    approx_delay_quantiles,
    approx_distinct_users,
    known_user_filter,
)
from footfall.streaming.heavy_users import approx_heavy_users
from tests.support.awkward import awkward_tables
from tests.support.rows import at, event, uncommit_last_batch, values, write_tables


@pytest.fixture(scope="module")
def rows():
    """Return edge-case events plus two days whose user count exceeds every sketch's capacity."""
    rng = random.Random(4)
    users = [f"u{rng.randrange(30_000)}" for _ in range(50_000)]
    users += [
        f"busy{count}" for count in (200, 250, 560, 600, 3000) for _ in range(count)
    ]
    high_cardinality_events = [
        event(
            user,
            time=at(seconds=-rng.expovariate(1e-4)),
            processed_time=at(days=index % 2),
            id=10_000 + index,
        )
        for index, user in enumerate(users)
    ]
    return awkward_tables()["stored_events"] + high_cardinality_events


def test_distinct_user_estimates_are_within_tolerance_for_every_period(
    spark, tmp_path, rows
):
    users = defaultdict(list)
    for row in rows:
        day = row["event_time"].date()
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for grain, start in starts.items():
            users[grain, start, row["event_type"]].append(row["user_id"])
    assert values(
        approx_distinct_users(spark, write_tables(tmp_path, stored_events=rows))
    ) == [
        (*group_key, len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group_key, ids in sorted(users.items())
    ]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tmp_path, rows):
    groups = defaultdict(list)
    for row in rows:
        delay = (row["processed_time"] - row["event_time"]) // timedelta(microseconds=1)
        groups[row["source"], row["processed_time"].date()].append(delay)
    result = values(
        approx_delay_quantiles(spark, write_tables(tmp_path, stored_events=rows))
    )
    assert [row[:2] for row in result] == sorted(groups)
    for source, day, count, min_delay, *estimates, max_delay in result:
        delays = sorted(groups[source, day])
        assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_users_are_detected_after_restart_and_batch_replay(spark, tmp_path, rows):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    approx_heavy_users(spark, write_tables(data, stored_events=rows[-3300:]), out)
    uncommit_last_batch(out)
    result = values(
        approx_heavy_users(spark, write_tables(data, stored_events=rows[:-3300]), out)
    )
    daily_totals = Counter(row["processed_time"].date() for row in rows)
    counts = Counter((row["processed_time"].date(), row["user_id"]) for row in rows)
    assert {
        key for key, count in counts.items() if count >= daily_totals[key[0]] / 100
    } <= {row[:2] for row in result}
    for day, user, estimate, total in result:
        assert total == daily_totals[day]
        assert counts[day, user] >= total / 200
        assert abs(estimate - counts[day, user]) <= total / 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select("id", concat(lit("u"), "id").alias("key"))
    bloom_filter = build_filter(keys.filter("id < 50000"), "key")
    matches = probe_filter(keys, "key", bloom_filter, "passes").filter("passes")
    true_positives, false_positives = matches.agg(
        count_if(col("id") < 50_000), count_if(col("id") >= 50_000)
    ).first()
    assert true_positives == 50_000
    assert false_positives < 150
    assert bloom_filter.count() < 50_000 / 2


def test_known_user_filter_checks_membership_without_storing_ids(
    spark, tmp_path, awkward_dir
):
    tables = awkward_tables()
    known = {row["user_id"] for row in tables["stored_events"]}
    request_counts = Counter(
        row["user_id"]
        for row in tables["query_requests"]
        if row["kind"] != "user_prefix"
    )
    del request_counts[None]
    result = known_user_filter(spark, awkward_dir, str(tmp_path))
    assert values(result) == sorted(
        (user, count, user in known) for user, count in request_counts.items()
    )
    assert {
        dtype for _, dtype in spark.read.parquet(str(tmp_path / "known_users")).dtypes
    } == {"bigint"}
