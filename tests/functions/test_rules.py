"""Boundary tests for the column expression helpers."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from footfall.functions import clock, grading, routing, text
from footfall.functions.columns import fingerprint
from tests.support.rows import table


def evaluate(spark, schema, inputs, expression):
    """Evaluate the expression for each input and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


def assert_maps(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_hot_level_thresholds_are_inclusive(spark):
    cases = {49: "NORMAL", 50: "TRENDING", 99: "TRENDING", 100: "HOT"}
    assert_maps(
        spark, "n bigint", grading.DEFAULT_GRADING_THRESHOLDS.hot_level("n"), cases
    )


def test_activity_level_thresholds_are_inclusive(spark):
    cases = {
        99: "LOW",
        100: "MEDIUM",
        499: "MEDIUM",
        500: "HIGH",
        999: "HIGH",
        1000: "VERY_HIGH",
    }
    assert_maps(
        spark, "n bigint", grading.DEFAULT_GRADING_THRESHOLDS.activity_level("n"), cases
    )


def test_activity_score_weights_distinct_event_types(spark):
    score = grading.activity_score("events", "types")
    assert_maps(
        spark, "events bigint, types bigint", score, {(0, 0): 0.0, (3, 2): 23.0}
    )


def test_trend_requires_change_above_twenty_percent(spark):
    growth_and_trend = struct(
        grading.growth_pct("now", "was"),
        grading.GradingThresholds().is_trend("now", "was"),
    )
    cases = {
        (5, 0): (100.0, True),
        (12, 10): (20.0, False),
        (13, 10): (30.0, True),
        (8, 10): (-20.0, False),
        (7, 10): (-30.0, True),
    }
    assert_maps(spark, "now bigint, was bigint", growth_and_trend, cases)


def test_default_and_compact_routes_differ_only_on_clicks(spark):
    topics = struct(
        routing.route_to_topic("t"), routing.route_to_topic("t", routing.COMPACT_ROUTES)
    )
    cases = {
        "PAGE_VIEW": ("pageview", "pageview"),
        "button_click": ("click", "other"),
        "LINK_CLICK": ("click", "other"),
        "CLICK": ("other", "click"),
        "Search": ("search", "search"),
        "PURCHASE": ("purchase", "purchase"),
        "PURCHASE ": ("other", "other"),
        None: ("base", "base"),
    }
    assert_maps(spark, "t string", topics, cases)


def test_critical_types_ignore_case_but_not_spaces(spark):
    cases = {
        "purchase": True,
        "CHECKOUT": True,
        "Login_Failure": True,
        " PURCHASE": False,
        None: False,
    }
    assert_maps(spark, "t string", routing.is_critical("t"), cases)


def test_client_address_uses_first_hop_or_falls_back_to_peer(spark):
    cases = {
        " 192.0.2.9\t, 10.0.0.1": "192.0.2.9",
        ",x": "",
        " ": "",
        "": "peer",
        None: "peer",
    }
    assert_maps(
        spark, "header string", routing.client_address("header", lit("peer")), cases
    )


def test_non_breaking_space_is_not_blank(spark):
    cases = {None: True, "": True, " \t\n\x00": True, " ": False, " a": False}
    assert_maps(spark, "t string", text.is_blank("t"), cases)


def test_fold_case_handles_unicode_and_trims_only_trailing_spaces(spark):
    cases = {"straße  ": "STRASSE", " é": " É", "a\t": "A\t"}
    assert_maps(spark, "t string", text.fold_case("t"), cases)


def test_month_lookback_clamps_to_month_end(spark):
    end = datetime(2024, 3, 31, 10)
    cases = {
        "Month": datetime(2024, 2, 29, 10),
        "WEEK": end - timedelta(days=7),
        "hour": end - timedelta(hours=1),
        "fortnight": end - timedelta(days=1),
        None: end - timedelta(days=1),
    }
    assert_maps(
        spark, "period string", clock.lookback_start(clock.moment(end), "period"), cases
    )


def test_parse_period_key_returns_null_for_invalid_keys(spark):
    invalid_keys = [
        "2024-01-15-24",
        "2024-02-30",
        "2024-1-15",
        "2024-01-15\n",
        "2024-01-15 14",
        None,
    ]
    cases = {
        "2024-01-15-14": datetime(2024, 1, 15, 14),
        "2024-01-15": datetime(2024, 1, 15),
    }
    assert_maps(
        spark,
        "key string",
        clock.parse_period_key("key")[0],
        cases | dict.fromkeys(invalid_keys),
    )


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    inputs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")]
    fingerprints = evaluate(spark, "x string, y string", inputs, fingerprint("x", "y"))
    assert len(set(map(bytes, fingerprints))) == len(inputs)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1, 1, 8)), min_size=20, max_size=40))
def test_time_buckets_match_python_datetime(spark, times):
    times = [
        *times,
        datetime(2025, 3, 9, 2, 37),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    buckets = struct(
        clock.hour_start("t"),
        clock.time_bucket_start("t", 5 * clock.MINUTE),
        clock.monday_of("t").cast("string"),
        clock.hour_key("t"),
    )
    expected = [
        (
            time.replace(minute=0, second=0, microsecond=0),
            time.replace(minute=time.minute // 5 * 5, second=0, microsecond=0),
            date.fromordinal(time.toordinal() - time.weekday()).isoformat(),
            time.isoformat("-", "hours"),
        )
        for time in times
    ]
    assert evaluate(spark, "t timestamp_ntz", times, buckets) == expected
