"""Detect crawlers and brute-force login attacks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log,
    log2,
    nullif,
    percentile_approx,
    stddev,
    try_divide,
    when,
)

from footfall.catalog import job
from footfall.functions.boards import TOP_USERS
from footfall.functions.clock import HOUR, MICROSECOND, SECOND, elapsed, window_start
from footfall.functions.columns import alias_columns
from footfall.functions.text import normalize_event_type
from footfall.operators.joins import never_broadcast, salted_join
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import EVENT_TIME_ORDER, count_by, top_n_by_count
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise

ANOMALY_THRESHOLD = 0.6

# Number of inter-event gaps, or login failures per hour, at which a signal reaches half strength.
_EVIDENCE_HALF_SATURATION = 5

# Number of events per hour at which the volume signal reaches half strength.
_VOLUME_HALF_SATURATION = 500

# Added to every gap to avoid log(0).
_CLOCK_RESOLUTION_SECONDS = 0.01


@job
def abnormal_user_detection(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every user from 0 to 1 for bot-like behaviour and classify the anomalous ones."""
    return score_users(read_events(spark, data_dir), threshold)


@job
def top_human_users(
    spark: SparkSession,
    data_dir: str,
    size: int = TOP_USERS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Rank the most active users, excluding crawlers and password guessers."""
    users = score_users(read_events(spark, data_dir), threshold)
    is_human = isnull("abnormal_as") | (col("abnormal_as") == "attacked_account")
    human_users = users.filter(is_human).select("user_id", "event_count", "score")
    return top_n_by_count(human_users, "user_id", size)


def score_users(events: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each user's features, `score` and, at or above the threshold, `abnormal_as` label.

    A `crawler` is more regular, faster, less varied and more active than the median user, or has
    near-constant gaps at any rate, or exceeds a plausible human hourly volume. Timing signals are
    down-weighted when there are few gaps. A `password_guesser` has many failed logins in an hour,
    alone or with other user ids from the same IP address. A user id that is targeted from such an
    address but whose events are mostly not login failures is an `attacked_account`.
    """
    features = materialise(build_behaviour_features(events))
    feature_names = (
        "gap_spread",
        "typical_gap_seconds",
        "type_entropy",
        "peak_hour_events",
    )
    median_exprs = (percentile_approx(name, 0.5).alias(name) for name in feature_names)
    medians = (
        features.filter(col("gaps") >= _EVIDENCE_HALF_SATURATION)
        .agg(*median_exprs)
        .first()
    )

    def relative_shortfall(value: Column, baseline: Column) -> Column:
        return greatest(1 - try_divide(value, baseline), lit(0.0))

    def saturate(
        column: str, half_saturation: int = _EVIDENCE_HALF_SATURATION
    ) -> Column:
        return col(column) / (col(column) + half_saturation)

    signals = [
        relative_shortfall(col(name), lit(medians[name])) for name in feature_names[:-1]
    ]
    signals.append(
        relative_shortfall(lit(medians["peak_hour_events"]), col("peak_hour_events"))
    )
    # Even purely random arrivals have a log-gap standard deviation above 1.
    regularity = relative_shortfall(col("gap_spread"), lit(1.0))
    timing_score = saturate("gaps") * greatest(sum(signals) / len(signals), regularity)
    crawler_score = greatest(
        timing_score, saturate("peak_hour_events", _VOLUME_HALF_SATURATION)
    )
    user_failure_score = saturate("peak_hour_failures")
    ip_failure_score = saturate("address_failures")
    is_victim = (user_failure_score < threshold) & (
        2 * col("failures") < col("event_count")
    )
    anomaly_type = (
        when(crawler_score == col("score"), "crawler")
        .when(is_victim, "attacked_account")
        .otherwise("password_guesser")
    )
    scored = features.withColumn(
        "score", greatest(crawler_score, user_failure_score, ip_failure_score)
    )
    return scored.withColumn(
        "abnormal_as", when(col("score") >= threshold, anomaly_type)
    )


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Compute per-user event mix, peak hour, timing and login failures in one scan of `events`."""
    event_type = normalize_event_type()
    login_ip = when(
        event_type.isin("LOGIN", "LOGIN_FAILURE"), nullif("ip_address", lit(""))
    )
    derived_columns = alias_columns(
        kind=event_type, address=login_ip, hour=window_start("event_time", HOUR)
    )
    user_events = materialise(
        events.select("user_id", *EVENT_TIME_ORDER, *derived_columns)
    )
    count = col("event_count")
    entropy = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
    type_features = (
        count_by(user_events, "user_id", "kind")
        .groupBy("user_id")
        .agg(*alias_columns(event_count=F.sum(count), type_entropy=F.round(entropy, 6)))
    )
    peak_features = (
        user_events.groupBy("user_id", "hour")
        .agg(
            *alias_columns(
                events=F.count("*"), failed=count_if(col("kind") == "LOGIN_FAILURE")
            )
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                peak_hour_events=F.max("events"),
                peak_hour_failures=F.max("failed"),
                failures=F.sum("failed"),
            )
        )
    )
    features = type_features.join(peak_features, "user_id").join(
        _compute_timing_features(user_events), "user_id"
    )
    return features.join(
        _compute_peak_ip_failures(user_events), "user_id", "left"
    ).fillna({"address_failures": 0})


def _compute_timing_features(events: DataFrame) -> DataFrame:
    """Compute per-user gap statistics on a log scale, so regularity is independent of event rate."""
    window = SlicedWindow(
        events.select("user_id", *EVENT_TIME_ORDER), ["user_id"], EVENT_TIME_ORDER
    )
    gap_seconds = elapsed("before", "event_time") / (SECOND // MICROSECOND)
    log_gap = log(gap_seconds + _CLOCK_RESOLUTION_SECONDS)
    return (
        window.preceding("event_time", "before")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                gaps=F.count(log_gap),
                typical_gap_seconds=F.round(exp(avg(log_gap)), 6),
                gap_spread=F.round(stddev(log_gap), 6),
            )
        )
    )


def _compute_peak_ip_failures(events: DataFrame) -> DataFrame:
    """Return each user's peak net failure count over the (IP, hour) pairs of their failed logins.

    Successes are subtracted from failures so that typos behind a shared office IP are not flagged.
    """
    logins = events.dropna(subset="address")
    is_failure = col("kind") == "LOGIN_FAILURE"
    net_failures = (count_if(is_failure) - count_if(~is_failure)).alias("surplus")
    hourly_ip_failures = (
        logins.groupBy("address", "hour").agg(net_failures).filter("surplus > 0")
    )
    failed_logins = salted_join(
        logins.filter(is_failure),
        never_broadcast(hourly_ip_failures),
        ["address", "hour"],
        ["id"],
    )
    return failed_logins.groupBy("user_id").agg(
        F.max("surplus").alias("address_failures")
    )
