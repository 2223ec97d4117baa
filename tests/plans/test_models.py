"""Test that models outperform simple baselines on the holdout week without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.plans.models.abnormal_users import (
    abnormal_user_detection,
    top_human_users,
)
from footfall.plans.models.next_event import fit_transition_model, next_event_prediction
from footfall.plans.models.propensity import purchase_propensity
from footfall.plans.models.recommendations import (
    INTERACTION_TYPES,
    product_recommendations,
)
from footfall.plans.models.segments import SHARE_COLUMNS, user_segments
from footfall.plans.models.traffic import hourly_traffic_forecast
from tests.support.awkward import awkward_tables
from tests.support.rows import (
    at,
    event,
    make_events_df,
    get_payload_field,
    read_rows,
    values,
    write_tables,
)

WEEK = timedelta(weeks=1)


def split(rows):
    """Split rows by processing time and return the cutoff, training rows and holdout rows."""
    cutoff = datetime.combine(
        max(row["processed_time"] for row in rows).date() - WEEK, time.min
    )
    history = [row for row in rows if row["processed_time"] < cutoff]
    return cutoff, history, [row for row in rows if row["processed_time"] >= cutoff]


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def products_by_user(rows):
    products = defaultdict(set)
    for row in rows:
        product = get_payload_field(row, "product_id")
        if product is not None and row["event_type"].upper() in INTERACTION_TYPES:
            products[row["user_id"]].add(product)
    return dict(products)


def test_segments_are_compact_and_centroids_are_written(spark, tmp_path, large_dir):
    users = user_segments(spark, large_dir, str(tmp_path)).toPandas()
    points = users[list(SHARE_COLUMNS)].to_numpy()
    centroids = users.groupby("segment")[list(SHARE_COLUMNS)].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    written = pd.read_parquet(tmp_path / "segments").set_index("segment").sort_index()
    assert np.allclose(written[list(SHARE_COLUMNS)], centroids)
    assert written.users.sum() == len(users)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    rows = [
        event("ann"),
        event("bob", "page_view"),
        event("cyd", "SEARCH"),
        event("cyd", "LOGIN"),
    ]
    ann, bob, cyd = values(
        user_segments(spark, write_tables(tmp_path, stored_events=rows))
    )
    assert ann[1:] == bob[1:]
    assert cyd[1:-1] == (2, 0, 0, 0.5, 0, 0, 0)
    assert cyd[-1] != ann[-1]


def test_propensity_auc_exceeds_activity_baseline(spark, tmp_path, large_dir):
    cutoff, history, holdout = split(read_rows(large_dir))
    result = purchase_propensity(spark, large_dir, str(tmp_path))
    users = result.toPandas().set_index("user_id")
    buyers = {
        row["user_id"]
        for row in holdout
        if row["event_type"].upper() == "PURCHASE"
        and row["processed_time"] < cutoff + WEEK
    }
    assert users.history_events.to_dict() == Counter(row["user_id"] for row in history)
    assert (users.purchased == users.index.isin(buyers)).all()
    assert users.score.between(0, 1).all()
    baseline = area_under_roc(users.history_events, users.purchased)
    assert area_under_roc(users.score, users.purchased) > max(baseline, 0.7)
    reloaded = purchase_propensity(
        spark, large_dir, model_path=str(tmp_path / "propensity_model")
    )
    assert values(reloaded) == values(result)


def test_propensity_scores_users_without_positive_training_examples(spark, tmp_path):
    rows = [
        event(time=at(days=-30)),
        event("bob", time=at(days=-9)),
        event("bob", "PURCHASE", at(days=-1)),
    ]
    result = values(
        purchase_propensity(
            spark, write_tables(tmp_path, stored_events=[*rows, event("cyd")])
        )
    )
    assert [row[:3] for row in result] == [("ann", 1, False), ("bob", 1, True)]
    assert all(0 < row[3] < 1 for row in result)


@pytest.mark.parametrize("weeks", [1, 4])
def test_training_weeks_limits_examples_but_not_history(spark, tmp_path, weeks):
    data_dir = write_tables(tmp_path, stored_events=[event(time=at(days=-90)), event()])
    (user,) = purchase_propensity(spark, data_dir, training_weeks=weeks).collect()
    # With no positive labels, the score is the smoothed base rate over one example per week.
    assert (user.history_events, user.score) == (1, pytest.approx(1 / (weeks + 2)))


def test_next_event_prediction_outperforms_majority_class_baseline(
    spark, tmp_path, usual_dir
):
    result = next_event_prediction(spark, usual_dir, str(tmp_path))
    rows = result.toPandas()
    assert len(rows) >= 1000
    assert (
        rows.predicted_type == rows.actual_type
    ).sum() > rows.actual_type.value_counts().max()
    reloaded = next_event_prediction(
        spark, usual_dir, model_path=str(tmp_path / "next_event_model")
    )
    assert values(reloaded) == values(result)


def test_next_event_prediction_covers_all_holdout_transitions(spark, awkward_dir):
    rows = awkward_tables()["stored_events"]
    cutoff, history, _ = split(rows)
    expected, last_type = [], {}
    for row in sorted(rows, key=lambda row: (row["event_time"], row["id"])):
        session = row["session_id"]
        event_type = row["event_type"].upper()
        if session and session in last_type and row["processed_time"] >= cutoff:
            expected.append((row["id"], session, last_type[session], event_type))
        last_type[session] = event_type
    result = values(next_event_prediction(spark, awkward_dir))
    assert [row[:4] for row in result] == sorted(expected)
    assert {row[4] for row in result} <= {row["event_type"].upper() for row in history}


def test_transition_model_weights_contexts_by_frequency(spark):
    sequences = ["ABC"] * 10 + ["XBD"] * 11 + ["YBC"] + ["BD"] * 2
    rows = [
        event(event_type=event_type, session_id=f"s{index}")
        for index, sequence in enumerate(sequences)
        for event_type in sequence
    ]
    model = values(
        fit_transition_model(make_events_df(spark, rows)), "context", "next_type"
    )
    predictions = {
        "".join(reversed(context)): next_type for context, next_type in model
    }
    assert (predictions["B"], predictions["AB"], predictions["YB"]) == ("D", "C", "D")


def test_forecast_uses_full_history_with_decaying_weights(spark, tmp_path):
    def forecast(weeks_ago):
        baseline_rows = [event(time=at(weeks=-week)) for week in range(13)]
        rows = baseline_rows + [event(time=at(weeks=-weeks_ago), source="rare")]
        data_dir = write_tables(tmp_path / str(weeks_ago), stored_events=rows)
        rare_source_df = hourly_traffic_forecast(spark, data_dir).where(
            "source = 'rare'"
        )
        return sum(count for (count,) in values(rare_source_df, "forecast_count"))

    assert 0 < forecast(11) < forecast(4)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    rows = read_rows(large_dir)
    cutoff, history, _ = split(rows)
    counts = Counter(
        (
            row["source"],
            row["processed_time"].replace(minute=0, second=0, microsecond=0),
        )
        for row in rows
    )
    source_hours = [
        (source, cutoff + timedelta(hours=n))
        for source in {row["source"] for row in history}
        for n in range(168)
    ]
    result = values(hourly_traffic_forecast(spark, large_dir))
    assert [row[:3] for row in result] == [
        (*key, counts[key]) for key in sorted(source_hours)
    ]
    assert all(row[3] >= 0 for row in result)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    assert error < sum(
        abs(actual - counts[source, hour - WEEK]) for source, hour, actual, _ in result
    )


def test_forecast_preserves_per_source_seasonality(spark, tmp_path):
    rows = [
        event(time=at(days=-day), source="day") for day in range(30) for _ in range(5)
    ]
    rows += [event(time=at(days=-day, hours=-9), source="night") for day in range(30)]
    result = values(
        hourly_traffic_forecast(spark, write_tables(tmp_path, stored_events=rows))
    )
    assert [row[3] for row in result] == pytest.approx([row[2] for row in result])


def test_recommendations_are_unseen_and_outperform_popularity_baseline(
    spark, large_dir
):
    _, history, holdout = split(read_rows(large_dir))
    seen = products_by_user(history)
    relevant = products_by_user(holdout)
    popularity = Counter(product for products in seen.values() for product in products)
    ranking = sorted(
        popularity, key=lambda product: (popularity[product], product), reverse=True
    )
    recommended = defaultdict(list)
    for user, rank, product in values(product_recommendations(spark, large_dir)):
        recommended[user].append(product)
        assert rank == len(recommended[user])
    assert recommended.keys() == seen.keys()
    assert all(
        len(set(recommended[user]) & (popularity.keys() - seen[user])) == 10
        for user in seen
    )
    baseline = {
        user: [product for product in ranking if product not in seen[user]][:10]
        for user in seen
    }

    def count_hits(candidates):
        return sum(
            bool(relevant.get(user, set()) & set(products))
            for user, products in candidates.items()
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_recommends_all_unseen_products_from_small_catalogue(spark, tmp_path):
    views = [("ann", "a"), ("ann", "b"), ("ann", "c"), ("bob", "a")]
    rows = [
        event(user, "PRODUCT_VIEW", at(days=-9), {"product_id": product})
        for user, product in views
    ]
    result = product_recommendations(
        spark, write_tables(tmp_path, stored_events=[*rows, event()])
    )
    assert values(result) == [("bob", 1, "c"), ("bob", 2, "b")]


@pytest.mark.parametrize(
    ("function", "learned"),
    [
        (purchase_propensity, ["user_id", "score"]),
        (hourly_traffic_forecast, ["source", "hour_start", "forecast_count"]),
        (product_recommendations, ["user_id", "rank", "product_id"]),
    ],
)
def test_holdout_rows_do_not_leak_into_training(
    spark, tmp_path, usual_dir, function, learned
):
    _, history, holdout = split(read_rows(usual_dir))
    modified_holdout = [
        row | {"event_type": "PURCHASE", "source": "new", "user_id": "guest"}
        for row in holdout
    ]
    modified_dir = write_tables(
        tmp_path, stored_events=modified_holdout + history[::-1]
    )
    assert values(function(spark, modified_dir), *learned) == values(
        function(spark, usual_dir), *learned
    )


def test_flags_crawlers_and_password_guessers_but_not_active_humans(spark, tmp_path):
    rng = np.random.default_rng(6)
    event_types = ["PAGE_VIEW", "SEARCH", "PRODUCT_VIEW", "BUTTON_CLICK", "LOGIN"]
    rows = [
        event(f"person{index}", str(rng.choice(event_types)), at(seconds=seconds))
        for index in range(30)
        for seconds in np.cumsum(rng.lognormal(3, 1.3, 600 if index == 0 else 25))
    ]
    rows += [event("robot", time=at(seconds=2 * step)) for step in range(700)]
    rows += [event("thief", "login_failure", at(seconds=step**2)) for step in range(20)]
    rows += [event("burst") for _ in range(900)]
    rows += [
        event("clock", event_types[step % 5], at(minutes=31 * step))
        for step in range(800)
    ]
    targets = ["person1", *(f"target{index}" for index in range(300))]
    rows += [event(user, "LOGIN_FAILURE", ip_address="192.0.2.66") for user in targets]
    shared_ip_types = ["LOGIN", "LOGIN", "LOGIN_FAILURE"]
    rows += [
        event(f"person{n}", shared_ip_types[n % 3], ip_address="192.0.2.8")
        for n in range(3, 30)
    ]
    rows += [event("brief"), event("brief"), event("brief", time=at(seconds=1))]
    data_dir = write_tables(tmp_path, stored_events=rows)
    scored = values(
        abnormal_user_detection(spark, data_dir), "user_id", "abnormal_as", "score"
    )
    assert len(scored) == 335
    assert all(0 <= score <= 1 for _, _, score in scored)
    assert [row[:2] for row in scored if row[1]] == [
        ("burst", "crawler"),
        ("clock", "crawler"),
        ("person1", "attacked_account"),
        ("robot", "crawler"),
        *((user, "password_guesser") for user in sorted(targets[1:])),
        ("thief", "password_guesser"),
    ]
    assert values(
        top_human_users(spark, data_dir, size=1), "user_id", "event_count"
    ) == [("person0", 600)]
