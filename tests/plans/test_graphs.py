"""Tests for graph jobs against exact solutions, including graphs that converge slowly."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.plans.graphs.conversion import compute_conversion_probabilities
from footfall.plans.graphs.identities import resolve_identities
from footfall.plans.graphs.navigation import click_depths, page_ranks
from tests.support.awkward import awkward_tables
from tests.support.rows import (
    at,
    event,
    make_events_df,
    get_payload_field,
    read_rows,
    values,
)


def get_viewed_page(row):
    return (
        get_payload_field(row, "page")
        if row["event_type"].upper() == "PAGE_VIEW"
        else None
    )


def make_session_events(session_id, pages, purchase=False):
    """Build the events of a session that views `pages` in order, optionally followed by a purchase."""
    rows = [
        event(
            time=at(seconds=step),
            payload={"page": page, "referrer": referrer},
            session_id=session_id,
        )
        for step, (referrer, page) in enumerate(zip([None, *pages], pages))
    ]
    return (
        rows + [event("ann", "PURCHASE", at(days=1), session_id=session_id)] * purchase
    )


WORST_CASE_GRAPH_EVENTS = [
    *make_session_events(
        "chain", ["/", *(f"/step{step}" for step in range(400))], purchase=True
    ),
    *make_session_events("loop", ["/x", "/y", "/x", "/z", "/y"] * 300, purchase=True),
    *make_session_events("leaves the loop", ["/y"]),
    *make_session_events("reloads", ["/"] * 700),
]


def check_page_ranks(spark, rows):
    edges = [
        (get_payload_field(row, "referrer"), get_viewed_page(row))
        for row in rows
        if get_viewed_page(row) is not None
    ]
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge} - {None}
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for referrer, page in edges:
        if referrer not in (None, page):
            weights[node_index[referrer], node_index[page]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(node_index)) - damped_transitions.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    view_counts = Counter(page for _, page in edges)
    actual = values(page_ranks(make_events_df(spark, rows)))
    assert actual == [
        (node, view_counts[node], pytest.approx(ranks[node_index[node]], rel=1e-3))
        for node in sorted(node_index)
    ]
    assert sum(row[2] for row in actual) == pytest.approx(1)


def check_conversion_chances(spark, rows):
    sessions = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["event_time"], row["id"])):
        if row["session_id"] and (
            get_viewed_page(row) is not None or row["event_type"].upper() == "PURCHASE"
        ):
            sessions[row["session_id"]].append(get_viewed_page(row))
    view_counts = Counter(
        page for pages in sessions.values() for page in pages if page is not None
    )
    page_index = {page: index for index, page in enumerate(view_counts)}
    coefficients = np.diag([float(count) for count in view_counts.values()])
    purchases = np.zeros(len(view_counts))
    for pages in sessions.values():
        for page, next_page in zip(pages, pages[1:]):
            if page is not None and next_page is None:
                purchases[page_index[page]] += 1
            elif page is not None:
                coefficients[page_index[page], page_index[next_page]] -= 1
    probabilities = np.linalg.solve(coefficients, purchases)
    assert values(compute_conversion_probabilities(make_events_df(spark, rows))) == [
        (
            page,
            view_counts[page],
            pytest.approx(probabilities[page_index[page]], abs=1e-3),
        )
        for page in sorted(view_counts)
    ]


@pytest.mark.parametrize("check", [check_page_ranks, check_conversion_chances])
@pytest.mark.parametrize("shape", ["slow", "usual", "awkward"])
def test_iterative_solvers_converge_within_tolerance(
    request, side_by_side, spark, usual_dir, shape, check
):
    events_by_shape = {
        "slow": WORST_CASE_GRAPH_EVENTS,
        "usual": read_rows(usual_dir),
        "awkward": awkward_tables()["stored_events"],
    }
    side_by_side(request, lambda shape, check: check(spark, events_by_shape[shape]))


def test_click_depths_use_shortest_path_on_long_chain(spark):
    rows = WORST_CASE_GRAPH_EVENTS + make_session_events(
        "shortcut", ["/step100", "/step300"]
    )
    depths = {
        page: rest for page, *rest in values(click_depths(make_events_df(spark, rows)))
    }
    assert depths["/"] == [0, None]
    assert depths["/step299"] == [300, "/step298"]
    assert depths["/step300"] == [102, "/step100"]
    assert depths["/step399"] == [201, "/step398"]
    assert depths["/x"] == [None, None]


def test_long_chain_of_user_ids_resolves_to_single_identity(spark):
    chain_events = [
        event(f"u{n + step:04d}", session_id=f"s{n}")
        for n in range(2000)
        for step in (0, 1)
    ]
    other_events = [
        event("guest", session_id="s1"),
        event("guest", session_id="x"),
        event("zoe", session_id="x"),
    ]
    identities_df = resolve_identities(
        make_events_df(spark, chain_events + other_events)
    )
    assert Counter(values(identities_df.drop("user_id"))) == {
        ("u0000", 2001, 4000): 2001,
        ("guest", 1, 2): 1,
        ("zoe", 1, 1): 1,
    }
