"""Compare shape-based payload profiling with a recursive traversal on synthetic corrupted JSON."""

import json
import random
from collections import Counter

from footfall.plans.audits.payload_profile import profile_payloads
from tests.support.corruption import DEEP_PAYLOAD, corrupt_text, strict_loads
from tests.support.rows import event, make_events_df, values

PAYLOAD = {
    "plain": "text",
    "k12": [10, -0.25, 1e-30, "12", True, None, {"deep": [[]]}],
    'quoted "name": 5': 'quoted "value": 5',
    "é\\": "\\é\n",
    "": "",
}


def collect_json_paths(value, path="$"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    paths = [(path, json_types.get(type(value), "number"))]
    if isinstance(value, dict):
        paths += [
            entry
            for key in value
            for entry in collect_json_paths(value[key], f"{path}.{key}")
        ]
    if isinstance(value, list):
        paths += [
            entry
            for element in value
            for entry in collect_json_paths(element, f"{path}[]")
        ]
    return paths


def test_profile_counts_all_paths_and_invalid_payloads(spark):
    rng = random.Random(8)
    payloads = [
        corrupt_text(json.dumps(PAYLOAD, indent=rng.choice([None, 1])), rng)
        for _ in range(3000)
    ]
    occurrences, event_counts = Counter(), Counter()
    for text in payloads:
        try:
            paths = collect_json_paths(strict_loads(text))
        except ValueError:
            paths = [("$", "invalid")]
        occurrences.update(paths)
        event_counts.update(set(paths))
    profile = profile_payloads(
        make_events_df(spark, [event(event_data=text) for text in payloads])
    )
    assert 500 < event_counts["$", "invalid"] < 2500
    assert values(profile.drop("event_type")) == sorted(
        (*entry, count, event_counts[entry]) for entry, count in occurrences.items()
    )


def test_profiles_deeply_nested_payloads(spark):
    rows = [event(event_data=DEEP_PAYLOAD), event(event_data=DEEP_PAYLOAD[:-1])]
    type_counts = (
        profile_payloads(make_events_df(spark, rows)).groupBy("json_kind").count()
    )
    assert dict(values(type_counts)) == dict(
        array=6000, invalid=1, number=1, object=6001, string=1
    )
