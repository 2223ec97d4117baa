"""Synthetic edge-case and corrupted JSON, with a strict Python reference parser."""

import json

JSON_FRAGMENTS = [*'{}[]",:\\ \t0.-e', "null", "1.50", '"x":', "[]", "{}", "NaN", "'"]

DEEP_PAYLOAD = '{"query": "deep", "a": ' + '{"a":[' * 6000 + "1" + "]}" * 6000 + "}"
EDGE_CASE_VALUES = [
    "1e400",
    "1e-400",
    "123456789" * 5,
    "1.2345678901234567890123e5",
    '"\\ud83d"',
]
EDGE_CASE_PAYLOADS = [
    *(f'{{"v": {value}}}' for value in EDGE_CASE_VALUES),
    f'{{"v": [0, {"9" * 1500}]}}',
    f'{{"{"n" * 60_000}": 1}}',
    DEEP_PAYLOAD,
]


def corrupt_text(text, rng):
    """Apply up to two random edits that delete a character, insert a JSON fragment, or both."""
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *JSON_FRAGMENTS])
            + text[position + rng.randrange(2) :]
        )
    return text


def strict_loads(text, **options):
    """Parse JSON with `json.loads`, rejecting the NaN and Infinity literals."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, **options)
