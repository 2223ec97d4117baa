"""Non-recursive JSON validation for the rare inputs that exceed other parsers' limits."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_TOKEN_PATTERN = re.compile(
    rf"""[ \t\r\n]*+(?:
        (?P<mark>[\[\]{{}},:])
      | (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+")
      | (?P<number>{NUMBER_PATTERN})
      | (?P<boolean>true|false)
      | (?P<null>null)
    )""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = {"{", "[", "string", "number", "boolean", "null"}

# Nesting levels preserved by truncation: a batch and the events in it.
_TRUNCATION_DEPTH = 2
_MAX_NUMBER_LENGTH = 300
_MAX_KEY_LENGTH = 50_000


class Token(NamedTuple):
    """A structural character, object key (`name`) or scalar, with its nesting depth."""

    kind: str
    depth: int
    start: int
    end: int


def scan(text: str) -> Iterator[Token]:
    """Tokenize `text`, raising `ValueError` as soon as it cannot be exactly one JSON value."""
    bracket_stack = []
    allowed = _VALUE_START_TOKENS
    position = 0
    while allowed:
        match = _TOKEN_PATTERN.match(text, position)
        kind = match and (match["mark"] or match.lastgroup)
        if kind == "string" and "name" in allowed:
            kind = "name"
        if kind not in allowed:
            raise ValueError(f"No JSON at position {position}.")
        if kind in ("}", "]"):
            bracket_stack.pop()
        yield Token(kind, len(bracket_stack), *match.span(match.lastgroup))
        position = match.end()
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
        allowed = _allowed_next_tokens(kind, bracket_stack)
    if text[position:].strip(" \t\r\n"):
        raise ValueError(f"Text follows the JSON value at position {position}.")


def truncate_nesting(text: str, raw_json_key: str) -> str | None:
    """Truncate JSON to its outer nesting levels, or return None if it is invalid.

    Below those levels, arrays are emptied and each object is replaced by one whose only key,
    `raw_json_key`, holds the original text. Very long numbers are quoted as strings, and keys
    that are too long for Spark are truncated.
    """
    parts, object_start = [], 0
    try:
        for kind, depth, start, end in scan(text):
            if depth > _TRUNCATION_DEPTH:
                continue
            if depth == _TRUNCATION_DEPTH and kind == "{":
                object_start = start
            elif depth == _TRUNCATION_DEPTH and kind == "}":
                parts.append(json.dumps({raw_json_key: text[object_start:end]}))
            elif kind == "number" and end - start > _MAX_NUMBER_LENGTH:
                parts.append(f'"{text[start:end]}"')
            elif kind == "name" and end - start > _MAX_KEY_LENGTH:
                parts.append(
                    json.dumps(json.loads(text[start:end])[: _MAX_KEY_LENGTH // 2])
                )
            else:
                parts.append(text[start:end])
    except ValueError:
        return None
    return "".join(parts)


def _allowed_next_tokens(kind: str, bracket_stack: list[str]) -> set[str]:
    if kind == "{":
        return {"name", "}"}
    if kind == "[":
        return _VALUE_START_TOKENS | {"]"}
    if kind == "name":
        return {":"}
    if kind == "," and bracket_stack[-1] == "}":
        return {"name"}
    if kind in (",", ":"):
        return _VALUE_START_TOKENS
    return {",", bracket_stack[-1]} if bracket_stack else set()
