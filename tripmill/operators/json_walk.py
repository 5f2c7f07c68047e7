"""Flatten an arbitrarily nested JSON document into rows. Called by `normalize` on executors."""

import json
import re
from collections import deque
from collections.abc import Iterator
from itertools import count
from typing import Any

SEPARATOR = "__"

# Matches a string literal, a bracket or brace, or a sequence of any other characters.
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^][{}"]++|.', re.DOTALL)


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def flatten_document(document_id: str, text: str, root_table: str) -> Iterator[tuple]:
    """Yield (table, row ID, parent ID, list index, key, cells) tuples. Invalid JSON yields nothing.

    Cell keys have the form `<kind>:<n>:<column>`, where `n` disambiguates paths that flatten to the
    same column name.
    """
    try:
        document = _parse(text)
    except ValueError:
        return
    members = document.items() if isinstance(document, dict) else ()
    queue = deque(
        (root_table, document_id, None, _sanitize_surrogates(k), v)
        for k, v in members
        if type(v) is dict
    )
    row_counter = count()
    while queue:
        table, parent_id, list_index, key, record = queue.popleft()
        row_id, cells = f"{document_id}:{next(row_counter)}", {}
        fields = deque(
            record.items() if isinstance(record, dict) else [("value", record)]
        )
        while fields:
            name, value = fields.popleft()
            if isinstance(value, dict):
                fields.extend(
                    (name + SEPARATOR + subkey, item) for subkey, item in value.items()
                )
            elif isinstance(value, list):
                child_table = table + SEPARATOR + _sanitize_surrogates(name)
                queue.extend(
                    (child_table, row_id, index, None, item)
                    for index, item in enumerate(value)
                )
            elif value is not None:
                kind = {bool: "boolean", _RawNumber: "number", str: "text"}[type(value)]
                candidate_keys = (
                    f"{kind}:{n}:{_sanitize_surrogates(name)}" for n in count()
                )
                cells[next(k for k in candidate_keys if k not in cells)] = (
                    _sanitize_surrogates(str(value))
                )
        yield table, row_id, parent_id, list_index, key, list(cells.items())


def _parse(text: str) -> Any:
    try:
        return _parse_with_placeholders([text], deque())
    except RecursionError:
        return _parse_iteratively(text)


def _parse_with_placeholders(tokens: list[str], parsed_values: deque) -> Any:
    """Parse JSON, replacing each `NaN` placeholder with the next item in `parsed_values`."""

    def resolve_placeholder(constant: str) -> Any:
        if not parsed_values:
            raise ValueError(f"{constant} is not JSON")
        return parsed_values.popleft()

    text = "".join(tokens)
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=resolve_placeholder,
    )


def _parse_iteratively(text: str) -> Any:
    """Parse each array or object as it closes, using an explicit stack to avoid recursion."""
    stack = [([], deque())]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], deque()))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = _parse_with_placeholders(*stack.pop())
            tokens, parsed_values = stack[-1]
            tokens.append(" NaN ")
            parsed_values.append(value)
    return _parse_with_placeholders(*stack[-1])


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 can't encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()
