"""Parse a chat turn into its message, tool calls in dependency order, and tool results."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from trendlens.llm.tool_json import to_canonical_json, parse_json, iter_violations

MESSAGE = "message"
CALL = "call"
RESULT = "result"
NEED = "need"
ROLES = ("system", "user", "assistant", "tool")
TAG_START = "<tool_"


class Event(NamedTuple):
    """A parsed part of a turn. A ``NEED`` is a dependency on another turn's call, with no JSON."""

    kind: str
    json: bytes | None
    problems: list[str]
    call_id: str | None = None
    tool_name: bytes | None = None


def parse_turn(
    role: str | None, text: str, tool_schemas: Mapping[str, Mapping]
) -> list[Event]:
    """Parse a turn into events. Only assistant turns yield calls, and only tool turns results."""
    problems = [] if role in ROLES else ["unknown_role"]
    events = []
    if role == "assistant":
        text, calls = _extract_blocks(text, "tool_call", _parse_call, problems)
        events = list(_call_events(calls, tool_schemas))
    elif role == "tool":
        text, events = _extract_blocks(text, "tool_result", _result, problems)
        problems += [] if events else ["result_without_call"]
    if events and not text.strip():
        return events
    content = text.strip() if events else text
    return [
        Event(MESSAGE, to_canonical_json({"role": role, "content": content}), problems),
        *events,
    ]


def _extract_blocks(
    text: str, tag: str, parser: Callable, problems: list[str]
) -> tuple[str, list]:
    """Extract valid tagged blocks. Malformed ones stay in the text and are noted in ``problems``."""
    blocks = []

    def consume_block(match: re.Match) -> str:
        try:
            blocks.append(parser(parse_json(match[1])))
        except (ValueError, RecursionError):
            return match[0]
        return ""

    # A tag inside a JSON string does not end the block.
    body_pattern = r'((?:[^"<]++|"(?:[^"\\]++|\\.)*+")*+)'
    remaining_text = re.sub(f"<{tag}>{body_pattern}</{tag}>", consume_block, text)
    if f"<{tag}>" in remaining_text:
        problems.append(f"malformed_{tag}")
    return remaining_text, blocks


def _require_string_fields(block: object, *keys: str) -> None:
    if not isinstance(block, dict) or not all(
        isinstance(block.get(key), str) for key in keys
    ):
        raise ValueError(f"A block must be an object with the strings {keys}")


def _parse_call(block: object) -> dict:
    _require_string_fields(block, "id", "name")
    dependencies = block.get("depends_on") or []
    arguments = block.get("arguments", {})
    if not isinstance(dependencies, list) or not all(
        isinstance(dep, str) for dep in dependencies
    ):
        raise ValueError("depends_on must be a list of ids")
    return {
        "id": block["id"],
        "name": block["name"],
        "arguments": parse_json(arguments) if isinstance(arguments, str) else arguments,
        "depends_on": sorted(set(dependencies)),
    }


def _result(block: object) -> Event:
    _require_string_fields(block, "id")
    message = {
        "role": "tool",
        "content": block.get("content"),
        "tool_call_id": block["id"],
    }
    return Event(RESULT, to_canonical_json(message), [], block["id"])


def _call_events(
    calls: list[dict], tool_schemas: Mapping[str, Mapping]
) -> Iterator[Event]:
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [
        [index_by_id[dep] for dep in call["depends_on"] if dep in index_by_id]
        for call in calls
    ]
    ordered = _topological_order(dependencies)
    blocked = sorted(set(range(len(calls))) - set(ordered))
    for position, index in enumerate(ordered + blocked):
        call = calls[index]
        problems = ["dependency_cycle"] if position >= len(ordered) else []
        if call["name"] in tool_schemas:
            violations = iter_violations(call["arguments"], tool_schemas[call["name"]])
            problems += [
                f"invalid_arguments:{call['name']}:{violation}"
                for violation in violations
            ]
        else:
            problems.append("unknown_tool")
        message = to_canonical_json({"role": "assistant", "tool_call": call})
        yield Event(
            CALL, message, problems, call["id"], to_canonical_json(call["name"])
        )
        external_deps = (dep for dep in call["depends_on"] if dep not in index_by_id)
        yield from (Event(NEED, None, [], dep) for dep in external_deps)


def _topological_order(dependencies: list[list[int]]) -> list[int]:
    """Sort with Kahn's algorithm, breaking ties by input order. Omit calls blocked by a cycle."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for index, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for index in dependents[ordered[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return ordered
