"""Tests for tool call linking, ordering, validation and serialisation, on synthetic chats."""

from __future__ import annotations

import json

import pytest

from tests.builders import rows
from tests.llm.texts import add_conflicting_columns, table
from trendlens.llm.chat import format_chats
from trendlens.llm.tool_json import (
    to_canonical_json,
    check_schema,
    parse_json,
    iter_violations,
)
from trendlens.operators import joins

TOOLS = {
    "add": {
        "type": "object",
        "required": ["n"],
        "properties": {"n": {"type": "integer"}},
    }
}


def make_turns_df(spark, records):
    return add_conflicting_columns(
        table(spark, "conv_id bigint, turn bigint, role string, text string", records)
    )


def make_tool_call(call_id, *depends_on, name="add", arguments='{"n": 1.0}'):
    fields = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def summarize_messages(chat_json):
    return [
        message.get("tool_call", {}).get("id")
        or message.get("tool_call_id", "").upper()
        or message["content"]
        for message in json.loads(chat_json)["messages"]
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_orders_calls_after_dependencies_and_results_after_calls(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    messages = [
        ("user", "é 🏳\n\x1f"),
        (
            "assistant",
            f"Let me see. {make_tool_call('c', 'a', 'b')}{make_tool_call('b', 'a')} {make_tool_call('a')}",
        ),
        ("tool", result("c") + result("a", {"z": "</tool_result>", "a": [1e2]})),
        ("tool", result("b")),
        ("assistant", make_tool_call("d", "c")),
        ("tool", result("d")),
        ("assistant", "Done."),
    ]
    records = [
        (conv_id, turn, *message)
        for conv_id in (None, 1)
        for turn, message in enumerate(messages)
    ]
    row_without_id, row_with_id = rows(
        format_chats(make_turns_df(spark, records[::-1] + records[:3]), TOOLS)
    )
    assert row_without_id[1:] == row_with_id[1:] and row_with_id[:-1] == (
        1,
        0,
        0,
        11,
        4,
        4,
        [],
        True,
    )
    assert summarize_messages(row_with_id[-1]) == [
        "é 🏳\n\x1f",
        "Let me see.",
        *"aAbBcCdD",
        "Done.",
    ]
    assert to_canonical_json(json.loads(row_with_id[-1])).decode() == row_with_id[-1]
    result_prefix = (
        '{"content":{"a":[100],"z":"</tool_result>"},"role":"tool","tool_call_id":"a",'
    )
    assert result_prefix + '"tool_name":"add"}' in row_with_id[-1]


def test_reports_validation_errors_without_dropping_messages(spark):
    tool_reply = ("tool", result("a"))
    missing_arg_call = make_tool_call("a", arguments={})
    cases = [
        (["call_without_result"], 1, [("assistant", make_tool_call("a"))]),
        (["result_without_call"], 1, [tool_reply]),
        (["result_without_call"], 1, [("tool", "plain")]),
        (["result_before_call"], 2, [tool_reply, ("assistant", make_tool_call("a"))]),
        (
            ["repeated_result"],
            3,
            [("assistant", make_tool_call("a")), tool_reply, tool_reply],
        ),
        (["repeated_call_id"], 3, [("assistant", make_tool_call("a") * 2), tool_reply]),
        (
            ["unknown_tool"],
            2,
            [("assistant", make_tool_call("a", name="x")), tool_reply],
        ),
        (
            ["invalid_arguments:add:$.n:required"],
            2,
            [("assistant", missing_arg_call), tool_reply],
        ),
        (
            ["dependency_cycle"],
            2,
            [("assistant", make_tool_call("a", "a")), tool_reply],
        ),
        (
            ["unmet_dependency"],
            2,
            [("assistant", make_tool_call("a", "z")), tool_reply],
        ),
        (
            ["malformed_tool_call"],
            1,
            [("assistant", make_tool_call("a", arguments='{"n": NaN}'))],
        ),
        (["malformed_tool_call"], 1, [("assistant", make_tool_call("\ud800"))]),
        (
            ["malformed_tool_call"],
            1,
            [("assistant", f"<tool_call>{'[' * 200_000}</tool_call>")],
        ),
        (["unknown_role"], 1, [(None, None)]),
        ([], 2, [("user", make_tool_call("a")), ("user", "long " * 400_000)]),
    ]
    records = [
        (conv_id, turn, *message)
        for conv_id, (*_, messages) in enumerate(cases)
        for turn, message in enumerate(messages)
    ]
    actual = rows(
        format_chats(make_turns_df(spark, records), TOOLS),
        "conv_id",
        "problems",
        "n_messages",
    )
    assert [row[1:] for row in actual] == [case[:2] for case in cases]


def test_splits_long_conversations_and_tied_turns_without_data_loss(spark):
    records = [(1, turn, "user", str(turn)) for turn in range(25)] + [
        (1, None, "user", "first")
    ]
    records += [(2, 0, "user", str(number)) for number in range(200)]
    actual = rows(
        format_chats(make_turns_df(spark, records), TOOLS, turns_per_record=10)
    )
    texts = [
        [
            text
            for row in actual
            if row[0] == conv_id
            for text in summarize_messages(row[-1])
        ]
        for conv_id in (1, 2)
    ]
    assert texts[0] == ["first", *map(str, range(25))]
    assert sorted(map(int, texts[1])) == list(range(200))
    assert max(row[3] for row in actual) < 25


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(make_turns_df(spark, []), TOOLS)) == []


def test_validates_nested_schemas():
    schema = {
        "additionalProperties": False,
        "properties": {
            "tags": {"maxItems": 1, "items": {"pattern": "^a", "minLength": 2}},
            "size": {
                "anyOf": [{"type": "null"}, {"type": "number", "exclusiveMinimum": 0}]
            },
            "mode": {"enum": [1], "type": ["integer", "string"]},
        },
    }
    assert not list(
        iter_violations(
            parse_json('{"tags": ["ab"], "size": 0.5, "mode": 1.0}'), schema
        )
    )
    assert list(
        iter_violations({"tags": ["ab", "b"], "size": 0, "mode": True, "x": 1}, schema)
    ) == [
        "$.tags:maxItems",
        "$.tags[1]:pattern",
        "$.tags[1]:minLength",
        "$.size:anyOf",
        "$.mode:enum",
        "$.mode:type",
        "$.x:unexpected",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"items": {"oneOf": []}})
