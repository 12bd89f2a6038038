"""Formatting conversations for training, with every tool result linked to its call."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    left,
    length,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from trendlens.llm.batches import add_columns
from trendlens.llm.tool_json import check_schema
from trendlens.llm.tool_turns import CALL, NEED, RESULT, TAG_START, parse_turn
from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize

_EVENTS_SCHEMA = (
    "events array<struct<kind:string,json:string,problems:array<string>,"
    "call_id:string,tool_name:string>>"
)


def format_chats(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_record: int = 1024
) -> DataFrame:
    """Serialise the rows of ``conv_id``, ``turn``, ``role`` and ``text`` as canonical JSON.

    An assistant turn may contain ``<tool_call>`` blocks, each a JSON object with ``id``, ``name``,
    ``arguments`` and an optional ``depends_on`` list of ids. A tool turn may contain
    ``<tool_result>`` blocks with ``id`` and ``content``. ``tools`` maps each tool name to the JSON
    Schema of its arguments. Each call is emitted as a message after its dependencies, immediately
    followed by its result. Invalid content is kept in place and reported in ``problems``.

    The output columns are ``conv_id``, ``first_turn``, ``piece``, ``n_messages``, ``n_calls``,
    ``n_results``, ``problems``, ``valid`` and ``json``. A record covers ``turns_per_record`` turn
    numbers, so a typical conversation is one row and no conversation overloads a task. If duplicate
    turn numbers put more rows than that in a range, each turn in it is split into pieces. Sort by
    ``first_turn`` and ``piece`` to get a conversation's records in order.

    Identical rows are deduplicated. Distinct rows with the same turn number get an arbitrary but
    deterministic order. Null turn numbers form a record that sorts first, and null ids form one
    conversation. Null text is treated as empty, and a null role is reported in ``problems``. Other
    columns are ignored. Empty input returns no rows.
    """
    for schema in tools.values():
        check_schema(schema)
    turns = turns.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    uses_tools = col("text").contains(TAG_START)
    tool_events = _join_calls_and_results(
        materialize(_parse_events(turns.filter(uses_tools), tools))
    )
    plain_events = _parse_events(turns.filter(~uses_tools), tools).select(
        *tool_events.columns
    )
    return _assemble_records(
        _assign_records(plain_events.union(tool_events), turns, turns_per_record)
    )


def _parse_events(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    def parse_batch(payloads: pa.Array) -> list:
        return [
            [
                parse_turn(*json.loads(payload), tools)
                for payload in payloads.to_pylist()
            ]
        ]

    turn_json = to_json(array("role", "text"))
    tiebreaker = shiftrightunsigned(xxhash64("role", "text"), 1).alias("tie")
    return (
        add_columns(turns, turn_json, _EVENTS_SCHEMA, parse_batch)
        .select(
            "conv_id", "turn", tiebreaker, posexplode("events").alias("step", "event")
        )
        .select("conv_id", struct("turn", "tie", "step").alias("place"), "event.*")
    )


def _join_calls_and_results(events: DataFrame) -> DataFrame:
    """Join each event to the first call and first result with the same conversation and call id."""
    kind, position = col("kind"), col("place")
    keyed_events = events.filter(col("call_id").isNotNull())
    keyed_events = keyed_events.withColumn("key", struct("conv_id", "call_id"))
    first_events = materialize(
        keyed_events.groupBy("key").agg(
            F.min(when(kind == CALL, struct("place", "tool_name"))).alias("call"),
            F.min(when(kind == RESULT, position)).alias("answer"),
        )
    )
    call = col("call")
    result_position = col("answer")
    problem = (
        when((kind == CALL) & (position != call.place), "repeated_call_id")
        .when((kind == CALL) & result_position.isNull(), "call_without_result")
        .when((kind == RESULT) & call.isNull(), "result_without_call")
        .when((kind == RESULT) & (position != result_position), "repeated_result")
        .when((kind == RESULT) & (position < call.place), "result_before_call")
        .when(
            (kind == NEED) & (call.isNull() | (position < call.place)),
            "unmet_dependency",
        )
    )
    is_matched_result = (
        (kind == RESULT) & call.isNotNull() & (position == result_position)
    )
    # "tool_name" sorts after a result's other keys, so appending it keeps the JSON canonical.
    json_prefix = left("json", length("json") - 1)
    json_with_name = concat(json_prefix, lit(',"tool_name":'), call.tool_name, lit("}"))
    joined = (
        join_lookup_table(
            keyed_events,
            first_events,
            ["key"],
            ["place"],
            strategy="shuffle_hash",
            rows_stored=True,
        )
        .filter((kind != NEED) | problem.isNotNull())
        .select(
            "conv_id",
            when(is_matched_result, call.place).otherwise(position).alias("place"),
            "kind",
            when(is_matched_result, json_with_name)
            .otherwise(col("json"))
            .alias("json"),
            array_compact(array_append("problems", problem)).alias("problems"),
        )
    )
    return joined.union(events.filter(col("call_id").isNull()).select(*joined.columns))


def _assign_records(
    events: DataFrame, turns: DataFrame, turns_per_record: int
) -> DataFrame:
    def turn_range_key(turn: Column) -> Column:
        return struct(
            "conv_id", (turn - pmod(turn, lit(turns_per_record))).alias("start")
        )

    oversized_ranges = materialize(
        turns.groupBy(turn_range_key(col("turn")).alias("stretch"))
        .agg(ceil(count("*") / turns_per_record).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    position = col("place")
    n_pieces = col("pieces")
    events = events.withColumn("stretch", turn_range_key(position.turn))
    return join_lookup_table(
        events, oversized_ranges, ["stretch"], spread_by=["place"]
    ).withColumns(
        {
            "first_turn": when(n_pieces.isNull(), col("stretch.start")).otherwise(
                position.turn
            ),
            "piece": coalesce(floor(position.tie / 2.0**63 * n_pieces), lit(0)),
        }
    )


def _assemble_records(events: DataFrame) -> DataFrame:
    def count_events(kind: str) -> Column:
        return size(
            F.filter("events.kind", lambda event_kind: event_kind == kind)
        ).cast("long")

    # At the same position, "call" sorts before "result".
    sorted_events = sort_array(collect_set(struct("place", "kind", "json", "problems")))
    messages = array_compact("events.json")
    serialised = concat(lit('{"messages":['), array_join(messages, ","), lit("]}"))
    problems = sort_array(array_distinct(flatten("events.problems")))
    return (
        events.groupBy("conv_id", "first_turn", "piece")
        .agg(sorted_events.alias("events"))
        .select(
            "conv_id",
            "first_turn",
            "piece",
            size(messages).cast("long").alias("n_messages"),
            count_events(CALL).alias("n_calls"),
            count_events(RESULT).alias("n_results"),
            problems.alias("problems"),
            (size(problems) == 0).alias("valid"),
            serialised.alias("json"),
        )
    )
