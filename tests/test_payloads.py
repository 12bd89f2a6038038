"""Tests for validating, landing and decoding request bodies. The malformed bodies are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

from tests.awkward import MALFORMED_BODIES
from tests.builders import count_landed_lines, payloads, rows
from trendlens import flatten, validate_payloads
from trendlens.operators.payloads import (
    profile_payload_fields,
    land_payloads,
    decode_payload_observations,
)
from trendlens.plans.intake import ingest_payloads
from trendlens.sources.message_files import read_messages
from trendlens.sources.tables import read_table


def expected_rejection_reason(body):
    def reject_constant(constant):
        raise ValueError(constant)

    if body is None or not body.strip(" \t\r\n"):
        return "missing"
    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    return None if value else "empty_object"


def random_json_value(rng, depth=0):
    """Generate a random JSON value whose keys and strings resemble JSON syntax."""

    def random_string():
        tokens = [*"\"\\':,{}[]-0 9\n$1é🏳", "true", "\\u0022"]
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 4:
        return [random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if kind > 4:
        keys = rng.sample(
            ["age", "device_id", "participants", random_string(), random_string()],
            rng.randrange(4),
        )
        return {key: random_json_value(rng, depth + 1) for key in keys}
    scalars = [None, True, False, 7, -1, 2**31, 2**70, 4.0, -1e-30]
    return random_string() if kind == 0 else rng.choice(scalars)


def test_profiling_and_decoding_match_python_on_random_documents(spark):
    rng = random.Random(2)
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    bodies = []
    occurrences = Counter()
    expected_observations = []
    for payload_id in range(3000):
        members = [random_json_value(rng) for _ in range(rng.randrange(4))]
        fields = [
            ("participants", members),
            (f"k{rng.randrange(3)}", random_json_value(rng)),
        ]
        message = dict(rng.sample(fields, 2))
        separators = (",", rng.choice([":", " \n: "]))
        body = json.dumps(
            message, ensure_ascii=rng.random() < 0.5, separators=separators
        )
        bodies.append(body.replace("part", rng.choice(["part", "\\u0070art"])))
        objects = [member if isinstance(member, dict) else {} for member in members]
        for level, record in [
            ("message", message),
            *(("participant", obj) for obj in objects),
        ]:
            occurrences.update(
                (level, k, json_types.get(type(v), "number")) for k, v in record.items()
            )
        for position, member in enumerate(objects):
            device, age = (repr(member.get(name)) for name in ("device_id", "age"))
            device = int(device) if device in ("7", "-1", str(2**31)) else None
            expected_observations.append(
                (payload_id, position, device, int(age) if age in ("7", "-1") else None)
            )

    payloads_df = payloads(spark, bodies)
    profile = rows(
        profile_payload_fields(payloads_df),
        "level",
        "field",
        "json_type",
        "occurrences",
    )
    assert profile == sorted((*entry, count) for entry, count in occurrences.items())
    observations_df = decode_payload_observations(payloads_df)
    assert (
        rows(observations_df, "payload_id", "position", "device_id", "age")
        == expected_observations
    )


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(1)
    valid_json = [' {"end": [1, -2.5e3, true, null], "b\\"": {"c": "\\u00e9\\n"}}\n']
    valid_json += ["[1, {}]", '"x"', "12"]
    bodies = [
        *MALFORMED_BODIES,
        '{"a": 1, "a": 2}',
        '{"": 0}',
        '{"end": "x"}',
        '{"end": {"end": 1}}',
    ]
    for _ in range(20_000):
        text = rng.choices(valid_json, [7, 1, 1, 1])[0]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *"{}[]\",:'\\ \n\t0e.-+/xN\x00"])
            text = text[:position] + insertion + text[position + rng.randrange(2) :]
        bodies.append(text)

    reasons = rows(
        validate_payloads(payloads(spark, bodies)), "payload_id", "body", "reason"
    )
    assert reasons == [
        (n, body, expected_rejection_reason(body)) for n, body in enumerate(bodies)
    ]


def test_landed_lines_preserve_json_values(spark, sample_dir):
    bodies = dict(rows(read_table(spark, sample_dir, "payloads"), "payload_id", "body"))
    results = rows(ingest_payloads(spark, sample_dir))
    assert [payload_id for payload_id, _, _ in results] == sorted(bodies)
    for payload_id, accepted, line in results:
        assert accepted is (expected_rejection_reason(bodies[payload_id]) is None)
        assert (line is not None) is accepted
        if accepted:
            assert line.splitlines() == [line]
            assert json.loads(line) == json.loads(bodies[payload_id])


def test_landing_creates_directory_and_appends_without_type_coercion(spark, tmp_path):
    landing_dir = tmp_path / "new" / "input"
    body = '\n{"big": 123456789012345678901234567890,\r\n "f": 1.10, "s": "a\N{LINE SEPARATOR}b"}\n'
    expected_line = (
        '{"big": 123456789012345678901234567890,   "f": 1.10, "s": "a\\u2028b"}'
    )
    land_payloads(
        validate_payloads(payloads(spark, [body, body, "{}"])), str(landing_dir)
    )
    land_payloads(validate_payloads(payloads(spark, ['{"a":1}'])), str(landing_dir))
    assert count_landed_lines(landing_dir) == {expected_line: 2, '{"a":1}': 1}


def test_only_invalid_fields_become_null_in_tables_and_files(spark, tmp_path):
    members = [
        {"device_id": 1, "nationality": " A ", "age": "41"},
        7,
        '{"age": 3}',
        None,
        {"device_id": 2**63, "nationality": {"k": [1]}, "age": 2**31},
        {"device_id": 2**63 - 1, "nationality": 907, "age": 41.0},
        {"Age": 9, "age": -5},
    ]
    body = json.dumps({"participants": members, "timestamp": "2024-01-01T00:00:09"})
    ignored_bodies = [
        '{"participants": {"age": 1}}',
        '{"participants": "[{}]"}',
        '{"Participants": [{}]}',
    ]
    expected = [
        (0, 9, 1, " A ", None),
        (1, 9, None, None, None),
        (2, 9, None, None, None),
        (3, 9, None, None, None),
        (4, 9, None, '{"k": [1]}', None),
        (5, 9, 2**63 - 1, "907", None),
        (6, 9, None, None, -5),
    ]
    payloads_df = payloads(spark, [body, *ignored_bodies])
    assert rows(decode_payload_observations(payloads_df.select("body"))) == expected

    land_payloads(validate_payloads(payloads_df), str(tmp_path))
    assert rows(flatten(read_messages(spark, str(tmp_path)))) == expected


def test_message_with_duplicate_keys_is_not_dropped(spark):
    payloads_df = payloads(
        spark, ['{"v": 1, "v": 2, "participants": [{"age": 1, "age": 2}]}']
    )
    assert rows(decode_payload_observations(payloads_df), "age") == [(2,)]
    assert rows(
        profile_payload_fields(payloads_df),
        "level",
        "field",
        "json_type",
        "occurrences",
    ) == [
        ("message", "participants", "array", 1),
        ("message", "v", "number", 1),
        ("participant", "age", "number", 1),
    ]


def test_long_string_is_processed_without_truncation(spark):
    body = json.dumps(
        {"note": 'x\\"' * 400_000, "participants": [1, {"age": 30}], "last": "41"}
    )
    payloads_df = payloads(spark, [body])
    assert rows(decode_payload_observations(payloads_df), "position", "age") == [
        (0, None),
        (1, 30),
    ]
    assert ("last", "string") in rows(
        profile_payload_fields(payloads_df), "field", "json_type"
    )


def decode_via_both_paths(payloads_df, landing_dir, *columns):
    land_payloads(validate_payloads(payloads_df), str(landing_dir))
    file_rows = rows(
        flatten(read_messages(payloads_df.sparkSession, str(landing_dir))), *columns
    )
    assert file_rows == rows(decode_payload_observations(payloads_df), *columns)
    return file_rows


def test_bodies_exceeding_default_parser_limits_are_landed_and_decoded(spark, tmp_path):
    key, deep = "k" * 60_000, "[" * 1100 + "]" * 1100
    bodies = [
        f'{{{extra}, "participants": [{{"age": 30, {extra}}}{sibling}]}}'
        for extra in (f'"{key}": 1', f'"n": {"7" * 1100}', f'"deep": {deep}')
        for sibling in ("", ', {"age": "x"}')
    ]
    invalid_bodies = [
        deep,
        "7" * 1100,
        f'{{"{key}\\x": 1}}',
        f'{{"a": {deep}]}}',
        f'{{"{key}": 01}}',
    ]
    payloads_df = payloads(spark, bodies + invalid_bodies)

    reasons = [
        reason
        for _, reason in rows(validate_payloads(payloads_df), "payload_id", "reason")
    ]
    assert reasons == [None] * 6 + ["not_object"] * 2 + ["malformed"] * 3
    assert (
        decode_via_both_paths(payloads_df, tmp_path, "age")
        == [(None,)] * 3 + [(30,)] * 6
    )
    assert count_landed_lines(tmp_path) == Counter(bodies)
    profile = rows(profile_payload_fields(payloads_df), "level", "field", "json_type")
    for level in ("message", "participant"):
        assert {(level, key, "number"), (level, "deep", "array")} <= set(profile)


def test_nationality_preserves_raw_text_regardless_of_other_participants(
    spark, tmp_path
):
    raw_values = [
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "0.12345678901234567890123",
        '{"a": [1.50, "\\"]"]}',
    ]
    bodies = [
        f'{{"note": "\\"nationality\\": 1", "participants": [{{"{key}" : {text}}}{sibling}]}}'
        for text in raw_values
        for key in ("nationality", "\\u006Eationality")
        for sibling in ("", ', {"age": "x"}', ", 5")
    ]
    decoded = decode_via_both_paths(payloads(spark, bodies), tmp_path, "nationality")
    assert Counter(text for (text,) in decoded if text) == dict.fromkeys(raw_values, 6)
