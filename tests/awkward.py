"""Small random tables in which edge cases are the rule. All content is made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    ORIGIN,
    make_arrow_table,
    timestamp_at,
    make_change_row,
    time_text,
)
from trendlens.plans.stored import REPORT_SINCE, REPORT_UNTIL

DAY = 86_400
NATIONALITY_SAMPLES = (
    ["AAA"] * 8
    + ["BBB", "CCC"] * 3
    + [
        None,
        "",
        " ",
        "aaa",
        " AAA\t",
        "null",
        'a,"b"\nc',
        "Orßavia",
        "ＸＯＲ",
        "🏳 X",
        "'x",
        "{y",
    ]
)
AGE_SAMPLES = [None, 0, 0, -1, 120, 121, 999, *range(5, 90, 7)]
DEVICE_ID_SAMPLES = [None, 0, 0, 0, -5, 2**62, *range(1, 25)]
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "10:00:05",
    "1709185609",
    "01/03/2024 10:00:00",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00\n",
]
MALFORMED_BODIES = [
    None,
    "",
    " \r\n\t",
    "{}",
    " { \n } ",
    "[]",
    "[{}]",
    "null",
    "0",
    "true",
    '"text"',
    "words",
    "a=1&b=2",
    '{"a": 1',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    '{"a": 1}]',
    '{"a": 1},{"b": 2}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "x\ty"}',
    "1,2",
    "\x0b",
]
SCHEMA_MISMATCH_MEMBERS = [
    5,
    "x",
    '{"age": 3}',
    [{"age": 4}],
    {},
    {"age": "41", "nationality": 907},
    {"age": 41.5, "device_id": "tag"},
    {"age": 2**31, "device_id": 2**63, "nationality": "AAA"},
    {"age": {"age": 7}, "nationality": True},
    {"Age": 9, "rssi": [1], "a b": None},
]

# Midnights around a month's end, a week's end and the change to daylight saving, and the epoch.
BASE_TIME_OFFSETS = [day * DAY for day in (59, 60, 66, 67, 68, 69, 70, 71)]
UNIX_EPOCH_OFFSET = -ORIGIN.timestamp()
REPORT_BOUNDS = [
    (bound - ORIGIN).total_seconds() for bound in (REPORT_SINCE, REPORT_UNTIL)
]


def _random_event_time(rng: random.Random) -> float:
    if rng.random() < 0.02:
        return UNIX_EPOCH_OFFSET + rng.choice([-7200, -5, 0, 5, 70])
    hour = rng.choice([0, 0, 0, 5, 6]) * 3600
    return (
        rng.choice(BASE_TIME_OFFSETS)
        + hour
        + rng.randrange(-40, 40) * 10
        + rng.choice([0, 0, 3, 9.999])
    )


def _random_arrival_time(rng: random.Random, time: float) -> float:
    delay = rng.choice([-45, 0, 0, 1, 1.5, 300, 300.001, 330, 700, 3 * DAY])
    return max(time, BASE_TIME_OFFSETS[0] - 400) + delay


def _random_member(rng: random.Random) -> dict:
    return {
        "device_id": rng.choice(DEVICE_ID_SAMPLES),
        "nationality": rng.choice(NATIONALITY_SAMPLES),
        "age": rng.choice(AGE_SAMPLES),
    }


def _random_message(rng: random.Random) -> tuple[float, str | None, list | None]:
    time = _random_event_time(rng)
    text = rng.choice(
        [time_text(time)] * 6
        + [
            time_text(time).replace(" ", "T") + "Z",
            timestamp_at(time).astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            rng.choice(INVALID_TIMESTAMPS),
        ]
    )
    size = rng.choice([0, 1, 1, 2, 2, 3, 3, 5, 5, 40])
    members = [
        _random_member(rng) if rng.random() > 0.05 else None for _ in range(size)
    ]
    return (
        _random_arrival_time(rng, time),
        text,
        members if rng.random() > 0.05 else None,
    )


def _generate_observations(rng: random.Random) -> list[tuple]:
    times = [_random_event_time(rng) for _ in range(2500)]
    records = [
        (
            timestamp_at(time) if rng.random() > 0.02 else None,
            *_random_member(rng).values(),
            timestamp_at(_random_arrival_time(rng, time)),
        )
        for time in times
    ]
    # The latest row of all has nothing but a time, and must still move the watermark.
    last = timestamp_at(max(times) + 200)
    return [
        *records,
        *records[:100],
        *[records[0]] * 300,
        (last, None, None, None, last),
    ]


def _messages(rng: random.Random) -> list[tuple]:
    sent = [_random_message(rng) for _ in range(700)]
    delays = [0, 30, DAY, DAY + 0.001, 1.5 * DAY, 2 * DAY]
    resent = [
        (r + delay, *rest) for r, *rest in sent[:40] for delay in rng.sample(delays, 2)
    ]
    last = BASE_TIME_OFFSETS[-1] + 6 * 3600 + 500
    tail = [(last, time_text(last), [None]), (last, time_text(last + 900), [])]
    records = sent + resent + tail
    rng.shuffle(records)
    return [
        (number, timestamp_at(received), *rest)
        for number, (received, *rest) in enumerate(records)
    ]


def _generate_payloads(rng: random.Random) -> list[tuple]:
    records = [
        (_random_arrival_time(rng, _random_event_time(rng)), body)
        for body in MALFORMED_BODIES
    ]
    for _ in range(500):
        received, text, members = _random_message(rng)
        if members and rng.random() < 0.3:
            members.insert(
                rng.randrange(len(members)), rng.choice(SCHEMA_MISMATCH_MEMBERS)
            )
        fields = [("timestamp", text), ("participants", members)]
        rng.shuffle(fields)
        extra = rng.choice(
            [{}] * 10
            + [
                {"participants": "none"},
                {"participants": _random_member(rng)},
                {"timestamp": 1709185609},
                {
                    "Participants": [1],
                    "fw.version": "3",
                    "zöne/~": {"timestamp": "boot"},
                },
                {"note": 'a "quoted" \\ \N{LINE SEPARATOR} line\n' * 300, "": False},
            ]
        )
        body = json.dumps(
            dict(fields) | extra, indent=rng.choice([None, 1]), ensure_ascii=False
        )
        records.append(
            (received, rng.choice(["", "", " \r\n\t"]) + body + rng.choice(["", "\n"]))
        )
    return [
        (n, timestamp_at(received), body)
        for n, (received, body) in enumerate(records + records[-20:])
    ]


def _generate_stored_changes(rng: random.Random) -> list[tuple]:
    increases = [0.0, 0.0, -0.0, 2.5, 2.5, 2.5, -2.5, 1.0, 7.0, None]
    rare = [900.0, -900.0, math.inf, -math.inf, math.nan]
    records = [
        make_change_row(
            nationality,
            moment + step * 10 + (4 if rng.random() < 0.01 else 0),
            rng.choice(rare if rng.random() < 0.03 else increases),
            rng.choice([None, 0.0, 20.0, 33.5]),
            rng.choice([None, 21.0, 50.25]),
        )
        for moment in [*BASE_TIME_OFFSETS[:3], *REPORT_BOUNDS]
        for step in range(-30, 30)
        for nationality in sorted(set(NATIONALITY_SAMPLES) - {None})
        if step != 7 and rng.random() < (0.95 if nationality == "AAA" else 0.4)
    ]
    return [*records, *records[::9], *[records[3]] * 200]


def _generate_events(rng: random.Random) -> list[tuple]:
    values = [
        None,
        math.nan,
        math.inf,
        1e308,
        0.0,
        0.005,
        -0.005,
        0.015,
        1.005,
        2.675,
        19.99,
    ]
    times = [None, timestamp_at(UNIX_EPOCH_OFFSET - 1).replace(tzinfo=None)]
    times += [
        timestamp_at(_random_event_time(rng)).replace(tzinfo=None) for _ in range(60)
    ]
    users = [None, *range(9)]
    return [
        (rng.choice(times), rng.choice(users), rng.choice(values)) for _ in range(400)
    ]


def write_tables(folder: Path, seed: int = 7) -> None:
    """Write every input table into ``folder``."""
    rng = random.Random(seed)
    tables = {
        "observations": _generate_observations(rng),
        "messages": _messages(rng),
        "payloads": _generate_payloads(rng),
        "stored_changes": _generate_stored_changes(rng),
        "events": _generate_events(rng),
        "customer": [(key, None if key == 6 else key % 6) for key in range(8)],
        "nation": list(enumerate(["EAST", "WEST", "NORTH", "SOUTH", None])),
        "run_settings": [
            (1, "1 minute", "10 seconds", "5 minutes", "parquet"),
            (2, " 60  SECONDS ", "10 Second", "0 weeks", "console"),
            (3, "50 seconds", "21 seconds", "1 day", "parquet"),
            (4, "1 week", "1 week", "1 hour", "parquet"),
            (5, "10 seconds", "1 minute", "1 hour", "parquet"),
            (6, "1 month", "1 day", "1 hour", "parquet"),
            (7, "1 hour", "0 seconds", "1 hour", "parquet"),
            (8, "1 hour", "1 hour", "-1 hour", "parquet"),
            (9, "1 hour", "1 hour", "1 hour", "Parquet"),
            (10, None, None, None, None),
            (11, "1 day", "1 day", "600000 weeks", "parquet"),
        ],
    }
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
