"""DuckDB SQL fragments shared by the jobs' reference queries.

They favor clarity over performance. ``s`` is the window start in epoch seconds, and timestamps
are returned as timezone-naive UTC, regardless of the connection's time zone.
"""

WINDOW_BOUND_COLUMNS = "prev_start_time, prev_end_time, start_time, end_time"


def to_utc(timestamp_expr: str) -> str:
    """Convert a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def bounds(length: int | str = 60) -> str:
    """Select the bounds of the window that starts at ``s``."""
    return f"{epoch_to_timestamp('s')} AS start_time, {epoch_to_timestamp(f's + {length}')} AS end_time"


def mean(value: str = "age", where: str = "true") -> str:
    """Compute the mean as an exact sum divided by the count, in double precision."""
    total, count = (
        f"{agg_func}({value}) FILTER ({where})" for agg_func in ("sum", "count")
    )
    return f"({total})::DOUBLE / nullif({count}, 0)"


def percent_change(current: str, previous: str) -> str:
    """Compute the percentage change from ``previous`` to ``current``."""
    return f"({current} - {previous}) / nullif({previous}, 0) * 100"


def event_time(text: str) -> str:
    """Parse an ISO 8601 timestamp."""
    naive_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    zoned_text = rf"""CASE WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {text} END"""
    return to_utc(f"try_cast({zoned_text} AS TIMESTAMPTZ)")


OBSERVATIONS = f"""(
    SELECT {to_utc("event_time")} AS event_time, {to_utc("received_at")} AS received_at,
           device_id, nationality, age
    FROM observations WHERE event_time IS NOT NULL)"""

MESSAGES = f"""(
    SELECT message_id, {to_utc("received_at")} AS received_at, time_text,
           {event_time("time_text")} AS event_time, participants
    FROM messages)"""

MEMBERS = f"""(
    SELECT message_id, received_at, event_time, (place - 1)::INT AS position,
           member.device_id AS device_id, member.nationality AS nationality, member.age AS age
    FROM (SELECT *, unnest(participants) AS member, generate_subscripts(participants, 1) AS place
          FROM {MESSAGES}))"""

# One row per group member for each distinct nationality in the group.
GROUP_MEMBERS = f"""(
    SELECT message_id, received_at, event_time, present.nationality,
           members.nationality AS own_nationality, age
    FROM (SELECT DISTINCT message_id, nationality FROM {MEMBERS}
          WHERE nationality IS NOT NULL) present
    JOIN {MEMBERS} members USING (message_id))"""

STORED_CHANGES = f"""(
    SELECT nationality, {to_utc("prev_start_time")} AS prev_start_time,
           {to_utc("prev_end_time")} AS prev_end_time, prev_avg_age,
           {to_utc("start_time")} AS start_time, {to_utc("end_time")} AS end_time,
           avg_age, percentage_increase
    FROM stored_changes)"""

DISTINCT_CHANGES = f"(SELECT DISTINCT * FROM {STORED_CHANGES})"


def explode_windows(
    relation: str, length: int | str = 60, slide: int | str = 10
) -> str:
    """Explode each row into one row per sliding window containing its ``event_time``."""
    return f"""(
    SELECT * FROM (
        SELECT *, (floor(epoch(event_time) / {slide})::BIGINT
                   - unnest(range({length} // {slide} + 1))) * {slide} AS s
        FROM {relation})
    WHERE epoch(event_time) < s + {length})"""


def explode_open_windows(
    relation: str, batch_key: str, length: int = 60, slide: int = 10
) -> str:
    """Explode rows into windows, excluding those closed by the watermark from earlier batches."""
    batched_relation = f"(SELECT *, {batch_key} AS delivery FROM {relation})"
    return f"""(
    SELECT * FROM {explode_windows(batched_relation, length, slide)}
    JOIN (SELECT delivery, max(max(epoch(event_time))) OVER (
              ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300 AS mark
          FROM {batched_relation} GROUP BY delivery) USING (delivery)
    WHERE mark IS NULL OR s + {length} > mark)"""


def average_by_window(windowed_relation: str) -> str:
    """Compute the row count and average age per nationality and 1-minute window."""
    return f"""(
    SELECT nationality, {bounds()}, count(*) AS observations, {mean()} AS avg_age
    FROM {windowed_relation} GROUP BY nationality, s)"""


def changes(windowed_relation: str, length: int = 60, offset: int = 10) -> str:
    """Join each window's average to the one ``offset`` seconds earlier and compute the change."""
    return f"""(
    WITH averages AS (
        SELECT nationality, s, {bounds(length)}, {mean()} AS avg_age
        FROM {windowed_relation} GROUP BY nationality, s)
    SELECT c.nationality, p.start_time AS prev_start_time, p.end_time AS prev_end_time,
           p.avg_age AS prev_avg_age, c.start_time, c.end_time, c.avg_age,
           {percent_change("c.avg_age", "p.avg_age")} AS percentage_increase
    FROM averages c JOIN averages p ON c.nationality = p.nationality AND c.s = p.s + {offset})"""


def select_top_three(changes_relation: str, partition_by: str = "start_time") -> str:
    """Select the three highest percentage changes in each partition, with their ``rank``."""
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY {partition_by}
        ORDER BY percentage_increase DESC NULLS LAST, nationality, start_time)::INT AS rank
    FROM {changes_relation} QUALIFY rank <= 3)"""


def filter_closed_windows(windowed_relation: str, events_relation: str) -> str:
    """Keep windows ending at least five minutes before the latest event in ``events_relation``."""
    return f"""(
    SELECT * FROM {windowed_relation}
    WHERE end_time <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM {events_relation}))"""
