"""Ingestion jobs for raw request payloads and the messages parsed from them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from trendlens.operators import messages, payloads
from trendlens.plans import sql
from trendlens.sources import schemas
from trendlens.sources.archive import MessageArchive
from trendlens.sources.message_files import land_by_hour
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_committed, read_table
from trendlens.streaming import ingest, replay, resends

FIRST_ARCHIVING = datetime(2024, 3, 8, tzinfo=timezone.utc)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them separately.
_CHECKED = rf"""(
    SELECT payload_id, {sql.to_utc("received_at")} AS received_at, body,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'missing'
                WHEN NOT json_valid(body) OR regexp_matches(
                    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
                    THEN 'malformed'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN len(json_keys(body)) = 0 THEN 'empty_object' END AS reason,
           CASE WHEN reason IS NULL THEN body END::JSON AS message
    FROM payloads)"""

_ELEMENTS = f"""(
    SELECT payload_id, received_at, time_text, unnest(members) AS member,
           generate_subscripts(members, 1) AS place
    FROM (SELECT *, message ->> '$.timestamp' AS time_text,
                 json_extract(message, '$.participants[*]') AS members
          FROM {_CHECKED}))"""


def ingest_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid payloads as JSON Lines and return each payload's ingestion status."""
    validated_df = payloads.validate_payloads(read_table(spark, sf_dir, "payloads"))
    status_df = payloads.land_payloads(validated_df, new_scratch_path(spark, "input"))
    return status_df.select("payload_id", "accepted", "line")


def stream_ingest_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a payload stream, restarting it midway, and return hourly ingestion counts."""
    base_dir = new_scratch_path(spark, "receiver")
    source = replay.Replay(
        replay.split_by_time_slices(read_table(spark, sf_dir, "payloads"), 2)
    )
    source.play_with_restarts(
        ingest.land_stream(
            source.stream(),
            f"{base_dir}/input",
            f"{base_dir}/intake",
            f"{base_dir}/checkpoint",
        )
    )
    return ingest.read_intake(spark, f"{base_dir}/intake")


STREAM_INGEST_PAYLOADS_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
           count(message) AS landed, count(reason) AS rejected
    FROM {_CHECKED} GROUP BY hour_start"""


def quarantine_rejected_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid payloads with their rejection reason so they can be fixed and resent."""
    path = new_scratch_path(spark, "quarantine")
    rejected_df = payloads.filter_rejected(
        payloads.validate_payloads(read_table(spark, sf_dir, "payloads"))
    )
    rejected_df.write.parquet(path)
    quarantined_df = read_committed(spark, path, rejected_df.schema)
    return quarantined_df.select("payload_id", "received_at", "reason", "body")


QUARANTINE_REJECTED_PAYLOADS_SQL = f"""
    SELECT payload_id, received_at, reason, body FROM {_CHECKED} WHERE reason IS NOT NULL"""


def parse_payload_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse payloads into typed observations, setting only the invalid fields to null."""
    return payloads.decode_payload_observations(
        read_table(spark, sf_dir, "payloads")
    ).drop("received_at")


PARSE_PAYLOAD_OBSERVATIONS_SQL = f"""
    SELECT payload_id, (place - 1)::INT AS position,
           {sql.event_time("time_text")} AS event_time,
           CASE WHEN json_type(member, '$.device_id') LIKE '%BIGINT'
                THEN try_cast(member ->> '$.device_id' AS BIGINT) END AS device_id,
           member ->> '$.nationality' AS nationality,
           CASE WHEN json_type(member, '$.age') LIKE '%BIGINT'
                THEN try_cast(member ->> '$.age' AS INT) END AS age
    FROM {_ELEMENTS}"""


def payload_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the payloads to detect schema drift."""
    return payloads.profile_payload_fields(read_table(spark, sf_dir, "payloads"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
    WITH objects AS (
        SELECT payload_id, received_at, 'message' AS level, message AS object FROM {_CHECKED}
        UNION ALL
        SELECT payload_id, received_at, 'participant', member FROM {_ELEMENTS}),
    fields AS (
        SELECT *, json_type(object, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
        FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects))
    SELECT level, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM fields GROUP BY ALL"""


def flatten_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode messages into one row per participant, with the parsed event time."""
    return messages.flatten(read_table(spark, sf_dir, "messages")).drop("received_at")


FLATTEN_MESSAGES_SQL = f"""
    SELECT message_id, position, event_time, device_id, nationality, age FROM {sql.MEMBERS}"""


def message_quality_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid timestamps, empty groups, and missing or out-of-range fields per day."""
    return messages.summarize_daily_quality(read_table(spark, sf_dir, "messages"))


MESSAGE_QUALITY_BY_DAY_SQL = f"""
    WITH counts AS (
        SELECT message_id, count(*) AS members, count(device_id) AS devices,
               count(DISTINCT device_id) AS distinct_devices, count(nationality) AS nationalities,
               count(age) AS ages, count(*) FILTER (age NOT BETWEEN 0 AND 120) AS odd_ages
        FROM {sql.MEMBERS} GROUP BY message_id)
    SELECT received_at::DATE AS day, count(*) AS messages,
           count(*) - count(event_time) AS bad_time, count(*) - count(c.members) AS no_members,
           count(*) FILTER (distinct_devices < devices) AS repeated_device,
           coalesce(sum(c.members), 0)::BIGINT AS members,
           coalesce(sum(c.members - devices), 0)::BIGINT AS no_device,
           coalesce(sum(c.members - nationalities), 0)::BIGINT AS no_nationality,
           coalesce(sum(c.members - ages), 0)::BIGINT AS no_age,
           coalesce(sum(odd_ages), 0)::BIGINT AS odd_age
    FROM {sql.MESSAGES} LEFT JOIN counts c USING (message_id) GROUP BY day"""


def stream_drop_resent_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream messages in arrival order and deduplicate sender retries."""
    base_dir = new_scratch_path(spark, "resends")
    source = replay.Replay(
        replay.split_by_time_slices(read_table(spark, sf_dir, "messages"), 2)
    )
    source.play(
        resends.deduplicate_messages(
            source.stream(), f"{base_dir}/kept", f"{base_dir}/checkpoint"
        )
    )
    return read_committed(
        spark, f"{base_dir}/kept", schemas.TABLE_SCHEMAS["messages"]
    ).select(
        "message_id",
        "received_at",
        "time_text",
        array_size("participants").alias("members"),
    )


STREAM_DROP_RESENT_MESSAGES_SQL = f"""
    SELECT message_id, received_at, time_text, len(participants)::INT AS members
    FROM {sql.MESSAGES}
    QUALIFY coalesce(received_at - INTERVAL 24 HOUR > lag(received_at) OVER (
        PARTITION BY time_text, to_json(participants) ORDER BY received_at, message_id), true)"""


def archive_landed_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write messages to the input directory by hour and move them to a daily archive in two runs."""
    base_dir = new_scratch_path(spark, "archive")
    archive = MessageArchive(spark, f"{base_dir}/archive")
    messages_df = read_table(spark, sf_dir, "messages")
    is_before_cutoff = col("received_at") < FIRST_ARCHIVING
    for batch_label, batch_filter in (
        ("early", is_before_cutoff),
        ("rest", ~is_before_cutoff),
    ):
        land_by_hour(messages_df.filter(batch_filter), f"{base_dir}/input", batch_label)
        archive.take_from(f"{base_dir}/input")
    member_count = array_size("participants").alias("members")
    return archive.read().select(
        "message_id", "received_at", "time_text", member_count, "day"
    )


ARCHIVE_LANDED_MESSAGES_SQL = f"""
    SELECT message_id, received_at, time_text, len(participants)::INT AS members,
           event_time::DATE AS day
    FROM {sql.MESSAGES}"""
