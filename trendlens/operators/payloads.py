"""Validate, land, decode and profile raw request bodies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    posexplode,
    sha2,
    when,
)

from trendlens.functions import json_text
from trendlens.functions.durations import HOUR
from trendlens.functions.times import time_bucket
from trendlens.operators.messages import flatten
from trendlens.sources.message_files import decode_messages
from trendlens.sources.tables import append_once


def validate_payloads(payloads_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add a rejection ``reason``, null if the body is a single non-empty standard JSON object.

    Otherwise it is ``missing``, ``malformed``, ``not_object`` or ``empty_object``. Fields are
    not validated here, so a new or misspelt field never causes a message to be rejected.
    """
    body = col(body_col)
    reason = (
        when(body.isNull() | json_text.starts_with_tokens(body, r"\z"), "missing")
        .when(~json_text.is_single_json_value(body), "malformed")
        .when(~json_text.starts_with_tokens(body, r"\{"), "not_object")
        .when(json_text.starts_with_tokens(body, r"\{", r"\}"), "empty_object")
    )
    return payloads_df.withColumn("reason", reason)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the payloads that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their rejection reason."""
    return validated_df.filter(col("reason").isNotNull())


def land_payloads(
    validated_df: DataFrame,
    landing_dir: str,
    idempotency_key: str | None = None,
    body_col: str = "body",
) -> DataFrame:
    """Append accepted bodies to the landing directory as JSON Lines, preserving all fields.

    Files are committed atomically, and concurrent writers are supported. Repeating a write with
    the same ``idempotency_key`` is a no-op. Returns the payloads with an ``accepted`` flag and
    the ``line`` written for each.
    """
    line = json_text.to_single_line(col(body_col))
    append_once(
        filter_accepted(validated_df).select(line),
        landing_dir,
        idempotency_key or str(uuid.uuid4()),
        "text",
    )
    is_accepted = col("reason").isNull()
    return validated_df.withColumns(
        {"accepted": is_accepted, "line": when(is_accepted, line)}
    )


def count_hourly_intake(validated_df: DataFrame) -> DataFrame:
    """Count the payloads received, landed and rejected in each UTC hour."""
    return validated_df.groupBy(
        time_bucket("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("received"),
        (count("*") - count("reason")).alias("landed"),
        count("reason").alias("rejected"),
    )


def decode_payload_observations(
    payloads_df: DataFrame, body_col: str = "body"
) -> DataFrame:
    """Decode valid bodies into one typed row per participant. Malformed fields become null."""
    return flatten(
        decode_messages(
            filter_accepted(validate_payloads(payloads_df, body_col)), body_col
        )
    )


def profile_payload_fields(payloads_df: DataFrame) -> DataFrame:
    """Count each combination of field name and JSON type at the message and participant levels.

    Bodies are first grouped by structure, with their values masked. Senders use few distinct
    structures, and only those need to be parsed.
    """
    structures_df = (
        filter_accepted(validate_payloads(payloads_df))
        .groupBy(json_text.mask_json_values(col("body")).alias("outline"))
        .agg(
            count("*").alias("payloads"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumns(
            {
                "marked": json_text.mark_strings(col("outline")),
                "outline": sha2("outline", 256),
            }
        )
    )
    shallow_json = json_text.with_short_keys(
        json_text.stringify_below_depth(col("marked"), 2)
    )
    participants = coalesce(
        json_text.marked_array_elements(shallow_json, "participants"), array()
    )
    json_values = concat(array("marked"), participants)
    is_message = col("place") == 0
    level = when(is_message, "message").otherwise("participant")
    return (
        structures_df.select("*", posexplode(json_values).alias("place", "value"))
        .filter(is_message | (json_text.json_type(col("value")) == "object"))
        .select("*", inline(json_text.field_types(col("value"))))
        .groupBy(
            level.alias("level"),
            "field",
            "json_type",
            *structures_df.drop("marked").columns,
        )
        .agg(count_distinct("place").alias("objects"))
        .groupBy("level", "field", "json_type")
        .agg(
            F.sum(col("objects") * col("payloads")).alias("occurrences"),
            F.sum("payloads").alias("payloads"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
