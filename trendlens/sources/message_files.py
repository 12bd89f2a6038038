"""The stream's input folder: JSON Lines files with one message per line."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    octet_length,
    struct,
    when,
    zip_with,
)

from trendlens.functions import json_text
from trendlens.functions.arrays import let
from trendlens.functions.durations import HOUR
from trendlens.functions.times import bucket_seconds
from trendlens.sources import folders, schemas

# The JSON parser copies a line into this column if any part of it does not match the schema.
_CORRUPT_RECORD_COLUMN = "_misfit"
_SCHEMA = f"{schemas.WIRE_MESSAGE_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **json_text.UNLIMITED_PARSER_OPTIONS,
}


def wire_fields() -> list[Column]:
    """Return the message columns aliased to their wire format names."""
    return [col("time_text").alias("timestamp"), col("participants")]


def land_messages(messages: DataFrame, folder: str) -> None:
    """Append decoded messages to an input folder as JSON Lines."""
    messages.select(*wire_fields()).write.mode("append").json(folder)


def land_by_hour(messages: DataFrame, folder: str, label: str) -> None:
    """Write messages with their ID and arrival time, partitioned by UTC arrival hour."""
    hour = bucket_seconds("received_at", HOUR).alias("hour")
    lines = messages.select("message_id", "received_at", *wire_fields(), hour)
    writer = (
        lines.hint("rebalance", "hour")
        .write.partitionBy("hour")
        .option("timeZone", "UTC")
    )
    with folders.publishing(
        messages.sparkSession, folder, f"batch={label}"
    ) as staging_path:
        writer.json(staging_path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in an input folder into ``time_text`` and ``participants`` columns."""
    reader = spark.read.schema(_SCHEMA).options(
        recursiveFileLookup=True, **_JSON_OPTIONS
    )
    return _recover_corrupt_records(reader.json(folder))


def stream_messages(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input folder, creating it if needed, with at most ``max_files`` files per batch."""
    folders.make_folder(spark, folder)
    reader = spark.readStream.schema(_SCHEMA).options(
        recursiveFileLookup=True, **_JSON_OPTIONS
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _recover_corrupt_records(reader.json(folder))


def decode_messages(df: DataFrame, column: str) -> DataFrame:
    """Replace a JSON column with the parsed ``time_text`` and ``participants`` columns."""
    other_columns = [name for name in df.columns if name != column]
    is_long = octet_length(column) > json_text.MAX_KEY_LENGTH
    needs_preprocessing = is_long | json_text.may_have_non_string_value(
        col(column), "nationality"
    )
    text = when(needs_preprocessing, _prepare_json_for_parsing(column)).otherwise(
        col(column)
    )
    return _recover_corrupt_records(
        df.select(
            *other_columns, inline(array(from_json(text, _SCHEMA, _JSON_OPTIONS)))
        )
    )


@cache
def _prepare_json_for_parsing(column: str) -> Column:
    """Rewrite a message to fit ``from_json`` parser limits and preserve nationalities verbatim."""
    within_limits = let(
        json_text.stringify_below_depth(col(column), 3), json_text.with_short_keys
    )
    return json_text.quote_numbers(within_limits, "nationality")


def _recover_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    parsed_message = struct(col("timestamp").alias("time_text"), "participants")
    message = when(col(_CORRUPT_RECORD_COLUMN).isNull(), parsed_message).otherwise(
        _decode_corrupt_record()
    )
    other_columns = parsed_df.drop(
        "timestamp", "participants", _CORRUPT_RECORD_COLUMN
    ).columns
    return parsed_df.select(*other_columns, inline(array(message)))


@cache
def _decode_corrupt_record() -> Column:
    """Reparse a corrupt record one participant at a time, so that only malformed fields are lost.

    By default, the parser discards the entire array if any element is not an object.
    """

    def parse_participant(text: Column, marked_text: Column) -> Column:
        fields = from_json(
            text, schemas.PARTICIPANT_SCHEMA, json_text.UNLIMITED_PARSER_OPTIONS
        )
        return when(json_text.json_type(marked_text) == "object", fields)

    def parse_message(line: Column) -> Column:
        participants = zip_with(
            json_text.array_elements(line, "participants"),
            json_text.marked_array_elements(
                json_text.mark_strings(line), "participants"
            ),
            parse_participant,
        )
        time_text = from_json(
            line, "timestamp string", json_text.UNLIMITED_PARSER_OPTIONS
        )["timestamp"]
        return struct(time_text.alias("time_text"), participants.alias("participants"))

    return let(_prepare_json_for_parsing(_CORRUPT_RECORD_COLUMN), parse_message)
