"""Fixed schemas for the input feeds and the stored change table."""

PARTICIPANT_SCHEMA = "struct<device_id:bigint,nationality:string,age:int>"

# The JSON message format that producers send.
WIRE_MESSAGE_SCHEMA = f"timestamp string, participants array<{PARTICIPANT_SCHEMA}>"

CHANGES_SCHEMA = (
    "nationality string, prev_start_time timestamp, prev_end_time timestamp, "
    "prev_avg_age double, start_time timestamp, end_time timestamp, avg_age double, "
    "percentage_increase double"
)

# The columns that jobs read from each input table. With these schemas, timestamps stored without
# a time zone, such as events.ts, are read as UTC.
TABLE_SCHEMAS = {
    "payloads": "payload_id bigint, received_at timestamp, body string",
    "messages": (
        "message_id bigint, received_at timestamp, time_text string, "
        f"participants array<{PARTICIPANT_SCHEMA}>"
    ),
    "observations": (
        "event_time timestamp, device_id bigint, nationality string, age int, "
        "received_at timestamp"
    ),
    "stored_changes": CHANGES_SCHEMA,
    "run_settings": (
        "setting_id bigint, window_duration string, slide_duration string, "
        "watermark_duration string, output_format string"
    ),
    "events": "ts timestamp, user_id bigint, value double",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}
