"""Decode, validate and encode the JSON messages on each topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    lit,
    transform,
    try_validate_utf8,
    when,
)

from aqcast.functions.arrays import pushdown_barrier
from aqcast.functions.json_values import (
    json_integer,
    json_length,
    json_object,
    json_string,
    parse_json_strict,
)
from aqcast.functions.numbers import finite, is_finite
from aqcast.functions.times import iso_text, parse_iso_time
from aqcast.sources.schemas import REQUEST_KEY
from aqcast.sources.topics import EXPECTED_STATUS, INTERNAL_TOPICS, OUTPUT

OK = "ok"


def _parse_payload(schema: str) -> Column:
    return parse_json_strict(try_validate_utf8(col("payload").cast("string")), schema)


def _parse_payload_fields(*field_names: str) -> Column:
    return pushdown_barrier(
        _parse_payload(
            f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"
        )
    )


def decode_messages(messages: DataFrame, count_predictions: bool = False) -> DataFrame:
    """Decode internal-topic messages, adding ``request_time``, ``status`` and ``verdict``.

    A null ``id_location`` is filled from the payload. Invalid messages are never dropped and never
    raise an error. Reply arrays are skipped unless ``count_predictions`` is set, which adds
    ``n_predictions``.
    """
    field_names = ["request_time", "status", "id_location"]
    parsed = col("members")
    decoded_columns = {
        "id_location": coalesce("id_location", json_integer(parsed["id_location"])),
        "request_time": parse_iso_time(json_string(parsed["request_time"])),
        "status": json_string(parsed["status"]),
    }
    if count_predictions:
        field_names.append("predictions")
        decoded_columns["n_predictions"] = json_length(parsed["predictions"])
    expected_status = coalesce(
        *[
            when(col("topic") == topic, EXPECTED_STATUS[topic])
            for topic in INTERNAL_TOPICS
        ]
    )
    validation_status = (
        when(expected_status.isNull(), "unknown_topic")
        .when(parsed.isNull(), "malformed")
        .when(col("id_location").isNull() | col("request_time").isNull(), "bad_key")
        .when(~col("status").eqNullSafe(expected_status), "bad_status")
        .otherwise(OK)
    )
    return (
        messages.withColumn("members", _parse_payload_fields(*field_names))
        .withColumns(decoded_columns)
        .withColumn("verdict", validation_status)
        .drop("members")
    )


def filter_valid_messages(messages: DataFrame, *topics: str) -> DataFrame:
    """Decode the messages on the given topics and return those that pass validation."""
    return decode_messages(messages.where(col("topic").isin(*topics))).where(
        col("verdict") == OK
    )


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that fail validation, with the ``reason`` and raw payload."""
    return decoded.where(col("verdict") != OK).select(
        "message_id",
        "topic",
        "sent_at",
        *REQUEST_KEY,
        col("verdict").alias("reason"),
        "payload",
    )


def with_reply_arrays(replies: DataFrame) -> DataFrame:
    """Add ``predictions``, ``exp_traffic`` and ``defect``, any error that prevents their display."""
    arrays = pushdown_barrier(
        _parse_payload("struct<predictions: array<double>, exp_traffic: array<double>>")
    )

    def all_finite(name: str) -> Column:
        return forall(name, is_finite).eqNullSafe(True)

    validation_error = (
        when(
            ~(all_finite("predictions") & all_finite("exp_traffic")),
            "not_number_arrays",
        )
        .when(array_size("predictions") == 0, "no_predictions")
        .when(array_size("exp_traffic") < array_size("predictions"), "short_traffic")
    )
    return (
        replies.withColumn("arrays", arrays)
        .select(*replies.columns, "arrays.*")
        .withColumn("defect", validation_error)
    )


def to_forecast_requests(messages: DataFrame) -> DataFrame:
    """Map input messages to the ``forecast_requests`` schema, with ``sent_at`` as request time."""
    parsed = col("members")
    return messages.withColumn(
        "members", _parse_payload_fields("status", "id_location")
    ).select(
        col("message_id").alias("request_id"),
        col("sent_at").alias("request_time"),
        coalesce("id_location", json_integer(parsed["id_location"])).alias(
            "id_location"
        ),
        json_string(parsed["status"]).alias("status"),
    )


def encode_messages(rows: DataFrame, topic: str, message_id: Column) -> DataFrame:
    """Encode each request as UTF-8 JSON with the topic's status, plus both arrays for replies."""
    fields = {
        "request_time": iso_text(col("request_time")),
        "id_location": col("id_location"),
        "status": lit(EXPECTED_STATUS[topic]),
    }
    if topic == OUTPUT:
        fields |= {
            name: transform(name, finite) for name in ("predictions", "exp_traffic")
        }
    payload = json_object(**fields).cast("binary")
    return rows.select(
        message_id.alias("message_id"), *REQUEST_KEY, payload.alias("payload")
    )
