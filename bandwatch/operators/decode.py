"""Decoding of landed log records into typed readings and typed alerts.

Records are decoded before they are deduplicated: the copies of a record are identical in
every column, so their decoded rows are identical too, and the shuffle that removes copies
then carries a few narrow typed columns instead of the raw JSON payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.functions.wire import epoch_seconds, iso_timestamp, key_text, seconds_to_timestamp, sensor_id
from bandwatch.schemas import ALERT_PAYLOAD_SCHEMA, READING_PAYLOAD_SCHEMA, RECORD_KEY

READING_COLUMNS = ["id", "temperature", "humidity", "event_time"]

# One JSON text as Spark should read it: nothing that JSON itself does not allow.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _payloads(value: Column | str, schema: T.StructType) -> Column:
    """All JSON values in the text, read as objects with `schema`. The text is read as the inside
    of an array, so whatever follows the first value is noticed: only an array of exactly one
    element comes from one well-formed value."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT_JSON)


def _parsed_once(value: Column | str, schema: T.StructType) -> Column:
    """A generator of the column `payloads`. The optimizer would copy a plain expression into
    every field taken from it and so parse once per field."""
    return F.inline(F.array(F.struct(_payloads(value, schema).alias("payloads"))))


def _payload_field(name: str) -> Column:
    return F.when(F.size("payloads") == 1, F.col("payloads")[0][name]).alias(name)


def is_json_object(value: Column | str = "value") -> Column:
    """True when the value is one JSON object, false when it is malformed or another JSON
    value, NULL when the value is NULL."""
    v = F.col(value) if isinstance(value, str) else value
    found = _payloads(v, READING_PAYLOAD_SCHEMA)
    return F.when(v.isNotNull(), F.coalesce((F.size(found) == 1) & found[0].isNotNull(), F.lit(False)))


def decode_reading_columns(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each record (copies included) into record key, sensor id, measurements and
    event time, plus the raw columns named in `keep`.

    The payload is parsed once per record: its fields are taken from the parsed struct by a
    generator rather than by field access on the parse, which the optimizer would otherwise
    split into one parse per field. The event-time text is validated and converted in a
    projection of its own, so it too is evaluated once.
    """
    keep = keep or []
    parsed = records.select(
        *RECORD_KEY, *keep,
        sensor_id("key").alias("id"),
        _parsed_once("value", READING_PAYLOAD_SCHEMA),
    ).select(*RECORD_KEY, *keep, "id", *map(_payload_field, READING_PAYLOAD_SCHEMA.names))
    seconds = parsed.withColumn("event_time", epoch_seconds(F.col("event_time")))
    return seconds.select(
        *RECORD_KEY, *keep, "id", "temperature", "humidity",
        seconds_to_timestamp(F.col("event_time")).alias("event_time"),
    )


def decode_readings(records: DataFrame, where: Column | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """One typed reading per distinct record (topic, partition, offset): rows landed twice
    count once, resent copies at new offsets stay. An optional condition on the decoded
    columns is applied before copies are removed (copies decode alike, so the result is the
    same), which keeps the rows it drops out of the shuffle.

    Columns: topic, partition, offset, the raw columns named in `keep`, id, temperature,
    humidity, event_time.
    """
    decoded = decode_reading_columns(records, keep)
    if where is not None:
        decoded = decoded.where(where)
    return decoded.dropDuplicates(RECORD_KEY)


def decode_alert_columns(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each alert record (copies included) into typed alert columns, parsing each
    payload once, plus the raw columns named in `keep`."""
    keep = keep or []
    parsed = records.select(*RECORD_KEY, *keep, key_text("key").alias("key_text"),
                            _parsed_once("value", ALERT_PAYLOAD_SCHEMA)).select(
        *RECORD_KEY, *keep, "key_text", *map(_payload_field, ALERT_PAYLOAD_SCHEMA.names))
    # the message is parsed as a variant, which knows whether it was written as a string
    text = F.when(F.schema_of_variant("message") == "STRING",
                  F.try_variant_get("message", "$", "string"))
    return parsed.select(
        *RECORD_KEY, *keep, "key_text",
        iso_timestamp("win_start").alias("win_start"),
        iso_timestamp("win_end").alias("win_end"),
        "avg_temp", "avg_hum", "code", text.alias("message"),
    )


def decode_alerts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed alert per distinct alert record, keeping its topic, partition, offset, key
    text and the raw columns named in `keep`. A NULL, cut-off or non-object value gives NULL in all six alert fields; a field of
    the wrong JSON type gives NULL in its column only."""
    return decode_alert_columns(records, keep).dropDuplicates(RECORD_KEY)
