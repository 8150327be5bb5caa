"""Record layouts, rule layout and the description of the two monitored metrics.

Everything that names a column, a topic or a constant of the alert model lives here, so the
operators can describe a metric once and apply it to temperature and humidity alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of a landed log record (the Kafka record layout).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of a log record: rows equal in these columns are copies of one record.
RECORD_KEY = ["topic", "partition", "offset"]

# Fixed payload schema of a sensor reading. The payload's own id is ignored; the sensor id
# comes from the record key. event_time is read as text so that both JSON numbers and numeric
# strings can be validated before conversion.
READING_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("temperature", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Fixed payload schema of a published alert. Window bounds are read as text and validated as
# ISO-8601 date-times afterwards; the message keeps its JSON type until it is checked.
ALERT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("win_start", T.StringType()),
        T.StructField("win_end", T.StringType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_hum", T.DoubleType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("message", T.VariantType()),
    ]
)

# Rule table as edited by hand: bounds are typed text.
RULE_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("humidity_min", T.StringType()),
        T.StructField("humidity_max", T.StringType()),
        T.StructField("temperature_min", T.StringType()),
        T.StructField("temperature_max", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

RULE_COLUMNS = [f.name for f in RULE_SOURCE_SCHEMA.fields]
BOUND_COLUMNS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]

# A bound of -999 means "not set".
UNSET_BOUND = -999

# Columns of an alert, in the order they are published.
ALERT_COLUMNS = ["win_start", "win_end", "avg_temp", "avg_hum", "code", "message"]

# Destination names.
READINGS_TOPIC = "building_sensors"
COMBINED_ROUTE = "output_alerts"
TEMPERATURE_ROUTE = "temperature_alerts"
HUMIDITY_ROUTE = "humidity_alerts"
ALERT_TOPICS = (COMBINED_ROUTE, TEMPERATURE_ROUTE, HUMIDITY_ROUTE)


@dataclass(frozen=True)
class Metric:
    """One monitored measurement: where it is read, averaged and banded, and its route."""

    name: str
    reading: str
    average: str
    low: str
    high: str
    match: str
    route: str


TEMPERATURE = Metric(
    "temperature", "temperature", "avg_temp", "temperature_min", "temperature_max",
    "temp_match", TEMPERATURE_ROUTE,
)
HUMIDITY = Metric(
    "humidity", "humidity", "avg_hum", "humidity_min", "humidity_max",
    "hum_match", HUMIDITY_ROUTE,
)
METRICS = (TEMPERATURE, HUMIDITY)

# Default window shape and watermark of the alert job.
WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY = "10 seconds"
AVERAGE_SCALE = 2
