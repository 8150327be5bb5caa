"""Kafka connection options. The credentials below are made up for the test."""

from unittest.mock import MagicMock

from bandwatch.sources.kafka import kafka_options, read_kafka_batch, read_kafka_stream
from bandwatch.sources.sinks import Destination, stream_records_to, write_records


def test_plain_options_without_credentials():
    assert kafka_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092"}


def test_credentials_are_quoted_and_escaped():
    options = kafka_options("broker:9092", username='us"er', password="pa\\ss")
    assert options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.sasl.jaas.config"] == (
        'org.apache.kafka.common.security.plain.PlainLoginModule required '
        'username="us\\"er" password="pa\\\\ss";'
    )


def recorder():
    """Stands in for Spark's stream reader or writer and keeps what it is told."""
    stand_in = MagicMock()
    for method in ("format", "option", "options", "outputMode", "queryName", "trigger", "partitionBy"):
        getattr(stand_in, method).return_value = stand_in
    return stand_in


def told(stand_in):
    options = {}
    for call in stand_in.options.call_args_list:
        options.update(call.kwargs)
    options.update(call.args for call in stand_in.option.call_args_list)
    return options


CREDENTIALS = kafka_options("broker:9092", username="user", password="secret")


def test_stream_reader_subscribes_from_the_earliest_offset():
    spark = MagicMock(readStream=recorder())
    read_kafka_stream(spark, ["output_alerts", "temperature_alerts"], CREDENTIALS, max_offsets_per_trigger=500)
    spark.readStream.format.assert_called_once_with("kafka")
    assert told(spark.readStream) == {**CREDENTIALS, "subscribe": "output_alerts,temperature_alerts",
                                      "startingOffsets": "earliest", "maxOffsetsPerTrigger": 500}


def test_batch_reader_takes_all_there_is():
    spark = MagicMock(read=recorder())
    read_kafka_batch(spark, ["building_sensors"], CREDENTIALS)
    assert told(spark.read) == {**CREDENTIALS, "subscribe": "building_sensors",
                                "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_stream_writer_keeps_its_checkpoint_and_credentials():
    records = MagicMock()
    records.select.return_value.writeStream = writer = recorder()
    stream_records_to(records, Destination.kafka(CREDENTIALS), "hdfs:///checkpoints/alerts", "alerts")
    records.select.assert_called_once_with("topic", "key", "value")
    writer.format.assert_called_once_with("kafka")
    writer.outputMode.assert_called_once_with("append")
    assert told(writer) == {**CREDENTIALS, "checkpointLocation": "hdfs:///checkpoints/alerts"}


def test_batch_writer_sends_each_record_to_its_own_topic():
    records = MagicMock()
    records.select.return_value.write = writer = recorder()
    write_records(records, Destination.kafka(CREDENTIALS))
    records.select.assert_called_once_with("topic", "key", "value")
    assert told(writer) == CREDENTIALS
    writer.save.assert_called_once_with()
