"""Kafka record log source and sink options.

The engine reads and writes the record log through Spark's Kafka connector
(`spark-sql-kafka-0-10` at the Spark version in use), which must be on the classpath. Source
and sinks share one set of connection options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_options(bootstrap_servers: str, *, username: str | None = None,
                  password: str | None = None, security_protocol: str = "SASL_PLAINTEXT",
                  sasl_mechanism: str = "PLAIN") -> dict[str, str]:
    """Connection options for the Kafka source and sinks. With a user name, SASL PLAIN
    credentials are passed in a JAAS line whose quotes and backslashes are escaped."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        options.update({
            "kafka.security.protocol": security_protocol,
            "kafka.sasl.mechanism": sasl_mechanism,
            "kafka.sasl.jaas.config": (
                f"{_PLAIN_LOGIN} required username={_jaas_quote(username)} "
                f"password={_jaas_quote(password or '')};"
            ),
        })
    return options


def read_kafka_stream(spark: SparkSession, topics: list[str] | tuple[str, ...],
                      options: dict[str, str], starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Subscribe to one or more topics as one stream of records (key, value, topic, partition,
    offset, timestamp, timestampType). Read positions are kept per topic and partition in the
    query's checkpoint, so a restart resumes after the last processed record.

    `max_offsets_per_trigger` limits the records per micro-batch (it changes which readings
    arrive late). `min_partitions` splits the offset ranges of a few topic partitions into
    more read tasks, so decoding a busy topic uses the whole cluster.
    """
    reader = (spark.readStream.format("kafka").options(**options)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting))
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions is not None:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def read_kafka_batch(spark: SparkSession, topics: list[str] | tuple[str, ...],
                     options: dict[str, str]) -> DataFrame:
    """The current contents of one or more topics as a batch DataFrame, for backfills."""
    return (spark.read.format("kafka").options(**options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
