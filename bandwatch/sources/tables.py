"""Batch and streaming reads of the landed tables, and the rule table reader.

A folder of tables holds one Parquet file or folder per table, named `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwatch.schemas import RECORD_SCHEMA, RULE_COLUMNS, RULE_SOURCE_SCHEMA
from bandwatch.session import is_folder


class RuleSourceError(ValueError):
    """The rule source does not have the rule table's columns."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of landed log records, with the record columns in their fixed types."""
    df = read_table(spark, tables_dir, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def stream_records(spark: SparkSession, tables_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of landed log records read as a stream, with the fixed record schema (no
    inference), whether the table is one file or a folder of many. Without a limit, all files
    present arrive as one micro-batch."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_record_folder(spark, path, max_files_per_trigger)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", f"{name}.parquet")
    return reader.parquet(tables_dir)


def stream_record_folder(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log records read as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _check_rule_columns(columns: list[str], source: str) -> None:
    if [c.strip() for c in columns] != RULE_COLUMNS:
        raise RuleSourceError(
            f"rule source {source} has columns {columns}, expected {RULE_COLUMNS}"
        )


def read_rules(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The hand-edited rule table, read with its fixed schema. A source whose column names
    differ from the schema (renamed, missing or reordered) is refused.

    CSV sources need a header line; its names are checked against the schema before the fixed
    types are applied, so a reordered file is never silently misread.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        _check_rule_columns(header, path)
        return (spark.read.option("header", True).option("enforceSchema", False)
                .schema(RULE_SOURCE_SCHEMA).csv(path))
    df = spark.read.format(fmt).load(path)
    _check_rule_columns(df.columns, path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RULE_SOURCE_SCHEMA.fields])


def read_rule_table(spark: SparkSession, tables_dir: str, name: str = "alert_rules") -> DataFrame:
    """The rule table of a folder of tables."""
    return read_rules(spark, table_path(tables_dir, name))

