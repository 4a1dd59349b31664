"""Declared schemas of the input tables and strict readers for them.

Every batch job starts by reading its tables with the schema declared here,
never an inferred one. The reader compares the stored file schema with the
declaration first and fails on a missing or mistyped column, so that a bad
upstream change stops a job instead of silently producing NULL features.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price_per_item", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MESSAGE_ATTRIBUTES_SCHEMA = T.StructType([
    T.StructField("source_region", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("client_build", T.StringType()),
])

EVENT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("attributes", MESSAGE_ATTRIBUTES_SCHEMA),
    T.StructField("payload", T.StringType()),
])

MODEL_CENTROIDS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("centroid_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
])

MODEL_SCALERS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])

AUTOENCODER_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("activation", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

# The tables of the game-economy data set and their declared schemas.
SCHEMAS: dict[str, T.StructType] = {
    "game_events": GAME_EVENTS_SCHEMA,
    "game_events_1000mins": GAME_EVENTS_SCHEMA,
    "event_messages": EVENT_MESSAGES_SCHEMA,
    "model_centroids": MODEL_CENTROIDS_SCHEMA,
    "model_scalers": MODEL_SCALERS_SCHEMA,
    "autoencoder_weights": AUTOENCODER_WEIGHTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        fields = {f.name: f.dataType for f in stored.fields}
        return all(
            f.name in fields and _compatible(fields[f.name], f.dataType)
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, label: str) -> None:
    """Raise :class:`SchemaMismatch` naming every missing or mistyped column."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _compatible(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored footer.

    The footer check reads metadata only; the scan itself uses the declared
    schema, so column pruning and filter pushdown work as usual.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name])


def scan_events(spark: SparkSession, tables_dir: str, name: str = "game_events") -> DataFrame:
    """The event log, every stored row, with the declared event schema."""
    return read_table(spark, tables_dir, name)


def describe_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and top-level column: name, position from 1 and SQL type.

    The rows come from the tables' schemas, i.e. from metadata, not data.
    """
    rows = [
        (table, position, field.name, field.dataType.simpleString())
        for table, frame in tables.items()
        for position, field in enumerate(frame.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string"
    )
