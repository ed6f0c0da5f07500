"""Fixed schemas and readers for the registry's stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per record of a daily export file.
FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("export_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("pos", T.LongType()),
    T.StructField("doc", T.StringType()),
])

# The warehouse's current document per entity.
RAW_SCHEMA = T.StructType([
    T.StructField("_loaded_at", T.TimestampNTZType()),
    T.StructField("ce_id", T.LongType()),
    T.StructField("id_340b", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("data_hash", T.StringType()),
])

# Load audit log, one row per status event.
AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

# A landing folder as a file listing with contents.
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "entity_feed": FEED_SCHEMA,
    "raw_entities": RAW_SCHEMA,
    "load_history": AUDIT_SCHEMA,
    "landing_files": LANDING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# A scan with fewer splits than this holds only a few row groups, so moving it
# once through a shuffle is cheap; larger scans are never spread.
SMALL_SCAN_SPLITS = 16

# Partitions a small scan is spread over (at most the session's cores).
SPREAD_PARTITIONS = 64


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan that would otherwise run in very few tasks.

    A table stored as one large row group is read by a single task, which would
    leave JSON parsing on one core. Only scans with fewer than
    ``SMALL_SCAN_SPLITS`` splits (and fewer splits than cores) are spread; an
    input in many files or row groups is left as it is, however many cores the
    cluster has, so a large table is never shuffled just to add parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n = df.rdd.getNumPartitions()
    if n >= min(cores, SMALL_SCAN_SPLITS):
        return df
    return df.repartition(min(cores, SPREAD_PARTITIONS))


def dealt(df: DataFrame) -> DataFrame:
    """Deal rows evenly over all cores, for rows picked out of a larger table.

    They may all lie in one of its splits, whose task would then do all the work.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (no inference)."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_feed")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_entities")


def read_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_history")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
