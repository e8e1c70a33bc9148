"""The input tables of a deployment, one Parquet dataset per table under a root folder.

Schemas are declared rather than inferred, so a drifted input fails at the
scan instead of deep inside a job, and only the columns a job selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strataflow.session import send_package

LANDED_OBJECTS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SILVER_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
        T.StructField("payload", T.StringType()),
    ]
)

GOLD_METRICS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("run_backfill", T.BooleanType()),
        T.StructField("backfill_days", T.IntegerType()),
        T.StructField("backfill_complete", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CONTRACT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "landed_objects": LANDED_OBJECTS,
    "silver_files": SILVER_FILES,
    "gold_metrics": GOLD_METRICS,
    "run_requests": RUN_REQUESTS,
    "contract_files": CONTRACT_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    send_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_objects")


def silver_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_files")


def gold_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gold_metrics")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def contract_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contract_files")
