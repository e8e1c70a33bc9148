"""The gold store: the fact table as Parquet partitioned by ``as_of_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.session import listing_parallelism, per_file_writes

PARTITION_COLUMN = "as_of_date"
SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)


def _writer(rows: DataFrame):
    # Rebalancing on the date gives each date one file, and adaptive execution
    # splits a date holding a large share of the rows over several tasks.
    return rows.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN)


def replace_table(rows: DataFrame, root: str) -> None:
    """Write ``rows`` as the whole table, replacing whatever ``root`` held."""
    with per_file_writes(rows.sparkSession):
        _writer(rows).mode("overwrite").option("partitionOverwriteMode", "static").parquet(root)


def replace_partitions(rows: DataFrame, root: str) -> None:
    """Replace only the date partitions present in ``rows``; all other dates stay untouched."""
    with per_file_writes(rows.sparkSession):
        _writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def empty_partition(spark: SparkSession, root: str, day) -> None:
    """Leave the date partition ``day`` with no rows (an empty file keeps its folder readable)."""
    fields = [f for f in SCHEMA.fields if f.name != PARTITION_COLUMN]
    empty = spark.createDataFrame([], T.StructType(fields)).coalesce(1)
    empty.write.mode("overwrite").parquet(f"{root}/{PARTITION_COLUMN}={day.isoformat()}")


def read_store(spark: SparkSession, root: str, schema: T.StructType = SCHEMA) -> DataFrame:
    """Read the table with a declared schema (``as_of_date`` comes from the directories)."""
    with listing_parallelism(spark):
        df = spark.read.schema(schema).option("basePath", root).parquet(root)
    cols = [f.name for f in schema.fields if f.name != PARTITION_COLUMN]
    return df.select(cols[0], PARTITION_COLUMN, *cols[1:])


def schema_of(spark: SparkSession, root: str) -> T.StructType:
    """The stored schema as written (file columns from the footers, the date from the path)."""
    with listing_parallelism(spark):
        return spark.read.option("basePath", root).parquet(root).schema


def to_store_schema(columns: list[T.StructField]) -> T.StructType:
    """Store schema for table columns: the date partition column last."""
    fields = [f for f in columns if f.name != PARTITION_COLUMN]
    return T.StructType([*fields, T.StructField(PARTITION_COLUMN, T.DateType())])


def with_date_last(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != PARTITION_COLUMN], F.col(PARTITION_COLUMN))
