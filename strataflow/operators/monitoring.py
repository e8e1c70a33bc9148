"""Run monitoring: planned keys against what each layer actually stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.functions.paths import bronze_object_key, coin_segment, date_segment, day_text
from strataflow.operators.current import latest_per_key


def current_emptiness(landed: DataFrame) -> DataFrame:
    """``object_key, is_empty`` of every key's current object (no body crosses the shuffle)."""
    flags = landed.select("object_key", "landed_at", "landing_id", (F.col("body") == "").alias("is_empty"))
    return latest_per_key(flags, payload=("is_empty",)).select("object_key", "is_empty")


def missing_objects(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Planned ``(run_id, coin_id, as_of_date)`` whose object has no landing or an empty current body."""
    wanted = plan.select(bronze_object_key("coin_id", "as_of_date").alias("object_key")).distinct()
    return missing_of(plan, current_emptiness(landed.join(wanted, on="object_key", how="left_semi")))


def missing_of(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """As ``missing_objects``, given ``object_key, is_empty`` of the current objects."""
    keys = plan.select("run_id", "coin_id", "as_of_date").distinct()
    keyed = keys.withColumn("object_key", bronze_object_key("coin_id", "as_of_date"))
    j = keyed.join(objects.select("object_key", "is_empty"), on="object_key", how="left")
    reason = F.when(F.col("is_empty").isNull(), "missing").when(F.col("is_empty"), "empty")
    return j.select("run_id", "coin_id", "as_of_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def bronze_segments_present(landed: DataFrame) -> DataFrame:
    """``coin, day`` (segment texts) having a non-empty current object."""
    return segments_of(current_emptiness(landed))


def segments_of(objects: DataFrame) -> DataFrame:
    """As ``bronze_segments_present``, given ``object_key, is_empty`` of the current objects."""
    return objects.where(~F.col("is_empty")).select(
        coin_segment("object_key").alias("coin"), date_segment("object_key").alias("day")
    ).distinct()


def silver_segments_present(files: DataFrame) -> DataFrame:
    """``coin, day`` (segment texts) of partitions holding at least one silver file row."""
    return files.select(
        coin_segment("file_path").alias("coin"), date_segment("file_path", "as_of_date=").alias("day")
    ).distinct()


def completeness(runs: DataFrame, plan: DataFrame, landed: DataFrame, files: DataFrame) -> DataFrame:
    """Per run: expected dates, dates found in bronze and in silver, verdict and date range."""
    planned = plan.select(F.col("coin_id").alias("coin"), day_text("as_of_date").alias("day")).distinct()
    # only landings of planned days are ranked, however long the history is
    landed = landed.select(
        "object_key", "landed_at", "landing_id", "body", coin_segment("object_key").alias("coin"), date_segment("object_key").alias("day")
    ).join(planned, on=["coin", "day"], how="left_semi")
    return completeness_of(runs, plan, bronze_segments_present(landed), silver_segments_present(files))


def completeness_of(runs: DataFrame, plan: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """As ``completeness``, given the ``coin, day`` texts present in each layer."""
    planned = plan.select("run_id", "coin_id", "as_of_date").distinct()
    keyed = planned.select("run_id", "as_of_date", F.col("coin_id").alias("coin"), day_text("as_of_date").alias("day"))
    b = bronze.select("coin", "day").distinct().withColumn("in_bronze", F.lit(True))
    s = silver.select("coin", "day").distinct().withColumn("in_silver", F.lit(True))
    found = keyed.join(b, on=["coin", "day"], how="left").join(s, on=["coin", "day"], how="left")
    # run ids are unique and a run plans one coin, so each planned date is one row here
    per_run = found.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.coalesce(F.col("in_bronze"), F.lit(False))).alias("bronze_found"),
        F.count_if(F.coalesce(F.col("in_silver"), F.lit(False))).alias("silver_found"),
        F.min("as_of_date").alias("min_date"),
        F.max("as_of_date").alias("max_date"),
    )
    all_runs = runs.select("run_id", "coin_id", "backfill_complete")
    j = all_runs.join(per_run, on="run_id", how="left")
    expected = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    bronze = F.coalesce(F.col("bronze_found"), F.lit(0)).cast("long")
    silver = F.coalesce(F.col("silver_found"), F.lit(0)).cast("long")
    return j.select(
        "run_id",
        "coin_id",
        expected.alias("expected"),
        bronze.alias("bronze_found"),
        silver.alias("silver_found"),
        ((bronze == expected) & (silver == expected)).alias("passed"),
        "min_date",
        "max_date",
        "backfill_complete",
    )


def run_summary(completeness_rows: DataFrame) -> DataFrame:
    """Counts and date range per run, and the backfill flag the next run should see."""
    after = F.col("backfill_complete") | (F.col("passed") & (F.col("expected") > 1))
    return completeness_rows.select(
        "run_id",
        "coin_id",
        "expected",
        "bronze_found",
        "silver_found",
        "min_date",
        "max_date",
        F.coalesce(after, F.lit(False)).alias("backfill_complete_after"),
    )
