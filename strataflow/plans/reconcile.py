"""Cross-layer reconciliation jobs: duplicates, orphans, missed corrections and drift between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.operators import current, incremental, monitoring, quality, reconcile, stages
from strataflow.plans.bronze import _CURRENT_SQL
from strataflow.plans.gold import BATCH_CTE, LOOKBACK
from strataflow.plans.silver import SILVER_STAGE_CTE
from strataflow.sources import tables


def _bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = current.current_measures(tables.landed_objects(spark, tables_dir))
    return stages.measured_rows(measures.where(~F.col("is_empty")))


def _bronze_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain keys of the current objects that are not empty; no body is parsed for them."""
    cur = monitoring.current_emptiness(tables.landed_objects(spark, tables_dir)).where(~F.col("is_empty"))
    return stages.object_keys(cur.select("object_key"))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.conform_silver(tables.silver_files(spark, tables_dir))


def grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain keys occurring more than once in the bronze stage, silver stage or gold."""
    layers = {
        "bronze": _bronze_keys(spark, tables_dir),
        "silver": _silver(spark, tables_dir),
        "gold": tables.gold_metrics(spark, tables_dir),
    }
    parts = [
        quality.duplicate_keys(df.select("coin_id", "as_of_date"), incremental.GRAIN).select(
            F.lit(name).alias("layer"), "coin_id", "as_of_date", "row_count"
        )
        for name, df in layers.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_LAYERS_CTE = (
    _CURRENT_SQL
    + ","
    + SILVER_STAGE_CTE
    + """,
bronze AS (SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd FROM typed WHERE NOT is_empty)
"""
)

GRAIN_DUPLICATES_SQL = (
    "WITH "
    + _LAYERS_CTE
    + """
SELECT 'bronze' AS layer, coin_id, as_of_date, count(*) AS row_count FROM bronze
WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'silver', coin_id, as_of_date, count(*) FROM silver_stage
WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'gold', coin_id, as_of_date, count(*) FROM gold_metrics
WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
"""
)


def gold_full_vs_incremental_diff(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK) -> DataFrame:
    """Grain keys where the incrementally refreshed gold differs from a full rebuild from silver."""
    gold = tables.gold_metrics(spark, tables_dir)
    silver = _silver(spark, tables_dir)
    cutoff = incremental.cutoff_date(gold, lookback_days)
    inc = incremental.delete_insert(gold, incremental.lookback_batch(silver, cutoff))
    cmp = reconcile.multiset_compare(inc, silver)
    return cmp.where("differs").select(
        "coin_id",
        "as_of_date",
        F.col("left_rows").cast("long").alias("incremental_rows"),
        F.col("right_rows").cast("long").alias("full_rows"),
    )


# DuckDB: per key and value tuple, the row counts on two sides (NaN and null compared as equal).
def _tuple_diff_sql(left: str, right: str) -> str:
    return f"""
l AS (SELECT coin_id, as_of_date, price_usd AS p, market_cap_usd AS m, volume_usd AS v, count(*) AS n
      FROM {left} WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY ALL),
r AS (SELECT coin_id, as_of_date, price_usd AS p, market_cap_usd AS m, volume_usd AS v, count(*) AS n
      FROM {right} WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(l.coin_id, r.coin_id) AS coin_id, coalesce(l.as_of_date, r.as_of_date) AS as_of_date,
             coalesce(l.n, 0) AS nl, coalesce(r.n, 0) AS nr
      FROM l FULL OUTER JOIN r ON l.coin_id = r.coin_id AND l.as_of_date = r.as_of_date
        AND l.p IS NOT DISTINCT FROM r.p AND l.m IS NOT DISTINCT FROM r.m AND l.v IS NOT DISTINCT FROM r.v),
cmp AS (SELECT coin_id, as_of_date, sum(nl) AS left_rows, sum(nr) AS right_rows, bool_or(nl <> nr) AS differs
        FROM j GROUP BY 1, 2)
"""


GOLD_FULL_VS_INCREMENTAL_DIFF_SQL = (
    "WITH "
    + BATCH_CTE
    + ","
    + _tuple_diff_sql("incremental", "silver_stage")
    + """
SELECT coin_id, as_of_date, CAST(left_rows AS BIGINT) AS incremental_rows, CAST(right_rows AS BIGINT) AS full_rows
FROM cmp WHERE differs
"""
)


def missed_late_corrections(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK) -> DataFrame:
    """Silver keys older than the lookback cutoff that gold lacks or holds with other values."""
    gold = tables.gold_metrics(spark, tables_dir)
    cutoff = incremental.cutoff_date(gold, lookback_days)
    old = F.col("as_of_date") < F.lit(cutoff)
    cmp = reconcile.multiset_compare(_silver(spark, tables_dir).where(old), gold.where(old))
    reason = F.when(F.col("right_rows") == 0, "absent_in_gold").when(F.col("differs"), "values_differ")
    return (
        cmp.where(F.col("left_rows") > 0)
        .select("coin_id", "as_of_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


MISSED_LATE_CORRECTIONS_SQL = (
    "WITH "
    + SILVER_STAGE_CTE
    + """,
cutoff AS (SELECT CAST(coalesce(max(as_of_date), DATE '1900-01-01') - INTERVAL 35 DAY AS DATE) AS c FROM gold_metrics),
old_silver AS (SELECT * FROM silver_stage WHERE as_of_date < (SELECT c FROM cutoff)),
old_gold AS (SELECT * FROM gold_metrics WHERE as_of_date < (SELECT c FROM cutoff)),"""
    + _tuple_diff_sql("old_silver", "old_gold")
    + """
SELECT coin_id, as_of_date,
       CASE WHEN right_rows = 0 THEN 'absent_in_gold' ELSE 'values_differ' END AS reason
FROM cmp WHERE left_rows > 0 AND (right_rows = 0 OR differs)
"""
)


def orphan_gold_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold keys with no silver row, which incremental loads never revisit."""
    return reconcile.orphan_keys(tables.gold_metrics(spark, tables_dir), _silver(spark, tables_dir)).select(
        "coin_id", "as_of_date", F.col("gold_rows").cast("long").alias("gold_rows")
    )


ORPHAN_GOLD_KEYS_SQL = (
    "WITH "
    + SILVER_STAGE_CTE
    + """
SELECT coin_id, as_of_date, count(*) AS gold_rows FROM gold_metrics g
WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_stage s WHERE s.coin_id = g.coin_id AND s.as_of_date = g.as_of_date)
GROUP BY 1, 2
"""
)


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bronze objects against silver, key by key: presence in each and price agreement."""
    return reconcile.presence_and_match(_bronze_rows(spark, tables_dir), _silver(spark, tables_dir))


BRONZE_SILVER_RECONCILIATION_SQL = (
    "WITH "
    + _LAYERS_CTE
    + """,
b AS (SELECT DISTINCT coin_id, as_of_date FROM bronze WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL),
s AS (SELECT DISTINCT coin_id, as_of_date FROM silver_stage WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL),
k AS (SELECT * FROM b UNION SELECT * FROM s)
SELECT k.coin_id, k.as_of_date,
  EXISTS (SELECT 1 FROM b WHERE b.coin_id = k.coin_id AND b.as_of_date = k.as_of_date) AS in_bronze,
  EXISTS (SELECT 1 FROM s WHERE s.coin_id = k.coin_id AND s.as_of_date = k.as_of_date) AS in_silver,
  CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.coin_id = k.coin_id AND b.as_of_date = k.as_of_date)
        AND EXISTS (SELECT 1 FROM s WHERE s.coin_id = k.coin_id AND s.as_of_date = k.as_of_date)
       THEN EXISTS (SELECT 1 FROM bronze x JOIN silver_stage y
                      ON x.coin_id = y.coin_id AND x.as_of_date = y.as_of_date
                     WHERE x.coin_id = k.coin_id AND x.as_of_date = k.as_of_date
                       AND x.price_usd IS NOT DISTINCT FROM y.price_usd) END AS price_match
FROM k
"""
)


def declared_min_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows below the declared minimum of zero, for every measure in every layer."""
    bronze = reconcile.below_zero_counts(_bronze_rows(spark, tables_dir), "bronze")
    silver = reconcile.below_zero_counts(_silver(spark, tables_dir), "silver")
    gold = reconcile.below_zero_counts(tables.gold_metrics(spark, tables_dir), "gold")
    return bronze.unionByName(silver).unionByName(gold)


DECLARED_MIN_VIOLATIONS_SQL = (
    "WITH "
    + _LAYERS_CTE
    + """,
layers AS (
  SELECT 'bronze' AS layer, price_usd, market_cap_usd, volume_usd FROM bronze
  UNION ALL SELECT 'silver', price_usd, market_cap_usd, volume_usd FROM silver_stage
  UNION ALL SELECT 'gold', price_usd, market_cap_usd, volume_usd FROM gold_metrics),
names AS (SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) t(layer))
SELECT n.layer, c."column", (
  SELECT count(*) FROM layers l WHERE l.layer = n.layer AND (
    CASE c."column" WHEN 'price_usd' THEN l.price_usd WHEN 'market_cap_usd' THEN l.market_cap_usd
                  ELSE l.volume_usd END) < 0
    AND NOT isnan(CASE c."column" WHEN 'price_usd' THEN l.price_usd WHEN 'market_cap_usd' THEN l.market_cap_usd
                  ELSE l.volume_usd END)) AS violations
FROM names n, (VALUES ('price_usd'), ('market_cap_usd'), ('volume_usd')) c("column")
"""
)
