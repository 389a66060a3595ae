"""Fact-table jobs: versions, completeness, outliers and price summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starwash.functions.text import normalize_unit as unit_expr
from starwash.operators import facts as ops
from starwash.operators.keys import compact_mapping, remap_impact as impact, remap_keys as remap
from starwash.plans.common import Tables, cursor_of
from starwash.schemas import FACT_COLUMNS
from starwash.sources import tables as scans

# Latest version per grain, NULL key parts equal, NULL times earliest, ties by id.
LATEST_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_id, type_id, location_id, time_id
    ORDER BY recorded_at DESC NULLS LAST, id DESC) AS rn
  FROM price_facts) WHERE rn = 1
"""


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each price quote."""
    return ops.dedup_latest(Tables(spark, tables_dir).price_facts)


DEDUP_LATEST_SQL = LATEST_ROWS_SQL


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older versions that the latest-version rule throws away."""
    return ops.rejected_rows(Tables(spark, tables_dir).price_facts)


REJECTED_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_id, type_id, location_id, time_id
    ORDER BY recorded_at DESC NULLS LAST, id DESC) AS rn
  FROM price_facts) WHERE rn > 1
"""


def flag_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row, older versions marked deleted."""
    return ops.flag_superseded(Tables(spark, tables_dir).price_facts)


FLAG_SUPERSEDED_SQL = """
SELECT id, source_id, type_id, location_id, time_id, buy_price, sell_price, unit, recorded_at,
       CASE WHEN rn > 1 THEN 1 ELSE is_deleted END AS is_deleted, recorded_by,
       CASE WHEN rn > 1 THEN 1 ELSE is_delete END AS is_delete
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_id, type_id, location_id, time_id
    ORDER BY recorded_at DESC NULLS LAST, id DESC) AS rn
  FROM price_facts)
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with buy, sell and version time present."""
    return ops.drop_incomplete(Tables(spark, tables_dir).price_facts)


DROP_INCOMPLETE_SQL = """
SELECT * FROM price_facts
WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
  AND NOT isnan(buy_price) AND NOT isnan(sell_price)
"""


def flag_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row; rows lacking buy, sell or time key marked deleted."""
    return ops.flag_incomplete(Tables(spark, tables_dir).price_facts)


FLAG_INCOMPLETE_SQL = """
SELECT id, source_id, type_id, location_id, time_id, buy_price, sell_price, unit, recorded_at,
       CASE WHEN buy_price IS NULL OR sell_price IS NULL OR time_id IS NULL THEN 1 ELSE is_deleted END AS is_deleted,
       recorded_by,
       CASE WHEN buy_price IS NULL OR sell_price IS NULL OR time_id IS NULL THEN 1 ELSE is_delete END AS is_delete
FROM price_facts
"""


def iqr_flag_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier flag against global exact quartile fences of buy and sell prices."""
    facts = Tables(spark, tables_dir).price_facts.select("id", "buy_price", "sell_price")
    return ops.iqr_outliers(facts, exact=True).select("id", "is_outlier")


IQR_FLAG_EXACT_SQL = """
WITH q AS (
  SELECT quantile_cont(buy_price, 0.25) b1, quantile_cont(buy_price, 0.75) b3,
         quantile_cont(sell_price, 0.25) s1, quantile_cont(sell_price, 0.75) s3
  FROM price_facts)
SELECT id, CASE WHEN buy_price < b1 - 1.5 * (b3 - b1) OR buy_price > b3 + 1.5 * (b3 - b1)
                  OR sell_price < s1 - 1.5 * (s3 - s1) OR sell_price > s3 + 1.5 * (s3 - s1)
                THEN 1 ELSE 0 END AS is_outlier
FROM price_facts, q
"""


def iqr_flag_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier flag against exact quartile fences computed per product type."""
    facts = Tables(spark, tables_dir).price_facts.select("id", "type_id", "buy_price", "sell_price")
    return ops.iqr_outliers(facts, exact=True, group_cols=["type_id"]).select(
        "id", "type_id", "is_outlier")


IQR_FLAG_GROUPED_SQL = """
WITH q AS (
  SELECT type_id,
         quantile_cont(buy_price, 0.25) b1, quantile_cont(buy_price, 0.75) b3,
         quantile_cont(sell_price, 0.25) s1, quantile_cont(sell_price, 0.75) s3
  FROM price_facts GROUP BY type_id)
SELECT f.id, f.type_id,
       CASE WHEN buy_price < b1 - 1.5 * (b3 - b1) OR buy_price > b3 + 1.5 * (b3 - b1)
              OR sell_price < s1 - 1.5 * (s3 - s1) OR sell_price > s3 + 1.5 * (s3 - s1)
            THEN 1 ELSE 0 END AS is_outlier
FROM price_facts f LEFT JOIN q ON f.type_id = q.type_id
"""


def iqr_flag_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``is_deleted`` recomputed on every row from approximate quartile fences."""
    facts = Tables(spark, tables_dir).price_facts.select("id", "buy_price", "sell_price", "is_deleted")
    return ops.set_outlier_flag(facts, exact=False).select("id", "is_deleted")


def global_mode_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with NULLs filled by the most common unit."""
    facts = Tables(spark, tables_dir).price_facts.select("id", "unit")
    return ops.global_mode_impute(facts, "unit")


GLOBAL_MODE_IMPUTE_SQL = """
WITH m AS (
  SELECT unit AS mode FROM price_facts WHERE unit IS NOT NULL
  GROUP BY unit ORDER BY count(*) DESC, unit LIMIT 1)
SELECT id, coalesce(unit, (SELECT mode FROM m), 'VND/Lượng') AS unit FROM price_facts
"""


def normalize_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit spellings relabelled to the per-luong unit."""
    facts = Tables(spark, tables_dir).price_facts
    return facts.select("id", "unit", unit_expr("unit").alias("unit_norm"))


NORMALIZE_UNIT_SQL = """
SELECT id, unit,
       CASE WHEN unit IN ('VND/chi', 'VND/chỉ', 'triệu/lượng', 'VND/gram', 'VND/Gr', 'VND/luong')
            THEN 'VND/Lượng' ELSE unit END AS unit_norm
FROM price_facts
"""


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text key per fact row from the four grain columns."""
    return ops.composite_key(Tables(spark, tables_dir).price_facts)


COMPOSITE_KEY_SQL = """
SELECT id, concat_ws('|', coalesce(CAST(source_id AS VARCHAR), ''), coalesce(CAST(type_id AS VARCHAR), ''),
                     coalesce(CAST(location_id AS VARCHAR), ''), coalesce(CAST(time_id AS VARCHAR), '')) AS grain_key
FROM price_facts
"""


def lookback_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows changed since the last daily run, with a day of slack."""
    t = Tables(spark, tables_dir)
    return scans.lookback_scan(t.price_facts, cursor_of(t.job_cursors, "daily_fact_clean"))


LOOKBACK_SCAN_SQL = """
SELECT * FROM price_facts
WHERE recorded_at >= coalesce((SELECT max(last_run) FROM job_cursors WHERE job_name = 'daily_fact_clean'),
                              TIMESTAMP '2000-01-01 00:00:00') - INTERVAL 1 DAY
"""


def since_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows recorded strictly after the stream cursor."""
    t = Tables(spark, tables_dir)
    return scans.since_scan(t.price_facts, cursor_of(t.job_cursors, "fact_stream", default=None))


SINCE_SCAN_SQL = """
SELECT * FROM price_facts
WHERE recorded_at IS NOT NULL
  AND (recorded_at > (SELECT max(last_run) FROM job_cursors WHERE job_name = 'fact_stream')
       OR (SELECT max(last_run) FROM job_cursors WHERE job_name = 'fact_stream') IS NULL)
"""


def remap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with location and type keys rewritten through stored mappings."""
    t = Tables(spark, tables_dir)
    return remap(t.price_facts, t.location_id_map, t.type_id_map)


RESOLVED_MAPS_SQL = """
loc_map AS (
  SELECT old_id, arg_max(new_id, (mapped_at, new_id)) AS new_id FROM location_id_map GROUP BY old_id),
type_map AS (
  SELECT old_id, arg_max(new_id, (mapped_at, new_id)) AS new_id FROM type_id_map GROUP BY old_id)
"""

REMAP_KEYS_SQL = f"""
WITH {RESOLVED_MAPS_SQL}
SELECT f.id, f.source_id, coalesce(t.new_id, f.type_id) AS type_id,
       coalesce(l.new_id, f.location_id) AS location_id, f.time_id, f.buy_price, f.sell_price, f.unit,
       f.recorded_at, f.is_deleted, f.recorded_by, f.is_delete
FROM price_facts f
LEFT JOIN loc_map l ON f.location_id = l.old_id
LEFT JOIN type_map t ON f.type_id = t.old_id
"""


def remap_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows affected by each id mapping pair."""
    t = Tables(spark, tables_dir)
    return impact(t.price_facts, t.location_id_map, t.type_id_map)


REMAP_IMPACT_SQL = f"""
WITH {RESOLVED_MAPS_SQL}
SELECT 'location' AS kind, m.old_id, m.new_id, count(*) AS n_facts
FROM price_facts f JOIN loc_map m ON f.location_id = m.old_id WHERE m.old_id <> m.new_id
GROUP BY m.old_id, m.new_id
UNION ALL
SELECT 'type' AS kind, m.old_id, m.new_id, count(*) AS n_facts
FROM price_facts f JOIN type_map m ON f.type_id = m.old_id WHERE m.old_id <> m.new_id
GROUP BY m.old_id, m.new_id
"""


def clean_quotes(facts: DataFrame) -> DataFrame:
    """Latest version per grain, complete rows only, exact global outliers removed."""
    complete = ops.drop_incomplete(ops.dedup_latest(facts)).checkpoint()
    flagged = ops.iqr_outliers(complete, exact=True, name="_out")
    return flagged.where(F.col("_out") == 0).drop("_out")


def daily_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average buy and sell price per product over clean, current quotes."""
    facts = Tables(spark, tables_dir).price_facts.select(
        "id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "recorded_at")
    kept = clean_quotes(facts)
    return (kept.groupBy("type_id", F.to_date("recorded_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_quotes"),
                     F.avg("buy_price").alias("avg_buy"),
                     F.avg("sell_price").alias("avg_sell")))


KEPT_QUOTES_SQL = f"""
latest AS ({LATEST_ROWS_SQL}),
complete AS (
  SELECT * FROM latest
  WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
    AND NOT isnan(buy_price) AND NOT isnan(sell_price)),
q AS (
  SELECT quantile_cont(buy_price, 0.25) b1, quantile_cont(buy_price, 0.75) b3,
         quantile_cont(sell_price, 0.25) s1, quantile_cont(sell_price, 0.75) s3
  FROM complete),
kept AS (
  SELECT c.* FROM complete c, q
  WHERE NOT (buy_price < b1 - 1.5 * (b3 - b1) OR buy_price > b3 + 1.5 * (b3 - b1)
             OR sell_price < s1 - 1.5 * (s3 - s1) OR sell_price > s3 + 1.5 * (s3 - s1)))
"""

DAILY_AVG_PRICE_SQL = f"""
WITH {KEPT_QUOTES_SQL}
SELECT type_id, CAST(recorded_at AS DATE) AS day, count(*) AS n_quotes,
       avg(buy_price) AS avg_buy, avg(sell_price) AS avg_sell
FROM kept GROUP BY type_id, CAST(recorded_at AS DATE)
"""


def latest_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid quote per product and location, with product and city names."""
    t = Tables(spark, tables_dir)
    valid = (t.price_facts.where(F.col("is_deleted") == 0)
             .where(ops.complete_condition()))
    best = ops.dedup_latest(valid.select("id", "type_id", "location_id", "buy_price", "sell_price",
                                         "recorded_at"), keys=["type_id", "location_id"])
    types = t.gold_types.select(F.col("id").alias("_tid"), "type_name")
    locs = t.locations.select(F.col("id").alias("_lid"), "city")
    return (best.join(types, F.col("type_id") == F.col("_tid"), "left")
                .join(locs, F.col("location_id") == F.col("_lid"), "left")
                .select("type_id", "location_id", "type_name", "city", "id", "buy_price",
                        "sell_price", "recorded_at"))


LATEST_PRICE_BOARD_SQL = """
WITH valid AS (
  SELECT * FROM price_facts
  WHERE is_deleted = 0 AND buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
    AND NOT isnan(buy_price) AND NOT isnan(sell_price)),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY type_id, location_id
                                 ORDER BY recorded_at DESC, id DESC) AS rn FROM valid)
  WHERE rn = 1)
SELECT b.type_id, b.location_id, g.type_name, l.city, b.id, b.buy_price, b.sell_price, b.recorded_at
FROM best b LEFT JOIN gold_types g ON b.type_id = g.id LEFT JOIN locations l ON b.location_id = l.id
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that came too late for the daily job's one-day lookback, and may be missing from the clean table."""
    return ops.late_arrivals(Tables(spark, tables_dir).price_facts)


LATE_ARRIVALS_SQL = """
SELECT id, recorded_at, high_water FROM (
  SELECT id, recorded_at, max(recorded_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM price_facts)
WHERE recorded_at < high_water - INTERVAL 1 DAY
"""


def compact_id_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final id of every merged type and location, however long its chain of mappings is."""
    t = Tables(spark, tables_dir)
    columns = ["kind", "old_id", "final_id", "in_cycle"]
    return (compact_mapping(t.type_id_map).withColumn("kind", F.lit("type")).select(*columns)
            .unionByName(compact_mapping(t.location_id_map).withColumn("kind", F.lit("location")).select(*columns)))


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` new fact rows after the stream cursor, in time order (a top-n report)."""
    t = Tables(spark, tables_dir)
    new = scans.since_scan(t.price_facts, cursor_of(t.job_cursors, "fact_stream", default=None))
    first = new.orderBy("recorded_at", "id").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("recorded_at", "id")).cast("int").alias("position"),
        *FACT_COLUMNS)


ORDERED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY recorded_at, id) AS INTEGER) AS position, *
FROM ({SINCE_SCAN_SQL}) ORDER BY recorded_at, id LIMIT 10
"""
