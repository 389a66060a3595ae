"""Dimension jobs: text standardisation, imputation, exact merges and set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwash.functions import dates as D
from starwash.functions import text as X
from starwash.operators import dimensions as dims
from starwash.operators.keys import canonical_ids, keyed_patch as patch_rows, upsert_rows
from starwash.plans.common import Tables
from starwash.schemas import GOLD_TYPES, TYPE_COLUMNS
from starwash.session import new_run_dir
from starwash.sources.snapshots import latest_snapshot
from starwash.sources.store import TableStore


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent-folded, lower-cased comparison text of location names."""
    locs = Tables(spark, tables_dir).locations
    return locs.select("id", "city", X.fold_accents("city").alias("folded"))


def token_sort_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-insensitive token key of category texts."""
    types = Tables(spark, tables_dir).gold_types
    return types.select("id", "category", X.token_sort_key("category").alias("key"))


TOKEN_SORT_KEY_SQL = """
SELECT id, category,
       array_to_string(list_sort(list_filter(string_split(lower(regexp_replace(coalesce(category, ''),
           '[^A-Za-z0-9]+', ' ', 'g')), ' '), lambda x: x <> '')), ' ') AS key
FROM gold_types
"""


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-cased token keys of categories, as canonical categories are printed."""
    types = Tables(spark, tables_dir).gold_types
    keyed = types.select("id", X.token_sort_key("category").alias("key"))
    return keyed.select("id", "key", X.title_case("key").alias("titled"))


def normalize_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity texts standardised to a two-decimal percentage (invalid ones NULL)."""
    types = Tables(spark, tables_dir).gold_types
    return types.select("id", "purity", X.normalize_percent("purity").alias("purity_norm"))


NORMALIZE_PERCENT_SQL = """
WITH v AS (
  SELECT id, purity,
         TRY_CAST(regexp_extract(replace(replace(replace(purity, '%', ''), ' ', ''), ',', '.'),
                                 '[0-9.]+', 0) AS DOUBLE) AS v
  FROM gold_types)
SELECT id, purity, CASE WHEN v > 0 AND v <= 100 THEN printf('%.2f%%', v) END AS purity_norm FROM v
"""


def normalize_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand spellings upper-cased, without dots or a leading gold word."""
    types = Tables(spark, tables_dir).gold_types
    return types.select("id", "brand", X.normalize_brand("brand").alias("brand_norm"))


NORMALIZE_BRAND_SQL = """
SELECT id, brand, trim(replace(replace(upper(brand), '.', ''), 'VÀNG ', '')) AS brand_norm FROM gold_types
"""


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, lower-cased comparison key of type names."""
    types = Tables(spark, tables_dir).gold_types
    return types.select("id", X.match_key("type_name").alias("name_key"))


MATCH_KEY_SQL = "SELECT id, lower(trim(type_name)) AS name_key FROM gold_types"


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type attributes with placeholder texts turned into NULL."""
    return dims.nullify_sentinels(Tables(spark, tables_dir).gold_types, dims.TYPE_SENTINELS)


SENTINEL_TO_NULL_SQL = """
SELECT id, type_name,
       CASE WHEN lower(trim(purity)) IN ('', 'unknown', 'nan', 'none') THEN NULL ELSE purity END AS purity,
       CASE WHEN lower(trim(category)) IN ('', 'unknown', 'nan', 'none', 'other') THEN NULL ELSE category END AS category,
       CASE WHEN lower(trim(brand)) IN ('', 'unknown', 'nan', 'none') THEN NULL ELSE brand END AS brand
FROM gold_types
"""


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types with a NULL brand set to the empty string."""
    return dims.fill_constant(Tables(spark, tables_dir).gold_types, {"brand": ""})


FILL_CONSTANT_SQL = "SELECT id, type_name, purity, category, coalesce(brand, '') AS brand FROM gold_types"


def ensure_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types with the soft-delete column added (default 0) where it is absent."""
    return dims.ensure_columns(Tables(spark, tables_dir).gold_types,
                               {"is_deleted": (0, T.IntegerType())})


ENSURE_COLUMNS_SQL = "SELECT *, CAST(0 AS INTEGER) AS is_deleted FROM gold_types"


def conform_schema(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest final snapshot brought to the type table's column order and types.

    Writes the names of missing and extra columns to ``schema_report`` in ``work_dir``.
    """
    t = Tables(spark, tables_dir)
    out, missing, extra = dims.conform_schema(latest_snapshot(t.type_snapshots, "final"), GOLD_TYPES)
    report = [(c, "missing") for c in missing] + [(c, "extra") for c in extra]
    TableStore(spark, work_dir or new_run_dir(spark, "conform_schema")).publish(
        "schema_report", spark.createDataFrame(report, "column_name string, problem string"), allow_empty=True)
    return out


LATEST_FINAL_SQL = """
SELECT * FROM type_snapshots
WHERE tag = 'final' AND run_ts = (SELECT max(run_ts) FROM type_snapshots WHERE tag = 'final')
"""

CONFORM_SCHEMA_SQL = f"SELECT id, type_name, purity, category, brand FROM ({LATEST_FINAL_SQL})"


def group_mode_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing purity and category filled from types of the same normalised brand."""
    types = Tables(spark, tables_dir).gold_types
    keyed = types.withColumn("_brand_key", X.normalize_brand("brand"))
    return dims.impute_by_group(keyed, "_brand_key", dims.type_fill_rules()).select(*TYPE_COLUMNS)


GROUP_MODE_IMPUTE_SQL = """
WITH g AS (
  SELECT *, trim(replace(replace(upper(brand), '.', ''), 'VÀNG ', '')) AS bk,
         (purity IS NULL OR lower(trim(purity)) IN ('', 'unknown', 'nan', 'none')) AS pm,
         (category IS NULL OR lower(trim(category)) IN ('', 'unknown', 'nan', 'none', 'other')) AS cm
  FROM gold_types),
pc AS (SELECT bk, purity AS v, count(*) AS n FROM g WHERE NOT pm GROUP BY bk, purity),
pmode AS (SELECT bk, arg_min(v, (-n, v)) AS v FROM pc GROUP BY bk),
cc AS (SELECT bk, category AS v, count(*) AS n FROM g WHERE NOT cm GROUP BY bk, category),
cmode AS (SELECT bk, arg_min(v, (-n, v)) AS v FROM cc GROUP BY bk)
SELECT g.id, g.type_name,
       CASE WHEN pm THEN coalesce(p.v, '99.99%') ELSE g.purity END AS purity,
       CASE WHEN cm THEN coalesce(c.v, 'Gold bar') ELSE g.category END AS category,
       g.brand
FROM g LEFT JOIN pmode p ON g.bk IS NOT DISTINCT FROM p.bk
       LEFT JOIN cmode c ON g.bk IS NOT DISTINCT FROM c.bk
"""


def canonical_id_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest id among types equal on trimmed, lower-cased attributes."""
    return canonical_ids(Tables(spark, tables_dir).gold_types)


CANONICAL_IDS_SQL = """
SELECT id, min(id) OVER (PARTITION BY lower(trim(type_name)), lower(trim(purity)),
                                      lower(trim(category)), lower(trim(brand))) AS canonical_id
FROM gold_types
"""

CANONICAL_ID_EXACT_SQL = CANONICAL_IDS_SQL


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, groups and merged-away rows of the exact type merge."""
    return dims.merge_report(canonical_ids(Tables(spark, tables_dir).gold_types))


MERGE_STATS_SQL = f"""
WITH c AS ({CANONICAL_IDS_SQL})
SELECT count(*) AS n_rows, count(DISTINCT canonical_id) AS n_groups,
       count(*) - count(DISTINCT canonical_id) AS n_merged,
       count(DISTINCT canonical_id) / count(*) AS retention,
       count(DISTINCT canonical_id) / count(*) < 0.8 AS warn
FROM c
"""


def keyed_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types corrected by the latest final snapshot's purity and category, in one join."""
    t = Tables(spark, tables_dir)
    return patch_rows(t.gold_types, latest_snapshot(t.type_snapshots, "final"), ["purity", "category"])


KEYED_PATCH_SQL = f"""
WITH p AS (SELECT DISTINCT id, purity, category FROM ({LATEST_FINAL_SQL}))
SELECT g.id, g.type_name, coalesce(p.purity, g.purity) AS purity,
       coalesce(p.category, g.category) AS category, g.brand
FROM gold_types g LEFT JOIN p ON g.id = p.id
"""


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored final snapshot merged with the current types, current rows winning."""
    t = Tables(spark, tables_dir)
    stored = latest_snapshot(t.type_snapshots, "final").select(*TYPE_COLUMNS)
    return upsert_rows(stored, t.gold_types)


UPSERT_DIMENSION_SQL = f"""
SELECT * FROM gold_types
UNION ALL
SELECT DISTINCT id, type_name, purity, category, brand FROM ({LATEST_FINAL_SQL}) s
WHERE s.id NOT IN (SELECT id FROM gold_types)
"""


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct type row across the current table and all snapshots."""
    t = Tables(spark, tables_dir)
    return t.gold_types.unionByName(t.type_snapshots.select(*TYPE_COLUMNS)).distinct()


UNION_DISTINCT_SQL = """
SELECT id, type_name, purity, category, brand FROM gold_types
UNION
SELECT id, type_name, purity, category, brand FROM type_snapshots
"""


def append_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current types and all snapshots appended by column name."""
    t = Tables(spark, tables_dir)
    return t.gold_types.unionByName(t.type_snapshots, allowMissingColumns=True).select(
        *TYPE_COLUMNS, "tag", "run_ts")


APPEND_BY_NAME_SQL = """
SELECT id, type_name, purity, category, brand, NULL::VARCHAR AS tag, NULL::TIMESTAMP AS run_ts FROM gold_types
UNION ALL
SELECT id, type_name, purity, category, brand, tag, run_ts FROM type_snapshots
"""


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midnight, year, month, day and hour of every time key, from its timestamp."""
    times = Tables(spark, tables_dir).time_dim
    parts = D.date_parts("date_time")
    return times.select("id", *[v.alias(k) for k, v in parts.items()])


DATE_PARTS_SQL = """
SELECT id, date_trunc('day', date_time) AS day_start, CAST(year(date_time) AS INTEGER) AS year,
       CAST(month(date_time) AS INTEGER) AS month, CAST(day(date_time) AS INTEGER) AS day,
       CAST(hour(date_time) AS INTEGER) AS hour
FROM time_dim
"""


def date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed date strings parsed as days, printed and stepped to the next day."""
    dates = Tables(spark, tables_dir).quote_feed.select("date").distinct()
    day = D.day_from_key("date")
    return dates.select("date", day.alias("day")).select(
        "date", "day", D.day_key("day").alias("day_key"), D.next_day_key("day").alias("next_key"))


DATE_KEYS_SQL = """
WITH d AS (
  SELECT DISTINCT date,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day
  FROM quote_feed)
SELECT date, day, strftime(day, '%Y%m%d') AS day_key, strftime(day + INTERVAL 1 DAY, '%Y%m%d') AS next_key
FROM d
"""


def type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, purity, category and brand each product type had, and from when to when, out of all stored dumps."""
    return dims.attribute_history(Tables(spark, tables_dir).type_snapshots, TYPE_COLUMNS[1:])


TYPE_HISTORY_SQL = """
WITH dumps AS (
  SELECT run_ts, tag, row_number() OVER w AS nr, lead(run_ts) OVER w AS next_ts
  FROM (SELECT DISTINCT run_ts, tag FROM type_snapshots) WINDOW w AS (ORDER BY run_ts, tag)),
held AS (
  SELECT DISTINCT s.id, s.type_name, s.purity, s.category, s.brand, d.* FROM type_snapshots s JOIN dumps d USING (run_ts, tag)),
stretches AS (
  SELECT *, nr - row_number() OVER (PARTITION BY id, type_name, purity, category, brand ORDER BY nr) AS stretch FROM held),
whole AS (
  SELECT id, type_name, purity, category, brand, min(nr) AS low, max(nr) AS high
  FROM stretches GROUP BY id, type_name, purity, category, brand, stretch)
SELECT w.id, a.run_ts AS valid_from, a.tag AS from_tag, b.next_ts AS valid_to,
       CASE WHEN n.id IS NOT NULL THEN 'changed' WHEN b.next_ts IS NOT NULL THEN 'removed' END AS ended_by,
       w.type_name, w.purity, w.category, w.brand
FROM whole w JOIN dumps a ON w.low = a.nr JOIN dumps b ON w.high = b.nr
LEFT JOIN whole n ON n.id = w.id AND n.low = w.high + 1
"""
