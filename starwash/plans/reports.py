"""Report jobs: profiles, counts, constraint checks, star view and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.operators import facts as ops
from starwash.operators import quality as Qy
from starwash.operators.keys import star_view as star
from starwash.plans.common import Tables, cursor_of
from starwash.sources import snapshots as snaps
from starwash.sources import tables as scans
from starwash.plans.facts import SINCE_SCAN_SQL, LATEST_ROWS_SQL


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every fact column."""
    return Qy.null_profile(Tables(spark, tables_dir).price_facts)


NULL_PROFILE_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in
    ["id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "unit",
     "recorded_at", "is_deleted", "recorded_by", "is_delete"]) + \
    " FROM price_facts) ON COLUMNS(*) INTO NAME column_name VALUE null_count"


def top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent unit spellings (a top-k report)."""
    return Qy.top_values(Tables(spark, tables_dir).price_facts, "unit", k)


TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, unit) AS INTEGER) AS rank, unit, n_rows
FROM (SELECT unit, count(*) AS n_rows FROM price_facts WHERE unit IS NOT NULL GROUP BY unit)
ORDER BY n_rows DESC, unit LIMIT 5
"""


def batch_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, first and last version time of the fact rows after the stream cursor."""
    t = Tables(spark, tables_dir)
    new = scans.since_scan(t.price_facts, cursor_of(t.job_cursors, "fact_stream", default=None))
    return Qy.batch_extent(new)


BATCH_EXTENT_SQL = f"""
SELECT count(*) AS n_rows, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM ({SINCE_SCAN_SQL})
"""


def row_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per cleaning stage: raw, deduplicated, complete, unflagged."""
    facts = Tables(spark, tables_dir).price_facts.select(
        "id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "recorded_at")
    dedup = ops.dedup_latest(facts).checkpoint()
    complete = ops.drop_incomplete(dedup)
    unflagged = ops.iqr_outliers(complete, exact=True, name="_o").where(F.col("_o") == 0)
    return Qy.stage_counts([("raw", facts), ("deduplicated", dedup), ("complete", complete),
                            ("unflagged", unflagged)])


ROW_COUNT_RECONCILE_SQL = f"""
WITH latest AS ({LATEST_ROWS_SQL}),
complete AS (
  SELECT * FROM latest WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
    AND NOT isnan(buy_price) AND NOT isnan(sell_price)),
q AS (
  SELECT quantile_cont(buy_price, 0.25) b1, quantile_cont(buy_price, 0.75) b3,
         quantile_cont(sell_price, 0.25) s1, quantile_cont(sell_price, 0.75) s3 FROM complete),
unflagged AS (
  SELECT c.* FROM complete c, q
  WHERE NOT (buy_price < b1 - 1.5 * (b3 - b1) OR buy_price > b3 + 1.5 * (b3 - b1)
             OR sell_price < s1 - 1.5 * (s3 - s1) OR sell_price > s3 + 1.5 * (s3 - s1))),
c AS (
  SELECT 0 AS i, 'raw' AS stage, (SELECT count(*) FROM price_facts) AS n_rows
  UNION ALL SELECT 1, 'deduplicated', (SELECT count(*) FROM latest)
  UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM complete)
  UNION ALL SELECT 3, 'unflagged', (SELECT count(*) FROM unflagged))
SELECT stage, n_rows, coalesce(lag(n_rows) OVER (ORDER BY i) - n_rows, 0) AS removed FROM c
"""


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the star schema."""
    t = Tables(spark, tables_dir)
    f, g, loc, src, tm = t.price_facts, t.gold_types, t.locations, t.price_sources, t.time_dim
    parts = [
        Qy.row_violations(f, "price_facts", ["source_id", "type_id", "location_id", "time_id", "is_deleted"],
                          {"source_id": src, "type_id": g, "location_id": loc, "time_id": tm}),
        Qy.row_violations(g, "gold_types", ["type_name"]),
        Qy.row_violations(loc, "locations", ["city"]),
        Qy.row_violations(src, "price_sources", ["source_name"]),
        Qy.row_violations(tm, "time_dim", ["date_time"]),
        Qy.pk_duplicates(f, "price_facts"), Qy.pk_duplicates(g, "gold_types"),
        Qy.pk_duplicates(loc, "locations"), Qy.pk_duplicates(src, "price_sources"),
        Qy.pk_duplicates(tm, "time_dim"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nn(table, cols):
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, id AS row_id "
        f"FROM {table} WHERE {c} IS NULL" for c in cols)


def _pk(table):
    return (f"SELECT '{table}', 'pk_duplicate', 'id', id FROM {table} "
            f"WHERE id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)")


def _fk(col, parent):
    return (f"SELECT 'price_facts', 'fk_missing', '{col}', id FROM price_facts "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent})")


CONSTRAINT_CHECK_SQL = " UNION ALL ".join([
    _nn("price_facts", ["source_id", "type_id", "location_id", "time_id", "is_deleted"]),
    _nn("gold_types", ["type_name"]), _nn("locations", ["city"]),
    _nn("price_sources", ["source_name"]), _nn("time_dim", ["date_time"]),
    _pk("price_facts"), _pk("gold_types"), _pk("locations"), _pk("price_sources"), _pk("time_dim"),
    _fk("source_id", "price_sources"), _fk("type_id", "gold_types"),
    _fk("location_id", "locations"), _fk("time_id", "time_dim"),
])


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact with its source, product, location and time attributes."""
    t = Tables(spark, tables_dir)
    return star(t.price_facts, t.price_sources, t.gold_types, t.locations, t.time_dim)


STAR_VIEW_SQL = """
SELECT f.id, f.buy_price, f.sell_price, f.unit, f.recorded_at, s.source_name, g.type_name, g.purity,
       g.category, g.brand, l.city, l.region, t.date_time
FROM price_facts f
LEFT JOIN price_sources s ON f.source_id = s.id
LEFT JOIN gold_types g ON f.type_id = g.id
LEFT JOIN locations l ON f.location_id = l.id
LEFT JOIN time_dim t ON f.time_id = t.id
"""


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types whose purity or category changed between the latest before and final snapshots."""
    s = Tables(spark, tables_dir).type_snapshots
    return snaps.snapshot_diff(snaps.latest_snapshot(s, "before"), snaps.latest_snapshot(s, "final"))


def _latest_tag_sql(tag):
    return (f"(SELECT DISTINCT id, type_name, purity, category, brand FROM type_snapshots WHERE tag = '{tag}' "
            f"AND run_ts = (SELECT max(run_ts) FROM type_snapshots WHERE tag = '{tag}'))")


SNAPSHOT_DIFF_SQL = f"""
SELECT b.id, b.purity AS purity_before, a.purity AS purity_after,
       b.category AS category_before, a.category AS category_after
FROM {_latest_tag_sql('before')} b JOIN {_latest_tag_sql('final')} a ON a.id = b.id
WHERE b.purity IS DISTINCT FROM a.purity OR b.category IS DISTINCT FROM a.category
"""


def change_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values changed per column between the latest before and final snapshots."""
    s = Tables(spark, tables_dir).type_snapshots
    return snaps.change_counts(snaps.latest_snapshot(s, "before"), snaps.latest_snapshot(s, "final"),
                               ["type_name", "purity", "category", "brand"])


CHANGE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE b.{c} IS DISTINCT FROM a.{c}) AS n_changed "
    f"FROM {_latest_tag_sql('before')} b JOIN {_latest_tag_sql('final')} a ON a.id = b.id"
    for c in ["type_name", "purity", "category", "brand"])
