"""The daily fact clean that goes on from stored rows and lets them follow later id mappings.

A run works out which quotes it has to look at again: those of new rows, and those of rows whose
mapping changed since the last run, under the old and the new ids. Only these are cleaned
anew from the raw facts, and only their days are written. The result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.functions.dates import naive_time
from starwash.operators import facts as ops
from starwash.operators.keys import remap_keys, resolve_mapping
from starwash.plans.common import Tables, cursor_of
from starwash.schemas import FACT_COLUMNS, GRAIN
from starwash.session import new_run_dir
from starwash.sources import cursors as C
from starwash.sources.clean_table import CleanTable, quote_days, with_day
from starwash.sources.store import PublishError, TableStore

CLEAN_FACTS = "price_facts_by_day"
MAPPED = {"type_id": "applied_type_map", "location_id": "applied_location_map"}


def changed_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_id`` of every mapping that came, went or leads elsewhere, of two resolved mapping tables."""
    a, b = old.select("old_id", F.col("new_id").alias("_a")), new.select("old_id", F.col("new_id").alias("_b"))
    return a.join(b, "old_id", "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).select("old_id")


def _same_quote(a: str, b: str):
    found = F.lit(True)
    for c in GRAIN:
        found = found & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return found


def touched_quotes(facts: DataFrame, since: dt.datetime, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The grains that rows recorded from ``since`` on, or rows whose mapping changed, have or had.

    ``old`` and ``new`` hold the resolved mappings of ``type_id`` and ``location_id``.
    """
    rows = facts.select(*GRAIN, "recorded_at")
    touched = F.col("recorded_at") >= naive_time(since)
    for column in MAPPED:
        changed = changed_ids(old[column], new[column]).select(F.col("old_id").alias(column), F.lit(True).alias(f"_{column}"))
        rows = rows.join(changed, column, "left")
        touched = touched | F.col(f"_{column}").isNotNull()
    rows = rows.where(touched).select(*GRAIN).distinct()
    return remap_keys(rows, new["location_id"], new["type_id"], resolved=True).unionByName(
        remap_keys(rows, old["location_id"], old["type_id"], resolved=True)).select(*GRAIN).distinct()


def clean_on(spark: SparkSession, work_dir: str, facts: DataFrame, times: DataFrame, cursors: DataFrame,
             location_map: DataFrame, type_map: DataFrame, job: str = "daily_fact_clean", run_start: dt.datetime | None = None) -> DataFrame:
    """One run over ``facts``, going on from what the last run in ``work_dir`` left; returns the clean table.

    Rows without a time are left out. The newest version of each quote counts, and quotes whose newest
    version lacks a price go. The order of writing makes a stopped run harmless: clean rows, fences,
    the mappings they follow, and last the cursor, which becomes ``run_start`` (now, if not given).
    """
    run_start = run_start or dt.datetime.now()
    store, clean = TableStore(spark, work_dir), CleanTable(spark, work_dir, CLEAN_FACTS)
    stored_cursors = store.read("job_cursors")
    cursors = cursors if stored_cursors is None else stored_cursors
    new = {"type_id": resolve_mapping(type_map).checkpoint(), "location_id": resolve_mapping(location_map).checkpoint()}
    days = quote_days(times)
    facts = facts.where(F.col("recorded_at").isNotNull()).select(*FACT_COLUMNS)
    first = not clean.rows.parts()
    wanted = remap_keys(facts, new["location_id"], new["type_id"], resolved=True)
    if not first:
        old = {column: store.read(name) for column, name in MAPPED.items()}
        since = cursor_of(cursors, job) - dt.timedelta(days=1)
        touched = touched_quotes(facts, since, {c: m if m is not None else new[c].limit(0) for c, m in old.items()}, new).checkpoint()
        wanted = wanted.alias("f").join(touched.alias("t"), _same_quote("f", "t"), "left_semi")
    found = with_day(ops.drop_incomplete(ops.dedup_latest(wanted), ("buy_price", "sell_price")), days).checkpoint()
    if first:
        changed, rows = [], found
    else:
        changed = [r["day"] for r in with_day(touched, days).select("day").distinct().collect()]
        kept = clean.rows.read(changed).alias("f").join(touched.alias("t"), _same_quote("f", "t"), "left_anti")
        rows = with_day(kept, days).unionByName(found)
    sizes = dict.fromkeys(changed, 0) | {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    if sizes:
        clean.replace(rows, sizes, note=f"{job} {run_start}")
    clean.refresh_fences()
    for column, name in MAPPED.items():
        store.publish(name, new[column], allow_empty=True)
    moved = store.publish("job_cursors", C.upsert_cursor(cursors, job, run_start))
    if not moved.published:
        raise PublishError(f"job_cursors: {moved.reason}")
    return clean.read()


def daily_clean_on(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """:func:`clean_on` over the stored star tables."""
    t = Tables(spark, tables_dir)
    return clean_on(spark, work_dir or new_run_dir(spark, "daily_clean_on"), t.price_facts, t.time_dim, t.job_cursors,
                    t.location_id_map, t.type_id_map)
