"""State jobs: cursors, snapshots, guarded publishing and source fallback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starwash.plans.common import Tables
from starwash.schemas import FACT_COLUMNS, PRICE_FACTS
from starwash.session import new_run_dir
from starwash.sources import cursors as C
from starwash.sources import snapshots as snaps
from starwash.sources.store import PublishResult, TableStore
from starwash.sources.tables import first_non_empty, table_path


def checkpoint_get(spark: SparkSession, tables_dir: str, job: str = "daily_fact_clean") -> DataFrame:
    """A job's progress cursor, 2000-01-01 for a job that never finished."""
    return C.cursor_row(Tables(spark, tables_dir).job_cursors, job)


CHECKPOINT_GET_SQL = """
SELECT 'daily_fact_clean' AS job_name,
       coalesce((SELECT max(last_run) FROM job_cursors WHERE job_name = 'daily_fact_clean'),
                TIMESTAMP '2000-01-01 00:00:00') AS cursor
"""


def checkpoint_upsert(spark: SparkSession, tables_dir: str, job: str = "daily_fact_clean",
                      work_dir: str | None = None) -> DataFrame:
    """Store the job's cursor as the newest fact version time; other jobs' rows kept.

    The cursor table is published as a new version, so a restart reads it back.
    """
    t = Tables(spark, tables_dir)
    store = TableStore(spark, work_dir or new_run_dir(spark, "checkpoint_upsert"))
    updated = C.upsert_cursor(t.job_cursors, job, C.max_time(t.price_facts))
    store.publish("job_cursors", updated)
    return store.read("job_cursors")


CHECKPOINT_UPSERT_SQL = """
SELECT job_name, last_run FROM job_cursors WHERE job_name <> 'daily_fact_clean'
UNION ALL
SELECT 'daily_fact_clean', (SELECT max(recorded_at) FROM price_facts)
"""


def snapshot_write(spark: SparkSession, tables_dir: str, tag: str = "before",
                   run_ts: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Dump the type table as a snapshot tagged with stage and run time; read it back."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    root = (work_dir or new_run_dir(spark, "snapshot_write")) + "/snapshots/gold_types"
    return snaps.write_snapshot(Tables(spark, tables_dir).gold_types, root, tag, run_ts).select(
        "id", "type_name", "purity", "category", "brand", "tag", "run_ts")


def snapshot_read_latest(spark: SparkSession, tables_dir: str, tag: str = "final") -> DataFrame:
    """The newest stored snapshot of the type dimension for a tag."""
    return snaps.latest_snapshot(Tables(spark, tables_dir).type_snapshots, tag)


SNAPSHOT_READ_LATEST_SQL = """
SELECT * FROM type_snapshots
WHERE tag = 'final' AND run_ts = (SELECT max(run_ts) FROM type_snapshots WHERE tag = 'final')
"""


def guarded_replace(store: TableStore, name: str, new_rows: DataFrame) -> PublishResult:
    """Replace a published table's rows only if the new rows pass every check.

    Empty input is skipped, a column or type mismatch with the current version
    is refused, and the staged count must equal the input's; on any failure
    the current version stays published and the reason is returned.
    """
    current = store.current(name)
    if current is not None:
        target = store.spark.read.parquet(current["path"]).schema
        if [(f.name, f.dataType) for f in target.fields] != [(f.name, f.dataType) for f in new_rows.schema.fields]:
            return PublishResult(False, "column names or types differ from the published table")
    expected = new_rows.count()
    if expected == 0:
        return PublishResult(False, "empty input: the published rows are kept")
    return store.publish(name, new_rows, expected_rows=expected)


def source_fallback(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows of the first non-empty of: the published clean fact table, the raw fact table."""
    store = TableStore(spark, work_dir or new_run_dir(spark, "source_fallback"))
    clean = store.read("price_facts_clean")
    candidates = ([clean] if clean is not None else []) + [table_path(tables_dir, "price_facts")]
    found = first_non_empty(spark, candidates, reader=lambda p: spark.read.schema(PRICE_FACTS).parquet(p))
    return found.select(*FACT_COLUMNS)


SOURCE_FALLBACK_SQL = "SELECT * FROM price_facts"

