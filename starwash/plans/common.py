"""Shared pieces of the jobs: lazy table access and cursor lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.sources.tables import EPOCH_CURSOR, read_table


class Tables:
    """Lazy accessor: ``Tables(spark, dir).price_facts`` scans that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def cursor_of(cursors: DataFrame, job: str, default=EPOCH_CURSOR):
    """A job's ``last_run`` (one row read back), or ``default`` if absent or NULL."""
    row = (cursors.where(F.col("job_name") == F.lit(job))
                  .agg(F.max("last_run").alias("c")).first())
    value = row["c"] if row else None
    return default if value is None else value
