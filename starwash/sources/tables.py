"""Table scans with explicit schemas, and the incremental fact scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwash.functions.dates import naive_time
from starwash.schemas import TABLES

# The cursor used when a job has never finished a run.
EPOCH_CURSOR = dt.datetime(2000, 1, 1)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table of the star schema as Parquet with its declared schema.

    Filters and projections applied later reach the Parquet scan (pushdown and
    column pruning), so callers never need to pre-select.
    """
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    partition_column: str = "id", num_partitions: int = 64,
                    lower: int | None = None, upper: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Range-partitioned JDBC scan cast to the declared schema.

    Without ``lower``/``upper`` the bounds are read with one small aggregate query.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}")
                  .load().first())
        lower, upper = int(bounds[0] or 0), int(bounds[1] or 0)
    df = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
          .option("partitionColumn", partition_column)
          .option("lowerBound", str(lower)).option("upperBound", str(upper + 1))
          .option("numPartitions", str(num_partitions)).load())
    lower_names = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(lower_names.get(f.name.lower(), f.name)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict | None = None) -> None:
    """Append to (or, with ``mode='overwrite'``, truncate and refill) a JDBC table."""
    (df.write.format("jdbc").options(url=url, dbtable=table, truncate="true", **(properties or {}))
       .mode(mode).save())


def lookback_scan(facts: DataFrame, cursor, slack: dt.timedelta = dt.timedelta(days=1),
                  ts_col: str = "recorded_at") -> DataFrame:
    """Rows with ``ts >= cursor - slack``; NULL times are excluded. Pushed to the scan."""
    since = cursor - slack
    return facts.where(F.col(ts_col) >= naive_time(since))


def since_scan(facts: DataFrame, cursor, ts_col: str = "recorded_at") -> DataFrame:
    """Rows strictly after ``cursor`` at full microsecond precision.

    A ``None`` cursor reads from the beginning (every non-NULL time).
    """
    if cursor is None:
        return facts.where(F.col(ts_col).isNotNull())
    return facts.where(F.col(ts_col) > naive_time(cursor))


def first_non_empty(spark: SparkSession, candidates, reader=None) -> DataFrame:
    """The first candidate table that exists and has a row.

    ``candidates`` are paths (read as Parquet) or DataFrames; a missing path is
    skipped like an empty table. Raises if every candidate is missing or empty.
    """
    for cand in candidates:
        if isinstance(cand, DataFrame):
            df = cand
        else:
            try:
                df = reader(cand) if reader else spark.read.parquet(cand)
            except Exception as err:  # a missing table is skipped, like an empty one
                if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                        or "UNABLE_TO_INFER_SCHEMA" in str(err):
                    continue
                raise
        if not df.isEmpty():
            return df
    raise ValueError("no candidate table exists with at least one row")
