"""Snapshots: tagged dumps of a table, kept side by side for diffs and recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.functions.dates import naive_time


def latest_snapshot(snapshots: DataFrame, tag: str) -> DataFrame:
    """Rows of the newest ``run_ts`` among rows with exactly this ``tag``."""
    tagged = snapshots.where(F.col("tag") == F.lit(tag))
    newest = tagged.agg(F.max("run_ts").alias("_newest"))
    return (tagged.join(F.broadcast(newest), F.col("run_ts") == F.col("_newest"), "left_semi"))


def write_snapshot(df: DataFrame, root: str, tag: str, run_ts: dt.datetime) -> DataFrame:
    """Append ``df`` under ``tag=<tag>/run_ts=<ts>`` of the snapshot dataset at ``root``.

    Earlier snapshots stay untouched (append into new partition folders); the
    snapshot is returned as read back, pruned to its own partition.
    """
    stamped = df.withColumns({"tag": F.lit(tag), "run_ts": naive_time(run_ts)})
    stamped.write.mode("append").partitionBy("tag", "run_ts").parquet(root)
    return read_snapshot(df.sparkSession, root, tag, run_ts)


def read_snapshot(spark: SparkSession, root: str, tag: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One snapshot of the dataset at ``root`` (the newest for ``tag`` when ``run_ts`` is None)."""
    snaps = (spark.read.option("basePath", root).parquet(root)
             .withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz")))
    if run_ts is None:
        return latest_snapshot(snaps, tag)
    return snaps.where((F.col("tag") == F.lit(tag)) &
                       (F.col("run_ts") == naive_time(run_ts)))


def snapshot_diff(before: DataFrame, after: DataFrame, columns=("purity", "category"),
                  key: str = "id") -> DataFrame:
    """Ids on both sides whose columns differ null-safely, with before and after values."""
    b = before.select(key, *[F.col(c).alias(f"{c}_before") for c in columns]).dropDuplicates([key])
    a = after.select(key, *[F.col(c).alias(f"{c}_after") for c in columns]).dropDuplicates([key])
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    out = b.join(a, key).where(changed)
    return out.select(key, *[x for c in columns for x in (f"{c}_before", f"{c}_after")])


def change_counts(before: DataFrame, after: DataFrame, columns, key: str = "id") -> DataFrame:
    """Per column, how many ids present on both sides changed value (null-safe)."""
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns]).dropDuplicates([key])
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns]).dropDuplicates([key])
    counts = b.join(a, key).agg(*[
        F.count_if(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))).alias(c) for c in columns
    ])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, n_changed)")
