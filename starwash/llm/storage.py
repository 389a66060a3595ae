"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starwash.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the whole job, and
    later steps that use the table twice do not compute it twice.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
