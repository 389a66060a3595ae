"""Data-quality reports, each a small DataFrame computed in one pass where possible."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column (NaN is not NULL), one aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)")


def top_values(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values: rank, value, n_rows (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col(col)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col(col))).cast("int").alias("rank"),
        col, "n_rows")


def batch_extent(df: DataFrame, ts_col: str = "recorded_at") -> DataFrame:
    """Row count and earliest / latest time of a batch (the latter is the next cursor)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(ts_col).alias("first_recorded_at"),
                  F.max(ts_col).alias("last_recorded_at"))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows per named stage and rows removed since the previous stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(i).alias("_i"), F.lit(name).alias("stage"), "n_rows") for i, (name, df) in enumerate(stages)]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    prev = F.lag("n_rows").over(Window.orderBy("_i"))
    return allc.select("stage", "n_rows", F.coalesce(prev - F.col("n_rows"), F.lit(0)).alias("removed"))


def pk_duplicates(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    return (df.join(dup, key, "left_semi")
              .select(F.lit(table).alias("table_name"), F.lit("pk_duplicate").alias("rule"),
                      F.lit(key).alias("column_name"), F.col(key).alias("row_id")))


def row_violations(df: DataFrame, table: str, required: Sequence[str],
                   parents: dict[str, DataFrame] | None = None, key: str = "id") -> DataFrame:
    """NULLs in ``required`` columns and values that name no parent row, in one pass over ``df``.

    ``parents`` maps a column to the table whose ``id`` it refers to.
    """
    def broken(when, rule: str, column: str):
        return F.when(when, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))

    parents = parents or {}
    found = [broken(F.col(c).isNull(), "not_null", c) for c in required]
    checked = df.select(F.col(key).alias("row_id"), *dict.fromkeys([*required, *parents]))
    for c, parent in parents.items():
        known = parent.select(F.col("id").alias(f"_{c}")).distinct()
        checked = checked.join(known, F.col(c) == F.col(f"_{c}"), "left")
        found.append(broken(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), "fk_missing", c))
    return (checked.select("row_id", F.explode(F.array_compact(F.array(*found))).alias("v"))
                   .select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_id"))
