"""Fact-table cleaning: latest version per grain, completeness, outliers, imputation."""

from __future__ import annotations

import datetime as dt
from typing import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwash.functions.text import UNIT_TARGET, normalize_unit
from starwash.operators import quantiles as Q
from starwash.operators.running import running
from starwash.schemas import GRAIN

PRICE_COLUMNS = ("buy_price", "sell_price")


def _version_order() -> Column:
    # Latest recorded_at wins, a NULL time counts as earliest (struct ordering puts
    # NULL first), and equal times fall back to the larger id.
    return F.struct(F.col("recorded_at"), F.col("id"))


def dedup_latest(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """One row per grain: the newest version. NULL key parts group together.

    Expressed as an aggregate (``max_by`` of the whole row), so every executor
    pre-reduces its share of a grain before the shuffle and a hot grain never
    sends all its rows to one task.
    """
    row = F.struct(*[F.col(c) for c in facts.columns])
    return (facts.groupBy(*keys)
                 .agg(F.max_by(row, _version_order()).alias("_row"))
                 .select("_row.*"))


def thin_versions(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """``facts`` without rows that have a newer version of their grain close by; each newest version stays.

    A grain with very many versions so becomes few rows before any shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            order = pc.sort_indices(rows, [("recorded_at", "ascending"), ("id", "ascending")], null_placement="at_start")
            last = (rows.select(list(keys)).take(order).append_column("_row", order)
                        .group_by(list(keys), use_threads=False).aggregate([("_row", "last")]))
            yield from rows.take(last.column("_row_last")).combine_chunks().to_batches()

    return facts.mapInArrow(run, facts.schema)


def latest_ids(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """The ids of the newest version of each grain (one column ``id``)."""
    return (facts.groupBy(*keys)
                 .agg(F.max_by(F.col("id"), _version_order()).alias("id"))
                 .select("id"))


def mark_latest(facts: DataFrame, keys: Sequence[str] = GRAIN, name: str = "_latest") -> DataFrame:
    """All rows, with a boolean column telling whether the row is its grain's newest.

    The winners come from a partially aggregated ``max_by``; they are joined back
    on the unique ``id``, so no grain is gathered into a single task.
    """
    winners = latest_ids(facts, keys).withColumn(name, F.lit(True))
    return (facts.join(winners, "id", "left")
                 .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
                 .select(*facts.columns, name))


def flag_superseded(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Keep every row; set ``is_deleted`` and ``is_delete`` to 1 on all but the newest."""
    marked = mark_latest(facts, keys)
    old = ~F.col("_latest")
    return marked.select(*[
        F.when(old, F.lit(1)).otherwise(F.col(c)).alias(c) if c in ("is_deleted", "is_delete")
        else F.col(c)
        for c in facts.columns
    ])


def rejected_rows(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """The rows the latest-version rule throws away (the complement of ``dedup_latest``)."""
    return facts.join(latest_ids(facts, keys), "id", "left_anti")


def complete_condition(required: Sequence[str] = ("buy_price", "sell_price", "recorded_at"),
                       numeric: Sequence[str] = PRICE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
        if c in numeric:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(facts: DataFrame,
                    required: Sequence[str] = ("buy_price", "sell_price", "recorded_at")) -> DataFrame:
    """Drop rows lacking any required value; NaN prices count as missing."""
    return facts.where(complete_condition(required))


def flag_incomplete(facts: DataFrame,
                    required: Sequence[str] = ("buy_price", "sell_price", "time_id")) -> DataFrame:
    """Keep every row; rows lacking a required value get both delete flags set to 1."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return facts.select(*[
        F.when(missing, F.lit(1)).otherwise(F.col(c)).alias(c) if c in ("is_deleted", "is_delete")
        else F.col(c)
        for c in facts.columns
    ])


def iqr_outliers(facts: DataFrame, value_cols: Sequence[str] = PRICE_COLUMNS, exact: bool = True,
                 group_cols: Sequence[str] = (), name: str = "is_outlier", k: float = 1.5,
                 fence_rows: DataFrame | None = None) -> DataFrame:
    """Add an integer flag: 1 when any value is strictly outside its IQR fences.

    Fences come from ``fence_rows`` (default: ``facts`` itself), over all rows or
    per group; quartiles are exact (interpolated) or approximate.
    """
    source = facts if fence_rows is None else fence_rows
    quant = (Q.exact_quantiles if exact else Q.approx_quantiles)(
        source, value_cols, Q.QUARTILES, group_cols)
    fences = Q.iqr_fences(quant, value_cols, group_cols, k)
    joined = Q.attach_fences(facts, fences, group_cols)
    flag = F.when(Q.outside_fences(value_cols), F.lit(1)).otherwise(F.lit(0))
    return joined.select(*facts.columns, flag.alias(name))


def set_outlier_flag(facts: DataFrame, exact: bool = False, flag_col: str = "is_deleted",
                     value_cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Recompute ``flag_col`` on every row as the outlier flag (replacing old values)."""
    flagged = iqr_outliers(facts, value_cols, exact=exact, name="_outlier")
    return flagged.select(*[
        F.col("_outlier").alias(c) if c == flag_col else F.col(c) for c in facts.columns
    ])


def mode_values(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                known: Column | None = None, name: str = "mode") -> DataFrame:
    """Most common known value per group, ties to the smallest (code-point order).

    Two aggregates, both partially aggregated: counts per (group, value), then the
    best count per group with ``min_by`` over (-count, value).
    """
    known = F.col(value_col).isNotNull() if known is None else known
    counts = (df.where(known).groupBy(*group_cols, value_col).count())
    best = F.min_by(F.col(value_col), F.struct((-F.col("count")).alias("c"), F.col(value_col)))
    if group_cols:
        return counts.groupBy(*group_cols).agg(best.alias(name))
    return counts.agg(best.alias(name))


def global_mode_impute(facts: DataFrame, col: str = "unit", default: str = UNIT_TARGET) -> DataFrame:
    """Fill NULLs of ``col`` with its most common non-NULL value, else ``default``."""
    mode = mode_values(facts, col, name="_mode")
    joined = facts.crossJoin(F.broadcast(mode))
    return joined.select(*[
        F.coalesce(F.col(c), F.col("_mode"), F.lit(default)).alias(c) if c == col else F.col(c)
        for c in facts.columns
    ])


def late_arrivals(facts: DataFrame, slack: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Rows recorded more than ``slack`` before ``high_water``, the latest time among rows with a smaller ``id``.

    A daily run that reads back ``slack`` from its cursor can miss them. Rows without a time are neither late nor do
    they count for others.
    """
    timed = facts.select("id", "recorded_at").where(F.col("recorded_at").isNotNull())
    late = F.col("recorded_at") < F.col("high_water") - F.lit(slack)
    return running(timed, ["id"], "recorded_at", "high_water", "max").where(late)


def quote_fates(facts: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """What a full clean makes of every row: ``id``, ``fate`` and ``clean_id``, the row that stands for its grain.

    ``fate`` is the first that holds: ``undated`` (no time, so never read), ``superseded`` (another row of its grain
    is newer), ``incomplete`` (newest, but without a price), ``outlier`` (outside the exact fences of the clean rows) or
    ``clean``. ``clean_id`` is NULL if the grain has no clean row. ``facts`` have the keys that the clean gives them.
    """
    newest = dedup_latest(facts.where(F.col("recorded_at").isNotNull()).select("id", *keys, "recorded_at", *PRICE_COLUMNS), keys).checkpoint()
    outliers = iqr_outliers(drop_incomplete(newest, PRICE_COLUMNS), name="_outlier").select("id", "_outlier")
    fate = F.when(F.col("_outlier").isNull(), "incomplete").when(F.col("_outlier") == 1, "outlier").otherwise("clean")
    standing = newest.join(outliers, "id", "left").select(
        F.col("id").alias("_newest"), fate.alias("_fate"), *[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    dated = F.col("recorded_at").isNotNull()
    return facts.join(standing, same, "left").select(
        *[c for c in facts.columns if c not in (*keys, "recorded_at", *PRICE_COLUMNS)],
        F.when(~dated, "undated").when(F.col("id") != F.col("_newest"), "superseded").otherwise(F.col("_fate")).alias("fate"),
        F.when(dated & (F.col("_fate") != "incomplete"), F.col("_newest")).alias("clean_id"))


def relabel_units(facts: DataFrame, col: str = "unit") -> DataFrame:
    """Relabel alias spellings of the per-luong unit (prices untouched)."""
    return facts.withColumn(col, normalize_unit(col))


def clear_flags(facts: DataFrame) -> DataFrame:
    return facts.withColumns({"is_deleted": F.lit(0), "is_delete": F.lit(0)})


def composite_key(facts: DataFrame, keys: Sequence[str] = GRAIN, sep: str = "|") -> DataFrame:
    """One text key per row; a NULL part is written as the empty string.

    With no NULL-skipping, equal keys mean equal parts (NULL equal to NULL).
    """
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return facts.select("id", F.concat_ws(sep, *parts).alias("grain_key"))


def coerce_ids(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Parse decimal-looking ids as BIGINT, truncating toward zero; skip non-numbers."""
    value = F.col(text_col).try_cast("decimal(38,6)")
    return (df.withColumn(name, value.cast("bigint"))
              .where(value.isNotNull())
              .drop(text_col))
