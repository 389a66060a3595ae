"""Exact and approximate quartile fences, globally or per group.

Exact quantiles are found without sorting a whole column in one task: an
approximate sketch (``percentile_approx``, partially aggregated on every
executor) brackets each target rank in a narrow value band, one more aggregate
counts the rows below and inside the band, and only the distinct values of the
band are ranked, by running sums of their counts; ties cost nothing. If a band misses its target rank (which
the sketch's error bound rules out for large groups) that group falls back to
ranking all of its distinct values, so the answer is always exact.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUARTILES = (0.25, 0.75)
DEFAULT_ACCURACY = 10000


def _long(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    packed = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v"))
        for c in value_cols
    ])
    return (df.select(*group_cols, F.explode(packed).alias("m"))
              .select(*group_cols, "m.measure", "m.v")
              .where(F.col("v").isNotNull()))


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                    group_cols: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Linearly interpolated quantiles at position ``(n - 1) * p`` over non-NULL values.

    Returns one row per group with columns ``{col}_p{i}`` (``i`` indexes ``probs``).
    Groups without any non-NULL value get no row (callers left-join the
    fences, so such rows see NULL fences); with no group columns the result
    has exactly one row.
    """
    group_cols = list(group_cols)
    keys = group_cols + ["measure"]
    margin = 3.0 / accuracy
    # the narrow (group, measure, value) rows are read by three passes below;
    # materialise them once in the shared checkpoint folder instead of
    # re-running the input plan (often a shuffle) for every pass
    long = _long(df, value_cols, group_cols).checkpoint()

    bracket = []
    for p in probs:
        bracket += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = long.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(b) for b in bracket]), accuracy).alias("ap"),
    )
    bounds = stats.select(*keys, "n", *[
        item for i, p in enumerate(probs) for item in (
            F.col("ap")[2 * i].alias(f"lo{i}"),
            F.col("ap")[2 * i + 1].alias(f"hi{i}"),
            F.floor((F.col("n") - 1) * F.lit(p)).cast("long").alias(f"k{i}"),
            ((F.col("n") - 1) * F.lit(p) - F.floor((F.col("n") - 1) * F.lit(p))).alias(f"f{i}"),
        )
    ])

    # Without groups there is one row of bounds per measure: broadcast, so that the
    # values are not shuffled on a key with as few values as there are measures.
    small = (lambda df: df) if group_cols else F.broadcast
    counted = long.join(small(bounds), keys).groupBy(*keys).agg(*[
        item for i in range(len(probs)) for item in (
            F.count_if(F.col("v") < F.col(f"lo{i}")).alias(f"below{i}"),
            F.count_if((F.col("v") >= F.col(f"lo{i}")) & (F.col("v") <= F.col(f"hi{i}"))).alias(f"band{i}"),
        )
    ])
    plan = bounds.join(counted, keys)
    for i in range(len(probs)):
        k, below, band = F.col(f"k{i}"), F.col(f"below{i}"), F.col(f"band{i}")
        need_next = (F.col(f"f{i}") > 0) & (k + 1 < F.col("n"))
        inside = (below <= k) & (k < below + band) & (~need_next | (k + 1 < below + band))
        plan = plan.withColumn(f"ok{i}", inside)

    targets = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            F.col(f"ok{i}").alias("ok"),
            F.col(f"lo{i}").alias("lo"),
            F.col(f"hi{i}").alias("hi"),
            F.when(F.col(f"ok{i}"), F.col(f"below{i}")).otherwise(F.lit(0)).alias("offset"),
            F.col(f"k{i}").alias("k"),
        ) for i in range(len(probs))
    ])
    plan_t = plan.select(*keys, F.explode(targets).alias("t")).select(*keys, "t.*")
    ranked = (long.join(small(plan_t), keys)
              .where(~F.col("ok") | ((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))))
              .groupBy(*keys, "i", "offset", "k", "v").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("end", F.col("offset") + F.sum("copies").over(
                  Window.partitionBy(*keys, "i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    def holds(rank):
        return (F.col("end") - F.col("copies") <= rank) & (rank < F.col("end"))

    picked = ranked.groupBy(*keys, "i").agg(
        F.max(F.when(holds(F.col("k")), F.col("v"))).alias("v_k"),
        F.max(F.when(holds(F.col("k") + 1), F.col("v"))).alias("v_k1"),
    )
    fracs = plan.select(*keys, *[F.col(f"f{i}") for i in range(len(probs))])
    per_target = picked.join(fracs, keys).withColumn(
        "q", F.col("v_k") + F.element_at(F.array(*[F.col(f"f{i}") for i in range(len(probs))]),
                                         F.col("i") + 1)
        * (F.coalesce(F.col("v_k1"), F.col("v_k")) - F.col("v_k")))

    wide = [
        F.max(F.when((F.col("measure") == c) & (F.col("i") == i), F.col("q"))).alias(f"{c}_p{i}")
        for c in value_cols for i in range(len(probs))
    ]
    if group_cols:
        return per_target.groupBy(*group_cols).agg(*wide)
    return per_target.agg(*wide)


def approx_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                     group_cols: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from one sketch aggregate; rank error at most ``n / accuracy``."""
    parr = F.array(*[F.lit(p) for p in probs])
    aggs = []
    for c in value_cols:
        sketch = F.percentile_approx(F.col(c).cast("double"), parr, accuracy)
        aggs += [sketch[i].alias(f"{c}_p{i}") for i in range(len(probs))]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def iqr_fences(quantiles: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = (),
               k: float = 1.5) -> DataFrame:
    """Turn ``{col}_p0`` (Q1) and ``{col}_p1`` (Q3) into ``{col}_lo`` / ``{col}_hi`` fences."""
    out = [F.col(g) for g in group_cols]
    for c in value_cols:
        q1, q3 = F.col(f"{c}_p0"), F.col(f"{c}_p1")
        iqr = q3 - q1
        out += [(q1 - F.lit(k) * iqr).alias(f"{c}_lo"), (q3 + F.lit(k) * iqr).alias(f"{c}_hi")]
    return quantiles.select(*out)


def outside_fences(value_cols: Sequence[str]):
    """Column that is true when any value lies strictly outside its fences (NULL is inside)."""
    cond = F.lit(False)
    for c in value_cols:
        v = F.col(c)
        cond = cond | F.coalesce((v < F.col(f"{c}_lo")) | (v > F.col(f"{c}_hi")), F.lit(False))
    return cond


def attach_fences(df: DataFrame, fences: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Join fences to rows: a one-row broadcast for global fences, else a join on the groups."""
    if not group_cols:
        return df.crossJoin(F.broadcast(fences))
    return df.join(fences, list(group_cols), "left")
