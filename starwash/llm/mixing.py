"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target is larger than itself is first taken whole, as often as it fits; the
rest of the target is then sampled. Every document gets the Efraimidis-Spirakis key
``-ln(u) / weight``, where ``u`` comes from a hash of the document, so reruns agree. Within a
source, documents are taken by ascending key until the budget is filled. The running total
is built over cells of the key range first, and document by document only inside the one
cell where the budget ends, so a source of any size is never sorted in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwash.llm.storage import stored
from starwash.llm.words import SPACE, pieces

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3.0
ROWS_PER_CELL = 4096


def share_out(sizes: dict, weights: dict, most: float = MOST_EPOCHS) -> dict:
    """Targets that sum to all sizes, in proportion to the weights.

    A target stops at ``most`` times its source's size; what is left over is shared again by
    weight among the other sources until none is above its limit.
    """
    total, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        weight = sum(weights[s] for s in open_)
        left = total - sum(out.values())
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / weight for s in open_}
        out |= {s: most * sizes[s] for s in full}
        open_ -= full
    return out


def with_size_and_weight(docs: DataFrame, size: str = "size", weight: str = "weight") -> DataFrame:
    """Number of words and a quality weight of 0.5 to 1.5, the share of letters plus one half."""
    letter = np.zeros(256, bool)
    letter[65:91] = letter[97:123] = letter[128:] = True
    rest = docs.drop(size, weight)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
                       + [f"`{size}` long", f"`{weight}` double"])

    def run(batches):
        for batch in batches:
            for texts in pieces(batch.column(batch.schema.get_field_index("text"))):
                starts, _ = texts.runs(~SPACE[texts.data])
                words = np.bincount(texts.owners(starts), minlength=len(texts)).astype(np.int64)
                share = texts.sums(letter[texts.data]) / np.maximum(texts.sums(~SPACE[texts.data]), 1)
                rows = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(rows.columns + [pa.array(words), pa.array(0.5 + share)],
                                                 names=rows.schema.names + [size, weight])

    return rest.mapInArrow(run, schema)


def uniform(*cols: str, seed: int) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double")
    return (bits + 0.5) / F.lit(float(1 << 53))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often each document is taken: adds ``source_size``, ``target`` and ``copies``.

    ``sized`` has ``source``, ``size`` (words), ``weight`` (quality, above 0) and the columns
    ``doc_id`` and ``text_hash`` that identify a document. Sources get the ``weights`` in turn
    by code point, NULL last. The document at which the budget ends is taken if that brings
    the source nearer to its target. Documents without words are never taken. The sources
    (not their rows) pass through the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    names = sorted((r["source"] for r in totals), key=lambda s: (s is None, s or ""))
    sizes = {r["source"]: r["size"] for r in totals}
    targets = share_out(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)})
    rows = {r["source"]: r["rows"] for r in totals}
    plan = []
    for s in names:
        epochs = int(targets[s] // sizes[s]) if sizes[s] else 0
        plan.append((s, sizes[s], float(targets[s]), epochs, targets[s] - epochs * sizes[s],
                     max(1, rows[s] // ROWS_PER_CELL)))
    spark = sized.sparkSession
    sources = spark.createDataFrame(plan, "source string, source_size long, target double, epochs int, rest double, cells long")
    key = -F.log(uniform("doc_id", "text_hash", seed=seed)) / F.col("weight")
    keyed = (sized.join(F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
                  .drop("_source").withColumn("key", key)
                  .withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * F.col("cells"))))

    cell = (keyed.groupBy("source", "cell").agg(F.sum("size").alias("in_cell"), F.first("rest").alias("rest")))
    order = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell = cell.withColumn("before", F.coalesce(F.sum("in_cell").over(order), F.lit(0)))
    ends = (cell.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_cell") >= F.col("rest")))
                .groupBy("source").agg(F.min_by(F.struct("cell", "before"), "cell").alias("end"))
                .select(F.col("source").alias("_source"), F.col("end.cell").alias("end_cell"), "end.before"))
    marked = keyed.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    inside = F.col("cell") == F.col("end_cell")
    run = (Window.partitionBy("source").orderBy("key", "doc_id", "text_hash")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    done = F.col("before") + F.sum("size").over(run)
    taken_here = done - F.col("size") / 2 <= F.col("rest")
    last = marked.where(inside).withColumn("extra", taken_here)
    other = marked.where(~F.coalesce(inside, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("cell") < F.col("end_cell"), F.lit(False)))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("extra").cast("int")).otherwise(0)
    return (last.unionByName(other).withColumn("copies", copies)
                .drop("epochs", "rest", "cells", "key", "cell", "end_cell", "before", "extra"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with unchanged columns.

    Rows that agree in ``doc_id`` and text are alike for the plan, which takes any of them.
    """
    sized = with_size_and_weight(docs.select("doc_id", "source", "text"))
    narrow = stored(sized.withColumn("text_hash", F.xxhash64("text")).drop("text"), "mixing")
    plan = (plan_mix(narrow, weights, seed).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_from"))
            .agg(F.sort_array(F.collect_list("copies")).alias("_copies")))
    copies = F.col("_copies")
    rank = Window.partitionBy("doc_id", "source", F.xxhash64("text")).orderBy(F.lit(0))
    numbered = docs.withColumn("_hash_own", F.xxhash64("text")).withColumn("_rank", F.row_number().over(rank))
    joined = numbered.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash_own") == F.col("_hash"))
                           & F.col("source").eqNullSafe(F.col("_from")))
    times = F.element_at(copies, F.col("_rank"))
    return (joined.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
                  .select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = stored(with_size_and_weight(docs).withColumn("text_hash", F.xxhash64("text")).drop("text"), "mixing")
    return plan_mix(sized).select("doc_id", "size", "source_size", "target",
                                  (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source")
