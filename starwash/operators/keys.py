"""Key maintenance: id mappings, patches, upserts, inserts and star joins."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starwash.functions.text import match_key
from starwash.session import checkpoint_dir

SMALL_MAPPING = 2_000_000


def resolve_mapping(mapping: DataFrame) -> DataFrame:
    """One ``(old_id, new_id)`` per old id: the latest ``mapped_at``, then the largest new id."""
    return (mapping.groupBy("old_id")
                   .agg(F.max_by(F.col("new_id"), F.struct("mapped_at", "new_id")).alias("new_id")))


def beside_facts(mapping: DataFrame) -> DataFrame:
    """``mapping`` (stored or checkpointed), marked to be sent to every task if it has at most :data:`SMALL_MAPPING` rows.

    Facts then take their new ids where they are; with a larger mapping they are shuffled.
    """
    return F.broadcast(mapping) if mapping.count() <= SMALL_MAPPING else mapping


def compact_mapping(mapping: DataFrame) -> DataFrame:
    """Where each old id ends up: ``old_id``, ``final_id`` and ``in_cycle``.

    Mappings are followed until an id that has none or maps to itself. A path that runs into a cycle of
    two or more ids ends at the smallest of them. By pointer doubling, each round doubles the steps taken, so chains of
    any length take a logarithmic number of rounds. On its way each id collects the
    smallest id that it passed; after more steps than there are ids, every pointer of an endless path
    stands on its cycle, and another such number of steps passes all of the cycle.
    """
    checkpoint_dir(mapping.sparkSession)
    one = resolve_mapping(mapping).select("old_id", F.when(F.col("new_id") != F.col("old_id"), F.col("new_id")).alias("to"))
    ids = one.select("old_id", F.coalesce("to", "old_id").alias("to"), F.coalesce("to", "old_id").alias("least")).checkpoint()

    def doubled(jumps: DataFrame) -> DataFrame:
        on = jumps.select(F.col("old_id").alias("_at"), F.col("to").alias("_to"), F.col("least").alias("_least"))
        return (jumps.join(on, F.col("to") == F.col("_at"), "left")
                     .select("old_id", F.coalesce("_to", "to").alias("to"), F.least("least", "_least").alias("least")).checkpoint())

    # Ids where a path ends: those without a mapping, and those that map to themselves.
    moving = one.where("to is not null").select(F.col("old_id").alias("_at"))
    jumps, steps, most = ids, 1, ids.count()
    while True:
        open_ = jumps.join(moving, F.col("to") == F.col("_at"), "left_semi")
        count = open_.count()
        if count == 0 or steps > most:
            break
        jumps, steps = doubled(jumps), 2 * steps
    ends = jumps.join(moving, F.col("to") == F.col("_at"), "left_anti").select("old_id", F.col("to").alias("final_id"), F.lit(False).alias("in_cycle"))
    if count == 0:
        return ends
    # ``least`` of an id on a cycle has passed the whole cycle and nothing else.
    cycles = jumps.select(F.col("old_id").alias("_at"), F.col("least").alias("final_id"))
    return ends.unionByName(open_.join(cycles, F.col("to") == F.col("_at")).select("old_id", "final_id", F.lit(True).alias("in_cycle")))


def remap_column(df: DataFrame, col: str, mapping: DataFrame, resolved: bool = False) -> DataFrame:
    """Rewrite ``col`` through ``old_id -> new_id`` one hop; unmapped values and row count kept."""
    m = mapping if resolved else resolve_mapping(mapping)
    m = m.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    joined = df.join(m, F.col(col) == F.col("_old"), "left")
    return joined.select(*[
        F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns
    ])


def remap_keys(facts: DataFrame, location_map: DataFrame | None = None,
               type_map: DataFrame | None = None, resolved: bool = False) -> DataFrame:
    """Rewrite fact ``location_id`` and ``type_id`` through their mappings, one hop each."""
    out = facts
    if location_map is not None:
        out = remap_column(out, "location_id", location_map, resolved)
    if type_map is not None:
        out = remap_column(out, "type_id", type_map, resolved)
    return out


def remap_impact(facts: DataFrame, location_map: DataFrame, type_map: DataFrame) -> DataFrame:
    """Facts affected per mapping pair (self-maps excluded): kind, old_id, new_id, n_facts."""
    def one(kind: str, col: str, mapping: DataFrame) -> DataFrame:
        m = resolve_mapping(mapping).where(F.col("old_id") != F.col("new_id"))
        counts = facts.groupBy(F.col(col).alias("old_id")).agg(F.count(F.lit(1)).alias("n_facts"))
        return (counts.join(m, "old_id")
                      .select(F.lit(kind).alias("kind"), "old_id", "new_id", "n_facts"))
    return one("location", "location_id", location_map).unionByName(
        one("type", "type_id", type_map))


def keyed_patch(dim: DataFrame, patch: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Apply per-key corrections in one join: a non-NULL patch value replaces the current one."""
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in columns]).dropDuplicates([key])
    joined = dim.join(p, key, "left")
    return joined.select(*[
        F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in dim.columns
    ])


def upsert_rows(stored: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the new row where the key is new, else the stored row."""
    stored_only = stored.dropDuplicates([key]).join(new.select(key), key, "left_anti")
    return new.unionByName(stored_only.select(*new.columns))


def exact_match_key(dim: DataFrame, columns: Sequence[str]) -> list:
    return [match_key(c).alias(f"_k{i}") for i, c in enumerate(columns)]


def canonical_ids(dim: DataFrame, columns: Sequence[str] = ("type_name", "purity", "category", "brand"),
                  key: str = "id") -> DataFrame:
    """``(id, canonical_id)``: the smallest id among rows equal on trimmed, lower-cased columns.

    NULL equals NULL and differs from ''. A grouped ``min`` (partially aggregated)
    is joined back on the match key with null-safe equality.
    """
    keyed = dim.select(key, *exact_match_key(dim, columns))
    kcols = [f"_k{i}" for i in range(len(columns))]
    groups = keyed.groupBy(*kcols).agg(F.min(key).alias("canonical_id"))
    g = groups.select(*[F.col(k).alias(f"_g{k}") for k in kcols], "canonical_id")
    cond = None
    for k in kcols:
        c = F.col(k).eqNullSafe(F.col(f"_g{k}"))
        cond = c if cond is None else cond & c
    return keyed.join(g, cond, "inner").select(key, "canonical_id")


def dense_rank_index(df: DataFrame, order_col: str, name: str, start: int = 1) -> DataFrame:
    """Number distinct rows 0.. in ``order_col`` order without a single-task window.

    Rows are range-partitioned on the order column, numbered within each
    partition, and offset by the row counts of earlier partitions (one small
    aggregate of one row per partition). The partitioned rows are written down first:
    planned twice, the two uses could be cut into different partitions.
    """
    checkpoint_dir(df.sparkSession)
    # The id has the partition in its upper bits and the place within it in the lower 33.
    rows = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_pid", F.shiftright("_at", 33)))
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(offsets), "_pid")
                .withColumn(name, F.col("_off") + place + F.lit(start))
                .drop("_pid", "_at", "_off"))


def insert_if_absent(dim: DataFrame, candidates: DataFrame, name_col: str, key: str = "id",
                     defaults: dict | None = None) -> DataFrame:
    """Add one row per candidate name absent from ``dim`` (exact match).

    New keys are ``max(key) + rank`` of the name in code-point order.
    """
    names = candidates.select(F.col(name_col)).where(F.col(name_col).isNotNull()).distinct()
    new = names.join(dim.select(name_col), name_col, "left_anti")
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("_max"))
    ranked = dense_rank_index(new, name_col, "_rank")
    added = ranked.crossJoin(F.broadcast(top)).withColumn(key, F.col("_max") + F.col("_rank"))
    defaults = defaults or {}
    added = added.select(*[
        F.col(c) if c in (key, name_col) else F.lit(defaults.get(c)).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    return dim.unionByName(added)


def star_view(facts: DataFrame, sources: DataFrame, types: DataFrame, locations: DataFrame,
              times: DataFrame) -> DataFrame:
    """Facts with their dimension attributes (left joins; unique dimension ids)."""
    s = sources.select(F.col("id").alias("_sid"), "source_name")
    t = types.select(F.col("id").alias("_tid"), "type_name", "purity", "category", "brand")
    loc = locations.select(F.col("id").alias("_lid"), "city", "region")
    tm = times.select(F.col("id").alias("_mid"), "date_time")
    return (facts.join(s, F.col("source_id") == F.col("_sid"), "left")
                 .join(t, F.col("type_id") == F.col("_tid"), "left")
                 .join(loc, F.col("location_id") == F.col("_lid"), "left")
                 .join(tm, F.col("time_id") == F.col("_mid"), "left")
                 .select("id", "buy_price", "sell_price", "unit", "recorded_at", "source_name",
                         "type_name", "purity", "category", "brand", "city", "region", "date_time"))
