"""Exact Jaccard join of documents on their five-word shingles.

Two documents link when ``100 * |both| >= 75 * |either|``. The join is complete, and no step
compares all pairs:

1. Documents become sorted arrays of 64-bit shingle hashes; equal sets count once.
2. Shingle codes are counted in hash buckets. Linked sets share at least ``need`` shingles, so
   they share one of the rarest ``size - need + 1`` of each. Shingles found in one set only
   cannot be shared, and most sets drop out here.
3. The rest meet in tiles: sets of one size band that hold one of each other's rarest codes.
   In every tile all sets are first compared with a few leaders, which joins large groups of
   near copies in linear time. Then pairs that are still in different groups follow.
4. A pair is first judged by bitmap signatures: the bits in which they differ bound the
   overlap from above. Survivors are checked by intersecting the sorted arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwash.llm.graph import connected_components
from starwash.llm.storage import stored
from starwash.llm.words import mix, pieces, shingles

WORDS = 5
PERCENT = 75
BUCKET_CODES = 1 << 20
LEADER_ROUNDS = 2
LEADERS = 8
SMALL = 256
BLOCK = 1024
SALTS = 16
_LOWEST = -(1 << 63)


def _set_id(hashes: np.ndarray) -> int:
    return int((mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))).astype(np.int64))


def _sets(batch: pa.RecordBatch):
    """Groups of rows of a batch with their shingle sets."""
    for texts in pieces(batch.column(batch.schema.get_field_index("text"))):
        yield batch.slice(texts.first, len(texts)), shingles(texts, WORDS)


def need(size: Column) -> Column:
    """Shingles that a set must share with any set that it links to."""
    return F.ceil(size * PERCENT / 100)


def memberships(docs: DataFrame) -> DataFrame:
    """``id``, ``hash``, ``size`` (distinct shingles) and ``set_id`` (NULL if empty) of every row."""
    def run(batches):
        for batch in batches:
            for rows, sets in _sets(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                    names=["id", "hash", "size", "set_id"])

    return docs.mapInArrow(run, "id long, hash long, size long, set_id long")


def bucketed_codes(docs: DataFrame, bits: int) -> DataFrame:
    """The shingle codes of all texts, packed by hash bucket.

    A code is the first ``32 + bits`` bits of a shingle hash; the first ``bits`` are the bucket.
    ``lost`` counts the shingles of a set that share a code with another one of it. A set is in
    many buckets, so only its first one tells its ``size`` and ``lost``; sets that do come first.
    """
    fields = ["set_id", "size", "lost", "count", "code"]

    def run(batches):
        for batch in batches:
            for _, sets in _sets(batch):
                sets = list({(_set_id(s), len(s)): s for s in sets if len(s)}.values())
                if not sets:
                    continue
                ids, sizes = np.array([_set_id(s) for s in sets]), np.array([len(s) for s in sets])
                owner, hashes = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
                codes = hashes >> np.uint64(32 - bits)
                new = np.concatenate(([True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])))
                lost = sizes - np.bincount(owner[new], minlength=len(sets))
                owner, codes = owner[new], codes[new]
                bucket = (codes >> np.uint64(32)).astype(np.int32)
                home = bucket[np.searchsorted(owner, np.arange(len(sets)))]
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cut)):
                    at = order[cut[b]:cut[b + 1]]
                    at = at[np.argsort(home[owner[at]] != b, kind="stable")]
                    start = np.flatnonzero(np.diff(owner[at], prepend=-1))
                    which, count = owner[at[start]], np.diff(start, append=len(at))
                    first = which[home[which] == b]
                    rows.append((int(b), *(x.tobytes() for x in (ids[which], sizes[first].astype(np.int32), lost[first].astype(np.int32),
                                                                 count.astype(np.min_scalar_type(count.max())), codes[at].astype(np.uint32)))))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                                                 names=["bucket", *fields])

    return docs.select("text").mapInArrow(run, "bucket int, " + ", ".join(f"`{f}` binary" for f in fields))


def shared_codes(packed: DataFrame) -> DataFrame:
    """For each set and bucket, the codes that other sets have too, and in how many sets they are.

    Both are one number: the sets in its upper half, the code within the bucket in the lower.
    ``size`` and ``lost`` are 0 except in the first bucket of a set.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = {name: table.column(name).to_pylist() for name in table.column_names}

        def joined(name, kind):
            return np.concatenate([np.frombuffer(x, kind) for x in rows[name]])

        ids, which = np.unique(joined("set_id", np.int64), return_inverse=True)
        count = np.concatenate([np.frombuffer(n, f"u{8 * len(n) // len(i)}") for n, i in zip(rows["count"], rows["set_id"])])
        owner = np.repeat(which, count).astype(np.uint64)
        held = np.unique(joined("code", np.uint32).astype(np.uint64) << np.uint64(32) | owner)
        code, owner = (held >> np.uint64(32)).astype(np.int64), (held & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
        sets = np.repeat(np.diff(np.append(start, len(code))), np.diff(np.append(start, len(code))))
        shared = np.flatnonzero(sets > 1)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        told = which[np.concatenate([np.arange(len(i) // 8) < len(s) // 4 for i, s in zip(rows["set_id"], rows["size"])])]
        size, lost = np.zeros((2, len(ids)), np.int32)
        size[told], lost[told] = joined("size", np.int32), joined("lost", np.int32)
        present = np.union1d(owner[shared], told)
        cut = pa.array(np.append(np.searchsorted(owner[shared], present), len(shared)).astype(np.int32))
        return pa.table({
            "set_id": ids[present], "size": size[present], "lost": lost[present],
            "bucket": np.full(len(present), rows["bucket"][0], np.int32),
            "codes": pa.ListArray.from_arrays(cut, pa.array(sets[shared].astype(np.int64) << 32 | code[shared]))})

    return packed.groupBy("bucket").applyInArrow(run, "set_id long, size int, lost int, bucket int, codes array<long>")


def rare_codes(shared: DataFrame) -> DataFrame:
    """``set_id``, ``size`` and ``code``: the codes by which a set must meet every set it links to."""
    together = shared.groupBy("set_id").agg(F.max("size").cast("long").alias("size"), F.max("lost").alias("lost"),
                                            F.sum(F.size("codes")).alias("n"), F.collect_list(F.struct("bucket", "codes")).alias("all"))
    codes = F.flatten(F.transform("all", lambda b: F.transform(b["codes"], lambda c: F.struct(
        F.shiftright(c, 32).alias("sets"),
        F.shiftleft(b["bucket"].cast("long"), 32).bitwiseOR(c.bitwiseAND(F.lit(0xFFFFFFFF))).alias("code")))))
    spare = F.col("n") - need(F.col("size")) + F.col("lost") + 1
    return (together.where((F.col("n") > 0) & (spare > 0))
                    .select("set_id", "size", F.explode(F.slice(F.array_sort(codes), F.lit(1), spare.cast("int"))).alias("c"))
                    .select("set_id", "size", F.col("c.code").alias("code")))


def signature(hashes: np.ndarray, width: int = 0) -> bytes:
    """A bitmap of ``width`` bits, a power of two; about four for each shingle if not given."""
    width = max(64, width or 1 << math.ceil(math.log2(4 * len(hashes))))
    bits = np.zeros(width, np.uint8)
    bits[(hashes % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def overlap_bound(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """No fewer than the shingles that both sets hold: each differing bit shows one that is not shared."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):
        x = x[:len(x) // 2] | x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] | y[len(y) // 2:]
    return (size_a + size_b - int(np.bitwise_count(x ^ y).sum())) // 2


def linked(both: int, size_a: int, size_b: int) -> bool:
    return 100 * both >= PERCENT * (size_a + size_b - both)


def exact_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id``, ``size``, ``bits`` and ``hashes`` of the sets whose sample row is in ``wanted``."""
    def run(batches):
        for batch in batches:
            for _, sets in _sets(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([signature(s) if len(s) else b"" for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "size", "bits", "hashes"])

    texts = docs.join(wanted, ["id", "hash"], "left_semi").select("text")
    return texts.mapInArrow(run, "set_id long, size long, bits binary, hashes binary").dropDuplicates(["set_id"])


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that link, by signatures first and then by the sorted arrays."""
    def with_column(df: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            df = df.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col(column).alias(f"set_{side}")), side)
        return df.select("a", "b", "size_a", "size_b", "set_a", "set_b")

    def keep(test):
        def run(batches):
            for batch in batches:
                rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
                yield batch.select(["a", "b"]).filter(pa.array([test(*r) for r in rows], pa.bool_()))
        return run

    def maybe(size_a, size_b, a, b):
        return linked(overlap_bound(a, b, size_a, size_b), size_a, size_b)

    def surely(size_a, size_b, a, b):
        both = np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)
        return linked(len(both), size_a, size_b)

    likely = with_column(pairs, "bits").mapInArrow(keep(maybe), "a long, b long")
    return with_column(likely, "hashes").mapInArrow(keep(surely), "a long, b long")


def join_sets(codes: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of linked sets: ``node`` and ``component`` for each set that has a link.

    ``codes`` holds the rare codes and ``sets`` the signatures and arrays of the same sets.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / PERCENT))
    # A set is in its own band and the next, so sets of linkable size always meet.
    tiles = stored(codes.withColumn("band", F.explode(F.array(band, band + 1))), "tiles")
    links, groups = None, None
    for turn in range(LEADER_ROUNDS + 1):
        here = tiles.withColumn("group", F.col("set_id"))
        if groups is not None:
            here = tiles.join(groups, tiles["set_id"] == groups["node"], "left").select(
                *tiles.columns, F.coalesce("component", "set_id").alias("group"))
        if turn < LEADER_ROUNDS:
            tops = here.groupBy("code", "band").agg(F.array_distinct(F.array(*[
                F.min(F.struct(F.xxhash64("set_id", F.lit(turn), F.lit(i)).alias("order"), "set_id", "group", "size"))
                for i in range(LEADERS)])).alias("tops"))
            met = here.join(tops, ["code", "band"]).select(F.col("set_id").alias("a"), "group", "size", F.explode(F.array_distinct(F.transform(
                "tops", lambda t: F.struct(t["set_id"].alias("b"), t["group"].alias("top_group"), t["size"].alias("top_size"))))).alias("t"))
            met = met.select("a", "group", "size", "t.*").where((F.col("group") != F.col("top_group")) & _sizes_fit("size", "top_size"))
            # The leaders that a set shares most codes with; the last turn misses no pair.
            nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
            pairs = met.groupBy("a", "b").count().withColumn("n", nearest).where(F.col("n") <= LEADERS).select("a", "b")
            found = stored(verified(pairs, sets), "links")
        else:
            tile = here.groupBy("code", "band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n"))
            here = stored(here.join(tile.where("low <> high").select("code", "band", "n"), ["code", "band"]), "open-tiles")
            found = stored(verified(pairs_in_small_tiles(here.where(F.col("n") <= SMALL), sets), sets).unionByName(
                close_tiles(here.where(F.col("n") > SMALL), sets)), "links")
        links = found if links is None else links.unionByName(found)
        groups = stored(connected_components(links), "groups")
    return groups


def pairs_in_small_tiles(here: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of sets from different groups that may link by size and signature.

    At most ``SMALL`` sets share a tile. They are compared inside tasks, so that sets which only
    share a common passage cost no rows.
    """
    keys = ["band", "code"]
    signed = here.select(*keys, "set_id", "group", "size").join(sets.select("set_id", "bits"), "set_id").select(
        *keys, "set_id", "group", "size", "bits")

    def run(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            band, code = (rows.column(k).to_numpy() for k in keys)
            # the last tile may go on in the next batch
            cut = int(np.argmax((band == band[-1]) & (code == code[-1])))
            rest = rows.slice(cut)
            yield from _likely_pairs(rows.slice(0, cut))
        if rest is not None:
            yield from _likely_pairs(rest)

    return signed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def _likely_pairs(rows: pa.Table):
    """Pairs within the tiles of ``rows``, which are sorted by band and code."""
    bands = rows.column("band").to_numpy()
    for band in np.unique(bands):
        low, high = np.searchsorted(bands, [band, band + 1])
        here = rows.slice(low, high - low)
        code, ids, group, size = (here.column(c).to_numpy() for c in ("code", "set_id", "group", "size"))
        bits = folded(here.column("bits").to_pylist())
        for step in range(1, min(SMALL, len(code))):
            i = np.flatnonzero(code[step:] == code[:-step])
            if not len(i):
                break
            j = i + step
            fits = (group[i] != group[j]) & (100 * np.minimum(size[i], size[j]) >= PERCENT * np.maximum(size[i], size[j]))
            i, j = i[fits], j[fits]
            total = size[i] + size[j]
            both = (total - np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)) // 2
            likely = 100 * both >= PERCENT * (total - both)
            if not likely.any():
                continue
            a, b = ids[i[likely]], ids[j[likely]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def folded(signatures: list[bytes]) -> np.ndarray:
    """Signatures as rows of 64-bit words, all folded to the width of the shortest."""
    width = min(map(len, signatures)) // 8
    out = np.empty((len(signatures), width), np.uint64)
    lengths = np.array([len(s) for s in signatures])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        words = np.frombuffer(b"".join(signatures[i] for i in at), np.uint64).reshape(len(at), -1, width)
        out[at] = np.bitwise_or.reduce(words, axis=1)
    return out


def close_tiles(here: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the groups which still meet in large tiles, with none left out.

    ``here`` has ``code``, ``band``, ``set_id``, ``group`` and the tile's number of sets ``n``. A tile
    is cut into blocks, and every two blocks meet in a place of their own, which so holds about
    ``2 * BLOCK`` sets at most. It gives only links between groups that it has not joined yet;
    these are fewer than its sets.
    """
    here = here.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j")))
    open_ = (here.withColumn("block", mine).withColumn("at", F.explode(pairs))
                 .select("code", "band", "at.i", "at.j", "set_id", "group").join(sets.select("set_id", "hashes"), "set_id"))
    keys = ["code", "band", "i", "j"]

    def run(batches):
        key, rows = None, []
        for batch in batches:
            for *new, set_id, group, hashes in zip(*(batch.column(c).to_pylist() for c in [*keys, "set_id", "group", "hashes"])):
                if new != key:
                    yield _links_in_tile(rows)
                    key, rows = new, []
                rows.append((set_id, group, np.frombuffer(hashes, np.uint64)))
        yield _links_in_tile(rows)

    return open_.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def _links_in_tile(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    rows = sorted(rows, key=lambda r: (len(r[2]), r[0]))
    found: list[tuple[int, int]] = []
    if len(rows) > 1:
        sizes, groups = np.array([len(r[2]) for r in rows]), np.array([r[1] for r in rows])
        width = 1 << math.ceil(math.log2(16 * sizes[-1]))
        bits = np.stack([np.frombuffer(signature(r[2], width), np.uint64) for r in rows])
        for i in range(1, len(rows)):
            at = np.arange(np.searchsorted(sizes, -(-PERCENT * sizes[i] // 100)), i)
            at = at[groups[at] != groups[i]]
            both = (sizes[at] + sizes[i] - np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1, dtype=np.int64)) // 2
            fits = 100 * both >= PERCENT * (sizes[at] + sizes[i] - both)
            for j in at[fits][np.argsort(-both[fits], kind="stable")]:
                if groups[j] != groups[i] and linked(len(np.intersect1d(rows[i][2], rows[j][2], assume_unique=True)), sizes[i], sizes[j]):
                    found.append((rows[j][0], rows[i][0]))
                    groups[groups == groups[j]] = groups[i]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _sizes_fit(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(_LOWEST)).cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``id``, ``hash`` (of the text), ``size`` and ``first`` for every row of ``docs``.

    ``first`` is the smallest ``(id, hash)`` that the row's document reaches by links. A text
    with one to four words has one shingle, all its words. A text without words, or NULL,
    links with nothing, not even with its like. A NULL ``doc_id`` counts as the lowest id.
    """
    keyed = _keyed(docs)
    members = stored(memberships(keyed), "shingle-sets")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = min(24, max(math.ceil(math.log2(max(2, parts))), math.ceil(math.log2(max(2, total / BUCKET_CODES)))))
    codes = stored(rare_codes(shared_codes(bucketed_codes(keyed, bits))), "rare-codes")

    # Equal sets may be a large share of all rows: sums by set first, then a salted join back.
    distinct = members.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("id"), F.min_by("hash", F.struct("id", "hash")).alias("hash"))
    distinct = stored(distinct, "distinct-sets")
    sets = stored(exact_sets(keyed, distinct.join(codes.select("set_id").distinct(), "set_id", "left_semi")), "exact-sets")
    groups = join_sets(codes, sets)
    grouped = distinct.join(groups, distinct["set_id"] == groups["node"], "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), F.struct("id", "hash").alias("me"))
    firsts = grouped.groupBy("component").agg(F.min("me").alias("first"))
    firsts = (grouped.join(firsts, "component").select("set_id", "first")
                     .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = members.withColumn("salt", F.pmod(F.xxhash64("id", "hash"), F.lit(SALTS)).cast("int"))
    return (salted.join(firsts, ["set_id", "salt"], "left")
                  .select("id", "hash", "size", F.coalesce("first", F.struct("id", "hash")).alias("first")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates, columns unchanged.

    Of each group the document with the smallest ``doc_id`` stays, once if its row is repeated.
    Texts without words all stay.
    """
    groups = near_duplicate_groups(docs)
    stay = groups.where((F.col("size") == 0) | (F.col("first") == F.struct("id", "hash")))
    stay = stay.groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash")).agg(F.max("size").alias("_size"))
    keyed = docs.withColumn("_id", F.coalesce("doc_id", F.lit(_LOWEST)).cast("long")).withColumn("_hash", F.xxhash64("text"))
    row = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.lit(0)))
    return (keyed.withColumn("_row", row).join(stay, ["_id", "_hash"])
                 .where((F.col("_row") == 1) | (F.col("_size") == 0)).select(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of near duplicates of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def given(c: Column) -> Column:
        return F.when(c != _LOWEST, c)

    return groups.select(given(F.col("id")).alias("doc_id"), F.col("size").alias("n_shingles"), given(F.col("first.id")).alias("component_id"))
