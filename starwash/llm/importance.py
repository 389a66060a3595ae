"""Drawing documents that resemble a target corpus, by importance resampling on hashed features.

A feature is a run of consecutive words, and its bucket is the CRC-32 of its bytes. Buckets
that are more frequent in the target than in the documents gain weight, others lose it; a
document's weight is the sum over its features. Weighted draws without replacement come from
adding Gumbel noise, made from a hash of the document's id, and taking the highest scores.

CRCs are computed for many features at once: the distinct features of equal length form a
matrix of bytes with one column for each feature, and each row of the matrix updates all their
CRCs in a step. Features above ``LONGEST_ROW`` bytes are few and go through zlib singly.
Words and buckets are computed once and written down; all later steps read the buckets only.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.storage import stored
from starwash.llm.words import Texts, pieces
from starwash.operators.keys import dense_rank_index

LONGEST_RUN = 1
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
LONGEST_ROW = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, small letters and everything outside ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_CRC = _crc_table()


def crc32_columns(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of each column of a matrix of bytes."""
    crc = np.full(matrix.shape[1], 0xFFFFFFFF, np.uint32)
    for row in matrix:
        crc = _CRC[(crc ^ row) & 0xFF] ^ (crc >> 8)
    return ~crc


def _distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the distinct columns of a matrix of bytes, and for every column the distinct one it equals."""
    which = np.zeros(matrix.shape[1], np.int64)
    for at in range(0, len(matrix), 8):
        packed = np.zeros(matrix.shape[1], np.uint64)
        for row in matrix[at: at + 8]:
            packed = (packed << np.uint64(8)) | row
        found, part = np.unique(packed, return_inverse=True)
        which = np.unique(which * len(found) + part, return_inverse=True)[1] if at else part
    return np.unique(which, return_index=True)[1], which


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte range of ``data``; none is empty."""
    out = np.zeros(len(starts), np.uint32)
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for same in np.split(order, cuts) if len(order) else []:
        size = int(sizes[same[0]])
        if size > LONGEST_ROW:
            out[same] = [zlib.crc32(data[starts[i]: ends[i]]) for i in same]
            continue
        matrix = np.stack([data[starts[same] + k] for k in range(size)])
        first, which = _distinct_columns(matrix)
        out[same] = crc32_columns(matrix[:, first])[which]
    return out


def _features(texts: Texts, longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and text and CRC of every feature, in the order of the texts."""
    lowered = _LOWER[texts.data]
    inside = _IN_WORD[lowered]
    starts, ends = texts.runs(inside)
    owner, sizes = texts.owners(starts), ends - starts
    # The words alone, a space after each, so that a run of words is one range of bytes.
    data = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    data[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = lowered[inside]
    begin = np.cumsum(sizes + 1) - (sizes + 1)
    owners, crcs = [], []
    for n in range(1, longest_run + 1):
        at = np.flatnonzero(owner[: max(len(owner) - n + 1, 0)] == owner[n - 1:])
        owners.append(owner[at])
        crcs.append(crc32_spans(data, begin[at], begin[at + n - 1] + sizes[at + n - 1]))
    owners, crcs = np.concatenate(owners), np.concatenate(crcs)
    order = np.argsort(owners, kind="stable") if longest_run > 1 else slice(None)
    return np.bincount(owner, minlength=len(texts)), owners[order], crcs[order]


def with_feature_buckets(docs: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``text`` replaced by ``n_words`` and ``buckets``, one entry for each feature; NULL has none."""
    rest = [f for f in docs.schema if f.name not in ("text", "n_words", "buckets")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["n_words long", "buckets array<int>"])

    def run(batches):
        for batch in batches:
            for texts in pieces(batch.column(batch.schema.get_field_index("text"))):
                words, owner, crc = _features(texts, longest_run)
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts)))))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((crc % buckets).astype(np.int32)))
                rows = batch.slice(texts.first, len(texts)).select([f.name for f in rest])
                yield pa.RecordBatch.from_arrays(rows.columns + [pa.array(words, pa.int64()), lists],
                                                 names=rows.schema.names + ["n_words", "buckets"])

    return docs.select(*[f.name for f in rest], "text").mapInArrow(run, schema)


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows: an array of ``buckets`` numbers."""
    counts = np.zeros(buckets, np.int64)
    for row in featured.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[row["b"]] = row["count"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's frequency in the target to that in the source, one added to each count."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.astype(float), target.astype(float))], np.int64)


def with_weight(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """``buckets`` replaced by ``n_features`` and ``weight``, the sum of their gains."""
    rest = [f for f in featured.schema if f.name not in ("buckets", "n_features", "weight")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["n_features long", "weight long"])

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("buckets"))
            ends = lists.offsets.to_numpy()
            total = np.concatenate(([0], np.cumsum(gains[lists.values.to_numpy()[: ends[-1]]])))
            yield pa.RecordBatch.from_arrays(
                batch.select([f.name for f in rest]).columns
                + [pa.array(np.diff(ends), pa.int64()), pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64())],
                names=[f.name for f in rest] + ["n_features", "weight"])

    return featured.mapInArrow(run, schema)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that depends on ``seed`` and ``key`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                       longest_run: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, ... if drawn, else NULL).

    ``target`` has a column ``text``. Of the rows with at least ``least_words`` words, ``percent``
    in a hundred are drawn, by highest score and then by smallest ``doc_id``. NULL and empty
    texts have no features and weight 0; a NULL ``doc_id`` counts as an empty one and comes
    first among ties; repeated rows are drawn singly. Other columns are left out. Through the
    driver pass only the counts of the ``buckets``.
    """
    featured = stored(with_feature_buckets(docs.select("doc_id", "text"), longest_run, buckets), "importance-features")
    wanted = with_feature_buckets(target.select("text"), longest_run, buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))
    scored = with_weight(featured, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = stored(scored, "importance-scores")
    open_ = scored.where(F.col("n_words") >= least_words)
    drawn = open_.count() * percent // 100
    ordered = open_.withColumn("_order", F.struct(-F.col("score"), F.col("doc_id")))
    ranked = dense_rank_index(ordered, "_order", "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return ranked.select(*columns).unionByName(short.select(*columns))


def draw_like(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_by_importance` draws, with unchanged columns.

    Rows that share a drawn ``doc_id`` all stay; rows without one are left out.
    """
    drawn = rank_by_importance(docs, target, **options).where(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks all documents by how much they resemble the benchmark texts, and draws a tenth of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rank_by_importance(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
