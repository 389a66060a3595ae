"""Bottom-k fingerprints of documents.

A fingerprint holds the ``K`` smallest hashes of a text's distinct five-word shingles. The
fingerprint of a union is the ``K`` smallest of both, so parts can be sketched apart and
merged. From two fingerprints follow estimates of resemblance, containment and the number of
distinct shingles. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwash.llm.storage import stored

K = 128
WORDS = 5
HASH_BITS = 40
_GAP = r"[\x20\x09-\x0D]+"


def fingerprint(text: Column, k: int = K) -> Column:
    """Sorted array of the ``k`` smallest shingle hashes, each below ``2 ** HASH_BITS``.

    Words are lower-cased. A text with one to four words has one shingle, all its words; a
    NULL text or one without words has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), lambda w: w != "")

    def sketch(w: Column) -> Column:
        last = F.greatest(F.size(w) - WORDS, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(1), last + 1),
                             lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(w, i, F.lit(WORDS))), 64 - HASH_BITS))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.slice(F.array_sort(F.array_distinct(hashes)), 1, k))

    return F.transform(F.array(words), sketch)[0]


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of both texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def shingle_count(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        (k - 1) * F.lit(2.0 ** HASH_BITS) / F.greatest(F.element_at(sketch, -1), F.lit(1)))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two empty fingerprints are alike."""
    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(union, a), b))
        return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))

    return F.transform(F.array(merged(a, b, k)), share)[0]


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 for an empty ``a``."""
    common = resemblance(a, b, k) * shingle_count(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / shingle_count(a, k), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """The hashes as fixed-width hexadecimal numbers, joined."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def successors(keys: DataFrame, ranges: int) -> DataFrame:
    """``keys`` (``id``, ``hash`` and more) with the next key: ``next_id`` and ``next_hash``.

    Keys are sorted by range; after the last comes the first. Each range finds the successors
    within itself, and only the first key of each range meets the others in one place.
    """
    key = F.struct("id", "hash")
    ranged = stored(keys.repartitionByRange(ranges, "id", "hash").withColumn("part", F.spark_partition_id()), "key-ranges")
    following = Window.orderBy("part")
    heads = ranged.groupBy("part").agg(F.min(key).alias("head"))
    heads = (heads.withColumn("after", F.coalesce(F.lead("head").over(following), F.first("head").over(following)))
                  .select("part", "after"))
    linked = (ranged.withColumn("next", F.lead(key).over(Window.partitionBy("part").orderBy("id", "hash")))
                    .join(F.broadcast(heads), "part").withColumn("next", F.coalesce("next", "after")))
    return linked.select(*keys.columns, F.col("next.id").alias("next_id"), F.col("next.hash").alias("next_hash"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Sketch each document, an edited version of it, and the document that follows.

    Documents are ordered by ``doc_id`` (NULL first, equal ids by a hash of the text), and the
    last is followed by the first. In the edited text the last half of the characters, rounded
    down, is replaced by as many from the start of the next document, or all that it has. Rows
    alike in id and text are one document and get the same results. Returns ``doc_id``,
    ``text``, ``edited``, ``sketch``, ``edited_sketch`` and ``next_sketch``.
    """
    text = F.coalesce("text", F.lit(""))
    lowest = F.lit(-(1 << 63)).cast("long")  # stands for a NULL id, so that joins are plain equalities
    keyed = docs.select(F.coalesce("doc_id", lowest).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    halves = keyed.groupBy("id", "hash").agg(F.floor(F.max(F.length("text")) / 2).cast("int").alias("half"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(successors(halves, ranges), "links")
    sketched = keyed.withColumn("sketch", fingerprint(F.col("text")))

    wanted = links.select(F.col("next_id").alias("id"), F.col("next_hash").alias("hash"),
                          F.col("id").alias("for_id"), F.col("hash").alias("for_hash"), "half")
    following = (sketched.join(wanted, ["id", "hash"])
                         .select("for_id", "for_hash", F.left("text", "half").alias("start"), F.col("sketch").alias("next_sketch"), "half")
                         .dropDuplicates(["for_id", "for_hash"])
                         .withColumnsRenamed({"for_id": "id", "for_hash": "hash"}))
    edited = F.concat(F.left("text", F.length("text") - F.col("half")), F.col("start"))
    return (sketched.join(following, ["id", "hash"]).withColumn("edited", edited)
                    .withColumn("edited_sketch", fingerprint(F.col("edited")))
                    .select(F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"),
                            "text", "edited", "sketch", "edited_sketch", "next_sketch"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, how alike they are, and estimated counts of shingles."""
    done = compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return done.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
                       containment(F.col("sketch"), F.col("edited_sketch")).alias("in_edited"),
                       containment(F.col("sketch"), F.col("next_sketch")).alias("in_next"),
                       shingle_count(F.col("sketch")).alias("n_shingles"))
