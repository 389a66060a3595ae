"""Dropping lines that recur across documents, word for word or with variable fields.

A line that two documents share word for word goes from all but the first of them. For lines
that differ in fields ("Posted by ... in ..."), every distinct line goes down a log-template tree of
fixed depth: first by its number of tokens, then by its leading tokens, where a token with a
digit counts as a field. As a field may stand there too, the same is done with the two tokens in
the middle and the last two. Within a node, tokens that many lines have at the same position
are fixed, and all others are fields; lines that agree in all fixed tokens share a template.

Two lines cannot show which of their words are fields. A template with fields therefore counts only
if clearly more documents have it and each field takes several values. The first document
(smallest ``doc_id``) that holds a line or template keeps it.

Everything runs as Spark expressions on hashes. The first pass over the texts keeps no tokens. The
second one takes those of lines in nodes that hold enough distinct lines of several documents;
a bitmap of fixed size tells most other lines before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.storage import stored

# Lines with fewer tokens than the first number have no fields; those with fewer than the second need more documents.
MIN_TOKENS = 4
SHORT = 10
# Documents that must share a line word for word, and the same for lines under MIN_TOKENS, which chance repeats.
MIN_DOCUMENTS = 2
MIN_DOCUMENTS_TINY = 3
# Documents that must share a template with fields, and the same for lines under SHORT.
FIELD_DOCUMENTS = 5
FIELD_DOCUMENTS_SHORT = 10
FIELD_VALUES = 3
# Shares of a node's lines from which a token is fixed. The higher one sees fields with few values, the lower one
# several templates in one node. Then the share of fixed tokens that a template needs.
FREQUENT = (0.5, 0.2)
ALIKE = 0.6
# Bitmaps of 32,768 bits (4 KB) that mark shared nodes; with more nodes than bits they only filter less.
BITMAPS = 1024


def with_words(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``doc_id``, ``hash`` of the text, ``line`` (its number), ``words``, ``n`` of them,
    ``same`` and ``check`` (equal for equal lines), and the ``nodes`` of the tree that it belongs to."""
    lines = (docs.select("doc_id", F.xxhash64("text").alias("hash"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
                 .where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
                 .withColumn("words", F.array_remove(F.split(F.translate("text", "\t\x0b\x0c\r", "    "), " "), "")))

    def token(at: Column) -> Column:
        word = F.get("words", at)
        return F.when(word.rlike("[0-9]"), F.lit("*")).otherwise(word)

    n = F.size("words")
    nodes = [F.xxhash64(F.lit(i), n, token(at), token(at + 1)) for i, at in enumerate((F.lit(0), F.floor(n / 2).cast("int") - 1, n - 2))]
    return lines.select("doc_id", "hash", "line", "words", n.alias("n"), F.xxhash64("words").alias("same"), F.hash("words").alias("check"),
                        F.when(n >= MIN_TOKENS, F.array(*nodes)).otherwise(F.array().cast("array<bigint>")).alias("nodes"))


def _bits(node: str) -> tuple[Column, Column]:
    """Bitmap and position in it that a node is marked at."""
    bit = F.pmod(F.col(node), F.lit(BITMAPS * 32768)) + 1
    return F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)


def lines_in_nodes(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``same``, ``check``, ``n``, ``tokens`` (hashes) and all columns of ``shared``, once for each distinct line in a shared ``node``."""
    which, place = _bits("node")
    bitmaps = shared.groupBy(which.alias("which")).agg(F.bitmap_construct_agg(place).alias("bits"))
    # Not explode: Spark would first filter by the size of the array, and find the words anew for each use in that filter.
    placed = with_words(docs).select("same", "check", "n", "words", F.explode_outer("nodes").alias("node")).withColumn("which", which)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = placed.join(F.broadcast(bitmaps), "which").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    maybe = maybe.select("same", "check", "n", "node", F.transform("words", lambda w: F.hash(w)).alias("tokens"))
    return (maybe.join(shared, "node").groupBy("same", "check", "node", "lines")
                 .agg(F.any_value("n").alias("n"), F.any_value("tokens").alias("tokens")))


def recurring_templates(docs: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Lines (``same``, ``check``) whose template with fields recurs, and the ``first`` document that has it.

    ``lines`` has all lines, ``distinct`` each distinct one once, with its nodes and first document.
    """
    shared = (distinct.select("first", F.explode("nodes").alias("node")).groupBy("node")
                      .agg(F.count(F.lit(1)).alias("lines"), F.min("first").alias("a"), F.max("first").alias("b"))
                      .where((F.col("lines") >= FIELD_DOCUMENTS) & (F.col("a") != F.col("b"))).select("node", "lines"))
    placed = stored(lines_in_nodes(docs, stored(shared, "template-nodes")), "template-tokens")

    fixed = (placed.select("node", "lines", F.posexplode("tokens").alias("at", "token"))
                   .groupBy("node", "lines", "at", "token").agg(F.count(F.lit(1)).alias("copies"))
                   .where((F.col("copies") > 1) & (F.col("copies") >= min(FREQUENT) * F.col("lines")))
                   .groupBy("node").agg(F.collect_list(F.struct("at", "token", (F.col("copies") / F.col("lines")).alias("share"))).alias("fixed")))
    agreed = F.array_sort(F.filter("fixed", lambda f: F.get("tokens", f["at"]) == f["token"]))
    by_share = [F.transform(F.filter("agreed", lambda f: f["share"] >= share), lambda f: F.struct(f["at"], f["token"])) for share in FREQUENT]
    masked = (placed.join(fixed, "node").withColumn("agreed", agreed)
                    .withColumn("agreed", F.explode(F.array_distinct(F.array(*by_share))))
                    .where(F.size("agreed") >= ALIKE * F.col("n"))
                    .select("same", "check", "n", "tokens", "agreed.at", F.xxhash64("node", "agreed").alias("template"),
                            F.hash("node", "agreed").alias("template_check")))
    masked = stored(masked, "template-masks")
    template = ["template", "template_check"]

    # Only lines with a field can lack one that takes several values; equal lines are dropped elsewhere.
    values = (masked.select(*template, F.posexplode("tokens").alias("place", "token"), "at")
                    .where(~F.array_contains("at", F.col("place"))).groupBy(*template, "place", "token").count()
                    .groupBy(*template, "place").agg(F.count(F.lit(1)).alias("values"))
                    .groupBy(*template).agg(F.min("values").alias("values")).where(F.col("values") >= FIELD_VALUES).drop("values"))
    of_line = masked.select("same", "check", "n", *template).join(values, template)
    held = lines.select("doc_id", "same", "check").join(of_line, ["same", "check"]).select(*template, "n", "doc_id").distinct()
    least = F.when(F.col("n") < SHORT, FIELD_DOCUMENTS_SHORT).otherwise(FIELD_DOCUMENTS)
    recurring = (held.groupBy(*template, "n").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
                     .where(F.col("documents") >= least).select(*template, "first"))
    return of_line.join(recurring, template).groupBy("same", "check").agg(F.min("first").alias("first"))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``_id``, ``_hash`` and ``_lines``: for each text with recurring lines, the numbers of those to drop."""
    lines = stored(with_words(docs).drop("words"), "template-lines")
    tiny = F.when(F.col("n") < MIN_TOKENS, max(min_documents, MIN_DOCUMENTS_TINY)).otherwise(min_documents)
    distinct = stored(lines.select("doc_id", "same", "check", "n", "nodes").dropDuplicates(["doc_id", "same", "check"])
                           .groupBy("same", "check").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"),
                                                         F.any_value("n").alias("n"), F.any_value("nodes").alias("nodes")), "template-distinct")
    equal = distinct.where(F.col("documents") >= tiny).select("same", "check", "first")
    recurring = (equal.unionByName(recurring_templates(docs, lines, distinct))
                      .groupBy("same", "check").agg(F.min("first").alias("first")))
    return (lines.select("doc_id", "hash", "line", "same", "check").join(recurring, ["same", "check"])
                 .where(~F.col("doc_id").eqNullSafe(F.col("first")))
                 .groupBy(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash")).agg(F.collect_set("line").alias("_lines")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, dropped: str | None = None) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; every row stays.

    A line goes if ``min_documents`` documents have it word for word (more if it is very short),
    or enough have its template with fields, and this document is not the first of them. Rows with one
    ``doc_id`` are one document, and so are those with none, which are never the first.
    ``n_chars``, if there is such a column, is set anew. NULL and empty texts and blank lines stay as
    they are. Repeated rows are treated alike. With ``dropped``, a column of that name counts the
    lines taken out.
    """
    found = recurring_lines(docs, min_documents)
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left)
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    added = [F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias(dropped)] if dropped else []
    return out.select(*[c for c in docs.columns if c != dropped], *added)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines, and how many of them it had."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped="n_dropped_lines")
