"""Similarity jobs: TF-IDF vectors, similar-name pairs, leader groups and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.functions.text import token_set_tokens
from starwash.operators import resolution as R
from starwash.operators import similarity as S
from starwash.operators.dimensions import is_missing, type_fill_rules
from starwash.operators.keys import beside_facts, remap_column
from starwash.plans.common import Tables
from starwash.session import new_run_dir
from starwash.sources.store import TableStore


def _type_docs(spark, tables_dir):
    return Tables(spark, tables_dir).gold_types.select("id", F.lower("type_name").alias("name"))


def char_ngram_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised TF-IDF weights of character 1- and 2-grams of lower-cased type names."""
    return S.tfidf_by_id(_type_docs(spark, tables_dir))


def cosine_pairs(spark: SparkSession, tables_dir: str, threshold: float = R.TYPE_COSINE) -> DataFrame:
    """Pairs of type ids whose name vectors reach the cosine threshold."""
    docs = _type_docs(spark, tables_dir)
    vectors = docs.join(S.packed_vectors(S.name_vectors(docs)), "name").withColumnRenamed("id", "key")
    return S.cosine_matches(vectors, threshold).withColumnsRenamed({"key_a": "id_a", "key_b": "id_b"})


def token_set_pairs(spark: SparkSession, tables_dir: str, threshold: int = R.TOKEN_SET_SCORE) -> DataFrame:
    """Pairs of type ids whose token-set score is at least the threshold."""
    types = Tables(spark, tables_dir).gold_types
    sets = types.select(F.col("id").alias("key"), token_set_tokens("type_name").alias("tokens")).where(F.size("tokens") > 0)
    return S.token_set_matches(sets, threshold).withColumnsRenamed({"key_a": "id_a", "key_b": "id_b"})


def synonym_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location id pairs named by a must-link or cannot-link rule."""
    t = Tables(spark, tables_dir)
    locs = t.locations.select("id", F.col("city").alias("name"))
    pairs = S.synonym_pairs(locs, t.synonym_rules)
    ia = locs.select(F.col("id").alias("ia"), F.col("name").alias("name_a"))
    ib = locs.select(F.col("id").alias("ib"), F.col("name").alias("name_b"))
    return (pairs.join(ia, "name_a").join(ib, "name_b")
                 .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "kind")
                 .groupBy("id_a", "id_b")
                 .agg(F.when(F.max((F.col("kind") == "block").cast("int")) == 1, F.lit("block"))
                       .otherwise(F.lit("force")).alias("kind")))


def leader_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy leader groups of similar type names, leaders taken in id order."""
    return R.type_leader_groups(Tables(spark, tables_dir).gold_types)


def canonicalize_locations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Map each location to the smallest id of its similarity group.

    Writes the clean locations (one row per canonical id), the mapping of
    changed ids and the facts with rewritten location ids to ``work_dir``.
    """
    t = Tables(spark, tables_dir)
    store = TableStore(spark, work_dir or new_run_dir(spark, "canonicalize_locations"))
    groups = R.location_groups(t.locations, t.synonym_rules).checkpoint()
    store.publish("locations_clean", R.canonical_rows(t.locations, groups))
    mapping = R.changed_mapping(groups)
    store.publish("location_map", mapping, allow_empty=True)
    store.publish("price_facts_remapped",
                  remap_column(t.price_facts, "location_id", beside_facts(mapping), resolved=True))
    return groups


def enrich_types(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Types with missing purity and category filled from similar type names.

    Writes how many values of each column were filled to ``fill_report`` in ``work_dir``.
    """
    types = Tables(spark, tables_dir).gold_types
    # Every missing value gets one, so those that are missing before are those filled.
    filled = types.agg(*[F.count_if(is_missing(c, words)).alias(c) for c, (words, _) in type_fill_rules().items()])
    store = TableStore(spark, work_dir or new_run_dir(spark, "enrich_types"))
    store.publish("fill_report", filled.unpivot([], filled.columns, "column_name", "n_filled"))
    return R.enrich_types(types)


def canonicalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings merged by token key and fuzzy score, canonical ones title-cased."""
    return R.category_canon(Tables(spark, tables_dir).gold_types)


def merge_types_fuzzy(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Map similar type names to their group's smallest id and rewrite fact type ids."""
    t = Tables(spark, tables_dir)
    groups = R.type_leader_groups(t.gold_types).checkpoint()
    mapping = groups.where(F.col("id") != F.col("leader_id")).select(
        F.col("id").alias("old_id"), F.col("leader_id").alias("new_id"))
    store = TableStore(spark, work_dir or new_run_dir(spark, "merge_types_fuzzy"))
    store.publish("type_map", mapping, allow_empty=True)
    store.publish("price_facts_remapped", remap_column(t.price_facts, "type_id", beside_facts(mapping), resolved=True))
    return mapping
