"""From raw documents to token ids: a corpus pipeline in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return
the columns of ``documents``. :func:`run` writes each stage's result to shared storage before
the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwash.llm.mixing import mix_sources
from starwash.llm.near_duplicates import keep_one_of_each_group
from starwash.llm.quality import keep_good_documents
from starwash.llm.storage import stored
from starwash.llm.subwords import encode_documents
from starwash.llm.templates import drop_recurring_lines


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that recur across documents go; the documents stay."""
    return drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are brought to their target weights; a document may come up to three times."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts become token ids with an end id; ``text`` is what the ids decode to."""
    return encode_documents(docs, decoded="text")


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
