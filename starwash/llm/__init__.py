"""Operators that turn raw text tables into language-model training data.

Each module holds one operator with a general interface and, beside it, the job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table. Documents are rows
``(doc_id, text, lang, source, n_chars)``; other columns pass through or are ignored, as
each docstring says.
"""
