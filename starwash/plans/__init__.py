"""End-to-end jobs over a folder of star-schema tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
write state keep it in a fresh run folder under the session's work root (see
:mod:`starwash.session`), so runs never overwrite each other or their inputs.
"""
