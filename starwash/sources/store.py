"""A small versioned table store on plain Parquet: stage, validate, publish.

Plain Parquet has no ``MERGE`` or atomic overwrite, so a table here is a folder
of immutable versions plus an append-only manifest::

    <root>/<table>/v=<version>/part-*.parquet
    <root>/<table>/_manifest/part-*.json      one row per published version

A new version is written to its own folder, read back and checked (row count,
columns and types), and only then recorded in the manifest. Readers resolve
the newest manifest entry, so they never see a partial or empty table, and a
failed write leaves the previous version in place. No path that a plan still
reads is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])


@dataclass
class PublishResult:
    published: bool
    reason: str
    version: str | None = None
    rows: int | None = None


class PublishError(RuntimeError):
    """A staged table failed validation; the previous version stays current."""


def _schema_key(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class TableStore:
    """Versioned tables under ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def current(self, name: str) -> dict | None:
        """The newest manifest entry of ``name`` (one row read back), or None."""
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_dir(name))
            row = manifest.orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return row[0].asDict() if row else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame | None:
        entry = self.current(name)
        if entry is None:
            return None
        return self.spark.read.parquet(entry["path"])

    def publish(self, name: str, df: DataFrame, allow_empty: bool = False,
                expect_schema: T.StructType | None = None, expected_rows: int | None = None,
                note: str = "") -> PublishResult:
        """Stage ``df`` as a new version and publish it once it validates.

        A schema different from ``expect_schema`` (default: the current
        version's) is refused before anything is written; empty input is skipped
        unless ``allow_empty``; with ``expected_rows`` the staged count must match
        or :class:`PublishError` is raised. The current version is never touched.
        """
        target = expect_schema
        if target is None:
            cur = self.current(name)
            if cur is not None:
                target = self.spark.read.parquet(cur["path"]).schema
        if target is not None and _schema_key(df.schema) != _schema_key(target):
            return PublishResult(
                False, f"column mismatch: {_schema_key(df.schema)} vs {_schema_key(target)}")
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("errorifexists").parquet(path)
        staged = self.spark.read.parquet(path)
        rows = staged.count()
        if expected_rows is not None and rows != expected_rows:
            raise PublishError(f"staged {rows} rows for {name}, expected {expected_rows}")
        if rows == 0 and not allow_empty:
            return PublishResult(False, "empty input: nothing published", version, 0)
        if _schema_key(staged.schema) != _schema_key(df.schema):
            raise PublishError(f"staged schema differs for {name}")
        self._record(name, version, path, rows, note)
        return PublishResult(True, "published", version, rows)

    def _record(self, name: str, version: str, path: str, rows: int, note: str) -> None:
        entry = self.spark.createDataFrame(
            [(version, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
            MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._manifest_dir(name))

    def history(self, name: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_dir(name))
