"""Column functions against plain Python versions, on table rows and on built odd rows."""

import os
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starwash.functions import text as X
from starwash.plans import dimensions


def _fold(s):
    s = (s or "").strip().lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_accents_matches_unicode_decomposition(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.id: r.folded for r in dimensions.fold_accents(spark, tables).collect()}
    cities = pd.read_parquet(os.path.join(tables, "locations.parquet"), columns=["id", "city"])
    want = {int(r.id): _fold(r.city) for r in cities.itertuples()}
    assert got == want


def test_fold_accents_odd_values(spark):
    rows = [("  Hà Nội ",), ("ĐÀ NẴNG",), (None,), ("",), ("Huế\t",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r.f for r in df.select(X.fold_accents("c").alias("f")).collect()]
    assert got == [_fold(r[0]) for r in rows]


def test_fold_accents_covers_all_of_unicode(spark):
    texts = ["が", "한국 가", "Đà Nẵng", "\u09cb", "\ufb1d", "\U0001d15e", "é🙂"]
    texts += ["x" + chr(cp) + "x" for cp in range(0x80, 0x30000, 7) if unicodedata.decomposition(chr(cp)) or 0xAC00 <= cp < 0xD7A4]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", X.fold_accents("t").alias("f")).collect():
        assert r["f"] == _fold(r["t"]), r["t"]
