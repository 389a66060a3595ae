"""Numbering, time literals and cursors hold across partitions, time zones and runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwash.operators.keys import dense_rank_index
from starwash.plans import dimensions, facts
from starwash.sources.store import TableStore


def test_numbering_keeps_every_row_once(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("a"), F.col("id").cast("string").alias("b"))
    got = dense_rank_index(rows.repartition(11), "a", "n").agg(
        F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("b")).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000, 200_000)


@pytest.mark.parametrize("zone", ["Asia/Ho_Chi_Minh", "America/Los_Angeles"])
def test_scans_do_not_depend_on_the_time_zone(spark, sf_small, zone):
    def counts():
        return [f(spark, sf_small).count() for f in (facts.lookback_scan, facts.since_scan)]

    usual = counts()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert counts() == usual
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_conformed_table_reports_other_columns(spark, sf_small, tmp_path):
    dimensions.conform_schema(spark, sf_small, str(tmp_path))
    report = TableStore(spark, str(tmp_path)).read("schema_report").collect()
    assert sorted(map(tuple, report)) == [("run_ts", "extra"), ("tag", "extra")]
