"""Explicit schemas of the star-schema tables and the nested quote feed."""

from pyspark.sql import types as T

FACT_COLUMNS = [
    "id", "source_id", "type_id", "location_id", "time_id", "buy_price",
    "sell_price", "unit", "recorded_at", "is_deleted", "recorded_by", "is_delete",
]

# The grain of one price quote; a grain has several versions ordered by recorded_at.
GRAIN = ["source_id", "type_id", "location_id", "time_id"]

TYPE_COLUMNS = ["id", "type_name", "purity", "category", "brand"]

PRICE_FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("sell_price", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("is_deleted", T.IntegerType()),
    T.StructField("recorded_by", T.StringType()),
    T.StructField("is_delete", T.IntegerType()),
])

GOLD_TYPES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("purity", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
])

TYPE_SNAPSHOTS = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
] + GOLD_TYPES.fields)

ID_MAP = T.StructType([
    T.StructField("old_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("mapped_at", T.TimestampNTZType()),
])

QUOTE = T.StructType([
    T.StructField("gia_mua", T.StringType()),
    T.StructField("gia_ban", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])
FEED_GOLD_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("data", T.ArrayType(QUOTE)),
])
FEED_LOCATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gold_type", T.ArrayType(FEED_GOLD_TYPE)),
])
FEED_PAYLOAD = T.StructType([T.StructField("locations", T.ArrayType(FEED_LOCATION))])
QUOTE_FEED = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("data", FEED_PAYLOAD),
])

LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])

PRICE_SOURCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("description", T.StringType()),
])

TIME_DIM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

JOB_CURSORS = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("last_run", T.TimestampNTZType()),
])

SYNONYM_RULES = T.StructType([
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
    T.StructField("kind", T.StringType()),
])

TABLES = {
    "price_facts": PRICE_FACTS,
    "gold_types": GOLD_TYPES,
    "type_snapshots": TYPE_SNAPSHOTS,
    "type_id_map": ID_MAP,
    "location_id_map": ID_MAP,
    "quote_feed": QUOTE_FEED,
    "locations": LOCATIONS,
    "price_sources": PRICE_SOURCES,
    "time_dim": TIME_DIM,
    "job_cursors": JOB_CURSORS,
    "synonym_rules": SYNONYM_RULES,
}
