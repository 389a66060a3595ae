"""Price-watching jobs over the fact table: history, jumps, margins, stale feeds and odd sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.operators import facts as ops, prices
from starwash.plans.common import Tables
from starwash.plans.facts import KEPT_QUOTES_SQL, LATEST_ROWS_SQL, clean_quotes


def _current_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = Tables(spark, tables_dir).price_facts.select(
        "id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "recorded_at")
    return ops.drop_incomplete(ops.dedup_latest(facts))


CURRENT_QUOTES_SQL = f"""
latest AS ({LATEST_ROWS_SQL}),
quotes AS (
  SELECT * FROM latest
  WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
    AND NOT isnan(buy_price) AND NOT isnan(sell_price))
"""


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each source's buy and sell price for a product and place held."""
    return prices.price_periods(_current_quotes(spark, tables_dir))


PRICE_HISTORY_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
single AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY source_id, type_id, location_id, recorded_at ORDER BY id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER s = 1 OR buy_price <> lag(buy_price) OVER s OR sell_price <> lag(sell_price) OVER s
                 THEN 1 ELSE 0 END AS starts
  FROM single WINDOW s AS (PARTITION BY source_id, type_id, location_id ORDER BY recorded_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY source_id, type_id, location_id ORDER BY recorded_at) AS period FROM marked),
periods AS (
  SELECT source_id, type_id, location_id, min(recorded_at) AS valid_from, min(buy_price) AS buy_price,
         min(sell_price) AS sell_price, count(*) AS n_quotes
  FROM numbered GROUP BY source_id, type_id, location_id, period)
SELECT source_id, type_id, location_id, valid_from,
       lead(valid_from) OVER (PARTITION BY source_id, type_id, location_id ORDER BY valid_from) AS valid_to,
       buy_price, sell_price, n_quotes
FROM periods
"""


def price_change_alerts(spark: SparkSession, tables_dir: str, percent: float = 5.0) -> DataFrame:
    """Quotes whose buy or sell price moved more than ``percent`` from the previous version of the same quote."""
    return prices.price_changes(Tables(spark, tables_dir).price_facts, percent)


PRICE_CHANGE_ALERTS_SQL = """
WITH v AS (
  SELECT id, buy_price, sell_price, lag(id) OVER g AS previous_id,
         lag(buy_price) OVER g AS previous_buy, lag(sell_price) OVER g AS previous_sell
  FROM price_facts
  WINDOW g AS (PARTITION BY source_id, type_id, location_id, time_id ORDER BY recorded_at NULLS FIRST, id)),
c AS (
  SELECT *,
         CASE WHEN previous_buy <> 0 AND NOT isnan(previous_buy) AND NOT isnan(buy_price)
              THEN 100 * (buy_price - previous_buy) / abs(previous_buy) END AS buy_change_pct,
         CASE WHEN previous_sell <> 0 AND NOT isnan(previous_sell) AND NOT isnan(sell_price)
              THEN 100 * (sell_price - previous_sell) / abs(previous_sell) END AS sell_change_pct
  FROM v WHERE previous_id IS NOT NULL)
SELECT id, previous_id, previous_buy, buy_price, buy_change_pct, previous_sell, sell_price, sell_change_pct FROM c
WHERE (buy_change_pct IS NOT NULL AND 100 * abs(buy_price - previous_buy) > 5 * abs(previous_buy))
   OR (sell_change_pct IS NOT NULL AND 100 * abs(sell_price - previous_sell) > 5 * abs(previous_sell))
"""


def source_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's daily sell price per product against the other sources', to find one that misprices."""
    return prices.against_other_sources(_current_quotes(spark, tables_dir))


SOURCE_PRICE_CHECK_SQL = f"""
WITH {CURRENT_QUOTES_SQL},
a AS (
  SELECT source_id, type_id, CAST(recorded_at AS DATE) AS day, avg(sell_price) AS avg_sell
  FROM quotes GROUP BY ALL),
m AS (
  SELECT a.source_id, a.type_id, a.day, a.avg_sell, median(o.avg_sell) AS others_sell
  FROM a JOIN a o ON a.type_id = o.type_id AND a.day = o.day AND a.source_id <> o.source_id GROUP BY ALL)
SELECT *, CASE WHEN others_sell <> 0 THEN avg_sell / others_sell END AS ratio FROM m
"""


def price_spread_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean sell-minus-buy spread per product and place over clean, current quotes, to watch dealer margins."""
    facts = Tables(spark, tables_dir).price_facts.select(
        "id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "recorded_at")
    return prices.daily_spread(clean_quotes(facts))


PRICE_SPREAD_DAILY_SQL = f"""
WITH {KEPT_QUOTES_SQL}
SELECT type_id, location_id, CAST(recorded_at AS DATE) AS day, count(*) AS n_quotes,
       avg(sell_price - buy_price) AS avg_spread
FROM kept GROUP BY type_id, location_id, CAST(recorded_at AS DATE)
"""


def stale_quotes(spark: SparkSession, tables_dir: str, max_days: int = 7,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Products and places without a valid quote for more than ``max_days``, to find feeds that stopped."""
    t = Tables(spark, tables_dir)
    valid = t.price_facts.where((F.col("is_deleted") == 0) & ops.complete_condition())
    stale = prices.stale_series(valid, max_days, as_of)
    return (stale.join(t.gold_types.select(F.col("id").alias("type_id"), "type_name"), "type_id", "left")
                 .join(t.locations.select(F.col("id").alias("location_id"), "city"), "location_id", "left")
                 .select("type_id", "location_id", "type_name", "city", "last_quote_at", "days_old"))


STALE_QUOTES_SQL = """
WITH valid AS (
  SELECT * FROM price_facts
  WHERE is_deleted = 0 AND buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL
    AND NOT isnan(buy_price) AND NOT isnan(sell_price)),
newest AS (SELECT type_id, location_id, max(recorded_at) AS last_quote_at FROM valid GROUP BY ALL),
aged AS (SELECT *, epoch_us((SELECT max(recorded_at) FROM valid)) - epoch_us(last_quote_at) AS age FROM newest)
SELECT a.type_id, a.location_id, g.type_name, l.city, a.last_quote_at, a.age // 86400000000 AS days_old
FROM aged a LEFT JOIN gold_types g ON a.type_id = g.id LEFT JOIN locations l ON a.location_id = l.id
WHERE a.age > 7 * 86400000000
"""


def repair_scaled_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices off by a power of ten, such as thousands read as units, corrected instead of lost as outliers."""
    return prices.rescaled_prices(Tables(spark, tables_dir).price_facts)


REPAIR_SCALED_PRICES_SQL = """
WITH p AS (
  SELECT CAST(recorded_at AS DATE) AS day, unnest([buy_price, sell_price]) AS price FROM price_facts WHERE recorded_at IS NOT NULL),
levels AS (SELECT day, log10(median(price)) AS level FROM p WHERE price > 0 AND isfinite(price) GROUP BY day),
shifts AS (
  SELECT f.*, CASE WHEN buy_price > 0 AND isfinite(buy_price) THEN coalesce(CAST(round(level - log10(buy_price)) AS INT), 0) ELSE 0 END AS buy_shift,
         CASE WHEN sell_price > 0 AND isfinite(sell_price) THEN coalesce(CAST(round(level - log10(sell_price)) AS INT), 0) ELSE 0 END AS sell_shift
  FROM price_facts f LEFT JOIN levels ON CAST(f.recorded_at AS DATE) = day)
SELECT id, CASE WHEN buy_shift = 0 THEN buy_price ELSE buy_price * pow(10, buy_shift) END AS buy_price, buy_shift,
       CASE WHEN sell_shift = 0 THEN sell_price ELSE sell_price * pow(10, sell_shift) END AS sell_price, sell_shift
FROM shifts
"""


def daily_price_series(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    """A price series without gaps for every product, one value per calendar day with its moving average."""
    facts = Tables(spark, tables_dir).price_facts.select(
        "id", "source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price", "recorded_at")
    return prices.daily_series(clean_quotes(facts), window)
