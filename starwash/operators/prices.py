"""What quotes say over time and between sources: price periods, jumps, stale series and odd sources."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwash.operators.quantiles import exact_quantiles
from starwash.operators.running import neighbours
from starwash.schemas import GRAIN

SERIES = ("source_id", "type_id", "location_id")
PRICES = ("buy_price", "sell_price")


def _equal(columns: Sequence[str], other: str) -> Column:
    """Whether ``columns`` equal those of the neighbour ``other``; NULL equals NULL, and no neighbour equals nothing."""
    same = (F.col(c).eqNullSafe(F.col(f"{other}.{c}")) for c in columns)
    return reduce(lambda a, b: a & b, same, F.col(other).isNotNull())


def price_periods(quotes: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Periods in which a series' prices held: ``series``, valid_from, valid_to, both prices and ``n_quotes``.

    A period ends where the next one of its series starts; the last is open (NULL). Of quotes of
    one series and time only the largest ``id`` counts. ``quotes`` need a time. A price that comes
    back after another one starts a new period.
    """
    order = [*series, "recorded_at"]
    single = (quotes.groupBy(*order).agg(F.max_by(F.struct(*PRICES), "id").alias("_prices"))
                    .select(*order, "_prices.*"))
    ordered = neighbours(single, order, [*series, *PRICES])
    starts = ordered.where(~_equal([*series, *PRICES], "previous")).drop("previous", "following")
    ends = starts.withColumnRenamed("position", "at")
    after = neighbours(ends, order, [*series, "recorded_at", "at"])
    # The quotes of a period are those up to the next start, which for the last period is the end of the table.
    total = F.broadcast(ordered.agg(F.count(F.lit(1)).alias("_total")))
    return after.crossJoin(total).select(
        *series, F.col("recorded_at").alias("valid_from"),
        F.when(_equal(series, "following"), F.col("following.recorded_at")).alias("valid_to"),
        *PRICES, (F.coalesce("following.at", "_total") - F.col("at")).alias("n_quotes"))


def price_changes(facts: DataFrame, percent: float = 5.0) -> DataFrame:
    """Versions whose buy or sell price moved by more than ``percent`` from the version just before.

    Versions are the rows of one grain by ``recorded_at`` (NULL first) and ``id``. A price that is
    NULL, NaN or follows 0 has a NULL change and raises no alert.
    """
    rows = facts.select("id", *GRAIN, "recorded_at", *PRICES)
    ordered = neighbours(rows, [*GRAIN, "recorded_at", "id"], [*GRAIN, "id", *PRICES])
    compared = ordered.where(_equal(GRAIN, "previous"))

    def known(c):
        old, new = F.col(f"previous.{c}"), F.col(c)
        return ~F.isnan(old) & ~F.isnan(new) & (old != 0)

    def moved(c):
        old = F.col(f"previous.{c}")
        return known(c) & (100 * F.abs(F.col(c) - old) > percent * F.abs(old))

    def change(c):
        old = F.col(f"previous.{c}")
        return F.when(known(c), 100 * (F.col(c) - old) / F.abs(old))

    alert = F.coalesce(moved("buy_price"), F.lit(False)) | F.coalesce(moved("sell_price"), F.lit(False))
    return compared.where(alert).select(
        "id", F.col("previous.id").alias("previous_id"),
        F.col("previous.buy_price").alias("previous_buy"), "buy_price", change("buy_price").alias("buy_change_pct"),
        F.col("previous.sell_price").alias("previous_sell"), "sell_price", change("sell_price").alias("sell_change_pct"))


def against_other_sources(quotes: DataFrame) -> DataFrame:
    """A source's average sell price of a type on a day beside the median of the other sources' averages.

    The median leaves out the row's own source. It takes no more than the three values in the middle
    of a type's day: leaving out a source below them moves the middle up by one. Averages come first,
    so a type and day has one row for each source when they are ranked.
    """
    day = ["type_id", "day"]
    averages = (quotes.groupBy("source_id", "type_id", F.to_date("recorded_at").alias("day"))
                      .agg(F.avg("sell_price").alias("avg_sell")))
    whole = Window.partitionBy(*day).orderBy("avg_sell", "source_id")
    everyone = Window.partitionBy(*day)
    ranked = (averages.withColumn("_at", F.row_number().over(whole) - 1)
                      .withColumn("_n", F.count(F.lit(1)).over(everyone)))
    # Ranks of the two middle values among the n - 1 others (the same rank twice if n - 1 is odd).
    low, high = F.expr("(_n - 2) div 2"), F.expr("(_n - 1) div 2")

    def value_at(rank):
        return F.max(F.when(F.col("_at") == rank, F.col("avg_sell"))).over(everyone)

    middle = ranked.where(F.col("_n") > 1).select(
        "*", value_at(low).alias("_v0"), value_at(low + 1).alias("_v1"),
        value_at(high).alias("_w0"), value_at(high + 1).alias("_w1"))
    others = (F.when(F.col("_at") <= low, F.col("_v1")).otherwise(F.col("_v0"))
              + F.when(F.col("_at") <= high, F.col("_w1")).otherwise(F.col("_w0"))) / 2
    return (middle.withColumn("others_sell", others)
                  .select("source_id", *day, "avg_sell", "others_sell",
                          F.when(F.col("others_sell") != 0, F.col("avg_sell") / F.col("others_sell")).alias("ratio")))


def daily_spread(quotes: DataFrame) -> DataFrame:
    """Quotes and mean sell-minus-buy spread per type, location and day."""
    return (quotes.groupBy("type_id", "location_id", F.to_date("recorded_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n_quotes"),
                       F.avg(F.col("sell_price") - F.col("buy_price")).alias("avg_spread")))


def stale_series(quotes: DataFrame, max_days: int = 7, as_of: dt.datetime | None = None) -> DataFrame:
    """Types and locations whose newest quote is more than ``max_days`` times 24 hours older than ``as_of``.

    ``as_of`` is the newest time of any quote unless given; ``days_old`` counts full 24-hour periods.
    """
    newest = quotes.groupBy("type_id", "location_id").agg(F.max("recorded_at").alias("last_quote_at"))
    now = quotes.agg((F.max("recorded_at") if as_of is None else F.lit(str(as_of)).cast("timestamp_ntz")).alias("_now"))
    age = F.expr("timestampdiff(MICROSECOND, last_quote_at, _now)")
    day = 24 * 3600 * 1_000_000
    return (newest.crossJoin(F.broadcast(now)).where(age > max_days * day)
                  .select("type_id", "location_id", "last_quote_at", F.floor(age / day).cast("long").alias("days_old")))


def rescaled_prices(facts: DataFrame) -> DataFrame:
    """Prices brought to the power of ten of their day: ``id``, and each price with the ``shift`` it took.

    A day's level is the exact median of all its prices, buy and sell together; a price moves by the
    power of ten that brings it nearest to the level on a log scale. A price that is no positive finite
    number, or has no day, stays as it is with shift 0.
    """
    rows = facts.select("id", F.to_date("recorded_at").alias("day"), *PRICES)

    def usable(c):
        return F.coalesce((c > 0) & (c < float("inf")), F.lit(False))

    prices = rows.where("day is not null").select("day", F.explode(F.array(*PRICES)).alias("price")).where(usable(F.col("price")))
    levels = exact_quantiles(prices, ["price"], [0.5], ["day"]).withColumnRenamed("price_p0", "_level")

    def shift(c):
        away = F.round(F.log10("_level") - F.log10(c)).cast("int")
        return F.when(usable(F.col(c)), F.coalesce(away, F.lit(0))).otherwise(0)

    def moved(c):
        return F.when(shift(c) == 0, F.col(c)).otherwise(F.col(c) * F.pow(F.lit(10.0), shift(c)))

    return rows.join(levels, "day", "left").select(
        "id", moved("buy_price").alias("buy_price"), shift("buy_price").alias("buy_shift"),
        moved("sell_price").alias("sell_price"), shift("sell_price").alias("sell_shift"))


def daily_series(quotes: DataFrame, window: int = 7) -> DataFrame:
    """A row for each type and calendar day from its first quote to its last, with a moving average of the sell price.

    A day without quotes repeats the averages of the day before, with ``n_quotes`` 0. ``trend_sell`` is
    the mean over ``window`` days, or over fewer at the start. Quotes are averaged by day first, so what
    a type's window sorts is one row for each day.
    """
    known = quotes.groupBy("type_id", F.to_date("recorded_at").alias("first")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("buy_price").alias("avg_buy"), F.avg("sell_price").alias("avg_sell"))
    of_type = Window.partitionBy("type_id")
    until = F.coalesce(F.date_sub(F.lead("first").over(of_type.orderBy("first")), 1), F.col("first"))
    days = known.withColumn("until", until).withColumn("day", F.explode(F.sequence("first", "until")))
    trend = F.avg("avg_sell").over(of_type.orderBy("day").rowsBetween(1 - window, 0))
    return days.select("type_id", "day", F.when(F.col("day") == F.col("first"), F.col("n")).otherwise(0).alias("n_quotes"),
                       "avg_buy", "avg_sell", trend.alias("trend_sell"))
