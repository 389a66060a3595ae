"""Price periods, changes, stale series and other sources' medians against plain loops on made-up quotes."""

import datetime as dt
import math
import random
import statistics
from itertools import groupby

import pytest

from starwash.operators import prices

DAY0 = dt.datetime(2024, 3, 1)
FACTS = ("id long, source_id long, type_id long, location_id long, time_id long, "
         "buy_price double, sell_price double, recorded_at timestamp_ntz")


def _quotes(n, seed=3):
    """Two thirds of the rows belong to one series; times and prices often repeat, keys may be NULL."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rng.random() < 0.66
        series = (1, 1, 1) if hot else (rng.randint(1, 4), rng.choice([None, 1, 2]), rng.randint(1, 2))
        price = float(rng.choice([0, 60, 61, 70]))
        rows.append((i, *series, rng.choice([None, 1, 2]), price, price + rng.choice([0, 2]),
                     DAY0 + dt.timedelta(hours=rng.randint(0, n // 2))))
    return rows


def _key(values):
    return tuple((v is not None, v) for v in values)


def test_periods_match_a_loop(spark):
    rows = _quotes(900)
    newest = {}
    for r in rows:
        at = (r[1:4], r[7])
        newest[at] = max(newest.get(at, r), r, key=lambda x: x[0])
    want = []
    ordered = sorted(newest.values(), key=lambda r: (_key(r[1:4]), r[7]))
    for series, own in groupby(ordered, key=lambda r: r[1:4]):
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[5:7])]
        for run, after in zip(runs, runs[1:] + [None]):
            want.append((*series, run[0][7], after[0][7] if after else None, *run[0][5:7], len(run)))
    got = [tuple(r) for r in prices.price_periods(spark.createDataFrame(rows, FACTS)).collect()]
    assert sorted(got, key=lambda r: _key(r[:4])) == want
    assert any(r[4] is None for r in got) and max(r[7] for r in got) > 1


def test_changes_match_a_loop(spark):
    rows = [(*r[:5], *(random.Random(r[0]).choice([p, p, p, None, math.nan]) for p in r[5:7]),
             None if r[0] % 9 == 0 else r[7]) for r in _quotes(600)]
    want = {}
    versions = sorted(rows, key=lambda r: (_key(r[1:5]), _key([r[7]]), r[0]))
    for old, new in zip(versions, versions[1:]):
        if old[1:5] != new[1:5]:
            continue
        changes = [None if a is None or b is None or math.isnan(a) or math.isnan(b) or a == 0 else 100 * (b - a) / abs(a)
                   for a, b in zip(old[5:7], new[5:7])]
        if any(c is not None and abs(c) > 5 for c in changes):
            want[new[0]] = (old[0], *changes)
    got = prices.price_changes(spark.createDataFrame(rows, FACTS)).collect()
    assert {r.id: (r.previous_id, r.buy_change_pct, r.sell_change_pct) for r in got} == want
    assert len(want) > 50


def test_a_change_of_exactly_the_limit_is_no_alert(spark):
    rows = [(i, 1, 1, 1, 1, p, 100.0, DAY0 + dt.timedelta(hours=i)) for i, p in enumerate([100.0, 105.0, 99.0])]
    assert [r.id for r in prices.price_changes(spark.createDataFrame(rows, FACTS), 5).collect()] == [2]


@pytest.mark.parametrize("n_sources", [1, 2, 3, 4, 7, 8])
def test_median_leaves_out_the_own_source(spark, n_sources):
    rng = random.Random(n_sources)
    sells = {s: float(rng.choice([0, 50, 60, 60, 71])) for s in range(n_sources)}
    rows = [(2 * s + k, s, 1, k, 1, 1.0, v + 2 * k - 1, DAY0) for s, v in sells.items() for k in (0, 1)]
    got = prices.against_other_sources(spark.createDataFrame(rows, FACTS)).collect()
    assert len(got) == (n_sources if n_sources > 1 else 0)
    for r in got:
        others = statistics.median(v for s, v in sells.items() if s != r.source_id)
        assert (r.avg_sell, r.others_sell) == (sells[r.source_id], others)
        assert r.ratio == (sells[r.source_id] / others if others else None)


def test_a_series_is_stale_only_past_the_limit(spark):
    ages = {1: 0, 2: 7 * 24, 3: 7 * 24 + 1, 4: 9 * 24 - 1}
    rows = [(t, 1, t, 1, 1, 1.0, 1.0, DAY0 - dt.timedelta(hours=h)) for t, h in ages.items()]
    df = spark.createDataFrame(rows, FACTS)
    assert {r.type_id: r.days_old for r in prices.stale_series(df).collect()} == {3: 7, 4: 8}
    later = prices.stale_series(df, as_of=DAY0 + dt.timedelta(days=8))
    assert {r.type_id: r.days_old for r in later.collect()} == {1: 8, 2: 15, 3: 15, 4: 16}


def test_daily_series_has_every_day(spark):
    quotes = [r for r in _quotes(300, seed=5) if r[7].day % 3]  # leaves days without quotes
    days = {}
    for r in quotes:
        days.setdefault(r[2], {}).setdefault(r[7].date(), []).append(r[5:7])
    want = {}
    for type_id, found in days.items():
        day, sells = min(found), []
        while day <= max(found):
            here = found.get(day, [])
            if here:
                buy, sell = (statistics.fmean(x[i] for x in here) for i in (0, 1))
            sells.append(sell)
            want[type_id, day] = (len(here), buy, sell, statistics.fmean(sells[-4:]))
            day += dt.timedelta(days=1)
    got = {(r.type_id, r.day): tuple(r)[2:] for r in prices.daily_series(spark.createDataFrame(quotes, FACTS), 4).collect()}
    assert set(got) == set(want) and any(v[0] == 0 for v in want.values())
    for key in want:
        assert got[key] == pytest.approx(want[key])
    assert prices.daily_series(spark.createDataFrame([], FACTS)).count() == 0


def test_prices_are_rescaled_to_their_day(spark):
    at = DAY0
    rows = [(1, 60e6, 61e6, at), (2, 61000.0, 62e6, at), (3, 6.2e9, None, at), (4, 0.0, -5.0, at), (5, math.nan, math.inf, at),
            (6, 60e6, 60e6, at), (7, 61000.0, 61000.0, None), (8, 61000.0, 62000.0, at + dt.timedelta(days=1))]
    facts = spark.createDataFrame(rows, "id long, buy_price double, sell_price double, recorded_at timestamp_ntz")
    got = {r.id: r for r in prices.rescaled_prices(facts).collect()}
    assert {i: (r.buy_shift, r.sell_shift) for i, r in got.items()} == {
        1: (0, 0), 2: (3, 0), 3: (-2, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (0, 0), 8: (0, 0)}
    assert got[2].buy_price == pytest.approx(61e6) and got[3].buy_price == pytest.approx(62e6) and got[3].sell_price is None
    assert (got[4].buy_price, got[4].sell_price, got[5].sell_price) == (0.0, -5.0, math.inf) and math.isnan(got[5].buy_price)
