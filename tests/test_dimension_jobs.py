"""Jobs that resolve and clean dimensions, against plain Python versions of their rules."""

import datetime as dt
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

import brute
from starwash.operators.keys import remap_column
from starwash.plans import dimensions, facts, similarity as sim, state
from starwash.sources.store import TableStore

FOLDERS = ["sf0.001", "odd"]


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _rows(folder, table, columns):
    df = pd.read_parquet(os.path.join(_path(folder), f"{table}.parquet"), columns=columns).astype(object)
    return list(df.where(df.notna(), None).itertuples(index=False, name=None))


def _rule_between(folder):
    """``block``, ``force`` or None for two names."""
    kinds = {}
    for a, b, kind in _rows(folder, "synonym_rules", ["a", "b", "kind"]):
        for pair in ((a, b), (b, a)):
            kinds.setdefault(pair, set()).add(kind)

    def rule(x, y):
        found = kinds.get((brute.fold(x), brute.fold(y)), set()) if x != y else set()
        return "block" if "block" in found else "force" if found else None
    return rule


@pytest.mark.parametrize("folder", FOLDERS)
def test_synonym_links(spark, folder):
    rule = _rule_between(folder)
    cities = sorted((i, c) for i, c in _rows(folder, "locations", ["id", "city"]) if c is not None)
    want = {(i, j): rule(a, b) for n, (i, a) in enumerate(cities) for j, b in cities[n + 1:] if rule(a, b)}
    assert {(r.id_a, r.id_b): r.kind for r in sim.synonym_links(spark, _path(folder)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_locations_join_their_first_similar_one(spark, folder, tmp_path):
    rule = _rule_between(folder)
    cities = {i: c.lower() for i, c in _rows(folder, "locations", ["id", "city"])}
    first = {}
    for i in sorted(cities):
        if cities[i].strip():
            first.setdefault(cities[i], i)
    weights = brute.tfidf(cities)

    def linked(x, y):
        kind = rule(x, y)
        similar = brute.cosine(weights[first[x]], weights[first[y]]) >= 0.80 or brute.token_set_score(x, y) >= 90
        return kind != "block" and (kind == "force" or similar)

    leader = brute.greedy_groups(sorted(first, key=first.get), linked)
    want = {i: first[leader[c]] if c.strip() else i for i, c in cities.items()}
    got = {r.id: r.canonical_id for r in sim.canonicalize_locations(spark, _path(folder), str(tmp_path)).collect()}
    assert got == want
    store = TableStore(spark, str(tmp_path))
    assert {r.id for r in store.read("locations_clean").collect()} == set(want.values())
    moved = {r.id: r.location_id for r in store.read("price_facts_remapped").select("id", "location_id").collect()}
    assert moved == {i: want.get(place, place) for i, place in _rows(folder, "price_facts", ["id", "location_id"])}


def _key(category):
    return " ".join(sorted(re.sub("[^A-Za-z0-9]+", " ", category or "").lower().split()))


def _titled(text):
    return re.sub("[a-z]+", lambda m: m[0].capitalize(), text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_case(spark, folder):
    want = {i: _titled(_key(c)) for i, c in _rows(folder, "gold_types", ["id", "category"])}
    assert {r.id: r.titled for r in dimensions.title_case(spark, _path(folder)).collect()} == want


def _categories(given):
    """The canonical category of each id: the shortest key of its group, in title case."""
    first = {}
    for i in sorted(given):
        if given[i] is not None:
            first.setdefault(_key(given[i]), i)
    leader = brute.greedy_groups(sorted(first, key=first.get), lambda x, y: brute.token_set_score(x, y) >= 90)
    best = {}
    for key in sorted(first, key=lambda k: (len(k), first[k])):
        best.setdefault(leader[key], key)
    return {i: (_titled(best[leader[_key(c)]]) or None) if c is not None else None for i, c in given.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_categories_take_the_shortest_spelling(spark, folder):
    want = _categories(dict(_rows(folder, "gold_types", ["id", "category"])))
    assert {r.id: r.category_clean for r in sim.canonicalize_categories(spark, _path(folder)).collect()} == want


def _percent(purity):
    number = re.search("[0-9.]+", purity.replace(",", ".").replace("%", "").replace(" ", ""))
    if number and re.fullmatch(r"\d+\.?\d*|\.\d+", number[0]) and 0 < float(number[0]) <= 100:
        return f"{float(number[0]):.2f}%"
    return None


def test_facts_follow_merged_types(spark, tmp_path):
    leaders = {r.id: r.leader_id for r in sim.leader_groups(spark, _path("sf0.001")).collect()}
    mapping = {r.old_id: r.new_id for r in sim.merge_types_fuzzy(spark, _path("sf0.001"), str(tmp_path)).collect()}
    assert mapping and mapping == {i: to for i, to in leaders.items() if i != to}
    moved = TableStore(spark, str(tmp_path)).read("price_facts_remapped").select("id", "type_id").collect()
    assert {r.id: r.type_id for r in moved} == {i: mapping.get(t, t) for i, t in _rows("sf0.001", "price_facts", ["id", "type_id"])}


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_holds_every_type(spark, folder, tmp_path):
    at = dt.datetime(2024, 5, 1, 6)
    got = state.snapshot_write(spark, _path(folder), "before", at, str(tmp_path)).collect()
    columns = ["id", "type_name", "purity", "category", "brand"]
    assert Counter(map(tuple, got)) == Counter((*r, "before", at) for r in _rows(folder, "gold_types", columns))


def test_approximate_fences(spark, folder="sf0.001"):
    """With fewer values than the sketch's accuracy a quartile is the value at its rank."""
    rows = _rows(folder, "price_facts", ["id", "buy_price", "sell_price"])
    fences = []
    for c in (1, 2):
        values = sorted(r[c] for r in rows if r[c] is not None)
        assert len(values) < 10000
        low, high = (values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.75))
        fences.append((low - 1.5 * (high - low), high + 1.5 * (high - low)))
    want = {r[0]: int(any(v is not None and not low <= v <= high for v, (low, high) in zip(r[1:], fences))) for r in rows}
    assert {r.id: r.is_deleted for r in facts.iqr_flag_approx(spark, _path(folder)).collect()} == want
