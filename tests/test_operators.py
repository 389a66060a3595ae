"""Operators on small rows built here, including odd ones (NULLs, ties, lone values)."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from starwash.operators import quantiles as Q
from starwash.operators import keys
from starwash.operators.keys import compact_mapping
from starwash.plans.state import guarded_replace
from starwash.sources.store import TableStore


def _np_quantile(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return float(np.quantile(np.array(vals), p, method="linear"))


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = [1, 2, 5, 40, 300, 0][g]
        for _ in range(size):
            v = rng.choice([None, rng.randint(0, 9) * 1.0, rng.uniform(-50, 50)])
            w = rng.choice([None, float(rng.randint(0, 3))])
            rows.append((g, v, w))
    rows.append((5, None, None))  # a group with only missing values
    df = spark.createDataFrame(rows, "g int, a double, b double")
    got = {r.g: r for r in Q.exact_quantiles(df, ["a", "b"], group_cols=["g"]).collect()}
    for g in range(6):
        for col in ["a", "b"]:
            vals = [r[1] if col == "a" else r[2] for r in rows if r[0] == g]
            for i, p in enumerate(Q.QUARTILES):
                want = _np_quantile(vals, p)
                have = got[g][f"{col}_p{i}"] if g in got else None
                if want is None:
                    assert have is None
                else:
                    assert have == pytest.approx(want, abs=1e-9)


def test_exact_quantiles_global(spark):
    vals = [float(x) for x in range(1000)] + [5.0] * 300 + [None] * 3
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = Q.exact_quantiles(df, ["x"]).collect()[0]
    assert row.x_p0 == pytest.approx(_np_quantile(vals, 0.25))
    assert row.x_p1 == pytest.approx(_np_quantile(vals, 0.75))


def test_guarded_replace_keeps_old_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="starwash-store-"))
    first = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    assert store.publish("t", first).published
    empty = spark.createDataFrame([], "id long, v string")
    assert not guarded_replace(store, "t", empty).published
    wrong = spark.createDataFrame([(1, 2)], "id long, v int")
    assert not guarded_replace(store, "t", wrong).published
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    newer = spark.createDataFrame([(3, "z")], "id long, v string")
    assert guarded_replace(store, "t", newer).published
    assert [r.id for r in store.read("t").collect()] == [3]


def _followed(pairs):
    """Final ids of mappings, found by walking each path."""
    to = {}
    for old, new, at in sorted(pairs, key=lambda p: (p[2], p[1])):
        to[old] = new
    out = {}
    for start in to:
        path, at = [], start
        while at in to and to[at] != at and at not in path:
            path.append(at)
            at = to[at]
        cycle = path[path.index(at):] if at in path else []
        out[start] = (min(cycle), True) if cycle else (at, False)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_compacted_mappings_equal_walked_paths(spark, seed):
    pick = random.Random(seed)
    pairs = [(pick.randrange(60), pick.randrange(80), pick.randrange(3)) for _ in range(70)]
    pairs += [(1000 + i, 1001 + i, 0) for i in range(40)] + [(2000 + i, 2000 + (i + 1) % 7, 0) for i in range(7)] + [(2010, 2003, 0), (5, 5, 9)]
    pairs += pairs[:5]
    table = spark.createDataFrame(pairs, "old_id long, new_id long, mapped_at long")
    got = compact_mapping(table)
    assert {r["old_id"]: (r["final_id"], r["in_cycle"]) for r in got.collect()} == _followed(pairs) and got.count() == len(_followed(pairs))
    assert compact_mapping(table.limit(0)).count() == 0


def test_facts_are_not_shuffled_for_a_small_mapping(spark, monkeypatch):
    facts = spark.range(100).select("id", (F.col("id") % 10).alias("type_id"))
    mapping = spark.createDataFrame([(3, 1), (4, 2)], "old_id long, new_id long").checkpoint()
    for most, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        monkeypatch.setattr(keys, "SMALL_MAPPING", most)
        moved = keys.remap_column(facts, "type_id", keys.beside_facts(mapping), resolved=True)
        assert join in moved._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.type_id for r in moved.collect()} == {i: {3: 1, 4: 2}.get(i % 10, i % 10) for i in range(100)}
