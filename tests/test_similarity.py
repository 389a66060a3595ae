"""Similarity jobs checked against all-pairs brute force on the small and odd tables."""

import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from starwash.plans import similarity as sim
from starwash.sources.store import TableStore

FOLDERS = ["sf0.001", "odd"]
COSINE = 0.75
TOKEN_SET = 90


def _types(folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "gold_types.parquet")
    df = pd.read_parquet(path, columns=["id", "type_name"])
    return {int(r.id): r.type_name for r in df.itertuples()}


def _tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _brute_cosine(types):
    docs = {i: (n or "").lower() for i, n in types.items()}
    vec = brute.tfidf(docs)
    ids = sorted(i for i in vec if vec[i])
    out = {}
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            c = brute.cosine(vec[a], vec[b])
            if c >= COSINE:
                out[(a, b)] = c
    return out


def _brute_token_set(types):
    ids = sorted(i for i, n in types.items() if n is not None and brute.tokens(n))
    out = {}
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            s = brute.token_set_score(types[a], types[b])
            if s >= TOKEN_SET:
                out[(a, b)] = s
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cosine_pairs(spark, folder):
    types = _types(folder)
    want = _brute_cosine(types)
    got = {(r.id_a, r.id_b): r.cosine for r in sim.cosine_pairs(spark, _tables(folder)).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_set_pairs(spark, folder):
    types = _types(folder)
    want = _brute_token_set(types)
    got = {(r.id_a, r.id_b): r.score for r in sim.token_set_pairs(spark, _tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_leader_groups(spark, folder):
    types = _types(folder)
    cos = _brute_cosine(types)
    tok = _brute_token_set(types)
    names = {i: (n or "").lower() for i, n in types.items()}
    blank = {i for i, n in names.items() if not " ".join(n.split())}
    # one node per distinct non-blank name, ordered by its smallest id
    first = {}
    for i in sorted(names):
        if i not in blank:
            first.setdefault(names[i], i)
    order = sorted(first, key=first.get)
    linked_ids = set(cos) | set(tok)
    by_name = {}
    for i in names:
        if i not in blank:
            by_name.setdefault(names[i], []).append(i)

    def linked(x, y):
        return any((min(a, b), max(a, b)) in linked_ids for a in by_name[x] for b in by_name[y])

    lead = brute.greedy_groups(order, linked)
    want = {i: (i if i in blank else first[lead[names[i]]]) for i in names}
    got = {r.id: r.leader_id for r in sim.leader_groups(spark, _tables(folder)).collect()}
    assert got == want


def test_enrich_types(spark, tmp_path):
    tables = _tables("sf0.001")
    rows = spark.read.parquet(f"{tables}/gold_types.parquet").collect()
    leader = {r.id: r.leader_id for r in sim.leader_groups(spark, tables).collect()}
    unknown = {"purity": ["", "unknown", "nan", "none"], "category": ["", "unknown", "nan", "none", "other"]}
    default = {"purity": "99.99%", "category": "Gold bar"}
    known, filled = defaultdict(Counter), Counter()
    for r in rows:
        for c in unknown:
            if r[c] is None or r[c].strip().lower() in unknown[c]:
                filled[c] += 1
            else:
                known[c, leader[r.id]][r[c]] += 1

    def value(r, c):
        if r[c] is not None and r[c].strip().lower() not in unknown[c]:
            return r[c]
        counts = known[c, leader[r.id]]
        return min(counts, key=lambda v: (-counts[v], v)) if counts else default[c]

    want = Counter((r.id, r.type_name, value(r, "purity"), value(r, "category"), r.brand) for r in rows)
    assert Counter(map(tuple, sim.enrich_types(spark, tables, str(tmp_path)).collect())) == want
    report = TableStore(spark, str(tmp_path)).read("fill_report").collect()
    assert {r["column_name"]: r["n_filled"] for r in report} == {c: filled[c] for c in unknown}


@pytest.fixture
def made_up_types(spark, tmp_path):
    """Made-up product names, some longer than 64 characters, some equal and one blank."""
    pick = random.Random(7)
    words = ["vàng", "nhẫn", "trơn", "kim", "an", "9999", "24k", "1", "chỉ", "lắc", "tay", "miếng", "minh", "bảo"]
    types = {i: " ".join(pick.choices(words, k=pick.choice([3, 4, 5, 20]))) for i in range(1, 80)}
    types |= {90: " ", 91: types[3], 92: types[3].upper(), 93: types[4] + " tay"}
    rows = [(i, n, None, None, None) for i, n in types.items()]
    kind = "id long, type_name string, purity string, category string, brand string"
    spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / "gold_types.parquet"))
    return types, str(tmp_path)


def test_grouping_writes_names_but_not_what_they_are_compared_by(spark, made_up_types, monkeypatch):
    frame, written = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: written.append(set(df.columns)) or checkpoint(df, *args))
    assert sim.leader_groups(spark, made_up_types[1]).count() == len(made_up_types[0])
    assert written and set.union(*written) == {"key", "ord", "leader"}
