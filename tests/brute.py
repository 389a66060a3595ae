"""Small sequential models of the similarity rules, used to check the Spark joins."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter


def char_terms(name: str) -> list[str]:
    out = []
    for w in name.split():
        p = " " + w + " "
        out += [p[i] for i in range(len(p))]
        out += [p[i:i + 2] for i in range(len(p) - 1)]
    return out


def tfidf(docs: dict) -> dict:
    """docs: id -> lower-cased name. Returns id -> {term: weight}."""
    n = len(docs)
    tfs = {i: Counter(char_terms(s)) for i, s in docs.items()}
    df = Counter()
    for tf in tfs.values():
        df.update(tf.keys())
    out = {}
    for i, tf in tfs.items():
        raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[i] = {t: v / norm for t, v in raw.items()} if norm > 0 else {}
    return out


def cosine(a: dict, b: dict) -> float:
    return round(sum(w * b.get(t, 0.0) for t, w in a.items()), 9)


def tokens(s: str) -> set:
    s = "".join(ch for ch in s if not 128 <= ord(ch) <= 255)
    s = re.sub(r"(?u)\W", " ", s).lower().strip()
    return set(s.split())


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(x: str, y: str) -> int:
    if not x or not y:
        return 0
    return int(round(100 * (2 * lcs_dp(x, y) / (len(x) + len(y)))))


def token_set_score(a: str, b: str) -> int:
    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    inter = " ".join(sorted(ta & tb))
    ca = (inter + " " + " ".join(sorted(ta - tb))).strip()
    cb = (inter + " " + " ".join(sorted(tb - ta))).strip()
    return max(ratio(inter, ca), ratio(inter, cb), ratio(ca, cb))


def greedy_groups(order: list, linked) -> dict:
    """Scan in order; an unclaimed item leads and claims later unclaimed linked items."""
    leader = {}
    for i, x in enumerate(order):
        if x in leader:
            continue
        leader[x] = x
        for y in order[i + 1:]:
            if y not in leader and linked(x, y):
                leader[y] = x
    return leader


def fold(s) -> str:
    s = (s or "").strip().lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
