"""Importance resampling against a plain Python version, on rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starwash.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, weight string, buckets int"


def rows():
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé日") for _ in range(pick.randint(1, 12))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(150)]
    texts += texts[:5] + [None, "", " ?! ", "ÀB-Cd 9x", "x" * 5000 + " end", "y " * 4000, "a" * 64 + " " + "a" * 65]
    out = [(i, t, "x", "y", 7) for i, t in enumerate(texts)]
    return out + [out[4], out[4], (None, texts[9], "x", "y", 7)]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def test_crcs_equal_zlib():
    data = np.frombuffer(bytes(range(256)) * 3, np.uint8)
    starts = np.array([0, 0, 256, 5, 261, 7, 100, 300])
    ends = starts + np.array([1, 9, 9, 17, 17, 64, 65, 200])
    assert importance.crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_plain_python(spark, longest):
    target = [r[1] for r in rows()[:20]] + [None]
    every = [(r[0], *features(r[1], longest)) for r in rows()]
    s = Counter(zlib.crc32(f.encode()) % 500 for _, fs, _ in every for f in fs)
    t = Counter(zlib.crc32(f.encode()) % 500 for x in target for f in features(x, longest)[0])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 500) / ((s[b] + 1) * (t_all + 500)))) for b in range(500)]
    scored = []
    for doc_id, fs, n_words in every:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 500] for f in fs)
        scored.append((doc_id, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = order[:len(order) * 30 // 100]
    expected = [(*r[:4], i + 1) for i, r in enumerate(drawn)] + [
        (*r[:4], None) for r in order[len(drawn):] + [r for r in scored if r[4] < 20]]

    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    options = {"percent": 30, "longest_run": longest, "buckets": 500}
    got = importance.rank_by_importance(docs, wanted, **options)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    some = importance.draw_like(docs, wanted, **options)
    ids = {r[0] for r in drawn}
    assert some.columns == docs.columns and some.count() == sum(r[0] in ids and r[0] is not None for r in rows())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame(rows()[:30], SCHEMA)
    assert importance.rank_by_importance(none, docs).count() == 0
    assert importance.rank_by_importance(docs, none).count() == 30
