"""URL parts and rules against plain Python, and the model on held-out URLs; all URLs are made up."""

import random
import re

import pytest

from starwash.llm.url_filter import ALLOW, BLOCK, Rule, allowed_pages, judge_urls, train_url_model

RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "shop.com", "/a/"), Rule(ALLOW, "b.shop.com", "/a/b"), Rule(BLOCK, "net", "/")]
ODD = [None, "", "no scheme", "http://", "HTTPS://Sub.SHOP.com/a/b?x=/c", "http://b.shop.com/a/bc#d", "http://shop.com/A/",
       "http://xshop.com/a/", "http://shop.com", "http://a.net?u=http://b.com/", "x://y://z.net/", "http://É.NET/é\n/x", "http://" + "a" * 100_000]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else ALLOW


def test_rules_equal_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ODD + ODD[:3])], "page_id int, url string, host string")
    got = judge_urls(pages, RULES, None)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert [tuple(r)[2:] for r in got.orderBy("page_id").collect()] == [expected(u) for u in ODD + ODD[:3]]
    kept = allowed_pages(pages, RULES, None)
    assert kept.columns == pages.columns and kept.count() == sum(expected(u)[3] == ALLOW for u in ODD + ODD[:3])
    assert judge_urls(pages.limit(0), RULES, None).count() == 0


def made_up(pick, n):
    good = ["library", "garden", "school", "museum", "weather", "physics", "recipes", "history"]
    bad = ["casino", "pills", "bets", "spins", "jackpot"]
    out = []
    for _ in range(n):
        is_bad = pick.random() < 0.4
        words = pick.sample(good, 2)
        if is_bad:
            words[pick.randrange(2)] = pick.choice(bad)
        out.append((f"https://{'-'.join(words)}.example.org/p/{pick.randrange(10_000)}", BLOCK if is_bad else ALLOW))
    return out


def test_model_is_right_on_urls_held_out(spark):
    pick = random.Random(1)
    schema = "url string, verdict string"
    model = train_url_model(spark.createDataFrame(made_up(pick, 300) + [(None, BLOCK), ("http://a.b/", "unsure")], schema))
    held_out = made_up(pick, 200)
    got = judge_urls(spark.createDataFrame([(u,) for u, _ in held_out], "url string"), [], model).collect()
    right = sum(r["verdict"] == dict(held_out)[r["url"]] for r in got)
    assert len(got) == 200 and right >= 190
    odd = judge_urls(spark.createDataFrame([(u,) for u in ODD], "url string"), RULES, model).collect()
    assert len(odd) == len(ODD) and {r["verdict"] for r in odd} <= {ALLOW, BLOCK}


@pytest.mark.parametrize("labels", [[], [("http://a.org/", ALLOW)]])
def test_no_model_without_both_verdicts(spark, labels):
    assert train_url_model(spark.createDataFrame(labels, "url string, verdict string")) is None
