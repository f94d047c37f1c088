"""URL rules against worked cases, and the models on sites that they haven't seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.llm import url_filter


def made_up_urls(n: int = 400, seed: int = 2) -> list[str]:
    """Made-up URLs: sites named from syllables, a tenth of them with an unwanted word in their name."""
    rng = random.Random(seed)
    name = lambda: "".join(rng.choices(["the", "lo", "ri", "sta", "mo"], k=3))
    sites = [f"{rng.choice(['casino', 'poker', 'pills'])}-{name()}" if k % 10 == 0 else name() for k in range(60)]
    return [f"https://{rng.choice(sites)}.example.info/{rng.choice(['en', 'pt'])}/{rng.randint(1, 999)}" for _ in range(n)]


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://a.example.net/en/1?q=/x", "a.example.net", "/en/1", "example.net/en/"),
    ("HTTP://A.Example.NET/EN/1", "a.example.net", "/EN/1", "net/"),
    ("https://example.com/de/#top", "example.com", "/de/", "example.com/de/"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None),
    ("https://example.com/de", "example.com", "/de", None),
    ("http://x.net", "x.net", "", None),
    ("http://x.net?to=http://b.org/fr/", "x.net", "", None),
    ("ftp://b.org/fr/é://c", "b.org", "/fr/é://c", "org/fr/"),
    ("b.org/fr/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
])
def test_host_path_and_longest_rule(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id int, url string, rule string")
    row = url_filter.filter_urls(pages).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] == (url_filter.RULES[rule] if rule else "allow")


def unwanted(url):
    return any(word in url for word in ("casino", "poker", "pills"))


def test_unwanted_sites_are_blocked_and_others_stay(spark):
    urls = made_up_urls()
    pages = spark.createDataFrame([(u,) for u in [*urls, *urls[:3], None, "http://" + "sta" * 30_000]], "url string")
    judged = {r["url"]: r["verdict"] for r in url_filter.filter_urls(pages, rules={}).collect()}
    assert {u: v == "block" for u, v in judged.items()} == {u: unwanted(u or "") for u in judged}


def test_unseen_sites_are_told_apart(spark):
    seen = spark.createDataFrame([(u.partition("://")[2], unwanted(u), k % 5 == 0) for k, u in enumerate(made_up_urls())],
                                 "url string, rejected boolean, held_out boolean")
    unseen = ["casinoland.example.info/en/5", "best-pokers.example.info/pt/77", "lostamo.example.info/en/5", "rilothe.example.info/pt/77"]
    model = url_filter.learn(seen)
    scores = spark.createDataFrame([(u,) for u in unseen], "url string").select("url", model.score(F.col("url")).alias("score"))
    assert {r["url"]: r["score"] < model.margin for r in scores.collect()} == dict(zip(unseen, [True, True, False, False]))


def test_without_unwanted_sites_or_rows_nothing_is_blocked(spark):
    clean = spark.createDataFrame([("http://lori.example.info/a",)], "url string")
    assert url_filter.filter_urls(clean, rules={}).first()["verdict"] == "allow"
    assert url_filter.filter_urls(clean.where("false")).isEmpty()


def test_smoothed_chances_equal_a_plain_version():
    texts = ["abab", "aba", "", "x-1.é"]
    found, starts = url_filter.grams(pa.array(texts))
    counts = np.bincount(found, minlength=url_filter.GRAMS)
    kinds = [[0, 0, 0, *(int(url_filter.KIND_OF[b]) for b in t.encode()), 0] for t in texts]
    seen = [tuple(k[i - 3:i + 1]) for k in kinds for i in range(3, len(k))]
    assert starts.tolist() == [0, 5, 9, 10]

    def chance(context, kind):
        after = [g[3] for g in seen if not context or g[3 - len(context):3] == context]
        shorter = chance(context[1:], kind) if context else 1 / url_filter.KINDS
        return (after.count(kind) + len(set(after)) * shorter) / (len(after) + len(set(after))) if after else shorter

    logs = url_filter.log_chances(counts).reshape([url_filter.KINDS] * 4)
    for gram in [*seen, (1, 2, 1, 5), (9, 9, 9, 1), (3, 0, 1, 2)]:
        assert np.isclose(logs[gram], np.log(chance(gram[:3], gram[3])))
