"""Ranked search equals scoring every document in full, odd rows included, and does skip work."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ratewise.llm import ranked_search as search

DOCS = "doc_id long, text string, question long, score string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counted:
            m = 75 + 25 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in terms(text) if count[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:20])]
    return sorted(result)


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts with frequent and rare words, ties, copies, nulls, a document without id and a very long one."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "stlmr" for b in ("a", "é", "o9", "U", "y")]
    text = lambda n: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(k, text(rng.randint(0, 60))) for k in range(300)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)] + [(None, docs[3][1]), (2000, None), (2001, " -- "), (2002, text(50_000)), docs[5]]
    items = [(k, text(rng.randint(1, 15))) for k in range(12)] + [(50, None), (51, "unheard-of"), (52, "sa " * 9), (53, docs[7][1])]
    return docs, items


@pytest.mark.parametrize("cells", [1 << 22, 2000])
def test_equals_scoring_every_document(spark, made_up, monkeypatch, cells):
    monkeypatch.setattr(search, "CELLS", cells)
    docs, items = made_up
    got = search.ranked_search(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS),
                               spark.createDataFrame(items + items[:2], "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items)


def test_later_documents_with_larger_sums_of_two_rare_terms_are_found(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 100)
    docs = [(k, "filler words " * 10) for k in range(100, 4000)] + [(4000, "onyx opal")]
    docs += [(k, "quartz zinc " * (4 + k // 8)) for k in range(60)]
    items = [(1, "onyx opal quartz zinc")]
    got = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                               spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items)


def test_documents_without_id_leave_the_ranking_whole(spark):
    docs = [(None, "quartz " * 9)] * 20 + [(k, "quartz and other words") for k in range(5)]
    items = [(1, "quartz")]
    got = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items)


def test_items_in_several_groups_give_the_same(spark, made_up, monkeypatch):
    monkeypatch.setattr(search, "GROUP_BYTES", 400)
    docs, items = made_up
    got = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items)


def test_empty_tables_give_no_rows(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in ((none, one), (one, none), (none, none)):
        assert search.ranked_search(docs, items, item_id="doc_id").isEmpty()


def test_pairs_bound_the_rest_more_tightly_than_single_terms():
    import numpy as np

    questions = search.Questions(["rare scarce plain common"])
    questions.weigh(100, {0: 2, 1: 3, 2: 50, 3: 90})
    best = np.zeros((len(questions.pairs), search.TOP), np.int64)
    best[:4, 0] = 90, 80, 30, 20
    best[4:, 0] = 100, 35
    questions.bound(best)
    assert questions.rest[0].tolist() == [35, 0]
