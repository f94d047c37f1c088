"""The source audit equals a brute-force version in whole numbers, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ratewise.llm import source_divergence as audit


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, min_docs, top_terms):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        of = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        everyone = {t: sum(c[t] for c in of.values()) for t in kept}
        rates = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        p, q = {s: rates(c) for s, c in of.items()}, rates(everyone)
        for s in of:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in of if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if of[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                result += [(lang, s, part, item, value, rank + 1) for rank, (item, value) in enumerate(found[:limit])]
    return sorted(result)


def made_up_rows():
    """Made-up texts: skewed words, a source that writes alike, one without words, nulls, copies and a long text."""
    rng = random.Random(3)
    words = ["The", "the", "ocean", "É", "été", "x1y", "日本", "don't", *[f"w{chr(97 + k)}" for k in range(20)]]
    rows = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 40))), rng.choice(["en", "de"]),
             rng.choice(["a", "a", "a", "b", "c", "Z", "é"])) for _ in range(150)]
    return rows + rows[:5] + [(None, None, None), ("", "en", "silent"), ("123 -", "xx", "only"), ("the " * 20_000, "en", None),
                              ("Lone words here", None, "s")]


@pytest.mark.parametrize("block_cells", [1 << 22, 40])
@pytest.mark.parametrize("block_sources", [64, 2])
def test_equals_brute_force_however_the_work_is_cut(spark, monkeypatch, block_cells, block_sources):
    monkeypatch.setattr(audit, "BLOCK_CELLS", block_cells)
    monkeypatch.setattr(audit, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(audit, "FLUSH_TERMS", 30)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = audit.source_divergence(docs, min_docs=5, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_runs_give_the_same_sum_as_single_values():
    import numpy as np

    rng = np.random.default_rng(1)
    a, b = np.sort(rng.integers(0, 4, 200)), rng.integers(0, 3, 200)
    assert audit.compare_runs(audit.runs(a), audit.runs(b)) == np.abs(a - b).sum()
