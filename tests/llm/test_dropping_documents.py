"""What the stages of the corpus pipeline drop and keep, on small tables with odd rows."""

from __future__ import annotations

import re

import pytest

from ratewise.llm import exact_dedup, near_dedup, quality_rules

PROSE = " ".join(f"word{k}" for k in range(60))


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, near_dedup.drop_near_copies])
def test_one_row_stays_for_each_text_whatever_the_ids(spark, drop):
    rows = [(7, "x"), (7, "y"), (3, "y"), (None, "u"), (None, "v"), (1, "v"), (7, "x"), (9, "Y")]
    left = drop(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string"))
    assert left.columns == ["doc_id", "text", "kept"]
    assert sorted(r["text"].lower() for r in left.collect()) == ["u", "v", "x", "y"]


def test_one_of_several_near_copies_stays(spark):
    texts = [PROSE, PROSE + " more", "unlike " + PROSE[::-1], None, "", "  "]
    left = near_dedup.drop_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 4, 5]
    assert near_dedup.drop_near_copies(left.where("false")).isEmpty()


def plainly_kept(text):
    """The rules one by one, in plain Python."""
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    letters = [c for c in text if c.isalpha()]
    return (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words)
            and sum(c in "#*$%&|<>" for c in text) <= 0.25 * len(words)
            and len(lines) - len(set(lines)) <= 0.5 * len(lines)
            and 2 <= sum(map(len, words)) / len(words) <= 16
            and sum(c.isupper() for c in letters) <= 0.5 * len(letters))


def test_rules_keep_what_a_plain_version_keeps(spark):
    texts = [PROSE, PROSE.upper(), PROSE + " #" * 10, PROSE + " #" * 30, " ".join("abcdefghij"[k % 10] for k in range(60)), None, "", "short",
             "\n".join(["one two"] * 3 + PROSE.split()), "\n".join(f"{w} {k % 3}" for k, w in enumerate(PROSE.split())),
             (PROSE + " ") * 2, " ".join("x" * 20 + str(k) for k in range(60)), "é" * 9 + " " + PROSE, PROSE + " a b c" * 12]
    docs = spark.createDataFrame([(k % 9 or None, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_words int").cache()
    expected = [k for k, t in enumerate(texts) if plainly_kept(t)]
    kept = quality_rules.drop_unfit(docs)
    assert kept.columns == docs.columns and sorted(r["n_words"] for r in kept.collect()) == expected
    report = quality_rules.apply_rules(docs.selectExpr("cast(n_words as long) doc_id", "text"))
    assert sorted(r["doc_id"] for r in report.collect() if r["kept"]) == expected and 2 < len(expected) < len(texts) - 4
    assert quality_rules.drop_unfit(docs.where("false")).isEmpty()
