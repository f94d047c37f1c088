"""The text operators against brute force, round trips and held-out accuracy, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ratewise.llm import (
    chats, exact_dedup, licenses, near_dedup, packing, piece_model, quality_classifier, quality_rules,
    revisits,
)

DOCS = "doc_id long, text string, n_words string, hash string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n: int, seed: int = 5) -> list[str]:
    """Made-up prose: random syllables, with near copies of earlier texts among them."""
    rng, texts = random.Random(seed), []
    for k in range(n):
        words = ["".join(rng.choices(["the", "on", "re", "st", "ing"], k=rng.randint(1, 3))) for _ in range(rng.randint(60, 120))]
        if k % 3 == 2:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and blank texts, a very long one, copies, a repeated row, a null id, and columns with clashing names."""
    texts = [None, "", " \n\t", "one", "One", "a b c d e", "A b c d  e", "x" * 70 + " y", "word " * 30_000,
             "日本 ☃ é 'tis", *made_up_texts(30)]
    rows = [(i, t, "other", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, texts[13], None, "x")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_are_found_even_when_hashes_collide(odd_docs, weak):
    hash_of = (lambda text: F.lpad(F.length(text).cast("string"), 8, "0")) if weak else F.md5
    got = exact_dedup.exact_dedup(odd_docs, keep="largest", hash_of=hash_of).collect()
    rows = odd_docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r["text"]), []).append(r["doc_id"])
    expected = sorted((str(r["doc_id"]), max(i for i in groups[lower(r["text"])] if i is not None),
                       len(groups[lower(r["text"])])) for r in rows)
    assert sorted((str(r["doc_id"]), r["keep_id"], r["group_size"]) for r in got) == expected


def test_dropping_exact_copies_leaves_each_text_once(odd_docs, no_docs):
    left = exact_dedup.drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [lower(r["text"]) for r in left.collect()]
    assert sorted(texts) == sorted({lower(r["text"]) for r in odd_docs.collect()})
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0


def test_near_copies_equal_all_pairs(odd_docs, no_docs):
    sets = {}
    for r in odd_docs.where("doc_id is not null").collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                one, two = root[a], root[b]
                root = {i: min(one, two) if r in (one, two) else r for i, r in root.items()}
    got = near_dedup.near_dedup(odd_docs).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got if r["doc_id"] is not None} == {
        i: (root[i], len(s)) for i, s in sets.items()}
    assert near_dedup.near_dedup(no_docs).count() == 0


def test_quality_counts_equal_a_plain_count(odd_docs, no_docs):
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(odd_docs).collect()}
    for r in odd_docs.collect():
        text, row = r["text"] or "", got[r["doc_id"]]
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = {w: windows.count(w) for w in set(windows)} if len(words) < 5000 else dict.fromkeys(windows, 2)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    kept = quality_rules.drop_unfit(odd_docs)
    assert kept.columns == odd_docs.columns and 30 <= kept.count() <= 32
    assert quality_rules.drop_unfit(no_docs).count() == 0


def test_rules_are_timed_with_the_counts_they_need(spark):
    # Made-up junk: every text repeats itself, and half of them are full of symbols, which is quicker to see.
    texts = [("one two three # # # " if i % 2 else "one two three four five six ") * 5000 for i in range(40)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["rejected_by"] for r in quality_rules.apply_rules(docs).collect()}
    assert got == {i: "symbols" if i % 2 else "repetitive" for i in range(40)}


def test_word_windows_keep_their_whole_hash(spark):
    words = F.split(F.lit("a b c d"), " ")
    row = spark.range(1).select(quality_rules.sorted_windows(words, F.size(words)).alias("windows"),
                                *[F.xxhash64(*map(F.lit, three)).alias(three) for three in ("abc", "bcd")]).first()
    assert {tuple(w) for w in row["windows"]} == {(row["abc"], 0), (row["bcd"], 1)}


def test_classifier_tells_unseen_documents_apart(spark, no_docs):
    rng = random.Random(1)
    good = made_up_texts(150, 2)
    bad = [" ".join(w + rng.choice(["***", "&&&"]) for w in t.split()) for t in made_up_texts(150, 3)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(good + bad)] + [(900, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    rows = quality_classifier.classify(docs, labels).select("row.doc_id", "held_out", "predicted", "score").collect()
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert len(rows) == 301 and len(unseen) > 20 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["doc_id"] < 150) for r in unseen)
    assert quality_classifier.drop_low_quality(no_docs, labels.limit(0)).count() == 0


def test_pipeline_classifier_learns_from_documents_removed_before(spark, scratch):
    import corpus_pipeline
    good = made_up_texts(120, 2)
    # Made-up low-quality texts.
    bad = [" ".join(w + "***" for w in t.split()) for t in made_up_texts(120, 3)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(good + bad)], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(239)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.quality_classifier(spark, docs.where("doc_id < 120 or doc_id = 239"), scratch)
    assert {r["doc_id"] for r in left.collect()} == set(range(120))


def test_classifier_learns_from_the_end_of_a_long_text():
    start = "same " * (quality_classifier.PIECE_BYTES // 5 + 1)
    whole, _ = quality_classifier.train([start + "good " * 200_000, start + "poor " * 200_000], [1, 0])
    cut, _ = quality_classifier.train([start, start], [1, 0])
    gain = whole - cut
    assert gain[quality_classifier.features(b"good good")].mean() > gain[quality_classifier.features(b"poor poor")].mean()


def test_packing_covers_every_id_once_and_wastes_little(odd_docs, no_docs):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(odd_docs, VOCABULARY, tokens=512).collect()
    lengths, filled = {}, {}
    for r in rows:
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in odd_docs.where("doc_id is not null and doc_id != 12").collect():
        assert lengths[r["doc_id"]] == len(whole.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    for parts in filled.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert ends[:-1] == [o for o, _ in sorted(parts)] and ends[-1] <= 512
    assert len(filled) <= -(-sum(lengths.values()) // 512) + 1
    few = packing.pack(odd_docs, VOCABULARY, tokens=512, documents=2).groupBy("sequence_id").count()
    assert few.agg(F.max("count")).first()[0] <= 2
    assert packing.pack(no_docs, VOCABULARY).count() == 0


def test_pieces_equal_the_best_split_and_decode_to_the_text(odd_docs, no_docs):
    rows = piece_model.encode_documents(odd_docs, PIECES).collect()
    assert len(rows) == odd_docs.count() and all(r["restored"] for r in rows)
    model = piece_model.read_model(PIECES)
    score = {i: s for i, s in zip(model.piece[model.piece >= 0], model.score[model.piece >= 0])}
    number = {piece: i for i, piece in model.spelling.items() if i in score}
    for word in ["thing", "restoning", "there"]:
        spelled = piece_model.MARK + word.encode()
        best = [0.0] + [-1e9] * len(spelled)
        for end in range(1, len(spelled) + 1):
            best[end] = max(best[at] + score[number[spelled[at:end]]] if spelled[at:end] in number else -1e9 for at in range(end))
        assert sum(score[i] for i in model.encode([word])[0]) == pytest.approx(best[-1])
    assert piece_model.encode_documents(no_docs, PIECES).count() == 0


def test_licenses_are_found_inside_longer_texts(spark, no_docs):
    filler = made_up_texts(1)[0]
    texts = [f"{filler}\n{licenses.NOTICES['MIT']} {filler}", licenses.NOTICES["GPL-3.0"].upper(), filler, None, "under the MIT License"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {(r["doc_id"], r["license"], r["at_word"]) for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, "MIT", len(filler.split())), (1, "GPL-3.0", 0)}
    assert licenses.find_licenses(no_docs).count() == 0


def test_full_licence_texts_and_three_word_notices_are_found(spark):
    filler = made_up_texts(1)[0]
    full = dict(licenses.known_notices()[len(licenses.NOTICES):])
    texts = [f"{filler} {text.replace('copyright', 'Copyright')} {filler} {text}" for text in full.values()]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, f"{filler}\nAll rights reserved."])], DOCS)
    rows = licenses.find_licenses(docs).collect()
    place = len(filler.split())
    for i, name in enumerate(full):
        long = [r for r in rows if r["doc_id"] == i and (r["at_word"] == place or r["at_word"] > 2 * place + 100)
                and r["license"] == name and r["contained"] == 1]
        assert len(long) >= 2, name
    assert {r["license"] for r in rows if r["doc_id"] in (list(full).index("BSD-2-Clause"), list(full).index("CC-BY-NC-4.0"))} == {
        "BSD-2-Clause", "CC-BY-NC-4.0"}
    assert [(r["license"], r["at_word"]) for r in rows if r["doc_id"] == len(full)] == [("All-Rights-Reserved", place)]


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (2, 1, "assistant", "yes <|im_end|>"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "yes <|im_end|>"), (4, 0, None, None), (None, 0, "user", "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["n_logged"], r["chat"]) for r in chats.render_chats(df).collect()}
    assert got == {2: (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes < |im_end| ><|im_end|>\n"),
                   4: (1, 1, "<|im_start|>unknown\n<|im_end|>\n")}
    assert chats.render_chats(df.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = revisits.PERIOD_US
    # Made-up crawl records.
    rows = [(1, "http://www.A.org/p/", 5, 200, {"etag": '"x"', "date": "1", "server": "s"}, "old"),
            (2, "https://a.org/p?utm_source=feed", 9, 200, {"etag": '"y"', "date": "2", "server": "s"}, "new"),
            (3, "https://a.org/p#top", 9, 304, {"etag": '"x"'}, None),
            (4, "https://a.org/p", 3 * day, 304, {"etag": 'W/"y"', "date": "4", "server": "other"}, None),
            (5, "https://a.org/p", 3 * day, 304, {"etag": '"z"'}, None), (6, "https://a.org/q", 7, 304, None, None),
            (7, None, None, 304, None, None)]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_us long, status int, headers map<string,string>, body string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r["outcome"], r["refers_to"], r["body"]) for i, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None),
        6: ("no_original", None, None), 7: ("no_original", None, None)}
    assert got[4]["headers"] == {"etag": 'W/"y"', "date": "4", "server": "s"}
    assert revisits.resolve_revisits(df.limit(0)).count() == 0
