"""Ranked search over documents: the best matches of every question, exactly, without scoring most documents in full.

A term's impact is what it adds to a document's score.  Besides each term's
largest impacts, lists for pairs of terms hold the largest sums that documents
with both terms reach.  A pair rarely peaks in one document, so its sum bounds
a document's remaining score more tightly than the two terms' own maxima, and
a full list also shows how high the last place must be at least.  Terms are
scored from the rarest to the most common, two at a time; a document is left
as soon as what it has and what the other pairs can add is below last place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.language_model import small_parts
from ratewise.llm.tables import stored, table
from ratewise.llm.terms import DIGITS, LETTERS, term_table

TERMS = term_table(LETTERS + DIGITS)
TOP = 20
GROUP_BYTES = 1 << 22  # texts of questions answered in one pass over the documents, about
CELLS = 1 << 22        # impacts that a task holds at a time


@dataclass
class Questions:
    """The questions of one pass: their terms, numbered, and each question's pairs of terms from rare to common."""

    texts: list[str | None]

    def __post_init__(self):
        self.counts = [Counter((text or "").encode().translate(TERMS).split()) for text in self.texts]
        self.vocabulary = {term: k for k, term in enumerate(dict.fromkeys(t for count in self.counts for t in count))}

    def weigh(self, n_docs: int, holders: dict[int, int]) -> None:
        """Sets the terms' weights and pairs them up, the last one alone (with itself) if their number is odd."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(k, 0) + 1)))
                                 for k in range(len(self.vocabulary))], np.int64)
        self.pairs, self.steps = {(k, k): k for k in range(len(self.vocabulary))}, []
        for count in self.counts:
            terms = sorted((self.vocabulary[t] for t in count), key=lambda k: (-self.weights[k], k))
            repeats = {self.vocabulary[t]: n for t, n in count.items()}
            couples = [(terms[i], terms[min(i + 1, len(terms) - 1)]) for i in range(0, len(terms), 2)]
            self.steps.append([(a, b, repeats[a], repeats[b] if a != b else 0, self.pairs.setdefault((a, b), len(self.pairs)))
                               for a, b in couples])

    def bound(self, best: np.ndarray) -> None:
        """From each pair's TOP largest sums: what the steps after each one can add, and the least last place."""
        most = best[:, 0]
        self.rest, self.least = [], []
        for steps in self.steps:
            adds = [min(m, n) * max(most[p], most[a], most[b]) + (m - min(m, n)) * most[a] + (n - min(m, n)) * most[b]
                    for a, b, m, n, p in steps]
            self.rest.append(np.cumsum([0, *adds[:0:-1]])[::-1])
            self.least.append(max([0, *(best[p, -1] for a, b, m, n, p in steps if n), *(best[a, -1] for a, *_ in steps)]))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, times): every document's number of terms, and how often it holds each one of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        number = shared.value.get
        for batch in (part for whole in batches for part in small_parts(whole)):
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(TERMS).split()
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found
                times += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, t)) for c, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, "id bigint, n bigint, terms array<int>, times array<bigint>"))


def impacts(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int,
            width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Documents in slices: their ids, and a table of impacts with a row per term and a column per document."""
    for batch in (part for whole in batches for part in small_parts(whole, CELLS // (width + 1) + 1)):
        lists, size = batch.column("terms"), batch.column("n").to_numpy()
        terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        norm = 75 + 25 * size * n_docs // n_terms
        found = np.zeros((len(weights), batch.num_rows), np.int64)
        found[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
        yield batch.column("id"), found


def largest_sums(counted: DataFrame, questions: Questions, n_docs: int, n_terms: int) -> np.ndarray:
    """For every pair of terms the TOP largest sums of impacts in documents with both, falling; 0 where there are fewer."""
    ends = np.array(list(questions.pairs), np.int64).reshape(-1, 2)
    shared = counted.sparkSession.sparkContext.broadcast((questions.weights, ends))

    def collect(batches):
        weights, (first, second) = shared.value[0], shared.value[1].T
        best = np.zeros((len(first), TOP), np.int64)
        for _, found in impacts(batches, weights, n_docs, n_terms, len(weights) + 3 * len(first)):
            sums = np.where((found[first] > 0) & (found[second] > 0), found[first] + (first != second)[:, None] * found[second], 0)
            best = np.partition(np.hstack([best, sums]), -TOP, axis=1)[:, -TOP:]
        pair, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(best[pair, place])], ["pair", "impact"])

    place = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc("impact")))
    rows = (counted.where(F.col("id").isNotNull() & (F.size("terms") > 0)).mapInArrow(collect, "pair bigint, impact bigint")
            .withColumn("place", place).where(F.col("place") <= TOP).toPandas())
    best = np.zeros((len(ends), TOP), np.int64)
    best[rows["pair"], rows["place"] - 1] = rows["impact"]
    return best


def best_documents(counted: DataFrame, questions: Questions, n_docs: int, n_terms: int) -> DataFrame:
    """(question, doc_id, score): each task's TOP best documents of every question."""
    shared = counted.sparkSession.sparkContext.broadcast((questions.weights, questions.steps, questions.rest, questions.least))

    def search(batches):
        weights, all_steps, all_rest, least = shared.value
        last, kept = np.array(least, np.int64), [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in all_steps]
        for ids, found in impacts(batches, weights, n_docs, n_terms, len(weights)):
            ids = ids.to_numpy()
            for k, (steps, rest) in enumerate(zip(all_steps, all_rest)):
                alive, score = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                for (a, b, m, n, _), more in zip(steps, rest):
                    score = score + m * found[a, alive] + n * found[b, alive]
                    stays = score + more >= last[k]
                    alive, score = alive[stays], score[stays]
                    if not len(alive):
                        break
                alive, score = alive[score > 0], score[score > 0]
                if len(alive):
                    names, scores = np.append(kept[k][0], ids[alive]), np.append(kept[k][1], score)
                    order = np.lexsort([names, -scores])[:TOP]
                    kept[k] = names[order], scores[order]
                    if len(order) == TOP:
                        last[k] = max(last[k], scores[order[-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(kept)), [len(names) for names, _ in kept])),
             *(pa.array(np.concatenate([np.empty(0, np.int64), *(side[i] for side in kept)])) for i in (0, 1))],
            ["question", "doc_id", "score"])

    return counted.where(F.col("id").isNotNull() & (F.size("terms") > 0)).mapInArrow(search, "question bigint, doc_id bigint, score bigint")


def answer(docs: DataFrame, rows: list[Row], id_col: str, text_col: str) -> DataFrame:
    """(question, rank, doc_id, score) for the questions in ``rows``, numbered in that order."""
    questions = Questions([row["text"] for row in rows])
    counted = stored(count_terms(docs, questions.vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    questions.weigh(n_docs, {row["term"]: row["count"] for row in holders})
    questions.bound(largest_sums(counted, questions, n_docs, n_terms))
    place = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "doc_id"))
    return best_documents(counted, questions, n_docs, n_terms).withColumn("rank", place).where(F.col("rank") <= TOP)


def ranked_search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The TOP documents with the highest scores above 0 for every item, equal scores by ascending id.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Rare terms weigh more, repeats in a document add ever less,
    and long documents need more of them; an item's repeats count in full.

    Items that repeat another's id and text are answered once.  Null and empty
    texts hold no terms: such an item has no rows.  Document ids are whole
    numbers; a document without one counts in the statistics but can't be
    named, so it isn't ranked.  An empty table on either side gives no rows.

    Items are answered in groups of bounded size, each in its own pass.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    groups, results = size // GROUP_BYTES + 1, []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if rows or not group:
            names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(rows)],
                                          f"question bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
            found = answer(docs, rows, id_col, text_col)
            results.append(found.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, for finding leaked test questions."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
