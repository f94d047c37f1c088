"""Quality classifier: hashed word and character n-gram vectors, averaged per document, under a softmax.

The vectors are learned with the softmax by stochastic gradient descent on a
bounded sample of labelled documents, in one task.  A trained model is linear
in the average, so each feature's vector shrinks to one number before the
model is sent out: scoring a text is then a table look-up per n-gram.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import table
from ratewise.llm.words import word_hashes

BUCKETS = 1 << 17      # hashed features
DIMENSIONS = 16        # length of a feature's vector
EPOCHS = 8
LEARNING_RATE = 0.5
SAMPLE_ROWS = 4000     # labelled documents learned from, at most
KEEP_AT = 0.3          # a document scoring this much or more is of good quality
PIECE_BYTES = 1 << 20  # a longer text is read in pieces of this size
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
AGAIN = np.uint64(1 << 62)  # the feature of a word that repeats the one before it


def features(data: bytes) -> np.ndarray:
    """Hashed feature numbers of a text: its 3- and 4-byte n-grams and its words, repeats included.

    A word that equals the one before it adds a feature that all words share.
    """
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = len(codes)
    found = []
    if n >= 4:
        three = codes[:-2] | codes[1:-1] << np.uint64(8) | codes[2:] << np.uint64(16)
        found = [three, three[:-1] | codes[3:] << np.uint64(24)]
    words = word_hashes(data) | np.uint64(1 << 63)
    if len(words):
        found += [words, np.full(np.count_nonzero(words[1:] == words[:-1]), AGAIN)]
    if not found:
        return np.empty(0, np.int64)
    return ((np.concatenate(found) * GOLDEN) >> np.uint64(64 - (BUCKETS.bit_length() - 1))).astype(np.int64)


def train(texts: list[str], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Each feature's contribution to the log odds of label 1, and the constant term."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        data, counts = text.encode(), np.zeros(BUCKETS, np.int64)
        for at in range(0, len(data), PIECE_BYTES):
            counts += np.bincount(features(data[at:at + PIECE_BYTES]), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        rows.append((used.astype(np.int32), (counts[used] / max(1, counts.sum())).astype(np.float32)))
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            used, share = rows[k]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            average = share @ vectors[used]
            odds = np.exp((z := average @ output + constant) - z.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            vectors[used] -= np.outer(rate * share, output @ error)
            output -= rate * np.outer(average, error)
            constant -= rate * error
    return vectors @ (output[:, 1] - output[:, 0]), float(constant[1] - constant[0])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Learn from at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    Null labels, labels other than 0 and 1 and labels without a document are
    left out.  Without any usable label every text scores 0.5.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id"))

    def learn(batches):
        sample = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches]).sort_values(["id", "label", "text"])
        weights, constant = train(list(sample["text"]), [int(x) for x in sample["label"]])
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "constant": [constant]})

    model = rows.repartition(1).mapInPandas(learn, "weights binary, constant double").first()
    if model is None:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(model["weights"], np.float32), model["constant"]


def score(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """Probability of label 1 for a text column; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        weights, constant = shared.value
        out = np.full(len(texts), constant)
        for k, text in enumerate(texts):
            data, total, n = text.encode(), 0.0, 0
            for at in range(0, len(data), PIECE_BYTES):
                used = features(data[at:at + PIECE_BYTES])
                total, n = total + float(weights[used].sum(dtype=np.float64)), n + len(used)
            out[k] += total / max(1, n)
        return pd.Series(1 / (1 + np.exp(-out)))

    return probability(F.coalesce(text, F.lit("")))


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a document is never learned from: one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             keep_at: float = KEEP_AT, sample_rows: int = SAMPLE_ROWS, learn_from: DataFrame | None = None) -> DataFrame:
    """``docs`` as the struct ``row``, with ``held_out``, ``score`` and ``predicted``.

    Every row is scored by its whole text alone.  Null and empty texts get
    the score of a text without features.  Repeated rows and null ids are
    scored like others; a null id is not held out.  The labelled texts are
    taken from ``learn_from``, or from ``docs`` where none is given.
    """
    model = fit(docs if learn_from is None else learn_from, labels.where(~held_out(F.col(id_col))), id_col, text_col, sample_rows=sample_rows)
    return (docs.select(F.struct(*docs.columns).alias("row"),
                        held_out(F.col(id_col)).alias("held_out"),
                        score(docs.sparkSession, model, F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_at).cast("int")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     learn_from: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents predicted to be of low quality, all columns kept.

    Where ``docs`` were filtered before, ``learn_from`` should be the whole
    table, so that labelled documents of both kinds are learned from.
    """
    return classify(docs, labels, id_col, text_col, learn_from=learn_from).where("predicted = 1").select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    scored = classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("row.doc_id", "held_out", "score", "predicted")
