"""Packs documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared lengths, since a document attends only to itself).  Pieces are
placed from the longest down.  Each goes to the open sequence that would have
the smallest weighted norm of free capacity left, among those where it fits
in every respect, or else opens a new one.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import table
from ratewise.llm.token_ids import WordEncoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
DOCUMENTS_PER_GROUP = 16_384   # documents packed together; a group leaves about one sequence unfilled
WEIGHTS = (1.0, 0.01, 0.01)    # of free tokens, documents and attention cost in the norm


class OpenSequences:
    """Free capacities of the sequences of one group that can still take a piece."""

    def __init__(self, capacity: tuple[float, float, float], weights: tuple[float, float, float]):
        self.capacity, self.scale = np.array(capacity, float), np.array(weights, float) / np.array(capacity, float) ** 2
        self.free = np.empty((1024, 3))
        self.number = np.empty(1024, np.int64)
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence chosen for a piece and the piece's offset in it."""
        need = np.array([length, 1, length * length], float)
        if (need > self.capacity).any():
            raise ValueError("a piece is larger than an empty sequence")
        left = self.free[:self.open] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin((left[fits] ** 2) @ self.scale)]
        else:
            if self.open == len(self.free):
                self.free, self.number = np.resize(self.free, (2 * self.open, 3)), np.resize(self.number, 2 * self.open)
            at, self.open, self.made = self.open, self.open + 1, self.made + 1
            self.free[at], self.number[at] = self.capacity, self.made - 1
        chosen, offset = self.number[at], int(self.capacity[0] - self.free[at, 0])
        self.free[at] -= need
        if self.free[at].min() < 1:  # nothing more fits: the last open sequence takes its place
            self.open -= 1
            self.free[at], self.number[at] = self.free[self.open], self.number[self.open]
        return int(chosen), offset


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, tokens: int) -> DataFrame:
    """Pieces of at most ``tokens`` ids: id, piece, start, length and ids_crc32.

    A document's ids are those of its text followed by ``END_OF_TEXT``, so an
    empty or null text is one piece of one id.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        encode, end = WordEncoder(tokenizer), np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(cut, "id string, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumn("id", F.col("id").cast(id_type)))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = WEIGHTS, group: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than a sequence are cut.  ``documents`` and
    ``attention`` bound a sequence's pieces and its attention cost; by
    default neither binds.  ``tokenizer`` is the path of a vocabulary file
    that all machines can read.  Documents are dealt into groups of about
    ``group`` that are packed separately, so work and memory of a task stay
    the same for any number of documents.  Null texts are packed as empty
    ones, repeated rows and null ids like any other, and an empty table gives
    an empty result.
    """
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    groups = max(1, -(-docs.count() // group))
    pieces = token_pieces(docs, tokenizer, id_col, text_col, tokens)
    dealt = (pieces.repartition(groups, F.xxhash64("id", "piece", "ids_crc32"))
             .sortWithinPartitions(F.desc("length"), "id", "piece", "ids_crc32")
             .withColumn("group", F.spark_partition_id()))

    def fill(batches):
        sequences = OpenSequences(capacity, weights)
        for batch in batches:
            placed = [sequences.place(length) for length in batch["length"]]
            first = batch.pop("group").to_numpy(np.int64) << 40
            batch["sequence_id"] = first + np.array([p[0] for p in placed], np.int64)
            batch["offset"] = np.array([p[1] for p in placed], np.int64)
            yield batch

    id_type = docs.schema[id_col].dataType.simpleString()
    return (dealt.withColumn("id", F.col("id").cast("string"))
            .mapInPandas(fill, "id string, piece int, start bigint, length bigint, ids_crc32 bigint,"
                               " sequence_id bigint, offset bigint")
            .select(F.col("id").cast(id_type).alias(id_col), "piece", "start", "length", "ids_crc32",
                    "sequence_id", "offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, data_dir, "documents"), default_tokenizer())
