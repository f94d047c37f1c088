"""Encodes and decodes text with a unigram piece model: the best-scoring split into known pieces.

Pieces with their log scores stand in a double-array trie.  The search for the
best split (Viterbi) runs over all new words of a batch at once, one byte
position at a time.  Blanks become the marker U+2581.  Pieces carry the marker
only in front, so a text splits at its words, and each distinct word is solved
once per task.  A character without a piece is spelled in byte pieces.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import table

MARK = "▁".encode()
UNKNOWN_PENALTY = 10.0        # an unknown character scores this much less than the worst piece
CACHED_WORDS = 500_000
WORD = re.compile(" *[^ ]+| +")
NEVER = -1e30


class PieceModel:
    """``pieces`` (bytes, with markers) have ids and log scores; ``byte_ids`` are the 256 byte pieces."""

    def __init__(self, pieces: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int]):
        self.byte_ids, self.spelling = np.array(byte_ids, "<i4"), dict(zip(ids, pieces))
        self.spelling |= {number: bytes([b]) for b, number in enumerate(byte_ids)}
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        self._build(sorted(zip(pieces, ids, scores)))

    def _build(self, rows: list[tuple[bytes, int, float]]) -> None:
        """Lays out the trie: the child of state s by byte b is t = base[s] + b, if check[t] == s."""
        children: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number, score in rows:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = (number, score)
        size = 4 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.piece, self.score = np.full(size, -1, np.int64), np.full(size, NEVER)
        used, todo = bytearray(size), [(0, 0)]
        free = dict.fromkeys(range(1, 257), 1)  # where to look for room, by the number of children
        used[0] = 1
        for node, state in todo:
            if node in ends:
                self.piece[state], self.score[state] = ends[node]
            if not children[node]:
                self.base[state] = size - 256
                continue
            codes = list(children[node])
            base = max(1, free[len(codes)] - min(codes))
            while any(used[base + c] for c in codes):
                base += 1
            self.base[state], free[len(codes)] = base, base + min(codes)
            for code, child in children[node].items():
                used[base + code], self.check[base + code] = 1, state
                todo.append((child, base + code))
        self.check[size - 256:] = np.where(np.frombuffer(used, np.uint8)[size - 256:] > 0, self.check[size - 256:], -1)

    def solve(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word, for words of similar length."""
        lengths = np.array([len(w) for w in words])
        width, n = int(lengths.max()), len(words)
        data = np.zeros((n, width + 4), np.int64)
        for row, word in enumerate(words):
            data[row, :len(word)] = np.frombuffer(word, np.uint8)
        best, piece = np.full((n, width + 5), NEVER), np.full((n, width + 5), -1)
        came = np.zeros((n, width + 5), np.int64)
        best[:, 0] = 0
        lead = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        for at in range(width):
            rows = np.flatnonzero((best[:, at] > NEVER) & (lengths > at))
            here, step = best[rows, at], lead[rows, at]
            spelled = np.zeros(len(rows), bool)
            alive, state = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for to in range(at, width):
                target = self.base[state] + data[rows[alive], to]
                going = (self.check[target] == state) & (lengths[rows[alive]] > to)
                alive, state = alive[going], target[going]
                if not len(alive):
                    break
                done = self.piece[state] >= 0
                ended, number, value = alive[done], self.piece[state[done]], here[alive[done]] + self.score[state[done]]
                spelled[ended] |= to + 1 - at == step[ended]
                better = value > best[rows[ended], to + 1]
                row = rows[ended[better]]
                best[row, to + 1], piece[row, to + 1], came[row, to + 1] = value[better], number[better], at
            rest = np.flatnonzero(~spelled)
            row, to, value = rows[rest], at + step[rest], here[rest] + self.unknown
            better = value > best[row, to]
            best[row[better], to[better]], piece[row[better], to[better]], came[row[better], to[better]] = value[better], -1, at
        out = []
        for row, word in enumerate(words):
            at, found = len(word), []
            while at:
                start = came[row, at]
                found[:0] = [piece[row, at]] if piece[row, at] >= 0 else self.byte_ids[list(word[start:at])]
                at = start
            out.append(np.array(found, "<i4"))
        return out

    def learn(self, words: list[str], block: int = 4096) -> None:
        spelled = sorted((w.encode().replace(b" ", MARK), w) for w in words)
        spelled.sort(key=lambda pair: len(pair[0]))
        while spelled:
            longest = len(spelled[-1][0])
            part = spelled[-max(1, min(block, 2_000_000 // longest)):]
            del spelled[-len(part):]
            for (_, word), ids in zip(part, self.solve([s for s, _ in part])):
                self.known[word] = ids.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a marker is put in front of the first word."""
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn(list(set().union(*split).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids.tolist())).replace(MARK, b" ")
        return text.decode(errors="replace")[1:]


def read_model(path: str) -> PieceModel:
    """The pieces of a vocabulary file in order of use; their log scores follow Zipf's law, 1 / rank.

    Pieces made of markers alone rank last.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    bytes_ = [i for i in every if model.is_byte(i)]
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    names = {i: model.id_to_piece(i) for i in plain}
    order = sorted(plain, key=lambda i: (len(names[i]) > 1 and not names[i].strip("▁"), i))
    total = np.log(np.sum(1 / np.arange(1, len(order) + 1)))
    return PieceModel([names[i].encode() for i in order], order,
                      [float(-np.log(rank) - total) for rank in range(1, len(order) + 1)], bytes_)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_ids``, ``ids`` and ``restored`` (whether decoding gives the text back).

    Null and empty texts have no ids.  A text that holds the marker character
    itself comes back with a blank in its place.  Repeated rows and null ids
    are encoded like any other row; an empty table gives an empty result.
    ``path`` is a vocabulary file on the machine that starts the job.
    """
    schema = docs.select(F.col(id_col), F.lit(0).alias("n_ids"), F.array(F.lit(0)).alias("ids"), F.lit(True).alias("restored")).schema

    shared = docs.sparkSession.sparkContext.broadcast(read_model(path))

    def run(batches):
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = model.encode(texts)
                ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(ends)), lists,
                     pa.array([model.decode(i) == t for i, t in zip(ids, texts)])], [id_col, "n_ids", "ids", "restored"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in pieces of the 32,000-piece vocabulary."""
    return encode_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
