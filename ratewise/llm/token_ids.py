"""Token ids of whole texts under a lower-casing word BPE vocabulary, a few times faster than text by text.

Such a vocabulary never merges across white space, so a text's ids are the
ids of its words in order, and each distinct word is encoded once per task.
Words of plain Latin letters and signs go through the byte-pair merges of
``tiktoken``; all others go through ``tokenizers`` itself.  The ids are those
``tokenizers`` gives for the whole text, without special tokens.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

END = b"\xff"                    # marks a word's end; this byte never occurs in UTF-8
CACHED_WORDS = 1_000_000         # distinct words remembered per task
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space for Python, ordinary characters for the vocabulary


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary: printable bytes stand for themselves, the rest follow from 256."""
    shown = [b for b in range(256) if b in range(33, 127) or b in range(161, 256) and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    assert len(pre_tokenizers.ByteLevel.alphabet()) == 256
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with the vocabulary file at ``path``; ids come as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols, suffix = byte_of_symbol(), spec["model"]["end_of_word_suffix"]

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(symbols[c] for c in (token[:-len(suffix)] if ends else token)) + END * ends

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        special = {t["content"] for t in spec["added_tokens"]}
        order = [bytes([b]) for b in range(256)] + [bytes([b]) + END for b in range(256)]
        order += [raw(a) + raw(b) for a, b in merges]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.ids = np.array([ids[token] for token in ranks], "<u4")
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.plain = regex.compile("[!-ɏ]+")
        self.whole = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def by_library(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        if "<|" in word or not self.plain.fullmatch(word):
            return self.by_library(word)
        lower = word.lower()
        parts = [lower] if lower.isalpha() else self.parts.findall(lower)
        return self.ids[[rank for part in parts for rank in self.merge(part.encode() + END)]].tobytes() if parts else b""

    def __call__(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self.by_library(text)
        known, words = self.known, text.split()
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return b"".join(map(known.__getitem__, words))
