"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct new words of a batch are laid end to end in one flat array of symbol
ids. Each round looks up every adjacent pair by binary search over the sorted
pair keys of the merge table, finds each word's lowest rank, and applies those
merges in all words at once. Words seen before in the task come from a bounded
memory of finished words. Tokens travel as packed little-endian unsigned 32-bit
ids, the form in which training shards store them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the byte-level pre-tokenizer parts a text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, with its byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[start : start + length]."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(length.sum())]


class ByteBpe:
    """A byte-level BPE vocabulary file, ready to encode and decode batches of texts."""

    def __init__(self, path: str, remembered_words: int = 250_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, characters = spec["model"]["vocab"], byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in characters.items():
            self.byte_ids[byte] = vocab[char]
        tokens = [b""] * self.base
        for token, i in vocab.items():
            tokens[i] = bytes(characters[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.words = regex.compile(WORD_PATTERN)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.remembered_words = remembered_words
        self._forget()

    def _forget(self) -> None:
        """Start the memory of finished words anew, with the special tokens only."""
        self.index = {("special", t): i for i, t in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int64)
        self.length = np.ones(len(self.special), np.int64)
        self.start = np.arange(len(self.special))

    def split(self, text: str) -> list:
        """Words of a text in order; a special token is a pair that no word equals."""
        if not self.specials or not any(t in text for t in self.special):
            return self.words.findall(text)
        words = []
        for i, part in enumerate(self.specials.split(text)):
            words += [("special", part)] if i % 2 else self.words.findall(part)
        return words

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, end to end, and the number of tokens of each."""
        encoded = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in encoded])
        done_symbols, done_owner = [], []
        while len(symbols):
            pair = np.full(len(symbols), -1, np.int64)
            pair[:-1] = np.where(owner[1:] == owner[:-1], symbols[:-1] * self.base + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where(self.keys[at] == pair, self.order[at], NO_RANK)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            finished = lowest == NO_RANK
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            # Of overlapping equal pairs ("aaa") every second one merges, from the left.
            chosen = np.flatnonzero((rank == lowest) & ~finished)
            run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1][: len(chosen)])
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[place % 2 == 0]
            symbols = symbols.copy()
            symbols[chosen] = self.merged[rank[chosen]]
            kept = ~finished
            kept[chosen + 1] = False
            symbols, owner = symbols[kept], owner[kept]
        owner = np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*done_symbols, symbols])[order], np.bincount(owner, minlength=len(words))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        parts = [self.split(t) for t in texts]
        if len(self.index) > self.remembered_words:
            self._forget()
        new = list(set().union(*parts) - self.index.keys())
        if new:
            ids, length = self.merge(new)
            self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
            self.length = np.r_[self.length, length]
            self.ids = np.r_[self.ids, ids]
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        packed = []
        for words in parts:
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            packed.append(gather(self.ids, self.start[at], self.length[at]).astype("<u4").tobytes())
        return packed

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; broken UTF-8 becomes replacement characters."""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        return gather(self.token_bytes, self.token_start[ids], self.token_length[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One vocabulary per worker process."""
    return ByteBpe(path)


def _slices(texts: pd.Series, characters: int = 300_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``characters`` in all, so that long texts do not pile up."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_column(text: Column, tokenizer_path: str) -> Column:
    """Packed token ids (binary) of whole texts. NULL is encoded like an empty text, to no ids.

    Special tokens that a text spells out become their ids; none are added.
    ``tokenizer_path`` is a vocabulary file that every executor can open.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = load_bpe(tokenizer_path)
        return pd.Series([ids for part in _slices(texts) for ids in bpe.encode_batch(part)], dtype=object)

    # Not deterministic to the planner: tokens that several columns use are then computed once.
    return encode.asNondeterministic()(text)


def decode_column(packed: Column, tokenizer_path: str) -> Column:
    """Texts of packed token ids, special tokens spelled out. NULL stays NULL."""

    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        bpe = load_bpe(tokenizer_path)
        return pd.Series([None if t is None else bpe.decode(t) for t in tokens], dtype=object)

    return decode(packed)


def token_count(packed: Column) -> Column:
    return (F.octet_length(packed) / 4).cast("long")
