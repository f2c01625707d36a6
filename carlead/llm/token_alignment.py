"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cut the same bytes, so their token ends are two ascending lists.
Merging the lists gives every pair of tokens that share a byte. The merge follows the
merge path: binary searches on evenly spaced diagonals cut both lists where the merge
will have taken a given number of ends, so that all pieces are equal work and none needs
another's result. A batch of documents is merged as one long text; groups of tokens that
begin or end in another piece are put together afterwards by running counts.

Spark then counts, over all documents, how many hold each linked pair of token ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlead.llm.bpe import byte_characters, gather

# How byte-level vocabularies part a text into words before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIR_BASE = 1 << 32
NO_TOKENS = np.zeros(0, np.uint32)

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, token_groups string, pairs array<bigint>, times array<int>"
)


class ByteLevelTokens:
    """A byte-level BPE vocabulary file; encodes a space and the text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        characters, vocab = byte_characters(), model["vocab"]
        spell = lambda token: bytes(characters[c] for c in token)
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        # The rank of a token is its place in the merge table, behind the single bytes.
        ranked = [*characters, *(m.replace(" ", "") for m in merges)]
        self.ids = np.array([vocab[token] for token in ranked], np.int64)
        self.spelled = [spell(token) for token in ranked]
        ranks = {token: rank for rank, token in enumerate(self.spelled)}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ranks of the tokens; what would name a special token is plain text."""
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """A sentence-piece model, which puts the space before the text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids = np.arange(self.model.get_piece_size())
        self.spelled = [self._bytes(i) for i in range(len(self.ids))]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def load_tokenizers(a_path: str, b_path: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """Both tokenizers, once per worker process."""
    return ByteLevelTokens(a_path), PieceTokens(b_path)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that every piece merges about ``piece`` items.

    Returns the cuts in ``a`` and in ``b``. Equal items stay in one piece.
    """
    taken = np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)]
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        from_a = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(taken - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    in_b = taken - low
    tied = (low > 0) & (in_b < len(b))
    tied[tied] = a[low[tied] - 1] == b[in_b[tied]]
    return low, in_b + tied


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, from the ascending ends of tokens that cut the same bytes.

    Returns the places of the tokens in ``a`` and ``b`` and whether both end there.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    cuts = list(zip(*merge_path(a, b, piece)))
    found = []
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        if a0 + b0 == a1 + b1:  # its only item went to the piece before, with its equal
            continue
        ends = np.sort(np.concatenate([a[a0:a1], b[b0:b1]]), kind="stable")
        shared = np.r_[ends[1:] == ends[:-1], False]
        first = ~np.r_[False, shared[:-1]]
        ends, shared = ends[first], shared[first]
        found.append((a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends), shared))
    return tuple(np.concatenate(part) for part in zip(*found))


class Aligner:
    """Aligns batches of texts under two tokenizers."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in side.spelled]) for side in (a, b)]
        self.piece_bytes = np.frombuffer(b"".join(b.spelled), np.uint8)
        self.piece_start = np.cumsum(self.lengths[1]) - self.lengths[1]
        # Every id as text with each mark that may follow it: first those of A, then those of B.
        written = [f"{i}{mark}".encode() for side in (a, b) for mark in (",", "|", ";", "") for i in side.ids]
        self.written_length = np.array([len(w) for w in written])
        self.written_start = np.cumsum(self.written_length) - self.written_length
        self.written_bytes = np.frombuffer(b"".join(written), np.uint8)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Tokens of each text on both sides; none where they do not spell a space and the text.

        A byte-level vocabulary has every byte and its words leave nothing out, so only the other side is compared.
        """
        found_a, found_b = self.a.encode(texts), self.b.encode(texts)
        whole = [(" " + text).encode() if text else b"" for text in texts]
        for i, text in enumerate(texts):
            if not text:
                found_a[i], found_b[i] = NO_TOKENS, []
        if not self._spells(found_b, whole):
            for i in range(len(texts)):
                if not self._spells(found_b[i : i + 1], whole[i : i + 1]):
                    found_a[i], found_b[i] = NO_TOKENS, []
        return found_a, found_b

    def _spells(self, tokens: list[list[int]], whole: list[bytes]) -> bool:
        """Whether the tokens of side B spell each of the byte strings."""
        flat = np.fromiter(chain.from_iterable(tokens), np.int64)
        length = self.lengths[1][flat]
        stops = np.r_[0, length.cumsum()][np.cumsum([len(t) for t in tokens])]
        same_size = np.array_equal(stops, np.cumsum([len(w) for w in whole]))
        return same_size and gather(self.piece_bytes, self.piece_start[flat], length).tobytes() == b"".join(whole)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns ``ALIGNED`` of a batch of texts."""
        tokens_a, tokens_b = self.tokens(texts)
        sizes = [np.array([len(t) for t in side]) for side in (tokens_a, tokens_b)]
        stops = [np.cumsum(size) for size in sizes]
        flat_a = np.concatenate(tokens_a).astype(np.int64)
        flat_b = np.fromiter(chain.from_iterable(tokens_b), np.int64, stops[1][-1])
        in_a, in_b, closes = overlaps(self.lengths[0][flat_a].cumsum(), self.lengths[1][flat_b].cumsum())
        # Groups are numbered through the batch; a document's last token closes its last group.
        group, last = np.cumsum(closes) - closes, np.flatnonzero(closes)
        group_of_a, group_of_b = np.zeros_like(flat_a), np.zeros_like(flat_b)
        group_of_a[in_a], group_of_b[in_b] = group, group
        # Written tokens in order: those of A in a group, then those of B, each with the mark behind it.
        place_a = np.arange(len(flat_a)) + np.r_[0, in_b[last] + 1][group_of_a]
        place_b = np.arange(len(flat_b)) + (in_a[last] + 1)[group_of_b]
        mark_a, mark_b = np.zeros_like(flat_a), np.zeros_like(flat_b)
        mark_a[in_a[last]], mark_b[in_b[last]] = 1, 2
        mark_b[stops[1][sizes[1] > 0] - 1] = 3
        written = np.empty(len(flat_a) + len(flat_b), np.int64)
        written[place_a] = mark_a * len(self.a.ids) + flat_a
        written[place_b] = mark_b * len(self.b.ids) + flat_b + 4 * len(self.a.ids)
        length = self.written_length[written]
        groups = gather(self.written_bytes, self.written_start[written], length)
        text_stops = np.r_[0, length.cumsum()][stops[0] + stops[1]]

        link_stops = np.searchsorted(in_a, stops[0])
        pairs = self.a.ids[flat_a[in_a]] * PAIR_BASE + self.b.ids[flat_b[in_b]]
        distinct, times = zip(*(np.unique(p, return_counts=True) for p in np.split(pairs, link_stops[:-1])))
        pair_stops = pa.array(np.r_[0, np.cumsum([len(d) for d in distinct])], pa.int32())
        counts = (*sizes, np.diff(np.r_[0, np.r_[0, closes.cumsum()][link_stops]]), np.diff(np.r_[0, link_stops]))
        return [
            *(pa.array(c, pa.int64()) for c in counts),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.r_[0, text_stops].astype(np.int32)), pa.py_buffer(groups)),
            pa.ListArray.from_arrays(pair_stops, pa.array(np.concatenate(distinct), pa.int64())),
            pa.ListArray.from_arrays(pair_stops, pa.array(np.concatenate(times), pa.int32())),
        ]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and how its tokens under two vocabularies lie on each other.

    ``a_path`` is a byte-level BPE vocabulary, ``b_path`` a sentence-piece model. Both
    encode a space and the whole text, special tokens' names as plain text. Returns

    * ``n_a``, ``n_b``: tokens; ``n_groups``: shortest runs of tokens with common ends;
    * ``n_links``: pairs of tokens that share a byte;
    * ``token_groups``: the groups as ``a1,a2|b1;a3|b2,b3``, token ids in order;
    * ``pairs``, ``times``: the distinct linked pairs of ids (see ``PAIR_BASE``) and how often each occurs.

    NULL and empty texts have no tokens, and neither have texts that a tokenizer
    changes (so that its tokens do not spell them). Repeated rows are treated alike.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*load_tokenizers(a_path, b_path))
        for batch in batches:
            start = 0
            for texts in _text_slices(batch.column("text")):
                ids = batch.column("id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *aligner.align(texts)], names)
                start += len(texts)

    names = ["id", *[part.split()[0] for part in ALIGNED.split(", ")]]
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(aligned, f"id {chosen.schema['id'].dataType.simpleString()}, {ALIGNED}").withColumnRenamed("id", id_col)


def _text_slices(texts: pa.Array, characters: int = 200_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``characters`` in all, so that long texts do not pile up; NULL is empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of token ids: the number of documents that hold it, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    same_a = Window.partitionBy(F.floor(F.col("pair") / PAIR_BASE))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_a))


def frequent_from(counts: DataFrame, most_rows: int) -> int:
    """The smallest power of two such that at most ``most_rows`` pairs are held by so many documents or more."""
    sizes = counts.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("power")).count().collect()
    above = lambda power: sum(row["count"] for row in sizes if row["power"] >= power)
    return 1 << next(power for power in range(64) if above(power) <= most_rows)


def score_links(aligned: DataFrame, counts: DataFrame, key: str, most_broadcast: int = 500_000) -> DataFrame:
    """Per value of ``key``: ``n_best``, the links whose pair is the best of its A id, and ``count_sum``, all links' counts.

    ``key`` must be unique; documents without links have no row. The pairs that most
    documents hold, at most ``most_broadcast``, are looked up where the links lie. Only
    links of rarer pairs are shuffled.
    """
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    bar = frequent_from(counts, most_broadcast)
    frequent = F.broadcast(counts.where(F.col("n_docs") >= bar))
    counted = links.join(frequent, "pair")
    if bar > 1:
        rare = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("n_docs") < bar), "pair")
        counted = counted.unionByName(rare)
    return counted.groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
