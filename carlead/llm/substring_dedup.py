"""Remove byte strings that occur more than once in the corpus.

A string of ``length`` bytes counts as repeated if it also starts anywhere else. To
sort every suffix of a corpus would cost hundreds of times its size, so only those
suffixes are sorted that shorter tests leave open:

1. Every string of ``length`` bytes has an anchor: the short piece inside it with the
   smallest hash. Equal strings have equal anchors. Consecutive strings with the same
   anchor form a stretch. A stretch whose anchor occurs once holds nothing repeated; one
   whose whole bytes occur again is repeated throughout.
2. The other stretches, at the edges of copied passages, go through a distributed merge
   sort. Each task sorts the suffixes of its stretches into runs: their bytes, the order
   of the suffixes and the length of the prefix that each shares with the one before it,
   so a prefix is never written again. Runs are exchanged by anchor and merged with a
   loser tree, which compares known common prefixes by their length and reads bytes only
   behind them. Neighbours that share ``length`` bytes are repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import broadcast_if_small, stage

BYTES_AT_ONCE = 1 << 21
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def piece_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, built from pieces of doubling width."""
    base = 0x9E3779B97F4A7C15
    power, size, piece = base, 1, BYTE_VALUES[data]
    result, done = None, 0
    while True:
        if width & size:
            if result is None:
                result = piece
            else:
                n = len(data) - done - size + 1
                result = result[:n] * np.uint64(power) + piece[done : done + n]
            done += size
        if 2 * size > width:
            break
        piece = piece[:-size] * np.uint64(power) + piece[size:]
        power, size = power * power % (1 << 64), 2 * size
    return (result ^ (result >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, and the anchor's hash.

    ``ends`` holds the end of the document of every byte; strings do not cross it.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    width = max(1, length * 2 // 5)
    hashes = piece_hashes(data, width)
    # The leftmost smallest hash: the upper half decides, then the position.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    pieces, size = length - width + 1, 1
    while 2 * size <= pieces:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if pieces > size:
        least = np.minimum(least[: size - pieces], least[pieces - size :])
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[: len(least)])
    if not len(starts):
        return none, none, none
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
    last = np.r_[first[1:], len(starts)] - 1
    return starts[first], starts[last], hashes[anchor[first]].view(np.int64)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The first two columns, keys and bytes, about BYTES_AT_ONCE bytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for id_, text in zip(batch.column(0), batch.column(1)):
            ids.append(id_.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def anchored_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of all documents: anchor, whole (hash of all their bytes), doc, first and last start."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            joined = b"".join(texts)
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            first, last, anchor = stretches(np.frombuffer(joined, np.uint8), np.repeat(ends, sizes), length)
            whole = [xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
            doc = np.searchsorted(ends, first, "right")
            begin = (ends - sizes)[doc]
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor,
                "whole": np.array(whole, np.uint64).view(np.int64),
                "doc": np.array(ids, np.int64)[doc],
                "first": (first - begin).astype(np.int32),
                "last": (last - begin).astype(np.int32),
            })

    return docs.mapInArrow(find, "anchor long, whole long, doc long, first int, last int")


def sorted_runs(pieces: DataFrame, length: int, parts: int) -> DataFrame:
    """Sort the suffixes of stretches (anchor, whole, bytes) into runs, one per task, chunk and part.

    A run is its stretches' bytes end to end, the starts of the suffixes in sorted
    order, and for each the length of the prefix shared with the one before. All
    strings of one anchor go to the same part.
    """

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _chunks(batches):
            by_part: dict[int, list[int]] = {}
            for i, (anchor, _) in enumerate(keys):
                by_part.setdefault(anchor % parts, []).append(i)
            for part, members in by_part.items():
                joined = b"".join(texts[i] for i in members)
                sizes = np.array([len(texts[i]) for i in members])
                begins = np.cumsum(sizes) - sizes
                counts = sizes - length + 1
                starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)[starts]
                order = np.argsort(strings.view(f"S{length}").ravel(), kind="stable")
                strings = strings[order]
                differ = strings[1:] != strings[:-1]
                shared = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "bytes": [joined],
                    "starts": [starts[order].astype("<i4").tobytes()],
                    "shared": [np.r_[0, shared].astype("<i4").tobytes()],
                    "wholes": [np.array([keys[i][1] for i in members], "<i8").tobytes()],
                    "begins": [begins.astype("<i4").tobytes()],
                })

    keyed = pieces.select(F.array("anchor", "whole").alias("key"), "bytes")
    return keyed.mapInArrow(sort, "part int, bytes binary, starts binary, shared binary, wholes binary, begins binary")


def merge_runs(texts: list[bytes], starts: list[list[int]], shared: list[list[int]], length: int) -> list[set[int]]:
    """Merge sorted runs of different strings; returns per run the numbers of strings that another run has too.

    A loser tree over the runs' heads. Each head knows how long a prefix it shares
    with the last string put out. Of two heads the one that shares more comes
    first, unread; only equal lengths make their bytes be compared, from there on.
    """
    n = 1 << max(0, len(texts) - 1).bit_length()
    at, common = [0] * n, [0 if i < len(texts) and starts[i] else -1 for i in range(n)]
    repeated: list[set[int]] = [set() for _ in texts]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows its common prefix with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        known = common[a]
        if known < 0 or known == length:
            return a, b
        i, j = starts[a][at[a]], starts[b][at[b]]
        x, y = texts[a][i + known : i + length], texts[b][j + known : j + length]
        if x == y:
            common[b] = length
            return a, b
        apart = int.from_bytes(x) ^ int.from_bytes(y)
        same = known + len(x) - (apart.bit_length() + 7) // 8
        if x < y:
            common[b] = same
            return a, b
        common[a] = same
        return b, a

    losers = [0] * n
    round_ = list(range(n))
    while len(round_) > 1:
        played = [play(round_[i], round_[i + 1]) for i in range(0, len(round_), 2)]
        losers[len(played) : 2 * len(played)] = [loser for _, loser in played]
        round_ = [winner for winner, _ in played]
    winner, before = round_[0], None
    while common[winner] >= 0:
        here = at[winner]
        if common[winner] == length and before:
            repeated[winner].add(here)
            repeated[before[0]].add(before[1])
        before = (winner, here)
        at[winner] = here + 1
        common[winner] = shared[winner][here + 1] if here + 1 < len(starts[winner]) else -1
        node = (winner + n) >> 1
        while node:
            other = losers[node]
            # Settled here without a call where the known prefixes differ.
            if common[winner] < common[other]:
                winner, losers[node] = other, winner
            elif common[winner] == common[other]:
                winner, losers[node] = play(winner, other)
            node >>= 1
    return repeated


def repeated_in_part(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated strings of all runs of a part, as ranges of starts (low to high) within each stretch."""
    numbers = lambda column, kind="<i4": [np.frombuffer(b, kind) for b in runs[column]]
    starts, shared, texts = numbers("starts"), numbers("shared"), list(runs["bytes"])
    # Equal strings of one run are neighbours; the first of them stands for all.
    leads = [np.flatnonzero(s < length) for s in shared]
    found = merge_runs(texts, [s[i].tolist() for s, i in zip(starts, leads)], [s[i].tolist() for s, i in zip(shared, leads)], length)
    ranges = []
    for start, lead, marks, whole, begin in zip(starts, leads, found, numbers("wholes", "<i8"), numbers("begins")):
        size = np.diff(np.r_[lead, len(start)])
        marked = size > 1
        marked[list(marks)] = True
        at = np.sort(start[np.repeat(marked, size)])
        if len(at):
            piece = np.searchsorted(begin, at, "right") - 1
            new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(piece) != 0)])
            last = np.r_[new[1:], len(at)] - 1
            ranges.append(pd.DataFrame({"whole": whole[piece[new]], "low": at[new] - begin[piece[new]], "high": at[last] - begin[piece[new]]}))
    return pd.concat(ranges) if ranges else pd.DataFrame({"whole": [], "low": [], "high": []}).astype("int64")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Per document with any, the ranges of starts (``ranges``: low, high) of repeated strings.

    ``docs`` has ``doc``, a number for each different document, and ``bytes``.
    """
    found = stage(anchored_stretches(docs.select("doc", "bytes"), length), "substring_dedup")
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stage(found.join(often, "anchor"), "substring_dedup")
    copies = stage(
        shared.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one")),
        "substring_dedup",
    )
    several = copies.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = stage(copies.join(several, "anchor").select("anchor", "whole", "one.*"), "substring_dedup")
    parts = max(12, edges.count() // 15_000)
    pieces = docs.join(broadcast_if_small(edges), "doc").select(
        "anchor", "whole", F.col("bytes").substr(F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes")
    ).distinct()
    partly = (
        sorted_runs(pieces, length, parts)
        .groupBy("part")
        .applyInPandas(lambda runs: repeated_in_part(runs, length), "whole long, low int, high int")
    )
    fully = copies.where("n > 1").select("whole", F.lit(0).alias("low"), (F.col("one.last") - F.col("one.first")).alias("high"))
    partly = partly.join(fully, "whole", "left_anti")
    return (
        shared.join(fully.union(partly), "whole")
        .groupBy("doc")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("ranges"))
    )


def drop_ranges(data: bytes, ranges: np.ndarray, length: int) -> tuple[bytes, int]:
    """Cut the strings that start in the given ranges; returns what is left and the number of cuts."""
    if not len(ranges):
        return data, 0
    ranges = ranges[np.argsort(ranges[:, 0])]
    ends = np.maximum.accumulate(ranges[:, 1] + length)
    new = np.flatnonzero(np.r_[True, ranges[1:, 0] > ends[:-1]])
    low, high = ranges[new, 0], ends[np.r_[new[1:], len(ends)] - 1]
    return b"".join(data[a:b] for a, b in zip([0, *high], [*low, len(data)])), len(low)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, kept (the UTF-8 bytes left) and n_spans (cuts made).

    Every byte goes that lies in a string of ``length`` bytes which starts more than
    once in the corpus; all copies go, the first included. A cut may part a
    character. NULL texts count as empty. Repeated rows are copies of each other.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("bytes")).withColumn("doc", F.xxhash64("doc_id", "bytes"))
    ranges = repeated_ranges(keyed, length)

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = [
            (data, 0) if low is None else drop_ranges(data, np.c_[low, high].astype(np.int64), length)
            for data, low, high in zip(texts, lows, highs)
        ]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return (
        keyed.join(ranges, "doc", "left")
        .withColumn("cut", cut.asNondeterministic()("bytes", F.col("ranges.low"), F.col("ranges.high")))
        .select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), "cut.kept", "cut.n_spans")
    )
