"""Near-duplicate documents by SimHash, compared as vertical bit planes.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and documents connected by links
form one group.

Equal fingerprints are collapsed first. The 64 bits are cut into ``max_bits + 3``
blocks; two fingerprints within the radius agree on at least three whole blocks,
so every choice of three blocks deals the distinct fingerprints into buckets and
no link is lost. Inside a bucket the fingerprints are stored as bit planes: one
machine word holds the same bit of 64 fingerprints, so one XOR and a few
carry-save steps update 64 distances at a time, and words whose 64 distances all
exceed the radius are abandoned. A bucket hands on at most one link per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import connected_components, limit_batches, stage

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the XXH64 hashes of a text's lower-cased word shingles.

    Only A-Z are lower-cased and only ASCII white space parts words. Repeated
    shingles count each time; a shorter text is one shingle; no word gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add the column ``fingerprint`` (long)."""
    limit_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


def _masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three blocks, as signed 64-bit numbers."""
    n = max_bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(blocks, 3))]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; a label is the smallest index of a group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped


def near_groups(bucket: np.ndarray, prints: np.ndarray, max_bits: int, at_once: int = 1 << 18) -> np.ndarray:
    """Group the fingerprints of each bucket (equal numbers, in order) that links connect.

    Returns for every row the index of the first row of its group. ``at_once``
    bounds the words, of 64 distances each, that are compared together.
    """
    n = len(prints)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[first, n])
    words = -(-size // 64)
    word_start = np.cumsum(words) - words
    own = np.repeat(np.arange(len(first)), size)
    slot = np.arange(n) - first[own]
    lane = word_start[own] * 64 + slot
    row_of_lane = np.full(words.sum() * 64, -1)
    row_of_lane[lane] = np.arange(n)
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(n, 64)
    vertical = np.zeros((64, len(row_of_lane)), np.uint8)
    vertical[:, lane] = bits.T
    planes = np.packbits(vertical, axis=1, bitorder="little").view("<u8")
    filled = np.packbits(row_of_lane >= 0, bitorder="little").view("<u8")

    label = np.arange(n)
    digits = (max_bits + 1).bit_length()
    # Each row meets the words of its bucket from its own word on: a pair is met once.
    todo = np.where(size[own] > 1, words[own] - slot // 64, 0)
    ends = np.cumsum(todo)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + at_once, "right")))
        count = todo[begin:end]
        row = np.repeat(np.arange(begin, end), count)
        word = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        word += (word_start[own] + slot // 64)[row]
        over = ~filled[word]
        counter = [np.zeros(len(row), np.uint64) for _ in range(digits)]
        for bit in range(64):
            carry = planes[bit][word] ^ (np.uint64(0) - bits[row, bit].astype(np.uint64))
            for i in range(digits):
                counter[i], carry = counter[i] ^ carry, counter[i] & carry
            over |= _exceeds(counter, max_bits)
            if bit % 8 == 7:
                alive = over != ALL
                if not alive.all():
                    row, word, over = row[alive], word[alive], over[alive]
                    counter = [c[alive] for c in counter]
        hits = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
        at, bit = np.nonzero(hits)
        label = _merge(label, row[at], row_of_lane[word[at] * 64 + bit])
        begin = end
    return label


def _exceeds(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counted distance is above ``limit``."""
    above, equal = np.uint64(0), ALL
    for i in reversed(range(len(counter))):
        if limit >> i & 1:
            equal = equal & counter[i]
        else:
            above, equal = above | (equal & counter[i]), equal & ~counter[i]
    return above


def near_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within ``max_bits`` bits.

    ``classes`` has distinct ``fingerprint`` values with an ``id`` each.
    """

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_buckets(batches):
            bucket = np.cumsum(np.r_[0, (np.diff(rows["choice"]) != 0) | (np.diff(rows["bits"]) != 0)])
            label = near_groups(bucket, rows["fingerprint"].view("<u8"), max_bits)
            tied = label != np.arange(len(label))
            yield pa.RecordBatch.from_pydict({"a": rows["id"][tied], "b": rows["id"][label[tied]]})

    keys = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_masks(max_bits))
    ]
    return (
        classes.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "id")
        .select("key.choice", "key.bits", "fingerprint", "id")
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits")
        .mapInArrow(links, "a long, b long")
    )


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted rows, cut only between buckets: an unfinished bucket waits for the next batch."""
    waiting: list[dict[str, np.ndarray]] = []
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        new = np.flatnonzero((np.diff(rows["choice"]) != 0) | (np.diff(rows["bits"]) != 0)) + 1
        last = waiting[-1] if waiting else None
        if last and len(rows["id"]) and (last["choice"][-1] != rows["choice"][0] or last["bits"][-1] != rows["bits"][0]):
            new = np.r_[0, new]
        if len(new):
            waiting.append({k: v[: new[-1]] for k, v in rows.items()})
            yield {k: np.concatenate([w[k] for w in waiting]) for k in rows}
            waiting, rows = [], {k: v[new[-1] :] for k, v in rows.items()}
        if len(rows["id"]):
            waiting.append(rows)
    if waiting:
        yield {k: np.concatenate([w[k] for w in waiting]) for k in waiting[0]}


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id of the documents connected by fingerprints
    at most ``max_bits`` bits apart. Ids are long. A NULL or wordless text has
    fingerprint zero and is linked like any other; repeated rows stay; a NULL id
    is never the smallest. Other columns are ignored.
    """
    prints = stage(
        with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", shingle_words)
        .select("doc_id", "fingerprint"),
        "simhash",
    )
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    merged = connected_components(near_links(classes.where("id IS NOT NULL"), max_bits))
    groups = classes.join(merged, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
