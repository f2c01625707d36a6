"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

All anchors are held against all rows, part by part. A score is the inner product of
two vectors; it is bounded by summaries before it is computed. Each vector is cut into
segments whose mean and deviation are stored with it. For one segment of n components,

    product = n * mean * mean'  +-  n * deviation * deviation'   (Cauchy-Schwarz)

bounds what the segment adds. Long segments are tried first, and only the rows that may
still matter to an anchor are tried with shorter ones, and in the end scored exactly.
What an anchor has found so far raises the bar for the rows that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlead.llm.common import stage

# Segments per vector, from the first bound to the closest one; the last are stored.
SEGMENTS = (4, 16)
# Sums of products below this are exact in floating point.
EXACT = 2.0**53


@dataclass
class Vectors:
    """Some rows: ids, labels, integer vectors, and per number of segments their scaled means and deviations."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    def __getitem__(self, chosen) -> "Vectors":
        summaries = [(mean[chosen], deviation[chosen]) for mean, deviation in self.summaries]
        return Vectors(self.ids[chosen], self.labels[chosen], self.values[chosen], summaries)


def segment_summaries(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each of so many segments of every row; the last may be padded with zeros."""
    length = -(-values.shape[1] // segments)
    padded = np.pad(values, ((0, 0), (0, length * segments - values.shape[1]))).reshape(len(values), segments, length)
    return padded.mean(axis=2), padded.std(axis=2)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_vectors(table: pa.Table) -> Vectors:
    """Rows of ``summarised`` in memory. Coarser summaries follow from the stored ones."""
    values = _matrix(table["vector"])
    mean, deviation = _matrix(table["mean"]), _matrix(table["deviation"])
    length = -(-values.shape[1] // SEGMENTS[-1])
    summaries = []
    for segments in SEGMENTS:
        joined = SEGMENTS[-1] // segments
        means, squares = (x.reshape(len(x), segments, joined) for x in (mean, deviation**2 + mean**2))
        whole = means.mean(axis=2)
        spread = np.sqrt(np.maximum(squares.mean(axis=2) - whole**2, 0))
        scale = np.sqrt(length * joined)
        summaries.append((whole * scale, spread * scale))
    return Vectors(table["id"].to_numpy(), table["label"].to_numpy(), values, summaries)


def score_bounds(anchors: Vectors, rows: Vectors, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores, with some room for rounding."""
    (mean, deviation), (other_mean, other_deviation) = anchors.summaries[level], rows.summaries[level]
    middle, reach = mean @ other_mean.T, deviation @ other_deviation.T
    reach += 0.1 + 1e-9 * (np.abs(middle) + reach)
    return middle - reach, middle + reach


def exact_scores(anchors: Vectors, rows: Vectors) -> np.ndarray:
    """Integer inner products."""
    a, b = anchors.values, rows.values
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, or minus infinity if it is shorter."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k]


class Best:
    """The k best rows of each of some anchors: highest score first, then smallest id."""

    def __init__(self, anchors: int, k: int):
        self.k, self.bar = k, np.full(anchors, -np.inf)
        self.anchor, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, scores: np.ndarray, fitting: np.ndarray, ids: np.ndarray) -> None:
        self.bar = np.maximum(self.bar, kth_largest(np.where(fitting, scores, -np.inf), self.k))
        anchor, row = np.nonzero(fitting & (scores >= self.bar[:, None]))
        anchor, id_ = np.r_[self.anchor, anchor], np.r_[self.id, ids[row]]
        score = np.concatenate([self.score, scores[anchor[len(self.anchor) :], row]])
        order = np.lexsort((id_, -score, anchor))
        anchor = anchor[order]
        first = np.searchsorted(anchor, anchor)
        kept = np.arange(len(anchor)) - first < self.k
        self.anchor, self.id, self.score = anchor[kept], id_[order][kept], score[order][kept]


def find_positives(anchors: Vectors, rows: Vectors, k: int, at_once: int = 4096) -> Iterator[tuple]:
    """(anchor id, row id, score) of the k best other rows of each anchor's label."""
    for label in np.unique(anchors.labels):
        own, same = anchors[anchors.labels == label], rows[rows.labels == label]
        best = Best(len(own.ids), k)
        for start in range(0, len(same.ids), at_once):
            part = same[slice(start, start + at_once)]
            possible = own.ids[:, None] != part.ids
            for level in range(len(SEGMENTS)):
                lower, upper = score_bounds(own, part, level)
                bar = np.maximum(best.bar, kth_largest(np.where(possible, lower, -np.inf), k))
                possible &= upper >= bar[:, None]
                alive = possible.any(axis=0)
                part, possible = part[alive], possible[:, alive]
            best.add(exact_scores(own, part), possible, part.ids)
        yield own.ids[best.anchor], best.id, best.score


def find_negatives(
    anchors: Vectors, targets: np.ndarray, rows: Vectors, k: int, least: int, most: int, at_once: int = 4096
) -> Iterator[tuple]:
    """(anchor id, target, row id, score) of the k best rows of other labels near each target score.

    ``targets`` has a row of scores per anchor, padded with -1. Near is from ``least``
    to ``most`` percent of the target.
    """
    found = [Best(len(anchors.ids), k) for _ in range(targets.shape[1])]
    wanted = targets >= 0
    for start in range(0, len(rows.ids), at_once):
        part = rows[slice(start, start + at_once)]
        possible = anchors.labels[:, None] != part.labels
        bars = np.stack([best.bar for best in found], axis=1)
        low = np.where(wanted, np.maximum(targets * (least / 100), bars), np.inf).min(axis=1)
        high = np.where(wanted, targets * (most / 100), -np.inf).max(axis=1)
        for level in range(len(SEGMENTS)):
            lower, upper = score_bounds(anchors, part, level)
            possible &= (upper >= low[:, None]) & (lower <= high[:, None])
            alive = possible.any(axis=0)
            part, possible = part[alive], possible[:, alive]
        scores = exact_scores(anchors, part)
        for best, target in zip(found, targets.T):
            target = target[:, None]
            near = (100 * scores >= least * target) & (100 * scores <= most * target) & (target >= 0)
            best.add(scores, possible & near, part.ids)
    for best, target in zip(found, targets.T):
        yield anchors.ids[best.anchor], target[best.anchor], best.id, best.score


def _as_table(parts: Iterator[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names)


def summarised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vector`` with each component times ``scale``, rounded down, and the ``mean`` and ``deviation`` of its segments.

    Shorter vectors are filled up with zeros.
    """
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            values = np.zeros((len(lists), width))
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            values = np.floor(scale * values)
            columns = [values, *segment_summaries(values, SEGMENTS[-1])]
            lists = [pa.array(list(c), pa.list_(pa.float64())) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], names)

    names = ["id", "label", "vector", "mean", "deviation"]
    schema = "id long, label int, vector array<double>, mean array<double>, deviation array<double>"
    return rows.select("id", "label", "embedding").mapInArrow(summarise, schema)


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """id, label and embedding of the rows that have all of them, with finite components only; one row per id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    chosen = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(vector_col).alias("embedding")
    )
    chosen = chosen.where("id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(F.forall("embedding", finite))
    return chosen.groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    anchors_per_part: int = 4096, rows_per_part: int = 8192,
) -> DataFrame:
    """Per anchor and positive, the best-scoring rows of other labels within a band below the positive's score.

    ``is_anchor`` is a condition on ``id``. An anchor's positives are its ``n_positives``
    best other rows of the same label; a negative's score lies between ``least`` and
    ``most`` percent of the positive's. Ties go to the smaller id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a component that is not finite, take no
    part. Of rows with one id, that with the smallest label and vector counts. Every part
    of the anchors meets every part of the rows in a task of its own, so memory does not
    grow with the table, and the scores of all pairs are never written out.
    """
    vectors = stage(summarised(usable_vectors(rows, id_col, label_col, vector_col)), "hard_negatives")
    anchors = stage(vectors.where(is_anchor), "hard_negatives")
    n_parts = [max(1, -(-side.count() // size)) for side, size in ((anchors, anchors_per_part), (vectors, rows_per_part))]
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def meet(queries: DataFrame, search, names: list[str]) -> DataFrame:
        left = queries.select("*", own(n_parts[0]).alias("_a"), every(n_parts[1]).alias("_r")).groupBy("_a", "_r")
        right = vectors.select("*", own(n_parts[1]).alias("_r"), every(n_parts[0]).alias("_a")).groupBy("_a", "_r")
        both = lambda some, table: _as_table(search(some, as_vectors(table)) if len(some) and len(table) else iter(()), names)
        return left.cogroup(right).applyInArrow(both, ", ".join(f"{name} long" for name in names))

    def best(found: DataFrame, keys: list[str], id_: str, score: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), id_)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = meet(
        anchors, lambda some, table: find_positives(as_vectors(some), table, n_positives), ["anchor_id", "positive_id", "positive_score"]
    )
    positives = best(positives, ["anchor_id"], "positive_id", "positive_score", n_positives).drop("rank")
    positives = stage(positives, "hard_negatives")
    scores = positives.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("_scores"))
    padded = F.concat("_scores", F.array_repeat(F.lit(-1).cast("long"), n_positives - F.size("_scores")))
    queries = anchors.join(scores, F.col("id") == F.col("anchor_id")).select(vectors.columns + [padded.alias("targets")])

    def near(some: pa.Table, table: Vectors) -> Iterator[tuple]:
        return find_negatives(as_vectors(some), _matrix(some["targets"]), table, n_negatives, least, most)

    names = ["anchor_id", "positive_score", "negative_id", "negative_score"]
    negatives = best(meet(queries, near, names), names[:2], "negative_id", "negative_score", n_negatives)
    return positives.join(negatives, names[:2]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
