"""Data-quality operators: duplicate removal, counter quarantine, load-day reports, increments.

Exact duplicates are counted with a grouped aggregate, which combines
map-side: a row copied millions of times is reduced to one row and a count in
each task before any shuffle. Counter rows are grouped on all their columns;
snapshot rows on (reference, date_snapshot), since rows sharing that key are
copies.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlead.functions.dates import partition_date
from carlead.schemas import COUNTER_COLUMNS

# Copies of one duplicated row emitted per task when quarantining them.
COPIES_PER_CHUNK = 100_000


def counted_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, how many times each occurs (NULL and NaN equal themselves)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeat_rows(counted: DataFrame, copies: F.Column, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Each row repeated ``copies`` times, spread over tasks ``chunk`` copies at a time.

    The chunks of one heavily copied row are shuffled apart first, so no task
    has to write all of its copies.
    """
    chunks = counted.withColumn("_n", copies).where(F.col("_n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("int")))
    )
    spread = chunks.repartition("_chunk", *[c for c in counted.columns if c != "_copies"])
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).cast("int")
    repeated = spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
    return repeated.drop("_n", "_chunk", "_copy", "_copies")


def counter_quarantine(
    counters: DataFrame, listing_refs: DataFrame, kept: list[DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split counter rows into (valid, quarantined with ``reason``).

    The first reason that applies wins: ``duplicate`` for each extra copy of
    an exact duplicate (one copy stays to be judged), ``late`` when the load
    day differs from ``date_snapshot``, ``orphan`` when no listing has that
    reference, ``incomplete`` when page or source is NULL.

    With ``kept`` (a list the caller unpersists after writing both outputs),
    the judged distinct rows are persisted, so writing the valid and the
    quarantined rows groups and joins the counters once.
    """
    counted = counted_rows(counters.select(*COUNTER_COLUMNS))
    known = listing_refs.select(F.col("reference").alias("_ref")).distinct()
    judged = counted.join(known, counted["classified_ref"] == known["_ref"], "left")
    reason = (
        F.when(partition_date() != F.col("date_snapshot"), F.lit("late"))
        .when(F.col("_ref").isNull(), F.lit("orphan"))
        .when(F.col("event_page").isNull() | F.col("event_source").isNull(), F.lit("incomplete"))
    )
    judged = judged.withColumn("reason", reason).drop("_ref")
    if kept is not None:
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(judged)
    first_copies = judged.where(F.col("reason").isNotNull()).drop("_copies")
    extra_copies = repeat_rows(judged.drop("reason"), F.col("_copies") - 1).withColumn("reason", F.lit("duplicate"))
    quarantined = first_copies.unionByName(extra_copies)
    valid = judged.where(F.col("reason").isNull()).drop("reason", "_copies")
    return valid, quarantined


def snapshot_quality_report(snapshots: DataFrame, row_key: tuple[str, ...] = ("reference", "date_snapshot")) -> DataFrame:
    """Per load day: rows, duplicate rows, late rows, missing prices, offline rows, unpadded partitions.

    Snapshot rows equal on ``row_key`` are copies of each other, so distinct
    rows are counted on that key: the first aggregate groups by (load day,
    key) and carries only the per-row flags, and the load-day totals are
    summed from it. No whole row is shuffled.
    """
    day = partition_date()
    flags = {
        "late": F.col("date_snapshot") != day,
        "null_price": F.col("price").isNull(),
        "offline": ~F.col("f_status_online"),
        "unpadded": (F.length("month") != 2) | (F.length("day") != 2),
    }
    per_key = snapshots.groupBy(day.alias("partition_date"), *row_key).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.max(F.when(flag, F.lit(1)).otherwise(F.lit(0))).alias(f"_{name}") for name, flag in flags.items()],
    )
    copies = F.col("_copies")
    return per_key.groupBy("partition_date").agg(
        F.sum(copies).cast("bigint").alias("row_count"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        *[F.sum(copies * F.col(f"_{name}")).cast("bigint").alias(f"{name}_rows") for name in flags],
    )


# Repeated keys that every task can hold at once: 8 bytes each, about 100 MB as a lookup table.
MOST_REPEATED = 2_000_000


def _key_code() -> Column:
    return F.xxhash64("reference", "date_snapshot")


def repeated_keys(snapshots: DataFrame) -> DataFrame:
    """``code`` of every (reference, date_snapshot) with several rows; now and then also of one that shares its code."""
    return snapshots.groupBy(_key_code().alias("code")).count().where("count > 1").select("code")


def dedup_snapshots(snapshots: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The distinct snapshot rows: one per (reference, date_snapshot), since rows sharing it are copies.

    ``distinct`` groups on the row itself with no aggregate buffers, so it runs
    as a hash aggregate; keeping the first row per key would need a buffer per
    column and fall back to a sort-based aggregate.

    With ``repeated`` (``repeated_keys``, written by the caller) only rows with a repeated
    key are shuffled; the others stay where they are. If there are too many such keys, all rows are shuffled.
    """
    if repeated is None or repeated.count() > MOST_REPEATED:
        return snapshots.distinct()
    is_repeated = _key_code() == F.col("code")
    copies = snapshots.join(F.broadcast(repeated), is_repeated, "left_semi")
    # As ``distinct`` does, let minus zero be zero.
    zeros = {name: F.col(name) + F.lit(0.0) for name, kind in snapshots.dtypes if kind == "double"}
    single = snapshots.join(F.broadcast(repeated), is_repeated, "left_anti").withColumns(zeros)
    return single.unionByName(copies.distinct())


SERIES_KEY = ["classified_ref", "event_type", "event_page", "event_source"]


def counter_daily_increments(counters: DataFrame) -> DataFrame:
    """Daily increments of running totals per (listing, kind, page, source).

    Per series and day the largest total counts; the increment is that minus
    the series' total on its previous day (or the total itself on the first
    day). A series holds at most one row per day after the first aggregate.
    """
    per_day = counters.groupBy(*SERIES_KEY, F.col("date_snapshot").alias("event_date")).agg(
        F.max("nb_occurence_total").alias("_day_total")
    )
    previous = F.lag("_day_total").over(Window.partitionBy(*SERIES_KEY).orderBy("event_date"))
    return per_day.select(
        *SERIES_KEY, "event_date", (F.col("_day_total") - F.coalesce(previous, F.lit(0))).alias("daily_count")
    )
