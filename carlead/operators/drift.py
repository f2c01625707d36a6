"""How far the distribution of each feature has moved between two periods.

All features are counted in one pass: every row gives one short (feature, value)
row per feature, and these are counted per value map-side. Everything after
that works on the value counts, which are written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carlead.sources.catalog import write_parquet

LEAST_SHARE = 0.0001
TENTHS = range(1, 10)


def value_counts(rows: DataFrame, features: Sequence[str], baseline: Column) -> DataFrame:
    """Per feature and value, its rows in the ``baseline`` period and in the other one.

    Numbers are in ``number``, texts and flags in ``label``; a missing value (NULL
    or NaN) has neither.
    """
    entries = []
    for name in features:
        column, numeric = F.col(name), isinstance(rows.schema[name].dataType, NumericType)
        number = F.nanvl(column.cast("double"), F.lit(None).cast("double")) if numeric else F.lit(None).cast("double")
        label = F.lit(None).cast("string") if numeric else column.cast("string")
        entries.append(F.struct(F.lit(name).alias("feature"), number.alias("number"), label.alias("label")))
    long_rows = rows.select(F.coalesce(baseline, F.lit(False)).alias("_base"), F.explode(F.array(*entries)).alias("_entry"))
    return long_rows.groupBy("_entry.feature", "_entry.number", "_entry.label").agg(
        F.count_if("_base").alias("base"), F.count_if(~F.col("_base")).alias("recent")
    )


def tenth_edges(counts: DataFrame, staging: str) -> DataFrame:
    """Per numeric feature, ``edges``: the smallest baseline values that reach one to nine tenths of its rows.

    Exact, from running counts over range-partitioned values: each partition is
    summed on its own and starts at the total of those before it, so a feature
    with very many values is spread over tasks.
    """
    values = counts.where("number IS NOT NULL AND base > 0").select("feature", "number", "base")
    placed = write_parquet(
        values.repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id()), f"{staging}/ordered_values"
    )
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("feature", "part").agg(F.sum("base").alias("_rows"))
    parts = parts.select(
        "feature",
        "part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy("feature")).alias("_all"),
    )
    running = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.withColumn("_running", F.sum("base").over(running)).join(parts, ["feature", "part"])
    reach = 10 * (F.col("_start") + F.col("_running"))
    edges = [F.min(F.when(reach >= k * F.col("_all"), F.col("number"))) for k in TENTHS]
    return reached.groupBy("feature").agg(F.array(*edges).alias("edges"))


def feature_drift(rows: DataFrame, features: Sequence[str], baseline: Column, staging: str) -> DataFrame:
    """One row per feature: missing shares of both periods and the population stability index between them.

    Bins: missing values; for numbers the tenths of the baseline; for texts and flags
    each value with at least 1% of the baseline rows, and all others together. A share
    counts as at least 0.0001. A period without rows gives NULL. ``staging`` names a
    new shared folder.
    """
    counts = write_parquet(value_counts(rows, features, baseline), f"{staging}/value_counts")
    missing = F.col("number").isNull() & F.col("label").isNull()
    totals = counts.groupBy("feature").agg(
        F.sum("base").alias("all_base"),
        F.sum("recent").alias("all_recent"),
        F.coalesce(F.sum(F.when(missing, F.col("base"))), F.lit(0)).alias("missing_base"),
        F.coalesce(F.sum(F.when(missing, F.col("recent"))), F.lit(0)).alias("missing_recent"),
    )
    # Both side tables have one row per feature.
    known = counts.join(F.broadcast(totals), "feature").join(F.broadcast(tenth_edges(counts, staging)), "feature", "left")
    edge = F.when(F.col("number").isNotNull(), F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("number"))), F.lit(0)))
    frequent = F.when(100 * F.col("base") >= F.col("all_base"), F.col("label"))
    bins = known.groupBy("feature", missing.alias("_missing"), edge.alias("_edge"), frequent.alias("_label")).agg(
        F.sum("base").alias("base"), F.sum("recent").alias("recent"),
        F.first("all_base").alias("all_base"), F.first("all_recent").alias("all_recent"),
    )
    share = lambda part, whole: F.greatest(F.try_divide(part, whole), F.when(F.col(whole) > 0, LEAST_SHARE))
    b, r = share("base", "all_base"), share("recent", "all_recent")
    drift = bins.groupBy("feature").agg(F.sum((r - b) * F.ln(r / b)).alias("drift"))
    names = rows.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        F.try_divide("missing_base", "all_base").alias("baseline_missing"),
        F.try_divide("missing_recent", "all_recent").alias("recent_missing"),
        "drift",
    )
