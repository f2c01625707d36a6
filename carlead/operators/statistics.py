"""Fitted group statistics: trim price index and unsmoothed target encoding.

Fitting is a grouped aggregate (combined map-side, so a popular make never
gathers its rows in one task); applying is a left equi-join to the fitted
table, which holds one row per category value and is broadcast when its
measured size allows. The fitted tables are plain DataFrames that can be
saved beside a model and applied to unseen rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlead import config

MODEL_KEY = ["vehicle_make", "vehicle_model", "vehicle_commercial_name"]
TRIM_KEY = MODEL_KEY + ["vehicle_trim_level"]


def _with_trim_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_trim", F.coalesce(F.col("vehicle_trim_level"), F.lit("")))


def _complete_model_key(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("vehicle_make").isNotNull() & F.col("vehicle_model").isNotNull() & F.col("vehicle_commercial_name").isNotNull())


def trim_median_price(priced: DataFrame, price: str = "v_specs_price") -> DataFrame:
    """Exact median price per make, model, commercial name and trim (NULL trim as ``''``).

    ``median`` interpolates between the two middle values for an even count;
    its buffer holds one count per distinct price, so memory follows the
    number of distinct prices in a group, not its row count.
    """
    rows = _with_trim_key(_complete_model_key(priced))
    stats = rows.groupBy(*MODEL_KEY, "_trim").agg(F.median(price).alias("trim_price"))
    return stats.withColumnRenamed("_trim", "vehicle_trim_level")


def approx_trim_median_price(priced: DataFrame, price: str = "v_specs_price", accuracy: int = 1000) -> DataFrame:
    """Approximate median per trim group: an actual price within ``1/accuracy`` of the middle rank.

    Each group keeps a quantile sketch whose size grows with ``accuracy``, not
    with its row count; 1000 bounds the rank error at 0.1% of the group.
    """
    rows = _with_trim_key(_complete_model_key(priced))
    stats = rows.groupBy(*MODEL_KEY, "_trim").agg(F.percentile_approx(price, 0.5, accuracy).alias("trim_price"))
    return stats.withColumnRenamed("_trim", "vehicle_trim_level")


def model_mean_price(priced: DataFrame, price: str = "v_specs_price") -> DataFrame:
    """Mean price per make, model and commercial name, each row counting once."""
    return _complete_model_key(priced).groupBy(*MODEL_KEY).agg(F.avg(price).alias("comm_model_price"))


def apply_trim_index(
    rows: DataFrame, trim_stats: DataFrame, model_stats: DataFrame, output: str = "trim_level_normalized"
) -> DataFrame:
    """Add ``trim price / (model mean price + 1e-6)``, or 1.0 when a statistic or a key part is missing.

    Plain equi-joins: a NULL make, model or commercial name matches no group.
    """
    keyed = _with_trim_key(rows)
    trims = trim_stats.withColumnRenamed("vehicle_trim_level", "_trim")
    joined = keyed.join(trims, MODEL_KEY + ["_trim"], "left").join(model_stats, MODEL_KEY, "left")
    ratio = F.try_divide(F.col("trim_price"), F.col("comm_model_price") + F.lit(config.TRIM_INDEX_EPSILON))
    return joined.withColumn(output, F.coalesce(ratio, F.lit(1.0))).drop("_trim", "trim_price", "comm_model_price")


def category_target_mean(rows: DataFrame, column: str, target: str = "nb_ic") -> DataFrame:
    """Mean target per non-NULL category value; NULL targets are skipped."""
    return rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.avg(F.col(target).cast("double")).alias("target_mean"))


# Category columns of the target encoding and the names of their encodings.
ENCODINGS = {
    "vehicle_commercial_name": "vehicle_commercial_name_encoded",
    "vehicle_model": "vehicle_model_encoded",
    "vehicle_make": "vehicle_make_encoded",
    "motor_type": "vehicle_motor_encoded",
    "adjective": "vehicle_adj_encoded",
}


def fit_target_encoding(
    rows: DataFrame, columns: Sequence[str] = tuple(ENCODINGS), target: str = "nb_ic"
) -> DataFrame:
    """All category means in one pass: rows become (feature, value, target) and are grouped once.

    Result: one row per (feature, non-NULL value) with its ``target_mean``.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = rows.select(pairs.alias("_p"), F.col(target).cast("double").alias("_target")).select("_p.*", "_target")
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.avg("_target").alias("target_mean"))


def apply_target_encoding(
    rows: DataFrame, stats: DataFrame, encodings: Mapping[str, str] = ENCODINGS
) -> DataFrame:
    """Add one encoding column per category; a NULL or unseen value encodes to NULL."""
    result = rows
    for column, name in encodings.items():
        lookup = stats.where(F.col("feature") == column).select(
            F.col("value").alias(f"_{name}_value"), F.col("target_mean").alias(name)
        )
        result = result.join(lookup, result[column].cast("string") == lookup[f"_{name}_value"], "left").drop(
            f"_{name}_value"
        )
    return result


def out_of_fold_encoding(
    rows: DataFrame, fold_key: str = "reference", folds: int = 5, target: str = "nb_ic", encodings: Mapping[str, str] = ENCODINGS
) -> DataFrame:
    """Add each encoding column as the mean target of the same category in the other folds.

    Folds are dealt by a hash of ``fold_key``, so all rows of a listing are in one and no
    row's own target, or its copy's, is in its features. A category without a target in
    other folds encodes to NULL, as an unseen one does.
    """
    fold = F.pmod(F.xxhash64(fold_key), F.lit(folds))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in encodings]))
    long = rows.select(fold.alias("fold"), F.col(target).cast("double").alias("_target"), pairs.alias("_p")).where("_p.value IS NOT NULL")
    sums = long.groupBy("_p.feature", "_p.value", "fold").agg(F.coalesce(F.sum("_target"), F.lit(0.0)).alias("total"), F.count("_target").alias("rows"))
    # At most as many rows per category as there are folds.
    category = Window.partitionBy("feature", "value")
    others = lambda name: F.sum(name).over(category) - F.col(name)
    means = sums.withColumn("mean", F.try_divide(others("total"), others("rows")))
    result = rows.withColumn("_fold", fold)
    for column, name in encodings.items():
        lookup = means.where(F.col("feature") == column).select(
            F.col("value").alias("_value"), F.col("fold").alias("_value_fold"), F.col("mean").alias(name)
        )
        same = (result[column].cast("string") == lookup["_value"]) & (result["_fold"] == lookup["_value_fold"])
        result = result.join(lookup, same, "left").drop("_value", "_value_fold")
    return result.drop("_fold")
