"""The feature table: row-wise text and date features, catalogue price, trim index
and target encodings.

Row-wise features are built-in expressions in one projection. The two fitted
steps (trim index, target encoding) are learned on training rows only, kept
as small tables, saved beside a model and applied to unseen rows by joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.functions import colors, dates, language, text
from carlead.operators import statistics as ST
from carlead.operators.vehicles import catalog_price_join
from carlead.sources.catalog import write_parquet

IDENTIFIERS = ("reference", "vehicle_id", "owner_correlation_id")


def with_text_features(rows: DataFrame) -> DataFrame:
    """Add postal prefix, motor type, option flags, warranty and age days, colour, adjective and language.

    Without a circulation-date column, vehicle age falls back to the model year.
    """
    if "vehicle_first_circulation_date" in rows.columns:
        age = dates.vehicle_age_days()
    else:
        age = (F.year("date_snapshot") - F.col("vehicle_year")) * F.lit(365)
    staged = rows.withColumns(
        {
            "zip_prefix": text.postal_prefix(F.col("zip_code")),
            "motor_type": text.motor_type(F.col("vehicle_motorization")),
            "options_norm": text.normalize_options(F.col("options")),
            "has_options": text.has_options(F.col("options")),
            "diff_warranty": dates.warranty_days(),
            "diff_circulation": age,
        }
    )
    staged = language.with_language(staged, "vehicle_external_color", "color_lang")
    return colors.with_color_split(staged, "vehicle_external_color")


@dataclass
class FittedEncoders:
    """Statistics learned on training rows: trim medians, model means and target means."""

    trim_prices: DataFrame
    model_prices: DataFrame
    target_means: DataFrame

    def save(self, location: str) -> None:
        for name, table in self._tables().items():
            table.write.mode("overwrite").parquet(f"{location}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FittedEncoders":
        return cls(*[spark.read.parquet(f"{location}/{name}") for name in ("trim_prices", "model_prices", "target_means")])

    def _tables(self) -> dict[str, DataFrame]:
        return {"trim_prices": self.trim_prices, "model_prices": self.model_prices, "target_means": self.target_means}


def priced_features(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row-wise features plus the latest catalogue version's list price.

    All text but the identifiers is lower-cased first, on both sides, so that a
    make written in two ways is one make to the price groups and encodings.
    """
    lowered = text.lowercase_strings(rows, keep=IDENTIFIERS)
    return catalog_price_join(with_text_features(lowered), text.lowercase_strings(catalog, keep=["v_version_id"]))


def fit_encoders(priced: DataFrame, target: str = "nb_ic") -> FittedEncoders:
    """Fit the trim index on distinct listing snapshots and the target means on all training rows."""
    listings = priced.select(
        "reference", "date_snapshot", "vehicle_make", "vehicle_model", "vehicle_commercial_name",
        "vehicle_trim_level", "v_specs_price",
    ).distinct()
    return FittedEncoders(
        trim_prices=ST.trim_median_price(listings),
        model_prices=ST.model_mean_price(listings),
        target_means=ST.fit_target_encoding(priced, target=target),
    )


def apply_encoders(priced: DataFrame, encoders: FittedEncoders) -> DataFrame:
    """Add ``trim_level_normalized`` and the five ``*_encoded`` columns."""
    indexed = ST.apply_trim_index(priced, encoders.trim_prices, encoders.model_prices)
    return ST.apply_target_encoding(indexed, encoders.target_means)


def apply_encoders_out_of_fold(priced: DataFrame, encoders: FittedEncoders, target: str = "nb_ic") -> DataFrame:
    """The same columns for fitting a model: the target means leave out each row's own fold of listings."""
    indexed = ST.apply_trim_index(priced, encoders.trim_prices, encoders.model_prices)
    return ST.out_of_fold_encoding(indexed, target=target)


def feature_table(
    training: DataFrame, catalog: DataFrame, target: str = "nb_ic", staging: str | None = None
) -> tuple[DataFrame, FittedEncoders]:
    """Derive every feature of the training rows; returns the rows and the fitted encoders.

    The priced rows feed three fitted statistics and the final projection;
    with ``staging`` they are written there once and read back, so the
    training table and the text features are computed once.
    """
    priced = priced_features(training, catalog)
    if staging is not None:
        priced = write_parquet(priced, f"{staging}/priced")
    encoders = fit_encoders(priced, target)
    if staging is not None:
        encoders.save(f"{staging}/encoders")
        encoders = FittedEncoders.load(priced.sparkSession, f"{staging}/encoders")
    return apply_encoders(priced, encoders), encoders
