"""Feature jobs: text, date, colour and price columns of new listings, and fitted encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.functions import colors, dates, language, text
from carlead.jobs.builds import TRAINING_CTE, training_rows, training_table
from carlead.jobs.sqlparts import COHORT_CTE, PARTITION_DATE
from carlead.operators import listings as L
from carlead.operators.analytics import price_position
from carlead.operators import statistics as ST
from carlead.operators.vehicles import LISTING_VERSION_KEY
from carlead.operators.vehicles import catalog_price_join as join_catalog_price
from carlead.plans.features import feature_table, with_text_features
from carlead.session import run_folder
from carlead.sources.catalog import write_parquet
from carlead.sources.csv import csv_sink
from carlead.schemas import COHORT_COLUMNS, COHORT_FIELDS
from carlead.sources.tables import Tables

KEY = ["reference", "date_snapshot"]


def distinct_cohort(spark: SparkSession, data_dir: str, columns: list[str] = COHORT_COLUMNS) -> DataFrame:
    """The new listings with the given columns, one row per (reference, date_snapshot).

    Rows sharing that key are copies. The columns are selected before the copies
    collapse, so only they are read and shuffled.
    """
    return L.listing_cohort(Tables(spark, data_dir).listing_snapshots, columns=columns).distinct()


DISTINCT_COHORT_CTE = f"{COHORT_CTE}, listings AS (SELECT DISTINCT * FROM cohort)"


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the new-listing rows in Unicode lower case."""
    return text.lowercase_strings(distinct_cohort(spark, data_dir))


LOWERCASE_TEXT_SQL = f"WITH {DISTINCT_COHORT_CTE} SELECT " + ", ".join(
    f"lower({name}) AS {name}" if kind == "string" else name for name, kind in COHORT_FIELDS
) + " FROM listings"


def postal_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department code of each new listing: the first two characters of its postal code."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "zip_code"])
    return rows.select(*KEY, text.postal_prefix(F.col("zip_code")).alias("zip_prefix"))


POSTAL_PREFIX_SQL = f"WITH {DISTINCT_COHORT_CTE} SELECT reference, date_snapshot, substr(zip_code, 1, 2) AS zip_prefix FROM listings"


def motor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine type token of a three-word motorisation text."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_motorization"])
    return rows.select(*KEY, text.motor_type(F.col("vehicle_motorization")).alias("motor_type"))


MOTOR_TYPE_SQL = f"""WITH {DISTINCT_COHORT_CTE},
toks AS (SELECT reference, date_snapshot, regexp_extract_all(vehicle_motorization, '\\S+') AS t FROM listings)
SELECT reference, date_snapshot, CASE WHEN len(t) = 3 THEN t[2] END AS motor_type FROM toks"""


def normalize_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle row's option list, with anything not bracketed turned into ``'[]'``."""
    vehicles = Tables(spark, data_dir).vehicles
    return vehicles.select("vehicle_id", text.normalize_options(F.col("options")).alias("options_norm"))


NORMALIZE_OPTIONS_SQL = """SELECT vehicle_id,
  CASE WHEN starts_with(options, '[') AND ends_with(options, ']') THEN options ELSE '[]' END AS options_norm
FROM vehicles"""


def has_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicle rows whose normalised option list is not empty."""
    vehicles = Tables(spark, data_dir).vehicles
    return vehicles.select("vehicle_id", "options", text.has_options(F.col("options")).alias("has_options"))


HAS_OPTIONS_SQL = """SELECT vehicle_id, options,
  CASE WHEN starts_with(options, '[') AND ends_with(options, ']')
        AND regexp_matches(substr(options, 2, length(options) - 2), '\\S') THEN 1 ELSE 0 END AS has_options
FROM vehicles"""


def warranty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of manufacturer warranty left at each new listing's snapshot."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "constructor_warranty_end_date"])
    return rows.select(*KEY, dates.warranty_days().alias("diff_warranty"))


WARRANTY_DAYS_SQL = f"""WITH {DISTINCT_COHORT_CTE}
SELECT reference, date_snapshot, CAST(constructor_warranty_end_date - date_snapshot AS INTEGER) AS diff_warranty
FROM listings"""


def vehicle_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle age in days at the snapshot, from the circulation date or else the model year."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_first_circulation_date", "vehicle_year"])
    return rows.select(*KEY, dates.vehicle_age_days().alias("diff_circulation"))


VEHICLE_AGE_DAYS_SQL = f"""
SELECT DISTINCT reference, date_snapshot,
  CAST(coalesce(date_snapshot - vehicle_first_circulation_date,
                (year(date_snapshot) - vehicle_year) * 365) AS INTEGER) AS diff_circulation
FROM listing_snapshots
WHERE f_status_online AND {PARTITION_DATE} BETWEEN DATE '2023-11-01' AND DATE '2024-05-16'
  AND {PARTITION_DATE} = first_online_date + 1
"""


def extract_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leftmost colour word of each exterior colour text, as written and in French."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_external_color"])
    raw = colors.color_raw(F.col("vehicle_external_color"))
    return rows.select(*KEY, raw.alias("color_raw"), colors.color_french(raw).alias("color_fr"))


_WORDS_SQL = "blue|red|green|yellow|orange|purple|pink|gray|grey|black|white|brown|bleu|rouge|vert|jaune|violet|rose|gris|noir|blanc|marron"

EXTRACT_COLOR_SQL = f"""WITH {DISTINCT_COHORT_CTE},
hits AS (
  SELECT reference, date_snapshot,
    nullif(regexp_extract(vehicle_external_color,
      '(?i)(?:^|[^\\p{{L}}\\p{{N}}_])({_WORDS_SQL})(?:[^\\p{{L}}\\p{{N}}_]|$)', 1), '') AS color_raw
  FROM listings
)
SELECT reference, date_snapshot, color_raw,
  CASE lower(color_raw)
    WHEN 'blue' THEN 'bleu' WHEN 'red' THEN 'rouge' WHEN 'green' THEN 'vert' WHEN 'yellow' THEN 'jaune'
    WHEN 'purple' THEN 'violet' WHEN 'pink' THEN 'rose' WHEN 'gray' THEN 'gris' WHEN 'grey' THEN 'gris'
    WHEN 'black' THEN 'noir' WHEN 'white' THEN 'blanc' WHEN 'brown' THEN 'marron'
    ELSE lower(color_raw) END AS color_fr
FROM hits"""


def split_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exterior colour text split into a canonical colour and a descriptive adjective."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_external_color"])
    return colors.with_color_split(rows, "vehicle_external_color").select(*KEY, "color", "adjective")


def tag_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language code of each new listing's colour phrase, or ``'Unknown'``."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_external_color"])
    return language.with_language(rows, "vehicle_external_color", "lang")


def extract_adjectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjectives and adjective pairs of each English or French colour phrase."""
    rows = distinct_cohort(spark, data_dir, [*KEY, "vehicle_external_color"])
    tagged = language.with_language(rows, "vehicle_external_color", "lang")
    return language.with_adjectives(tagged, "vehicle_external_color", "lang", "adjectives")


def priced_listings(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ("vehicle_trim_level",)) -> DataFrame:
    """Each new listing's version columns, the ``extra`` ones and its catalogue version and list price."""
    listings = distinct_cohort(spark, data_dir, [*KEY, *LISTING_VERSION_KEY, *extra])
    return join_catalog_price(listings, Tables(spark, data_dir).vehicle_catalog)


def catalog_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new listing with the version id and list price of its latest catalogue version."""
    return priced_listings(spark, data_dir, extra=()).select(*KEY, "v_version_id", "v_specs_price")


PRICED_CTE = f"""{DISTINCT_COHORT_CTE},
cat AS (
  SELECT r_make, r_model, r_commercial_model, v_label, v_version_id, v_specs_price, {PARTITION_DATE} AS cday
  FROM vehicle_catalog
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY r_make, r_model, r_commercial_model, v_label
                                 ORDER BY cday DESC, v_version_id DESC, v_specs_price DESC NULLS LAST) AS rn
    FROM cat) WHERE rn = 1
),
priced AS (
  SELECT l.*, b.v_version_id, b.v_specs_price
  FROM listings l LEFT JOIN best b
    ON l.vehicle_make = b.r_make AND l.vehicle_model = b.r_model
   AND l.vehicle_commercial_name = b.r_commercial_model AND l.vehicle_version = b.v_label
)"""

CATALOG_PRICE_JOIN_SQL = f"WITH {PRICED_CTE} SELECT reference, date_snapshot, v_version_id, v_specs_price FROM priced"


def trim_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median list price per make, model, commercial name and trim."""
    return ST.trim_median_price(priced_listings(spark, data_dir))


_TRIM_GROUPS = """FROM priced
WHERE vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL AND vehicle_commercial_name IS NOT NULL
GROUP BY vehicle_make, vehicle_model, vehicle_commercial_name, coalesce(vehicle_trim_level, '')"""

TRIM_MEDIAN_PRICE_SQL = f"""WITH {PRICED_CTE}
SELECT vehicle_make, vehicle_model, vehicle_commercial_name, coalesce(vehicle_trim_level, '') AS vehicle_trim_level,
       median(v_specs_price) AS trim_price
{_TRIM_GROUPS}"""


def approx_trim_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median list price per trim group, within a 1% rank error."""
    return ST.approx_trim_median_price(priced_listings(spark, data_dir))


def model_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list price per make, model and commercial name."""
    return ST.model_mean_price(priced_listings(spark, data_dir, extra=()))


_MODEL_MEANS = """SELECT vehicle_make, vehicle_model, vehicle_commercial_name, avg(v_specs_price) AS comm_model_price
FROM priced
WHERE vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL AND vehicle_commercial_name IS NOT NULL
GROUP BY vehicle_make, vehicle_model, vehicle_commercial_name"""

MODEL_MEAN_PRICE_SQL = f"WITH {PRICED_CTE} {_MODEL_MEANS}"


def trim_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new listing's trim median price relative to its commercial model's mean price."""
    priced = priced_listings(spark, data_dir)
    indexed = ST.apply_trim_index(priced, ST.trim_median_price(priced), ST.model_mean_price(priced))
    return indexed.select(*KEY, "trim_level_normalized")


TRIM_PRICE_INDEX_SQL = f"""WITH {PRICED_CTE},
trims AS (
  SELECT vehicle_make, vehicle_model, vehicle_commercial_name, coalesce(vehicle_trim_level, '') AS trim_key,
         median(v_specs_price) AS trim_price
  {_TRIM_GROUPS}
),
models AS ({_MODEL_MEANS})
SELECT p.reference, p.date_snapshot,
  coalesce(t.trim_price / (m.comm_model_price + 0.000001), 1.0) AS trim_level_normalized
FROM priced p
LEFT JOIN trims t ON p.vehicle_make = t.vehicle_make AND p.vehicle_model = t.vehicle_model
  AND p.vehicle_commercial_name = t.vehicle_commercial_name AND coalesce(p.vehicle_trim_level, '') = t.trim_key
LEFT JOIN models m ON p.vehicle_make = m.vehicle_make AND p.vehicle_model = m.vehicle_model
  AND p.vehicle_commercial_name = m.vehicle_commercial_name"""


def category_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean contact count per vehicle make over the training rows."""
    return ST.category_target_mean(training_table(spark, data_dir), "vehicle_make", "nb_ic")


CATEGORY_TARGET_MEAN_SQL = f"""WITH {TRAINING_CTE}
SELECT vehicle_make, avg(CAST(nb_ic AS DOUBLE)) AS target_mean
FROM training WHERE vehicle_make IS NOT NULL GROUP BY vehicle_make"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unsmoothed target-mean encodings added to each training row."""
    features = with_text_features(training_table(spark, data_dir)).select(
        *KEY, *ST.ENCODINGS.keys(), "nb_ic"
    )
    folder = run_folder(spark, "target_encode")
    rows = write_parquet(features, f"{folder}/rows")
    stats = write_parquet(ST.fit_target_encoding(rows), f"{folder}/target_means")
    encoded = ST.apply_target_encoding(rows, stats)
    return encoded.select(*KEY, *ST.ENCODINGS.values())


FEATURE_COLUMNS = [
    "zip_prefix",
    "motor_type",
    "options_norm",
    "has_options",
    "diff_warranty",
    "diff_circulation",
    "color",
    "adjective",
    "color_lang",
    "v_version_id",
    "v_specs_price",
    "trim_level_normalized",
    *ST.ENCODINGS.values(),
]


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every feature of the training table, save the fitted encoders and export the rows.

    The feature rows are written as Parquet (read back, cutting the lineage)
    and exported as a headed CSV folder for training tools outside Spark.
    """
    folder = run_folder(spark, "feature_table_build")
    rows, _encoders = feature_table(
        training_rows(spark, data_dir), Tables(spark, data_dir).vehicle_catalog, staging=folder
    )
    written = write_parquet(rows, f"{folder}/features")
    csv_sink(written, f"{folder}/features_csv")
    return written.select(*KEY, "vehicle_id", "nb_ic", *FEATURE_COLUMNS)


def price_position_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new listing's asking price relative to the median asking price of its make, model and year."""
    return price_position(distinct_cohort(spark, data_dir, [*KEY, "vehicle_make", "vehicle_model", "vehicle_year", "price"]))


def language_tag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the language tagger agrees with the labelled language of whole documents, per language.

    Every document is tagged over its whole text. The shared function words were
    chosen with word counts of such documents, so this is no held-out measure.
    """
    documents = Tables(spark, data_dir).documents.select("lang", "text")
    tagged = language.with_language(documents, "text", "tagged")
    return tagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(F.col("tagged") == F.col("lang"), 1).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("documents"))
