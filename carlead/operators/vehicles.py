"""Vehicle options and catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlead.functions.dates import partition_date


def vehicle_options(vehicles: DataFrame) -> DataFrame:
    """Distinct (vehicle, option count, option list text, options price); a vehicle can repeat."""
    return vehicles.select("vehicle_id", "nb_options", "options", "total_options_price").distinct()


CATALOG_COLUMNS = [
    "year",
    "month",
    "day",
    "v_label",
    "v_version_id",
    "v_specs_price",
    "r_model",
    "r_make",
    "r_commercial_model",
    "v_start_date",
    "v_end_date",
]

CATALOG_KEY = ["r_make", "r_model", "r_commercial_model", "v_label"]
LISTING_VERSION_KEY = ["vehicle_make", "vehicle_model", "vehicle_commercial_name", "vehicle_version"]


def catalog_projection(catalog: DataFrame) -> DataFrame:
    """Version, make, model, list price and validity columns of the catalogue, all rows kept."""
    return catalog.select(*CATALOG_COLUMNS)


def latest_catalog_versions(catalog: DataFrame) -> DataFrame:
    """One row per catalogue key: the latest catalogue day, then the greatest version id.

    A single map-side-combined ``max`` over a struct ordered by day, version
    and price; no window and no sort.
    """
    best = F.max(F.struct(partition_date().alias("day"), "v_version_id", "v_specs_price"))
    chosen = catalog.groupBy(*CATALOG_KEY).agg(best.alias("_best"))
    return chosen.select(*CATALOG_KEY, "_best.v_version_id", "_best.v_specs_price")


def catalog_price_join(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each listing with the version id and list price of its catalogue version, or NULLs.

    The listing's (make, model, commercial name, version) must equal the
    catalogue key exactly; a NULL part matches nothing. The catalogue has one
    row per key after ``latest_catalog_versions``, so the join never adds rows.
    """
    versions = latest_catalog_versions(catalog)
    condition = [listings[a] == versions[b] for a, b in zip(LISTING_VERSION_KEY, CATALOG_KEY)]
    return listings.join(versions, condition, "left").select(
        *[listings[c] for c in listings.columns], versions["v_version_id"], versions["v_specs_price"]
    )
