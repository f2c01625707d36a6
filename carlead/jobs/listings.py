"""Jobs over the listing snapshots and the vehicle tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlead import config
from carlead.jobs.sqlparts import (
    CALENDAR_CTE,
    COHORT_CTE,
    PARTITION_DATE,
    RANGE,
    SNAPSHOT_COLUMNS_SQL,
)
from carlead.operators import listings as L
from carlead.operators import vehicles as V
from carlead.schemas import SNAPSHOT_COLUMNS
from carlead.sources.tables import Tables, date_partition_scan


def snapshot_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose load partition lies in the default range, all 59 columns."""
    snapshots = Tables(spark, data_dir).listing_snapshots
    return date_partition_scan(snapshots, config.DEFAULT_START, config.DEFAULT_END).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_RANGE_SCAN_SQL = f"""
SELECT {SNAPSHOT_COLUMNS_SQL} FROM listing_snapshots WHERE {PARTITION_DATE} BETWEEN {RANGE}
"""


def listing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings of the default range: 54 columns, duplicates kept."""
    return L.listing_cohort(Tables(spark, data_dir).listing_snapshots)


LISTING_COHORT_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort"


def cohort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort sorted by snapshot day, then reference, for export."""
    return listing_cohort(spark, data_dir).orderBy("date_snapshot", "reference")


COHORT_ORDER_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort ORDER BY date_snapshot, reference"


def table_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Any ten cohort rows for a quick look; Spark stops reading once it has them."""
    return listing_cohort(spark, data_dir).limit(rows)


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's 11 version, make, model, price and validity columns."""
    return V.catalog_projection(Tables(spark, data_dir).vehicle_catalog)


CATALOG_PROJECTION_SQL = """
SELECT year, month, day, v_label, v_version_id, v_specs_price, r_model, r_make, r_commercial_model,
       v_start_date, v_end_date
FROM vehicle_catalog
"""


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshot days with some listing online, loaded in the default range."""
    return L.snapshot_calendar(Tables(spark, data_dir).listing_snapshots)


SNAPSHOT_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM calendar"


def vehicle_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct option records per vehicle."""
    return V.vehicle_options(Tables(spark, data_dir).vehicles)


VEHICLE_OPTIONS_SQL = "SELECT DISTINCT vehicle_id, nb_options, options, total_options_price FROM vehicles"
