"""Jobs that load, export, replace, append and purge tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carlead import config
from carlead.jobs.builds import TRAINING_CTE, training_table
from carlead.operators import listings as L
from carlead.schemas import COHORT_FIELDS, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS, TRAINING_FIELDS, ddl
from carlead.session import run_folder, table_name
from carlead.sources.catalog import append_rows, replace_table
from carlead.sources.csv import csv_sink, csv_source
from carlead.sources.partitioned import load_snapshot_days, read_loaded_snapshots
from carlead.sources.prediction_store import purge_predictions
from carlead.sources.tables import Tables

CSV_SHOWN = [
    "reference",
    "date_snapshot",
    "owner_correlation_id",
    "zip_code",
    "vehicle_trim_level",
    "vehicle_motorization",
    "vehicle_external_color",
    "constructor_warranty_end_date",
    "vehicle_first_hand",
    "price",
    "good_deal_rate",
    "options",
    "total_options_price",
    "niveau_pack",
    "total_price",
    "nb_ic",
]

PURGE_CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def snapshot_partition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the range's snapshots into a table partitioned by load day; returns the loaded rows."""
    location = f"{run_folder(spark, 'snapshot_partition_ingest')}/listing_snapshots"
    load_snapshot_days(Tables(spark, data_dir).listing_snapshots, location, config.DEFAULT_START, config.DEFAULT_END)
    return read_loaded_snapshots(spark, location, ddl(SNAPSHOT_FIELDS), SNAPSHOT_COLUMNS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 66-column training table as a headed CSV folder and read it back losslessly."""
    location = f"{run_folder(spark, 'csv_export')}/training_table_csv"
    csv_sink(training_table(spark, data_dir), location)
    return csv_source(spark, location, ddl(TRAINING_FIELDS)).select(*CSV_SHOWN)


CSV_EXPORT_SQL = f"WITH {TRAINING_CTE} SELECT {', '.join(CSV_SHOWN)} FROM training"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the cohort as a named table twice in a row; the table holds one copy."""
    name = table_name("cohort")
    cohort = L.listing_cohort(Tables(spark, data_dir).listing_snapshots)
    replace_table(cohort, name, run_folder(spark, f"table_replace/{name}"))
    return replace_table(cohort, name, run_folder(spark, f"table_replace/{name}"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cohorts of two successive ranges to a typed table created when absent."""
    name = table_name("cohort_history")
    location = f"{run_folder(spark, 'table_append')}/{name}"
    snapshots = Tables(spark, data_dir).listing_snapshots
    ranges = [(config.DEFAULT_START, dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), config.DEFAULT_END)]
    for start, end in ranges:
        table = append_rows(L.listing_cohort(snapshots, start, end), name, location, ddl(COHORT_FIELDS))
    return table


def prediction_store_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove predictions written before 2024-03-01 UTC, writing the store to a new location."""
    location = f"{run_folder(spark, 'prediction_store_purge')}/prediction_store"
    return purge_predictions(Tables(spark, data_dir).prediction_store, PURGE_CUTOFF, location)


PREDICTION_STORE_PURGE_SQL = """SELECT reference, final_prediction, model_version, written_at FROM prediction_store
WHERE written_at IS NULL OR NOT (written_at < TIMESTAMPTZ '2024-03-01 00:00:00+00')"""
