"""Jobs that build and write the training and inference tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carlead import config
from carlead.jobs.sqlparts import (
    CLEAN_COUNTERS_CTE,
    COHORT_CTE,
    CONTACT_FILTER,
    DETAIL_FILTER,
    IMPRESSION_FILTER,
    SELLER_CTES,
    events_cte,
    latest_day_total_cte,
)
from carlead.plans import tables as T
from carlead.plans.refresh import COMPLETE, refresh_training_table
from carlead.session import run_folder
from carlead.sources.catalog import replace_table
from carlead.sources.tables import Tables

SHOWN = ["reference", "vehicle_id", "owner_correlation_id", "date_snapshot"]
TRAINING_SHOWN = SHOWN + [
    "nb_options",
    "options",
    "total_options_price",
    "ccl_type_de_bien",
    "niveau_pack",
    "nb_place_parking",
    "selection_pack",
    "total_price",
    "total_price_hors_option",
    "nb_ic",
    "nb_listing",
    "nb_detail",
]
INFERENCE_SHOWN = TRAINING_SHOWN[:-3]
CIRCULATION_DATE = "vehicle_first_circulation_date"


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table (66 columns), from inputs staged in the working folder: every source is read once."""
    return T.training_table(Tables(spark, data_dir), staging=run_folder(spark, "training_inputs"))


def inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring table as a lazy plan (63 columns), without writing it."""
    return T.inference_table(Tables(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with the date of first circulation, from inputs staged in the working folder."""
    staging = run_folder(spark, "training_inputs")
    return T.training_table(Tables(spark, data_dir), staging=staging, extra=[CIRCULATION_DATE])


def single_training_rows(spark: SparkSession, data_dir: str, extra: Sequence[str] = (CIRCULATION_DATE,)) -> DataFrame:
    """The training table with one row per listing snapshot, from inputs staged in the working folder."""
    staging = run_folder(spark, "training_inputs")
    return T.training_table(Tables(spark, data_dir), staging=staging, extra=extra, single=True)


def inference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inference table with the date of first circulation, from inputs staged in the working folder."""
    staging = run_folder(spark, "inference_inputs")
    return T.inference_table(Tables(spark, data_dir), staging=staging, extra=[CIRCULATION_DATE])


def _write_built(plan_of, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    built = plan_of(Tables(spark, data_dir), staging=run_folder(spark, f"{name}_inputs"))
    return replace_table(built, name, run_folder(spark, f"tables/{name}"))


def training_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 66-column training table, replacing the previous one."""
    written = _write_built(T.training_table, spark, data_dir, "training_table")
    return written.select(*TRAINING_SHOWN)


def inference_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 63-column inference table, separate from the training table."""
    written = _write_built(T.inference_table, spark, data_dir, "inference_table")
    return written.select(*INFERENCE_SHOWN)


def training_table_one_row_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table reduced to one deterministic row per listing snapshot."""
    written = replace_table(
        single_training_rows(spark, data_dir, extra=[]), "training_table_by_listing", run_folder(spark, "tables/training_table_by_listing")
    )
    return written.select(*TRAINING_SHOWN)


DAILY_RUNS = 7


def training_table_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the last week of the range into a refreshable training table, then one load day per run.

    The last week's snapshots and counters are taken out of the history once, and the daily runs read only these.
    """
    location = run_folder(spark, "training_table_refresh")
    tables = Tables(spark, data_dir)
    days = [config.DEFAULT_END - dt.timedelta(days=left) for left in range(DAILY_RUNS, -1, -1)]
    refresh_training_table(tables, location, days[0])
    recent = tables.of_load_days(days[1], days[-1], run_folder(spark, "recent_load_days"))
    for day in days[1:]:
        table = refresh_training_table(recent, location, day)
    return table.select(*TRAINING_SHOWN, COMPLETE)


_ENRICHED = """c.*, o.nb_options, o.options, o.total_options_price, p.ccl_type_de_bien, p.niveau_pack,
  s.nb_place_parking, s.selection_pack, s.total_price, s.total_price_hors_option"""

_JOINS = """FROM cohort c
LEFT JOIN (SELECT DISTINCT vehicle_id, nb_options, options, total_options_price FROM vehicles) o
  ON o.vehicle_id = c.vehicle_id
LEFT JOIN packages p ON upper(c.owner_correlation_id) = p.ccl_numero
LEFT JOIN spend s ON upper(c.owner_correlation_id) = s.ccl_numero"""

# The 63 columns of the inference table, as a named subquery ``inference``.
INFERENCE_CTE = f"""{COHORT_CTE}, {SELLER_CTES},
inference AS (
SELECT {_ENRICHED}
{_JOINS}
)"""

# The 66 columns of the training table, as a named subquery ``training``.
TRAINING_CTE = f"""{COHORT_CTE}, {CLEAN_COUNTERS_CTE}, {SELLER_CTES},
{events_cte('contacts_ev', CONTACT_FILTER)}, {latest_day_total_cte('contacts', 'contacts_ev', 'total_ic')},
{events_cte('listing_ev', IMPRESSION_FILTER)}, {latest_day_total_cte('listing', 'listing_ev', 'total_listing')},
{events_cte('detail_ev', DETAIL_FILTER)}, {latest_day_total_cte('detail', 'detail_ev', 'total_detail')},
training AS (
SELECT {_ENRICHED},
  ic.total_ic AS nb_ic, li.total_listing AS nb_listing, de.total_detail AS nb_detail
{_JOINS}
LEFT JOIN contacts ic ON ic.reference = c.reference
LEFT JOIN listing li ON li.reference = c.reference
LEFT JOIN detail de ON de.reference = c.reference
)"""

INFERENCE_TABLE_BUILD_SQL = f"WITH {INFERENCE_CTE} SELECT {', '.join(INFERENCE_SHOWN)} FROM inference"

TRAINING_TABLE_BUILD_SQL = f"WITH {TRAINING_CTE} SELECT {', '.join(TRAINING_SHOWN)} FROM training"

TRAINING_TABLE_DAILY_REFRESH_SQL = f"""WITH {TRAINING_CTE} SELECT {', '.join(TRAINING_SHOWN)},
  date_snapshot + {config.HORIZON_DAYS} <= DATE '{config.DEFAULT_END}' AS outcomes_complete
FROM training"""
