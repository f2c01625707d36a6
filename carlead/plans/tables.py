"""The training and inference tables: new listings with options, seller package,
seller spend and, for training, their 45-day outcomes.

Plan shape, chosen for large inputs:

* each source is scanned once for the range: the three outcomes come from a
  single counter scan tagged by kind; when the caller names a staging folder,
  one scan of the snapshots gives the cohort and the calendar, and one scan of
  the order lines serves packages and spend;
* the outcomes are aggregated per listing right after the band join and reuse
  its partitioning on ``reference``;
* package and spend are merged into one seller table first, so the cohort is
  joined to sellers once; that table is one to a few rows per seller and is
  broadcast when its measured size allows, and a hot dealer's listings are
  split by adaptive skew handling when it is not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlead import config
from carlead.operators import listings as L
from carlead.operators import sellers as S
from carlead.operators.temporal import horizon_join, latest_day_totals
from carlead.operators.vehicles import vehicle_options
from carlead.schemas import COHORT_COLUMNS, INFERENCE_COLUMNS, TRAINING_COLUMNS
from carlead.sources.catalog import write_parquet
from carlead.sources.tables import Tables, date_partition_scan


@dataclass(frozen=True)
class BuildParameters:
    start: dt.date = config.DEFAULT_START
    end: dt.date = config.DEFAULT_END
    site: str = config.MAIN_SITE
    horizon_days: int = config.HORIZON_DAYS


OUTCOME_NAMES = {L.CONTACT: "nb_ic", L.IMPRESSION: "nb_listing", L.DETAIL_VIEW: "nb_detail"}


def listing_outcomes(cohort: DataFrame, cleaned_counters: DataFrame, horizon_days: int = config.HORIZON_DAYS) -> DataFrame:
    """Per listing: contacts, impressions and detail views on each kind's last day in the horizon.

    One band join for all three kinds; a listing without any event of a kind
    gets NULL for it.
    """
    return event_outcomes(cohort, L.outcome_events(cleaned_counters), horizon_days)


def event_outcomes(cohort: DataFrame, events: DataFrame, horizon_days: int = config.HORIZON_DAYS) -> DataFrame:
    """``listing_outcomes`` from events already tagged by kind, single or summed by listing, kind and day."""
    pairs = horizon_join(cohort, events, days=horizon_days)
    totals = latest_day_totals(pairs, keys=["reference", "kind"], output="total")
    return totals.groupBy("reference").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("total"))).alias(name) for kind, name in OUTCOME_NAMES.items()]
    )


def cohort_and_calendar(
    tables: Tables, params: BuildParameters, columns: Sequence[str], staging: str | None
) -> tuple[DataFrame, DataFrame]:
    """New listings with the given columns, and the distinct snapshot days.

    With ``staging``, the listings are written there and the days are gathered
    during that write: one scan serves both. The number of days is bounded by
    the date range.
    """
    snapshots = tables.listing_snapshots
    if staging is None:
        cohort = L.listing_cohort(snapshots, params.start, params.end, columns)
        return cohort, L.snapshot_calendar(snapshots, params.start, params.end)
    found, seen = listings_with_days(snapshots, params.start, params.end, columns)
    cohort = write_parquet(found, f"{staging}/cohort")
    return cohort, seen_days(snapshots.sparkSession, seen)


def listings_with_days(
    snapshots: DataFrame, start: dt.date, end: dt.date, columns: Sequence[str | Column]
) -> tuple[DataFrame, Observation]:
    """New listings, and an observation that gathers the snapshot days of all online rows while they are written.

    Every online row must pass the observation, but only new listings take their columns along:
    they are a small part of the snapshots, and copying wide rows would take most of the scan's time.
    """
    seen = Observation()
    online = date_partition_scan(snapshots, start, end).where("f_status_online")
    rows = online.select("date_snapshot", F.when(L.is_new_listing(), F.struct(*columns)).alias("_new"))
    rows = rows.observe(seen, F.collect_set("date_snapshot").alias("days"))
    return rows.where(F.col("_new").isNotNull()).select("_new.*"), seen


def seen_days(spark: SparkSession, seen: Observation) -> DataFrame:
    """The days gathered by ``listings_with_days``, once its listings are written."""
    return spark.createDataFrame([(day,) for day in seen.get["days"]], "date_snapshot date")


def seller_tables(
    tables: Tables, params: BuildParameters, calendar: DataFrame, staging: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(first-day package tiers, first-day spend) of every seller, from one calendar.

    With ``staging``, the order lines on their first active day are written there
    once for both.
    """
    lines = S.product_lookup(tables.subscriptions, tables.products)
    valid = S.valid_subscriptions(lines, params.site, config.ALL_FAMILIES)
    first_days = S.subscription_first_days(valid, calendar)
    if staging is not None:
        first_days = write_parquet(first_days, f"{staging}/order_lines")
    packages = S.seller_package(S.tiers_of_days(first_days, config.PACK_FAMILIES))
    return packages, S.seller_spend(S.daily_spend(first_days))


def _greatest_row(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: the greatest by all other columns, in their order."""
    rest = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max(F.struct(*rest)).alias("_row")).select(key, *[f"_row.{c}" for c in rest])


def _enrich(
    cohort: DataFrame,
    calendar: DataFrame,
    tables: Tables,
    params: BuildParameters,
    staging: str | None,
    single: bool = False,
) -> DataFrame:
    options = vehicle_options(tables.vehicles)
    profile = S.seller_profile(*seller_tables(tables, params, calendar, staging))
    if single:
        cohort, options, profile = cohort.distinct(), _greatest_row(options, "vehicle_id"), _greatest_row(profile, "ccl_numero")
    return with_options_and_seller(cohort, options, profile)


def with_options_and_seller(cohort: DataFrame, options: DataFrame, profile: DataFrame) -> DataFrame:
    """Listings with their vehicle's option records and their seller's profile rows, where there are any."""
    with_options = cohort.join(options, "vehicle_id", "left")
    return with_options.join(profile, S.seller_match_key() == profile["ccl_numero"], "left").drop("ccl_numero")


def training_table(
    tables: Tables,
    params: BuildParameters = BuildParameters(),
    staging: str | None = None,
    extra: Sequence[str] = (),
    single: bool = False,
) -> DataFrame:
    """The 66-column training table: 54 cohort columns plus options, package, spend and outcomes.

    ``staging`` names a new shared folder for the inputs that are used twice, so
    each source is read once. ``extra`` adds further snapshot columns at the end.

    A listing snapshot has several rows if its vehicle has several option records or
    its seller several package tiers. With ``single`` it has one: the greatest record
    and tier are chosen in their own small tables before the joins, so the wide
    rows are never sorted to choose among them, and reruns choose alike.
    """
    cohort, calendar = cohort_and_calendar(tables, params, [*COHORT_COLUMNS, *extra], staging)
    cleaned = L.clean_counters(tables.event_counters, params.start, params.end)
    outcomes = listing_outcomes(cohort, cleaned, params.horizon_days)
    enriched = _enrich(cohort, calendar, tables, params, staging, single).join(outcomes, "reference", "left")
    return enriched.select(*TRAINING_COLUMNS, *extra)


def inference_table(
    tables: Tables,
    params: BuildParameters = BuildParameters(),
    staging: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The 63-column scoring table: the training table without outcomes; reads no counters."""
    cohort, calendar = cohort_and_calendar(tables, params, [*COHORT_COLUMNS, *extra], staging)
    return _enrich(cohort, calendar, tables, params, staging).select(*INFERENCE_COLUMNS, *extra)
