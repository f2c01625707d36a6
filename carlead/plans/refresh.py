"""Keep the training table current as load days arrive, without building it anew.

The table is stored by the week in which its listings were loaded. New load days can change
a listing in four ways: it is new itself, counters report events within its horizon, its
horizon ends, or a new snapshot day changes its seller's first active day. Only the weeks
that hold such listings are written again; in daily runs these are the weeks still within
the horizon, and any others that late counters reach.

Counters are summed by listing, kind and day when they are loaded, so that later runs
read these sums and never the counters themselves again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlead.functions.dates import partition_date, shift_days
from carlead.operators import listings as L
from carlead.operators import sellers as S
from carlead.operators.temporal import horizon_join
from carlead.operators.vehicles import vehicle_options
from carlead.plans.tables import (
    BuildParameters,
    event_outcomes,
    listings_with_days,
    seen_days,
    seller_tables,
    with_options_and_seller,
)
from carlead.schemas import COHORT_COLUMNS, COHORT_FIELDS, TRAINING_COLUMNS, TRAINING_FIELDS, ddl
from carlead.sources.catalog import write_parquet
from carlead.sources.parts import State, load_state, new_folder, read_folders, save_state, write_parts
from carlead.sources.tables import Tables

LOADED = "loaded_on"
COMPLETE = "outcomes_complete"
LISTINGS = f"{ddl(COHORT_FIELDS)}, {LOADED} DATE"
EVENTS = "classified_ref STRING, event_date DATE, kind STRING, toto BIGINT"
DAYS = "date_snapshot DATE"


def _week() -> Column:
    """The Monday of the week in which a listing was loaded."""
    return F.trunc(LOADED, "week").cast("string")


def read_training_table(spark: SparkSession, location: str) -> DataFrame:
    """The training table after the last finished run, with ``outcomes_complete``."""
    folders = load_state(spark, location).of("training").values()
    return read_folders(spark, folders, f"{ddl(TRAINING_FIELDS)}, {COMPLETE} BOOLEAN")


def _base_of_run(spark: SparkSession, location: str, until: dt.date) -> State:
    """The state that a run up to ``until`` starts from; for the latest day once more, the one before it."""
    latest = load_state(spark, location)
    if not latest.number or latest.notes["until"] < until.isoformat():
        return latest
    if latest.notes["until"] > until.isoformat():
        raise ValueError(f"the table already holds load days up to {latest.notes['until']}")
    return load_state(spark, location, latest.base) if latest.base else State()


def _weeks_to_write(
    listings: DataFrame, events: DataFrame, sellers: DataFrame, first: dt.date, until: dt.date, horizon_days: int
) -> set[str]:
    """Weeks that hold a listing which the load days from ``first`` to ``until`` change.

    ``events`` are the new ones, ``sellers`` those whose profile changed.
    """
    new = listings.where(F.col(LOADED) >= F.lit(first)).select("reference")
    met = horizon_join(listings, events, days=horizon_days).select("reference")
    ended = shift_days("date_snapshot", horizon_days).between(F.lit(first), F.lit(until))
    changed = [
        listings.join(new.union(met).distinct(), "reference", "left_semi"),
        listings.where(ended),
        listings.join(sellers, S.seller_match_key() == F.col("ccl_numero"), "left_semi"),
    ]
    weeks = [rows.select(_week()).distinct() for rows in changed]
    return {row[0] for row in weeks[0].union(weeks[1]).union(weeks[2]).distinct().collect()}


def refresh_training_table(
    tables: Tables, location: str, until: dt.date, params: BuildParameters = BuildParameters()
) -> DataFrame:
    """Bring the table at ``location`` up to the load day ``until`` and return it.

    It then equals ``training_table`` with that end, plus ``outcomes_complete``: whether a
    listing's horizon has passed. The first run loads everything from ``params.start``, later ones only the
    days since the last finished run; naming its day again repeats that run. Earlier days
    are refused. Order lines, products and option records are read whole in each run; new
    option records reach a listing when its week is next written.
    """
    spark = tables.spark
    base = _base_of_run(spark, location, until)
    first = dt.date.fromisoformat(base.notes["until"]) + dt.timedelta(days=1) if base.number else params.start
    folder = new_folder(location)

    loaded = [*COHORT_COLUMNS, partition_date().alias(LOADED)]
    new_listings, seen_online = listings_with_days(tables.listing_snapshots, first, until, loaded)
    folders = write_parts(new_listings, F.concat_ws(" ", _week(), F.lit(until.isoformat())), "listings", folder)
    write_parquet(seen_days(spark, seen_online), f"{folder}/calendar")
    counters = L.outcome_events(L.clean_counters(tables.event_counters, first, until))
    summed = counters.groupBy("classified_ref", "event_date", "kind").agg(F.sum("toto").alias("toto"))
    new_events = write_parquet(summed, f"{folder}/events")
    folders |= {f"calendar/{until}": f"{folder}/calendar", f"events/{until}": f"{folder}/events", "sellers/all": f"{folder}/sellers"}
    now = State(folders={**base.folders, **folders})

    calendar = read_folders(spark, now.of("calendar").values(), DAYS).distinct()
    profile = S.seller_profile(*seller_tables(tables, params, calendar, staging=f"{folder}/staged"))
    profile = write_parquet(profile, f"{folder}/sellers")
    listings = now.of("listings")
    narrow = read_folders(spark, listings.values(), LISTINGS).select("reference", "date_snapshot", "owner_correlation_id", LOADED)
    if base.number:
        before = spark.read.schema(profile.schema).parquet(base.folders["sellers/all"])
        differing = profile.exceptAll(before).union(before.exceptAll(profile)).select("ccl_numero").distinct()
        weeks = _weeks_to_write(narrow, new_events, differing, first, until, params.horizon_days)
        written = [path for part, path in listings.items() if part.split(" ")[0] in weeks]
    else:
        written = list(listings.values())

    rows = read_folders(spark, written, LISTINGS)
    # A listing's rows in other weeks count towards its outcomes too.
    seen = Observation()
    same = narrow.join(rows.select("reference").distinct(), "reference", "left_semi").select("reference", "date_snapshot")
    same = write_parquet(same.observe(seen, F.min("date_snapshot").alias("earliest")), f"{folder}/same")
    earliest = seen.get["earliest"]
    events = read_folders(spark, now.of("events").values(), EVENTS).where(F.col("event_date") >= F.lit(earliest))
    outcomes = event_outcomes(same, events, params.horizon_days)
    complete = shift_days("date_snapshot", params.horizon_days) <= F.lit(until)
    built = with_options_and_seller(rows, vehicle_options(tables.vehicles), profile).join(outcomes, "reference", "left")
    training = built.select(*TRAINING_COLUMNS, complete.alias(COMPLETE), LOADED)
    folders |= write_parts(training, _week(), "training", folder)
    save_state(spark, location, base, {"until": until.isoformat()}, folders)
    return read_training_table(spark, location)
