"""New-listing cohort, snapshot calendar and cleaned engagement counters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlead import config
from carlead.functions.dates import partition_date, shift_days
from carlead.schemas import COHORT_COLUMNS, COUNTER_COLUMNS
from carlead.sources.tables import date_partition_scan


def is_new_listing() -> F.Column:
    """Whether a snapshot row was loaded the day after its listing went online."""
    return partition_date() == shift_days("first_online_date", 1)


def listing_cohort(
    snapshots: DataFrame,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
    columns: Sequence[str] = COHORT_COLUMNS,
) -> DataFrame:
    """New listings: online rows loaded the day after the listing went online, within the range.

    The load day is the partition date, not ``date_snapshot``, so a row that
    landed late is judged by when it was loaded. Duplicate rows stay.
    """
    # Implied by the two day tests below, and unlike them a plain range on a
    # column: the Parquet scan can skip row groups by their statistics.
    first_online = F.col("first_online_date").between(
        F.lit(start - dt.timedelta(days=1)), F.lit(end - dt.timedelta(days=1))
    )
    kept = date_partition_scan(snapshots, start, end).where(
        F.col("f_status_online") & first_online & is_new_listing()
    )
    return kept.select(*columns)


def snapshot_calendar(
    snapshots: DataFrame, start: dt.date = config.DEFAULT_START, end: dt.date = config.DEFAULT_END
) -> DataFrame:
    """Distinct ``date_snapshot`` of online rows loaded within the range; it may have gaps.

    Its size is bounded by the number of distinct days, whatever the data volume.
    """
    online = date_partition_scan(snapshots, start, end).where(F.col("f_status_online"))
    return online.select("date_snapshot").distinct()


def clean_counters(
    counters: DataFrame,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
    excluded_sources: Sequence[str] = config.EXCLUDED_EVENT_SOURCES,
    accepted_quality: Sequence[str] = config.ACCEPTED_COMPLETION_QUALITY,
) -> DataFrame:
    """Counter rows loaded within the range, of acceptable quality, from an allowed source.

    A NULL completion quality counts as ``'0'``; a NULL source is dropped.
    Every test is a plain ``IS NULL`` / ``IN`` predicate, so all of them reach
    the Parquet scan and can skip row groups.
    """
    quality = F.col("completion_quality")
    quality_ok = quality.isin(*accepted_quality)
    if "0" in accepted_quality:
        quality_ok = quality.isNull() | quality_ok
    source_ok = F.col("event_source").isNotNull() & ~F.col("event_source").isin(*excluded_sources)
    return date_partition_scan(counters, start, end).where(quality_ok & source_ok).select(*COUNTER_COLUMNS)


# Outcome kinds of the counters, each a disjoint predicate on type and page.
CONTACT = "contact"
IMPRESSION = "impression"
DETAIL_VIEW = "detail"


def event_kind() -> F.Column:
    """The outcome kind of a counter row, or NULL for kinds no outcome uses."""
    kind_type, page = F.col("event_type"), F.col("event_page")
    return (
        F.when(kind_type.isin(*config.CONTACT_EVENT_TYPES), F.lit(CONTACT))
        .when((kind_type == config.DISPLAYED) & (page == config.LISTING_PAGE), F.lit(IMPRESSION))
        .when((kind_type == config.DISPLAYED) & (page == config.DETAIL_PAGE), F.lit(DETAIL_VIEW))
    )


def is_kind(kind: str) -> F.Column:
    """The predicate of one outcome kind on type and page, in a form the scan can apply."""
    kind_type, page = F.col("event_type"), F.col("event_page")
    if kind == CONTACT:
        return kind_type.isin(*config.CONTACT_EVENT_TYPES)
    shown_on = config.LISTING_PAGE if kind == IMPRESSION else config.DETAIL_PAGE
    return (kind_type == config.DISPLAYED) & (page == shown_on)


def _as_events(rows: DataFrame) -> DataFrame:
    return rows.select(
        "classified_ref",
        F.col("date_snapshot").alias("event_date"),
        F.col("nb_occurence_total").alias("toto"),
    )


def impression_events(cleaned: DataFrame) -> DataFrame:
    """Result-page impressions as (listing, event day, running total)."""
    return _as_events(cleaned.where(is_kind(IMPRESSION)))


def detail_view_events(cleaned: DataFrame) -> DataFrame:
    """Detail-page views as (listing, event day, running total)."""
    return _as_events(cleaned.where(is_kind(DETAIL_VIEW)))


def contact_events(cleaned: DataFrame) -> DataFrame:
    """Phone and mail contacts on any page as (listing, event day, running total)."""
    return _as_events(cleaned.where(is_kind(CONTACT)))


def outcome_events(cleaned: DataFrame) -> DataFrame:
    """All three outcome kinds from one scan, tagged with ``kind``."""
    used_types = F.col("event_type").isin(config.DISPLAYED, *config.CONTACT_EVENT_TYPES)
    tagged = cleaned.where(used_types).withColumn("kind", event_kind()).where(F.col("kind").isNotNull())
    return tagged.select(
        "classified_ref",
        F.col("date_snapshot").alias("event_date"),
        F.col("nb_occurence_total").alias("toto"),
        "kind",
    )
