"""Jobs over the engagement counters: cleaning, outcome events and 45-day outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlead.jobs.sqlparts import (
    CLEAN_COUNTERS_CTE,
    COHORT_CTE,
    CONTACT_FILTER,
    DETAIL_FILTER,
    IMPRESSION_FILTER,
    events_cte,
    latest_day_total_cte,
)
from carlead.operators import listings as L
from carlead.operators.temporal import horizon_join, latest_day_totals, latest_rows
from carlead.sources.tables import Tables


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_counters(Tables(spark, data_dir).event_counters)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.listing_cohort(Tables(spark, data_dir).listing_snapshots)


def clean_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter rows of the default range with acceptable quality and an allowed source."""
    return _cleaned(spark, data_dir)


CLEAN_COUNTERS_SQL = f"WITH {CLEAN_COUNTERS_CTE} SELECT * FROM clean"

CLEAN_COUNTERS_DISTINCT_SQL = f"WITH {CLEAN_COUNTERS_CTE} SELECT DISTINCT * FROM clean"


def impression_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-page impression counters as (listing, event day, running total)."""
    return L.impression_events(_cleaned(spark, data_dir))


IMPRESSION_EVENTS_SQL = f"WITH {CLEAN_COUNTERS_CTE}, {events_cte('ev', IMPRESSION_FILTER)} SELECT * FROM ev"


def detail_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-page view counters as (listing, event day, running total)."""
    return L.detail_view_events(_cleaned(spark, data_dir))


DETAIL_VIEW_EVENTS_SQL = f"WITH {CLEAN_COUNTERS_CTE}, {events_cte('ev', DETAIL_FILTER)} SELECT * FROM ev"


def contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and mail contact counters as (listing, event day, running total)."""
    return L.contact_events(_cleaned(spark, data_dir))


CONTACT_EVENTS_SQL = f"WITH {CLEAN_COUNTERS_CTE}, {events_cte('ev', CONTACT_FILTER)} SELECT * FROM ev"


def horizon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new listing paired with its contact rows dated within 45 days after its snapshot."""
    return horizon_join(_cohort(spark, data_dir), L.contact_events(_cleaned(spark, data_dir)))


HORIZON_EVENTS_SQL = f"""
WITH {COHORT_CTE}, {CLEAN_COUNTERS_CTE}, {events_cte('ev', CONTACT_FILTER)}
SELECT c.reference, c.date_snapshot, e.event_date, e.toto
FROM cohort c JOIN ev e
  ON e.classified_ref = c.reference AND e.event_date BETWEEN c.date_snapshot AND c.date_snapshot + 45
"""


def latest_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's horizon contact rows on its latest event day, ties kept."""
    return latest_rows(horizon_events(spark, data_dir), keys=["reference"], day="event_date")


LATEST_EVENT_ROWS_SQL = f"""
WITH {COHORT_CTE}, {CLEAN_COUNTERS_CTE}, {events_cte('ev', CONTACT_FILTER)},
pairs AS (
  SELECT c.reference, c.date_snapshot, e.event_date, e.toto
  FROM cohort c JOIN ev e
    ON e.classified_ref = c.reference AND e.event_date BETWEEN c.date_snapshot AND c.date_snapshot + 45
)
SELECT p.* FROM pairs p
JOIN (SELECT reference, max(event_date) AS last_day FROM pairs GROUP BY reference) m
  ON m.reference = p.reference AND p.event_date = m.last_day
"""


def _latest_total(spark: SparkSession, data_dir: str, select_events, output: str) -> DataFrame:
    pairs = horizon_join(_cohort(spark, data_dir), select_events(_cleaned(spark, data_dir)))
    return latest_day_totals(pairs, keys=["reference"], output=output)


def listing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new listing, the buyer contacts reported on its last event day within 45 days."""
    return _latest_total(spark, data_dir, L.contact_events, "total_ic")


def listing_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new listing, the result-page impressions on its last event day within 45 days."""
    return _latest_total(spark, data_dir, L.impression_events, "total_listing")


def listing_detail_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new listing, the detail-page views on its last event day within 45 days."""
    return _latest_total(spark, data_dir, L.detail_view_events, "total_detail")


def _latest_total_sql(predicate: str, output: str) -> str:
    return f"""
WITH {COHORT_CTE}, {CLEAN_COUNTERS_CTE}, {events_cte('ev', predicate)}, {latest_day_total_cte('totals', 'ev', output)}
SELECT * FROM totals
"""


LISTING_CONTACTS_SQL = _latest_total_sql(CONTACT_FILTER, "total_ic")
LISTING_IMPRESSIONS_SQL = _latest_total_sql(IMPRESSION_FILTER, "total_listing")
LISTING_DETAIL_VIEWS_SQL = _latest_total_sql(DETAIL_FILTER, "total_detail")
