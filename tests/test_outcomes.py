"""Cohort, counter cleaning and 45-day outcomes against SQL statements of their results."""

from __future__ import annotations

import pytest

from carlead.jobs import listings as LJ
from carlead.jobs import outcomes as OJ
from tests.sql_check import assert_same_bag

CASES = [
    (LJ.snapshot_range_scan, LJ.SNAPSHOT_RANGE_SCAN_SQL),
    (LJ.listing_cohort, LJ.LISTING_COHORT_SQL),
    (LJ.catalog_projection, LJ.CATALOG_PROJECTION_SQL),
    (LJ.snapshot_calendar, LJ.SNAPSHOT_CALENDAR_SQL),
    (LJ.vehicle_options, LJ.VEHICLE_OPTIONS_SQL),
    (OJ.clean_counters, OJ.CLEAN_COUNTERS_SQL),
    (OJ.impression_events, OJ.IMPRESSION_EVENTS_SQL),
    (OJ.detail_view_events, OJ.DETAIL_VIEW_EVENTS_SQL),
    (OJ.contact_events, OJ.CONTACT_EVENTS_SQL),
    (OJ.horizon_events, OJ.HORIZON_EVENTS_SQL),
    (OJ.latest_event_rows, OJ.LATEST_EVENT_ROWS_SQL),
    (OJ.listing_contacts, OJ.LISTING_CONTACTS_SQL),
    (OJ.listing_impressions, OJ.LISTING_IMPRESSIONS_SQL),
    (OJ.listing_detail_views, OJ.LISTING_DETAIL_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)


def test_cohort_order_is_sorted(spark, sf001):
    assert_same_bag(LJ.cohort_order(spark, sf001).select("date_snapshot", "reference"), sf001,
                    f"SELECT date_snapshot, reference FROM ({LJ.COHORT_ORDER_SQL})", ordered=True)


def test_preview_takes_ten_cohort_rows(spark, sf001):
    preview = LJ.table_preview(spark, sf001).collect()
    cohort = LJ.listing_cohort(spark, sf001)
    assert len(preview) == 10
    assert spark.createDataFrame(preview, cohort.schema).subtract(cohort).count() == 0
