"""Feature columns, fitted statistics and reports against SQL statements of their results."""

from __future__ import annotations

import pytest

from carlead.jobs import analytics as AJ
from carlead.jobs import features as FJ
from tests.sql_check import assert_same_bag

CASES = [
    (FJ.lowercase_text, FJ.LOWERCASE_TEXT_SQL),
    (FJ.postal_prefix, FJ.POSTAL_PREFIX_SQL),
    (FJ.motor_type, FJ.MOTOR_TYPE_SQL),
    (FJ.normalize_options, FJ.NORMALIZE_OPTIONS_SQL),
    (FJ.has_options, FJ.HAS_OPTIONS_SQL),
    (FJ.warranty_days, FJ.WARRANTY_DAYS_SQL),
    (FJ.vehicle_age_days, FJ.VEHICLE_AGE_DAYS_SQL),
    (FJ.extract_color, FJ.EXTRACT_COLOR_SQL),
    (FJ.catalog_price_join, FJ.CATALOG_PRICE_JOIN_SQL),
    (FJ.trim_median_price, FJ.TRIM_MEDIAN_PRICE_SQL),
    (FJ.model_mean_price, FJ.MODEL_MEAN_PRICE_SQL),
    (FJ.trim_price_index, FJ.TRIM_PRICE_INDEX_SQL),
    (FJ.category_target_mean, FJ.CATEGORY_TARGET_MEAN_SQL),
    (AJ.contact_rate_by_make, AJ.CONTACT_RATE_BY_MAKE_SQL),
    (AJ.topk_listings_by_contacts, AJ.TOPK_LISTINGS_BY_CONTACTS_SQL),
    (AJ.counter_validation, AJ.COUNTER_VALIDATION_SQL),
    (AJ.counter_daily_increments, AJ.COUNTER_DAILY_INCREMENTS_SQL),
    (AJ.daily_listing_funnel, AJ.DAILY_LISTING_FUNNEL_SQL),
    (AJ.snapshot_quality_report, AJ.SNAPSHOT_QUALITY_REPORT_SQL),
    (AJ.snapshot_dedup, AJ.SNAPSHOT_DEDUP_SQL),
    (AJ.listing_lifetime, AJ.LISTING_LIFETIME_SQL),
    (AJ.price_drop_events, AJ.PRICE_DROP_EVENTS_SQL),
    (AJ.seller_daily_stock, AJ.SELLER_DAILY_STOCK_SQL),
    (AJ.vehicle_relist_groups, AJ.VEHICLE_RELIST_GROUPS_SQL),
    (AJ.segment_split, AJ.SEGMENT_SPLIT_SQL),
    (AJ.time_to_first_contact, AJ.TIME_TO_FIRST_CONTACT_SQL),
    (AJ.seller_tier_lead_rate, AJ.SELLER_TIER_LEAD_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)
