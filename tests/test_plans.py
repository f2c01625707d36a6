"""Plan checks: built-in expressions only (no Python evaluation), no Cartesian product,
and filters that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from carlead.jobs import analytics, builds, features, listings, outcomes, sellers
from carlead.operators.vehicles import LISTING_VERSION_KEY
from carlead.plans.tables import listings_with_days, seen_days, training_table
from carlead.sources.catalog import write_parquet
from carlead.sources.tables import Tables

JOBS = [
    listings.listing_cohort,
    outcomes.listing_contacts,
    sellers.seller_package,
    sellers.daily_spend,
    builds.training_table,
    builds.inference_table,
    features.split_color,
    features.tag_language,
    features.trim_price_index,
    analytics.counter_daily_increments,
    analytics.snapshot_quality_report,
    analytics.topk_listings_by_contacts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert forbidden not in plan


def test_cohort_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(listings.listing_cohort(spark, sf0001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), IsNotNull(f_status_online)" in plan
    assert "EqualTo(f_status_online,true)" in plan
    assert "GreaterThanOrEqual(first_online_date,2023-10-31)" in plan
    assert "LessThanOrEqual(first_online_date,2024-05-15)" in plan


def test_counter_outcome_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(outcomes.listing_contacts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "event_counters" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "event_type" in read and "nb_occurence_total" in read
    assert "vehicle" not in read
    pushed = scan.split("PushedFilters: ")[1]
    assert "In(event_type, [EDIT_MAIL_CLICKED,PHONE_CLICKED])" in pushed
    assert "IsNull(completion_quality)" in pushed


FEATURE_COLUMNS_READ = {
    features.postal_prefix: {"zip_code"},
    features.motor_type: {"vehicle_motorization"},
    features.warranty_days: {"constructor_warranty_end_date"},
    features.vehicle_age_days: {"vehicle_first_circulation_date", "vehicle_year"},
    features.extract_color: {"vehicle_external_color"},
    features.split_color: {"vehicle_external_color"},
    features.tag_language: {"vehicle_external_color"},
    features.extract_adjectives: {"vehicle_external_color"},
    features.catalog_price_join: set(LISTING_VERSION_KEY),
    features.model_mean_price: set(LISTING_VERSION_KEY),
    features.trim_median_price: {*LISTING_VERSION_KEY, "vehicle_trim_level"},
    features.approx_trim_median_price: {*LISTING_VERSION_KEY, "vehicle_trim_level"},
    features.trim_price_index: {*LISTING_VERSION_KEY, "vehicle_trim_level"},
    features.price_position_by_model: {"vehicle_make", "vehicle_model", "vehicle_year", "price"},
}
COHORT_FILTER_COLUMNS = {"reference", "date_snapshot", "first_online_date", "f_status_online", "year", "month", "day"}


@pytest.mark.parametrize("job", FEATURE_COLUMNS_READ, ids=lambda j: j.__name__)
def test_feature_jobs_read_only_their_columns(spark, sf0001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    scans = [line for line in _plan(job(spark, sf0001)).splitlines() if "listing_snapshots" in line]
    assert scans
    for scan in scans:
        read = {field.split(":")[0] for field in scan.split("ReadSchema: struct<")[1].split(">")[0].split(",") if ":" in field}
        assert read <= FEATURE_COLUMNS_READ[job] | COHORT_FILTER_COLUMNS


def test_staged_training_table_reads_each_source_once(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(training_table(Tables(spark, sf0001), staging=str(tmp_path / "inputs")))
    # The snapshots, order lines and products were read when their staged rows were written.
    for source in ("listing_snapshots", "subscriptions", "products"):
        assert f"{source}.parquet" not in plan
    assert plan.count("event_counters.parquet") == plan.count("vehicles.parquet") == 1


def test_latest_day_totals_add_no_shuffle_after_the_join(spark, sf0001):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = _plan(outcomes.listing_contacts(spark, sf0001))
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in plan


def test_active_days_match_a_plain_comparison_without_a_nested_loop(spark):
    import datetime as dt

    from carlead.operators.temporal import active_interval_join

    date = lambda n: None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)
    days = [3, 4, 7, 12, 13]
    bounds = [(a, b) for a in (None, 0, 3, 5, 7, 12, 13, 20) for b in (None, 0, 2, 3, 6, 8, 13, 30)]
    lines = spark.createDataFrame([(i, date(a), date(b)) for i, (a, b) in enumerate(bounds)] * 2, "line int, start date, until date")
    calendar = spark.createDataFrame([(date(n),) for n in days], "date_snapshot date")
    active = active_interval_join(lines, calendar, "start", "until")
    expected = [(i, date(n)) for i, (a, b) in enumerate(bounds) for n in days if None not in (a, b) and a <= n <= b] * 2
    assert sorted((r.line, r.date_snapshot) for r in active.collect()) == sorted(expected)
    assert "NestedLoop" not in active._jdf.queryExecution().toString()
    assert active_interval_join(lines, calendar.limit(0), "start", "until").count() == 0


def test_only_new_listings_carry_their_columns_through_the_day_count(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, n)
    rows = [
        ("new", "a", day(3), day(2), True, "2024", "01", "3"),
        ("new", "a", day(3), day(2), True, "2024", "01", "3"),
        ("old", "b", day(5), day(2), True, "2024", "1", "05"),
        ("offline", "c", day(7), day(6), False, "2024", "01", "07"),
        ("no load day", "d", day(8), day(7), True, "2024", None, "08"),
    ]
    schema = "reference string, zip_code string, date_snapshot date, first_online_date date, f_status_online boolean"
    snapshots = spark.createDataFrame(rows, f"{schema}, year string, month string, day string")
    found, seen = listings_with_days(snapshots, day(1), day(31), ["reference", "zip_code"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "zip_code" not in plan.split("CollectMetrics")[1].split("+- Project [")[1].split("CASE WHEN")[0]
    assert [tuple(row) for row in write_parquet(found, str(tmp_path / "found")).collect()] == [("new", "a")] * 2
    assert {row[0] for row in seen_days(spark, seen).collect()} == {day(3), day(5)}
