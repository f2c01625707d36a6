"""Report and data-quality jobs over snapshots, counters, seller lines and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead import config
from carlead.jobs.builds import TRAINING_CTE, training_table
from carlead.jobs.sqlparts import CLEAN_COUNTERS_CTE, COHORT_CTE, PARTITION_DATE, RANGE, SNAPSHOT_COLUMNS_SQL
from carlead.operators import analytics as A
from carlead.operators import listings as L
from carlead.operators import quality as Q
from carlead.session import run_folder
from carlead.sources.catalog import write_parquet
from carlead.sources.tables import Tables, date_partition_scan


def contact_rate_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new listings per make with at least one buyer contact within the horizon."""
    return A.contact_rate_by_make(training_table(spark, data_dir))


CONTACT_RATE_BY_MAKE_SQL = f"""WITH {TRAINING_CTE},
l AS (SELECT DISTINCT vehicle_make, reference, date_snapshot, coalesce(nb_ic, 0) > 0 AS hit FROM training)
SELECT vehicle_make, count(*) AS listings, count(*) FILTER (WHERE hit) AS with_contact,
       count(*) FILTER (WHERE hit) / count(*) AS contact_rate
FROM l GROUP BY vehicle_make"""


def topk_listings_by_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten new listings by buyer contacts within each make, ties included."""
    return A.topk_listings_by_contacts(training_table(spark, data_dir))


TOPK_LISTINGS_BY_CONTACTS_SQL = f"""WITH {TRAINING_CTE},
l AS (SELECT DISTINCT vehicle_make, reference, date_snapshot, nb_ic FROM training
      WHERE vehicle_make IS NOT NULL AND nb_ic IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY vehicle_make ORDER BY nb_ic DESC) AS INTEGER) AS contact_rank FROM l)
SELECT * FROM r WHERE contact_rank <= 10"""


def approx_distinct_listings_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct listings each seller ever had, within 1% typical error."""
    return A.approx_distinct_listings_per_seller(Tables(spark, data_dir).listing_snapshots)


def counter_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate, late, orphan and incomplete counter rows, writing valid and quarantined tables."""
    tables = Tables(spark, data_dir)
    kept: list[DataFrame] = []
    valid, quarantined = Q.counter_quarantine(tables.event_counters, tables.listing_snapshots, kept)
    folder = run_folder(spark, "counter_validation")
    try:
        write_parquet(valid, f"{folder}/valid")
        return write_parquet(quarantined, f"{folder}/quarantined")
    finally:
        for df in kept:
            df.unpersist()


COUNTER_VALIDATION_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY classified_ref, date_snapshot, nb_occurence_total, event_type,
         event_page, completion_quality, event_source, year, month, day ORDER BY classified_ref) AS copy_no
  FROM event_counters
),
refs AS (SELECT DISTINCT reference FROM listing_snapshots),
judged AS (
  SELECT n.*, CASE
    WHEN copy_no > 1 THEN 'duplicate'
    WHEN {PARTITION_DATE} <> date_snapshot THEN 'late'
    WHEN r.reference IS NULL THEN 'orphan'
    WHEN event_page IS NULL OR event_source IS NULL THEN 'incomplete'
  END AS reason
  FROM numbered n LEFT JOIN refs r ON r.reference = n.classified_ref
)
SELECT classified_ref, date_snapshot, nb_occurence_total, event_type, event_page, completion_quality,
       event_source, year, month, day, reason
FROM judged WHERE reason IS NOT NULL"""


def counter_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of the running totals per listing, event kind, page and source."""
    return Q.counter_daily_increments(Tables(spark, data_dir).event_counters)


_INCREMENTS = """per_day AS (
  SELECT classified_ref, event_type, event_page, event_source, date_snapshot AS event_date,
         max(nb_occurence_total) AS day_total
  FROM {source} GROUP BY ALL
),
increments AS (
  SELECT classified_ref, event_type, event_page, event_source, event_date,
    day_total - coalesce(lag(day_total) OVER (PARTITION BY classified_ref, event_type, event_page, event_source
                                              ORDER BY event_date), 0) AS daily_count
  FROM per_day
)"""

COUNTER_DAILY_INCREMENTS_SQL = f"WITH {_INCREMENTS.format(source='event_counters')} SELECT * FROM increments"


def daily_listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily impressions, detail views and buyer contacts from the cleaned counters."""
    return A.daily_listing_funnel(L.clean_counters(Tables(spark, data_dir).event_counters))


DAILY_LISTING_FUNNEL_SQL = f"""WITH {CLEAN_COUNTERS_CTE}, {_INCREMENTS.format(source='clean')}
SELECT event_date,
  CAST(coalesce(sum(daily_count) FILTER (WHERE event_type = 'CLASSIFIED_DISPLAYED' AND event_page = 'LISTING'), 0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(daily_count) FILTER (WHERE event_type = 'CLASSIFIED_DISPLAYED' AND event_page = 'DETAIL'), 0) AS BIGINT) AS detail_views,
  CAST(coalesce(sum(daily_count) FILTER (WHERE event_type IN ('PHONE_CLICKED', 'EDIT_MAIL_CLICKED')), 0) AS BIGINT) AS contacts
FROM increments GROUP BY event_date"""


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, duplicates, late rows, missing prices, offline rows and unpadded partitions."""
    return Q.snapshot_quality_report(Tables(spark, data_dir).listing_snapshots)


SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH d AS (SELECT {PARTITION_DATE} AS partition_date, * FROM listing_snapshots),
dc AS (SELECT partition_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM d) GROUP BY partition_date)
SELECT partition_date, count(*) AS row_count,
  count(*) - any_value(dc.n_distinct) AS duplicate_rows,
  count(*) FILTER (WHERE date_snapshot <> partition_date) AS late_rows,
  count(*) FILTER (WHERE price IS NULL) AS null_price_rows,
  count(*) FILTER (WHERE NOT f_status_online) AS offline_rows,
  count(*) FILTER (WHERE length(month) <> 2 OR length(day) <> 2) AS unpadded_rows
FROM d JOIN dc USING (partition_date) GROUP BY partition_date"""


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots without exact duplicate rows, one row per listing and day."""
    snapshots, folder = Tables(spark, data_dir).listing_snapshots, run_folder(spark, "snapshot_dedup")
    repeated = write_parquet(Q.repeated_keys(snapshots), f"{folder}/repeated_keys")
    return write_parquet(Q.dedup_snapshots(snapshots, repeated), f"{folder}/listing_snapshots")


SNAPSHOT_DEDUP_SQL = f"SELECT DISTINCT {SNAPSHOT_COLUMNS_SQL} FROM listing_snapshots"


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: first and last snapshot days, last online day and number of online days."""
    return A.listing_lifetime(Tables(spark, data_dir).listing_snapshots)


LISTING_LIFETIME_SQL = """SELECT reference, min(first_online_date) AS first_online_date, min(date_snapshot) AS first_seen,
  max(date_snapshot) AS last_seen, max(date_snapshot) FILTER (WHERE f_status_online) AS last_online,
  count(DISTINCT date_snapshot) FILTER (WHERE f_status_online) AS online_days
FROM listing_snapshots GROUP BY reference"""


def price_drop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day a listing's asking price fell below its previous snapshot's price."""
    return A.price_drop_events(Tables(spark, data_dir).listing_snapshots)


PRICE_DROP_EVENTS_SQL = """WITH d AS (SELECT DISTINCT reference, date_snapshot, price FROM listing_snapshots WHERE price IS NOT NULL),
p AS (SELECT *, lag(price) OVER (PARTITION BY reference ORDER BY date_snapshot) AS previous_price FROM d)
SELECT reference, date_snapshot, previous_price, price,
  CASE WHEN previous_price <> 0 THEN CAST(previous_price - price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS drop_ratio
FROM p WHERE price < previous_price"""


def seller_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct online listings per seller and snapshot day within the default range."""
    snapshots = Tables(spark, data_dir).listing_snapshots
    online = date_partition_scan(snapshots, config.DEFAULT_START, config.DEFAULT_END).where(F.col("f_status_online"))
    return A.seller_daily_stock(online)


SELLER_DAILY_STOCK_SQL = f"""SELECT upper(owner_correlation_id) AS seller, date_snapshot, count(DISTINCT reference) AS online_listings
FROM listing_snapshots
WHERE f_status_online AND {PARTITION_DATE} BETWEEN {RANGE} AND owner_correlation_id IS NOT NULL
GROUP BY ALL"""


def vehicle_relist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles listed under more than one reference, with how many and when."""
    return A.vehicle_relist_groups(Tables(spark, data_dir).listing_snapshots)


VEHICLE_RELIST_GROUPS_SQL = """SELECT vehicle_id, count(DISTINCT reference) AS n_references,
  min(first_online_date) AS first_online, max(first_online_date) AS last_online
FROM listing_snapshots GROUP BY vehicle_id HAVING count(DISTINCT reference) >= 2"""


def segment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows tagged no-lead (0) or lead (1) by their contact count."""
    return A.segment_split(training_table(spark, data_dir)).select("reference", "date_snapshot", "nb_ic", "segment")


SEGMENT_SPLIT_SQL = f"""WITH {TRAINING_CTE}
SELECT reference, date_snapshot, nb_ic, CASE WHEN coalesce(nb_ic, 0) <> 0 THEN 1 ELSE 0 END AS segment FROM training"""


def time_to_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each new listing's snapshot to its first buyer contact within 45 days."""
    tables = Tables(spark, data_dir)
    return A.time_to_first_contact(L.listing_cohort(tables.listing_snapshots), L.clean_counters(tables.event_counters))


TIME_TO_FIRST_CONTACT_SQL = f"""WITH {COHORT_CTE}, {CLEAN_COUNTERS_CTE},
contacts AS (SELECT * FROM clean WHERE event_type IN ('PHONE_CLICKED', 'EDIT_MAIL_CLICKED')),
{_INCREMENTS.format(source='contacts')},
listings AS (SELECT DISTINCT reference, date_snapshot FROM cohort)
SELECT l.reference, l.date_snapshot, min(i.event_date) AS first_contact_date,
       CAST(min(i.event_date) - l.date_snapshot AS INTEGER) AS days_to_first_contact
FROM listings l JOIN increments i
  ON i.classified_ref = l.reference AND i.daily_count > 0
 AND i.event_date BETWEEN l.date_snapshot AND l.date_snapshot + 45
GROUP BY l.reference, l.date_snapshot"""


def seller_tier_lead_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new listings with a buyer contact, per seller package tier on the seller's first day."""
    return A.tier_lead_rate(training_table(spark, data_dir))


SELLER_TIER_LEAD_RATE_SQL = f"""WITH {TRAINING_CTE},
l AS (SELECT niveau_pack, reference, date_snapshot, max(CASE WHEN coalesce(nb_ic, 0) > 0 THEN 1 ELSE 0 END) AS hit
      FROM training GROUP BY niveau_pack, reference, date_snapshot)
SELECT niveau_pack, count(*) AS listings, CAST(sum(hit) AS BIGINT) AS with_contact, sum(hit) / count(*) AS contact_rate
FROM l GROUP BY niveau_pack"""
