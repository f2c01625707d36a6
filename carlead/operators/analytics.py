"""Marketplace reports over snapshots, counters and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlead.operators.listings import CONTACT, DETAIL_VIEW, IMPRESSION, event_kind, is_kind
from carlead.operators.quality import counter_daily_increments
from carlead.operators.temporal import horizon_join
from carlead.operators.sellers import seller_match_key


def listing_lifetime(snapshots: DataFrame) -> DataFrame:
    """Per listing: first online date, first and last snapshot days, last online day, online days.

    Two explicit aggregation levels, per (listing, day) then per listing, both
    combined map-side; mixing a distinct count with other aggregates in one
    step would make Spark duplicate every input row first.
    """
    per_day = snapshots.groupBy("reference", "date_snapshot").agg(
        F.min("first_online_date").alias("_first_online"), F.max(F.col("f_status_online").cast("int")).alias("_online")
    )
    online_day = F.when(F.col("_online") == 1, F.col("date_snapshot"))
    return per_day.groupBy("reference").agg(
        F.min("_first_online").alias("first_online_date"),
        F.min("date_snapshot").alias("first_seen"),
        F.max("date_snapshot").alias("last_seen"),
        F.max(online_day).alias("last_online"),
        F.count(online_day).alias("online_days"),
    )


def price_drop_events(snapshots: DataFrame) -> DataFrame:
    """Each snapshot where a listing's price fell below its previous snapshot's price.

    Copies of a (listing, day) row are collapsed first by a distinct that
    combines map-side, so however many copies a row has, the window sees at
    most one row per listing and day.
    """
    priced = snapshots.where(F.col("price").isNotNull()).select("reference", "date_snapshot", "price").distinct()
    order = Window.partitionBy("reference").orderBy("date_snapshot")
    with_previous = priced.withColumns(
        {"previous_price": F.lag("price").over(order), "_previous_day": F.lag("date_snapshot").over(order)}
    )
    drops = with_previous.where(
        (F.col("price") < F.col("previous_price")) & (F.col("_previous_day") < F.col("date_snapshot"))
    )
    ratio = F.try_divide(
        (F.col("previous_price") - F.col("price")).cast("double"), F.col("previous_price").cast("double")
    )
    return drops.select(
        "reference",
        "date_snapshot",
        "previous_price",
        "price",
        F.when(F.col("previous_price") != 0, ratio).alias("drop_ratio"),
    )


def seller_daily_stock(online_rows: DataFrame) -> DataFrame:
    """Distinct online listings per seller (upper-case owner) and snapshot day."""
    rows = online_rows.where(F.col("owner_correlation_id").isNotNull())
    return rows.groupBy(seller_match_key().alias("seller"), "date_snapshot").agg(
        F.count_distinct("reference").alias("online_listings")
    )


def vehicle_relist_groups(snapshots: DataFrame) -> DataFrame:
    """Vehicles listed under two or more references, with their first and last online dates.

    Aggregated per (vehicle, reference) first, then per vehicle, so the distinct
    count needs no duplicated input rows.
    """
    per_listing = snapshots.groupBy("vehicle_id", "reference").agg(
        F.min("first_online_date").alias("_first"), F.max("first_online_date").alias("_last")
    )
    groups = per_listing.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_references"),
        F.min("_first").alias("first_online"),
        F.max("_last").alias("last_online"),
    )
    return groups.where(F.col("n_references") >= 2)


def approx_distinct_listings_per_seller(snapshots: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct references per seller from mergeable sketches (HyperLogLog).

    Each task builds one sketch per seller and only sketches are shuffled. A
    sketch grows with its seller's listings up to ``2 ** log2_buckets`` bytes
    (standard error under 1%), so private sellers cost a few bytes each.
    """
    rows = snapshots.where(F.col("owner_correlation_id").isNotNull())
    return rows.groupBy(seller_match_key().alias("seller")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reference", log2_buckets)).alias("n_listings")
    )


def daily_listing_funnel(cleaned: DataFrame) -> DataFrame:
    """Per event day: impression, detail-view and contact increments of the cleaned counters."""
    increments = counter_daily_increments(cleaned).withColumn("kind", event_kind())

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("daily_count"))), F.lit(0)).cast("bigint")

    return increments.groupBy("event_date").agg(
        total(IMPRESSION).alias("impressions"), total(DETAIL_VIEW).alias("detail_views"), total(CONTACT).alias("contacts")
    )


def contact_rate_by_make(training: DataFrame) -> DataFrame:
    """Per make: distinct listing snapshots, how many had a contact, and their share.

    A listing's contact count is the same on all its rows, so after one
    distinct over (make, listing, day, hit) a count and a sum finish the job.
    """
    listings = training.select(
        "vehicle_make", "reference", "date_snapshot", (F.coalesce(F.col("nb_ic"), F.lit(0)) > 0).cast("int").alias("_hit")
    ).distinct()
    grouped = listings.groupBy("vehicle_make").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("_hit").cast("bigint").alias("with_contact")
    )
    return grouped.withColumn("contact_rate", F.col("with_contact") / F.col("listings"))


def topk_listings_by_contacts(training: DataFrame, k: int = 10) -> DataFrame:
    """Listings ranked by contacts within each make, ranks up to ``k`` kept with ties.

    The rank filter runs as a partial group limit before the shuffle, so a
    make with a huge share of listings sends only its local top rows.
    """
    rows = training.where(F.col("vehicle_make").isNotNull() & F.col("nb_ic").isNotNull()).select(
        "vehicle_make", "reference", "date_snapshot", "nb_ic"
    ).distinct()
    ranked = rows.withColumn(
        "contact_rank", F.rank().over(Window.partitionBy("vehicle_make").orderBy(F.col("nb_ic").desc()))
    )
    return ranked.where(F.col("contact_rank") <= k).withColumn("contact_rank", F.col("contact_rank").cast("int"))


def segment_split(training: DataFrame, target: str = "nb_ic") -> DataFrame:
    """Segment 0 (no lead: contact count NULL or 0) or 1 (lead) of each training row."""
    lead = F.coalesce(F.col(target), F.lit(0)) != 0
    return training.withColumn("segment", F.when(lead, F.lit(1)).otherwise(F.lit(0)))



def time_to_first_contact(cohort: DataFrame, cleaned: DataFrame, days: int = 45) -> DataFrame:
    """Per new listing snapshot: the first day within the horizon on which its contacts rose.

    Daily contact increments come from the running totals of each series
    (listing, kind, page, source); the first event day with a positive
    increment inside ``[date_snapshot, date_snapshot + days]`` is the first
    contact. Listings without one are absent.
    """
    contacts = cleaned.where(is_kind(CONTACT))
    rises = counter_daily_increments(contacts).where(F.col("daily_count") > 0)
    events = rises.select("classified_ref", "event_date", F.col("daily_count").alias("toto"))
    pairs = horizon_join(cohort.select("reference", "date_snapshot").distinct(), events, days=days)
    first = pairs.groupBy("reference", "date_snapshot").agg(F.min("event_date").alias("first_contact_date"))
    return first.withColumn("days_to_first_contact", F.datediff("first_contact_date", "date_snapshot"))


def tier_lead_rate(training: DataFrame) -> DataFrame:
    """Per seller package tier (NULL for sellers without one): listings, listings with a contact, share."""
    listings = training.select(
        "niveau_pack", "reference", "date_snapshot", (F.coalesce(F.col("nb_ic"), F.lit(0)) > 0).cast("int").alias("_hit")
    ).distinct()
    per_listing = listings.groupBy("niveau_pack", "reference", "date_snapshot").agg(F.max("_hit").alias("_hit"))
    grouped = per_listing.groupBy("niveau_pack").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("_hit").cast("bigint").alias("with_contact")
    )
    return grouped.withColumn("contact_rate", F.col("with_contact") / F.col("listings"))


PRICE_GROUP = ["vehicle_make", "vehicle_model", "vehicle_year"]


def price_position(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Each listing's asking price relative to the median asking price of its make, model and year.

    The median is approximate (rank error at most ``1/accuracy`` of the
    group): each group keeps a fixed-size quantile sketch, combined map-side,
    so a popular model never gathers its prices in one task. Listings with a
    NULL price or group part are left out.
    """
    priced = listings.where(
        F.col("price").isNotNull() & F.col("vehicle_make").isNotNull() & F.col("vehicle_model").isNotNull()
        & F.col("vehicle_year").isNotNull()
    ).select("reference", "date_snapshot", *PRICE_GROUP, "price")
    medians = priced.groupBy(*PRICE_GROUP).agg(
        F.percentile_approx(F.col("price").cast("double"), 0.5, accuracy).alias("median_price")
    )
    joined = priced.join(medians, PRICE_GROUP, "inner")
    return joined.select(
        "reference",
        "date_snapshot",
        *PRICE_GROUP,
        "price",
        "median_price",
        F.try_divide(F.col("price").cast("double"), F.col("median_price")).alias("price_position"),
    )
