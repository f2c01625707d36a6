"""Looking back: listing histories, what sellers paid per contact, and how predictions turned out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlead import config
from carlead.operators.listings import CONTACT, is_kind
from carlead.operators.quality import counter_daily_increments
from carlead.operators.sellers import seller_match_key


def listing_periods(snapshots: DataFrame, watched: Sequence[str] = ("price", "f_status_online")) -> DataFrame:
    """Periods in which a listing's ``watched`` columns stayed the same.

    One row per period: reference, valid_from, valid_to (the day before the next
    period, NULL for the last), the watched values and the number of snapshots.
    NULL equals only NULL, and copies of a snapshot count once. All windows share
    one partitioning and order, so the rows are shuffled and sorted once; a
    listing has at most one row per day.
    """
    days = snapshots.select("reference", "date_snapshot", *watched).distinct()
    listing = Window.partitionBy("reference")
    ordered = listing.orderBy("date_snapshot")
    same = F.lit(True)
    for column in watched:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(ordered))
    numbered = days.select(
        "*",
        F.row_number().over(ordered).alias("_number"),
        F.count(F.lit(1)).over(listing).alias("_last"),
        same.alias("_same"),
    )
    starts = numbered.where(~F.col("_same") | (F.col("_number") == 1))
    next_number = F.coalesce(F.lead("_number").over(ordered), F.col("_last") + 1)
    return starts.select(
        "reference",
        F.col("date_snapshot").alias("valid_from"),
        F.date_sub(F.lead("date_snapshot").over(ordered), 1).alias("valid_to"),
        *watched,
        (next_number - F.col("_number")).cast("bigint").alias("snapshots"),
    )


def monthly_spend(valid_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per seller and month, the order-line prices that fall on its days in ``[start, end]``.

    A line's price is spread evenly over its days, so each line gives one row per
    month of the range that it touches, not one per day. Lines without an end, or
    ending before they start, are left out; a NULL price is 0.
    """
    first, last = F.col("commande_date_de_debut"), F.col("commande_date_de_fin")
    lines = valid_lines.where((first <= last) & (first <= F.lit(end)) & (last >= F.lit(start))).select(
        "ccl_numero",
        (F.coalesce(F.col("commande_prix_total").cast("double"), F.lit(0.0)) / (F.datediff(last, first) + 1)).alias("_per_day"),
        F.greatest(first, F.lit(start)).alias("_from"),
        F.least(last, F.lit(end)).alias("_to"),
    )
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH"))
    per_month = lines.withColumn("month", F.explode(months))
    n_days = F.datediff(F.least("_to", F.last_day("month")), F.greatest("_from", "month")) + 1
    return per_month.groupBy("ccl_numero", "month").agg(F.sum(F.col("_per_day") * n_days).alias("spend"))


def seller_cost_per_contact(
    valid_lines: DataFrame,
    snapshots: DataFrame,
    cleaned: DataFrame,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """Per seller and month with an order line: spend, buyer contacts and spend per contact.

    Contacts are summed per listing and month before they meet the listing's
    sellers, and again map-side per seller, so a dealer with many listings never
    gathers its counter rows in one task.
    """
    rises = counter_daily_increments(cleaned.where(is_kind(CONTACT))).where(F.col("event_date").between(start, end))
    per_listing = rises.groupBy(F.col("classified_ref").alias("reference"), F.trunc("event_date", "month").alias("month")).agg(
        F.sum("daily_count").alias("_contacts")
    )
    owners = snapshots.where("owner_correlation_id IS NOT NULL").select("reference", seller_match_key().alias("ccl_numero")).distinct()
    contacts = per_listing.join(owners, "reference").groupBy("ccl_numero", "month").agg(F.sum("_contacts").alias("_contacts"))
    joined = monthly_spend(valid_lines, start, end).join(contacts, ["ccl_numero", "month"], "left")
    total = F.coalesce("_contacts", F.lit(0)).cast("bigint")
    return joined.select(
        "ccl_numero", "month", "spend", total.alias("contacts"), F.when(total > 0, F.col("spend") / total).alias("cost_per_contact")
    )


def prediction_review(store: DataFrame, cohort: DataFrame, contacts: DataFrame, last_day: dt.date) -> DataFrame:
    """Per model version, published predictions against the contacts (``total_ic``) that followed.

    A prediction is reviewed if it is a plain decimal number and its listing is in
    the cohort with no snapshot after ``last_day``, so that its whole horizon has
    passed. A listing without contacts counts as 0.
    """
    known = cohort.groupBy("reference").agg(F.max("date_snapshot").alias("_day")).where(F.col("_day") <= F.lit(last_day))
    actual = known.join(contacts, "reference", "left").select(
        "reference", F.coalesce("total_ic", F.lit(0)).cast("double").alias("_actual")
    )
    number = F.when(F.col("final_prediction").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col("final_prediction").cast("double"))
    judged = store.select("model_version", "reference", number.alias("_number")).join(actual, "reference", "left")
    reviewed = F.col("_number").isNotNull() & F.col("_actual").isNotNull()
    error = F.col("_number") - F.col("_actual")
    return judged.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(reviewed).alias("reviewed"),
        F.avg(F.when(reviewed, F.col("_number"))).alias("mean_prediction"),
        F.avg(F.when(reviewed, F.col("_actual"))).alias("mean_contacts"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
    )
