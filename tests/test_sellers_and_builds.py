"""Seller packages, spend and the built tables against SQL statements of their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carlead.jobs import builds as BJ
from carlead.jobs import sellers as SJ
from carlead.schemas import INFERENCE_COLUMNS, TRAINING_COLUMNS
from tests.sql_check import assert_same_bag

CASES = [
    (SJ.product_lookup, SJ.PRODUCT_LOOKUP_SQL),
    (SJ.valid_subscriptions, SJ.VALID_SUBSCRIPTIONS_SQL),
    (SJ.subscription_active_days, SJ.SUBSCRIPTION_ACTIVE_DAYS_SQL),
    (SJ.package_label, SJ.PACKAGE_LABEL_SQL),
    (SJ.package_tiers, SJ.PACKAGE_TIERS_SQL),
    (SJ.seller_package, SJ.SELLER_PACKAGE_SQL),
    (SJ.daily_spend, SJ.DAILY_SPEND_SQL),
    (SJ.seller_spend, SJ.SELLER_SPEND_SQL),
    (SJ.seller_join, SJ.SELLER_JOIN_SQL),
    (SJ.seller_active_days, SJ.SELLER_ACTIVE_DAYS_SQL),
    (BJ.training_table_build, BJ.TRAINING_TABLE_BUILD_SQL),
    (BJ.inference_table_build, BJ.INFERENCE_TABLE_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)


def test_written_tables_have_all_columns(spark, sf001):
    BJ.training_table_build(spark, sf001)
    BJ.inference_table_build(spark, sf001)
    assert spark.table("training_table").columns == TRAINING_COLUMNS
    assert spark.table("inference_table").columns == INFERENCE_COLUMNS
    assert len(TRAINING_COLUMNS) == 66 and len(INFERENCE_COLUMNS) == 63


def test_one_row_per_listing_is_a_training_row_and_stable(spark, sf001):
    reduced = BJ.training_table_one_row_per_listing(spark, sf001)
    full = spark.table("training_table_by_listing")
    training = BJ.training_table(spark, sf001)
    assert full.count() == training.select("reference", "date_snapshot").distinct().count()
    assert full.groupBy("reference", "date_snapshot").count().where(F.col("count") > 1).count() == 0
    assert full.exceptAll(training).count() == 0
    rest = [c for c in training.columns if c not in ("reference", "date_snapshot")]
    greatest = training.groupBy("reference", "date_snapshot").agg(F.max(F.struct(*rest)).alias("_row"))
    greatest = greatest.select("reference", "date_snapshot", "_row.*").select(*training.columns)
    assert greatest.exceptAll(full).count() == 0
    assert reduced.count() == full.count()
