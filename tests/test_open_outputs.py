"""Jobs whose output has no single SQL statement: approximate answers against exact
brute force, target encoding against a pandas recomputation, open outputs by shape."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carlead.jobs import analytics as AJ
from carlead.jobs import builds as BJ
from carlead.jobs import features as FJ
from carlead.plans.features import with_text_features
from carlead.sources.tables import Tables

KEY = ["reference", "date_snapshot"]


def test_approx_median_rank_is_within_one_percent(spark, sf001):
    approx = {
        (r.vehicle_make, r.vehicle_model, r.vehicle_commercial_name, r.vehicle_trim_level): r.trim_price
        for r in FJ.approx_trim_median_price(spark, sf001).collect()
    }
    priced = FJ.priced_listings(spark, sf001).where(
        F.col("vehicle_make").isNotNull() & F.col("vehicle_model").isNotNull() & F.col("vehicle_commercial_name").isNotNull()
    ).toPandas()
    priced["vehicle_trim_level"] = priced["vehicle_trim_level"].fillna("")
    groups = priced.groupby(["vehicle_make", "vehicle_model", "vehicle_commercial_name", "vehicle_trim_level"])
    assert len(groups) == len(approx)
    for key, group in groups:
        prices = sorted(p for p in group["v_specs_price"] if p is not None and not math.isnan(p))
        got = approx[key]
        if not prices:
            assert got is None
            continue
        n = len(prices)
        low, high = math.ceil(0.49 * n), math.ceil(0.51 * n)
        assert got in prices[low - 1 : high]


def test_approx_distinct_within_five_percent(spark, sf001):
    snapshots = Tables(spark, sf001).listing_snapshots.where(F.col("owner_correlation_id").isNotNull())
    exact = {
        r.seller: r.n for r in snapshots.groupBy(F.upper("owner_correlation_id").alias("seller")).agg(
            F.count_distinct("reference").alias("n")).collect()
    }
    approx = {r.seller: r.n_listings for r in AJ.approx_distinct_listings_per_seller(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for seller, n in exact.items():
        assert abs(approx[seller] - n) <= max(1, round(0.05 * n)), (seller, n, approx[seller])


def test_target_encoding_matches_brute_force(spark, sf001):
    encoded = FJ.target_encode(spark, sf001).toPandas()
    rows = with_text_features(BJ.training_table(spark, sf001)).select(
        *KEY, "vehicle_commercial_name", "vehicle_model", "vehicle_make", "motor_type", "adjective", "nb_ic"
    ).toPandas()
    assert len(encoded) == len(rows)
    for column, name in [("vehicle_make", "vehicle_make_encoded"), ("motor_type", "vehicle_motor_encoded"),
                         ("adjective", "vehicle_adj_encoded")]:
        means = rows.dropna(subset=[column]).groupby(column)["nb_ic"].mean()
        expected = sorted(
            (r.reference, str(r.date_snapshot), None if r[column] is None or math.isnan(means.get(r[column], math.nan))
             else round(means[r[column]], 9))
            for _, r in rows.iterrows()
        )
        got = sorted(
            (r.reference, str(r.date_snapshot), None if r[name] is None or math.isnan(r[name]) else round(r[name], 9))
            for _, r in encoded.iterrows()
        )
        assert got == expected, column


def test_colour_jobs_have_one_row_per_listing(spark, sf001):
    listings = FJ.distinct_cohort(spark, sf001).count()
    for job in (FJ.split_color, FJ.tag_language, FJ.extract_adjectives):
        out = job(spark, sf001)
        assert out.count() == listings
        assert out.select(*KEY).distinct().count() == listings
    langs = {r.lang for r in FJ.tag_language(spark, sf001).select("lang").distinct().collect()}
    assert langs <= {"fr", "en", "de", "es", "Unknown"}


def test_feature_table_has_every_training_row(spark, sf001):
    features = FJ.feature_table_build(spark, sf001)
    assert features.count() == BJ.training_table(spark, sf001).count()
    assert set(FJ.FEATURE_COLUMNS) <= set(features.columns)
    trims = features.select(F.min("trim_level_normalized"), F.max("trim_level_normalized")).first()
    assert trims[0] > 0


def test_feature_table_values(spark, sf0001):
    features = FJ.feature_table_build(spark, sf0001)
    ages = FJ.vehicle_age_days(spark, sf0001).withColumnRenamed("diff_circulation", "age")
    joined = features.join(ages, KEY)
    assert joined.count() == features.count() > 0
    assert joined.where(~F.col("diff_circulation").eqNullSafe(F.col("age"))).count() == 0

    # One mean per make however it is written.
    training = BJ.training_table(spark, sf0001)
    means = training.groupBy(F.lower("vehicle_make").alias("make")).agg(F.avg("nb_ic").alias("mean"))
    expected = training.join(means, F.lower("vehicle_make") == F.col("make"), "left").select(*KEY, F.round("mean", 9))
    got = features.select(*KEY, F.round("vehicle_make_encoded", 9))
    assert sorted(map(str, got.collect())) == sorted(str(r).replace("round(mean, 9)", "round(vehicle_make_encoded, 9)") for r in expected.collect())


def test_price_position_uses_a_group_median(spark, sf001):
    got = FJ.price_position_by_model(spark, sf001).toPandas()
    listings = FJ.distinct_cohort(spark, sf001).toPandas()
    listings = listings.dropna(subset=["price", "vehicle_make", "vehicle_model", "vehicle_year"])
    assert len(got) == len(listings)
    for key, group in listings.groupby(["vehicle_make", "vehicle_model", "vehicle_year"]):
        prices = sorted(float(p) for p in group["price"])
        n = len(prices)
        rows = got[(got.vehicle_make == key[0]) & (got.vehicle_model == key[1]) & (got.vehicle_year == key[2])]
        median = rows["median_price"].iloc[0]
        rank = prices.index(median) + 1
        assert math.ceil(0.499 * n) - 1 <= rank <= math.ceil(0.501 * n) + 1
        for _, r in rows.iterrows():
            assert abs(r.price_position - float(r.price) / median) < 1e-9


def test_language_tags_agree_with_labelled_documents(spark, sf0001):
    rows = FJ.language_tag_accuracy(spark, sf0001).collect()
    assert {r.lang for r in rows} == {"de", "en", "es", "fr"}
    total = sum(r.documents for r in rows)
    assert sum(r.correct for r in rows) / total > 0.9
    assert all(r.accuracy > 0.8 for r in rows)
