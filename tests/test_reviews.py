"""Listing histories, seller cost, prediction outcomes, feature drift and the model backtest."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from carlead.jobs import reviews as R
from carlead.operators.drift import feature_drift
from carlead.operators.reviews import listing_periods, prediction_review
from tests.sql_check import assert_same_bag, duckdb_rows


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize(
    "job,sql", [(R.listing_history, R.LISTING_HISTORY_SQL), (R.prediction_outcome_review, R.PREDICTION_OUTCOME_REVIEW_SQL)]
)
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_bag(job(spark, sf001), sf001, sql) > 0


def test_seller_cost_matches_a_day_by_day_spread(spark, sf001):
    columns, expected = duckdb_rows(sf001, R.SELLER_COST_PER_CONTACT_SQL)
    got = R.seller_cost_per_contact(spark, sf001)
    assert got.columns == columns
    rows = {tuple(r[:2]): tuple(r[2:]) for r in got.collect()}
    assert len(rows) == len(expected) > 0 and any(r[3] for r in expected)
    for seller, month, *values in expected:
        for value, other in zip(rows[seller, month], values, strict=True):
            assert value == other if other is None else value == pytest.approx(other, rel=1e-9, abs=1e-9)


def test_periods_of_a_price_that_returns(spark):
    rows = [
        ("a", "2024-03-01", 10, True), ("a", "2024-03-02", 10, True), ("a", "2024-03-02", 10, True), ("a", "2024-03-05", 9, True),
        ("a", "2024-03-06", 10, True), ("a", "2024-03-07", None, True), ("a", "2024-03-08", None, True), ("a", "2024-03-09", None, False),
        ("b", "2024-03-01", None, None),
    ]
    snapshots = spark.createDataFrame([(r, day(d), p, s) for r, d, p, s in rows], "reference string, date_snapshot date, price int, f_status_online boolean")
    found = sorted(map(tuple, listing_periods(snapshots).collect()), key=lambda r: r[:2])
    assert found == [
        ("a", day("2024-03-01"), day("2024-03-04"), 10, True, 2),
        ("a", day("2024-03-05"), day("2024-03-05"), 9, True, 1),
        ("a", day("2024-03-06"), day("2024-03-06"), 10, True, 1),
        ("a", day("2024-03-07"), day("2024-03-08"), None, True, 2),
        ("a", day("2024-03-09"), None, None, False, 1),
        ("b", day("2024-03-01"), None, None, None, 1),
    ]


def test_only_plain_numbers_of_finished_listings_are_reviewed(spark):
    store = [("a", "2"), ("b", "5"), ("c", "1"), ("late", "1"), ("a", "1e3"), ("a", " 2"), ("a", "2\n"), ("a", None), ("a", "2.")]
    store = spark.createDataFrame([(r, p, "m1") for r, p in store] + [("x", "1", "m2")], "reference string, final_prediction string, model_version string")
    cohort = [("a", "2024-01-01"), ("a", "2024-01-01"), ("b", "2024-04-01"), ("late", "2024-01-01"), ("late", "2024-04-02")]
    cohort = spark.createDataFrame([(r, day(d)) for r, d in cohort], "reference string, date_snapshot date")
    contacts = spark.createDataFrame([("b", 5)], "reference string, total_ic long")
    found = {r.model_version: tuple(r)[1:] for r in prediction_review(store, cohort, contacts, day("2024-04-01")).collect()}
    assert found["m1"] == pytest.approx((9, 2, 3.5, 2.5, 1.0, math.sqrt(2)))
    assert found["m2"] == (1, 0, None, None, None, None)


def plain_drift(base: list, recent: list) -> float:
    missing = lambda v: v is None or v != v
    known = sorted(v for v in base if not missing(v))
    if known and isinstance(known[0], str):
        bin_of = lambda v: v if 100 * base.count(v) >= len(base) else "others"
    else:
        edges = [next(v for v in known if 10 * bisect.bisect_right(known, v) >= k * len(known)) for k in range(1, 10)]
        bin_of = lambda v: bisect.bisect_left(edges, v)
    sides = [[("missing",) if missing(v) else bin_of(v) for v in side] for side in (base, recent)]
    shares = [[max(side.count(b) / len(side), 0.0001) for side in sides] for b in set(sides[0] + sides[1])]
    return sum((r - b) * math.log(r / b) for b, r in shares)


def test_drift_matches_a_plain_count(spark, tmp_path):
    rows = [
        (i < 250, float("nan") if i % 11 == 0 else None if i % 13 == 0 else float(i * i % 97), None if i % 7 == 0 else f"t{i * i % 31 if i % 3 else i}")
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "early boolean, number double, label string")
    found = {r.feature: r for r in feature_drift(df, ["number", "label"], F.col("early"), str(tmp_path / "a")).collect()}
    for at, name in ((1, "number"), (2, "label")):
        base, recent = [[r[at] for r in rows if r[0] == side] for side in (True, False)]
        assert found[name].drift == pytest.approx(plain_drift(base, recent))
        assert found[name].baseline_missing == pytest.approx(sum(v is None or v != v for v in base) / len(base))
    one_sided = feature_drift(df.where("early"), ["number"], F.col("early"), str(tmp_path / "b")).first()
    assert one_sided.baseline_missing > 0 and one_sided.recent_missing is None and one_sided.drift is None
    empty = feature_drift(df.where("false"), ["number", "label"], F.col("early"), str(tmp_path / "c")).collect()
    assert len(empty) == 2 and all(tuple(r)[1:] == (None, None, None) for r in empty)


def test_drift_report_has_every_feature(spark, sf0001):
    assert sorted(r.feature for r in R.feature_drift_report(spark, sf0001).collect()) == sorted(R.DRIFT_FEATURES)
    assert len(R.DRIFT_FEATURES) == 48
