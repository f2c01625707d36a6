"""Model invariants on rows built here with a planted signal (few boosting rounds keep them quick)."""

from __future__ import annotations

import random
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F


def _rows(spark, n, seed):
    """Listings whose contact count follows their price and photo count, plus noise (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        price = rng.uniform(1000, 40000)
        photos = rng.randint(0, 30)
        energy = rng.choice(["diesel", "essence", None])
        contacts = int(photos > 15 and price < 20000) * (1 + photos // 6)
        if rng.random() < 0.05:
            contacts = rng.randint(0, 3)
        rows.append((f"R{seed}-{i}", price, photos, energy, contacts))
    return spark.createDataFrame(
        rows, "reference string, price double, pictures_data_count int, vehicle_energy string, nb_ic bigint"
    ).withColumn("date_snapshot", F.lit("2024-01-02").cast("date"))


@pytest.fixture(scope="module")
def train(spark):
    return _rows(spark, 400, 1).cache()


@pytest.fixture(scope="module")
def held_out(spark):
    return _rows(spark, 200, 2).cache()


def _fitting_rows(train):
    features = F.array("price", F.col("pictures_data_count").cast("double"))
    return train.select(F.col("nb_ic").cast("double").alias("label"), features.alias("features"))


def test_out_of_fold_encodings_hold_no_own_outcome(spark):
    from carlead.operators.statistics import out_of_fold_encoding

    rows = [(f"R{i // 2}", "ab"[i % 3 == 0] if i % 7 else None, i) for i in range(60)] + [("alone", "c", 5)]
    table = spark.createDataFrame(rows, "reference string, vehicle_make string, nb_ic long")
    names = {"vehicle_make": "encoded"}
    fold = {r.reference: r.fold for r in table.selectExpr("reference", "pmod(xxhash64(reference), 5) AS fold").collect()}
    found = out_of_fold_encoding(table, encodings=names).collect()
    assert len(found) == len(rows)
    for row in found:
        others = [n for r, make, n in rows if make == row.vehicle_make and fold[r] != fold[row.reference]]
        assert row.encoded == (pytest.approx(sum(others) / len(others)) if others and row.vehicle_make else None)
