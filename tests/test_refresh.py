"""The refreshed training table equals a full build, whatever the division of the days into runs."""

from __future__ import annotations

import datetime as dt

import pytest

from carlead.jobs import builds
from carlead.plans.refresh import COMPLETE, refresh_training_table
from carlead.plans.tables import BuildParameters, training_table
from carlead.schemas import TRAINING_COLUMNS
from carlead.sources.parts import load_state
from carlead.sources.tables import Tables
from tests.sql_check import assert_same_bag, bag


def test_daily_refresh_equals_the_full_build(spark, sf001):
    assert assert_same_bag(builds.training_table_daily_refresh(spark, sf001), sf001, builds.TRAINING_TABLE_DAILY_REFRESH_SQL) > 0


def test_refresh_after_a_stop_and_a_rerun(spark, sf0001, tmp_path, monkeypatch):
    tables, location = Tables(spark, sf0001), str(tmp_path / "table")
    start, middle, end = dt.date(2024, 1, 1), dt.date(2024, 2, 25), dt.date(2024, 2, 28)
    params = BuildParameters(start)
    refresh_training_table(tables, location, middle, params)
    before = load_state(spark, location)

    # The last write of a run fails: nothing of that run may count, and any later day can follow.
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("carlead.plans.refresh.save_state", stopped)
        with pytest.raises(RuntimeError):
            refresh_training_table(tables, location, end + dt.timedelta(days=1), params)
    assert load_state(spark, location) == before
    expected = bag(training_table(tables, BuildParameters(start, end)).collect())
    for _ in range(2):
        rows = refresh_training_table(tables, location, end, params).collect()
        assert bag(row[: len(TRAINING_COLUMNS)] for row in rows) == expected
        assert all(row[COMPLETE] == (row.date_snapshot + dt.timedelta(days=45) <= end) for row in rows)
    final = before.of("training").items() & load_state(spark, location).of("training").items()
    assert final, "weeks whose outcomes are final keep their files"
    with pytest.raises(ValueError):
        refresh_training_table(tables, location, middle, params)


def test_daily_runs_read_only_the_last_days(spark, tmp_path, monkeypatch):
    days = [dt.date(2024, 5, day) for day in range(1, 18)]
    rows = [("L1", day, str(day.year), f"{day.month:02d}", str(day.day)) for day in days]
    for name, key in (("listing_snapshots", "reference"), ("event_counters", "classified_ref")):
        table = spark.createDataFrame(rows, f"{key} string, date_snapshot date, year string, month string, day string")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    read = []

    def refresh(tables, _location, until):
        for rows in (tables.listing_snapshots, tables.event_counters):
            read.append((until, {row.date_snapshot for row in rows.collect()}))
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in [*builds.TRAINING_SHOWN, COMPLETE]))

    monkeypatch.setattr(builds, "refresh_training_table", refresh)
    builds.training_table_daily_refresh(spark, str(tmp_path))
    assert read[:2] == [(days[8], set(days))] * 2
    assert read[2:] == [(day, set(days[9:16])) for day in days[9:16] for _ in range(2)]
