"""Sources, sinks and streaming jobs: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

from pyspark.sql import functions as F

from carlead.jobs import listings as LJ
from carlead.jobs import outcomes as OJ
from carlead.jobs import storage as SJ
from carlead.jobs import streams as TJ
from carlead.operators.listings import clean_counters
from carlead.schemas import COUNTER_FIELDS, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS, ddl
from carlead.sources.csv import csv_sink, csv_source
from carlead.sources.partitioned import load_snapshot_day, read_loaded_snapshots
from carlead.sources.tables import Tables
from carlead.streaming.contacts import contact_totals_stream, current_totals, run_contact_totals
from carlead.streaming.counters import counter_stream, ingest_counters, read_counters
from tests.sql_check import assert_same_bag, bag


def _same(a, b):
    assert bag(a.collect()) == bag(b.collect())


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up values for the test: leading zeros, quotes, commas, line breaks, padding, NULL and ''.
    schema = "code STRING, note STRING, price DECIMAL(18,2), day DATE, rate DOUBLE, flag BOOLEAN"
    rows = [
        ("01000", 'a"b,c', decimal.Decimal("10.50"), dt.date(2024, 1, 2), 0.1, True),
        ("2A004", "line\nbreak", None, None, float("nan"), None),
        ("  padded  ", "", decimal.Decimal("-3.00"), dt.date(2023, 11, 1), None, False),
        (None, "accent é É", decimal.Decimal("0.00"), dt.date(2024, 5, 16), 1e-7, True),
    ]
    df = spark.createDataFrame(rows, schema)
    location = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_sink(df, location)
    csv_sink(df, location)
    back = csv_source(spark, location, schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_export_reads_back_the_training_table(spark, sf001):
    exported = SJ.csv_export(spark, sf001)
    from carlead.jobs.builds import training_table

    _same(exported, training_table(spark, sf001).select(*SJ.CSV_SHOWN))
    assert_same_bag(exported, sf001, SJ.CSV_EXPORT_SQL)


def test_partition_ingest_equals_range_scan(spark, sf001):
    assert_same_bag(SJ.snapshot_partition_ingest(spark, sf001), sf001, LJ.SNAPSHOT_RANGE_SCAN_SQL)


def test_partition_ingest_day_by_day_with_reruns(spark, sf0001):
    snapshots = Tables(spark, sf0001).listing_snapshots
    location = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "t")
    days = [dt.date(2023, 11, 1) + dt.timedelta(days=i) for i in range(198)]
    random.Random(3).shuffle(days)
    for day in days + days[:5]:
        load_snapshot_day(snapshots, location, day)
    loaded = read_loaded_snapshots(spark, location, ddl(SNAPSHOT_FIELDS), SNAPSHOT_COLUMNS)
    _same(loaded, LJ.snapshot_range_scan(spark, sf0001))


def test_reloading_an_emptied_day_removes_its_rows(spark, sf0001, tmp_path):
    snapshots = Tables(spark, sf0001).listing_snapshots
    first = LJ.snapshot_range_scan(spark, sf0001).select("year", "month", "day").first()
    day = dt.date(int(first.year), int(first.month), int(first.day))
    location = str(tmp_path / "t")
    read = lambda: read_loaded_snapshots(spark, location, ddl(SNAPSHOT_FIELDS), SNAPSHOT_COLUMNS).count()
    load_snapshot_day(snapshots, location, day)
    assert read() > 0
    load_snapshot_day(snapshots.where("false"), location, day)
    assert read() == 0


def test_a_table_can_be_replaced_from_its_own_rows(spark, tmp_path):
    from carlead.sources.catalog import replace_table

    replace_table(spark.range(3), "replaced_from_itself", str(tmp_path / "a"))
    again = replace_table(spark.table("replaced_from_itself").where("id > 0"), "replaced_from_itself", str(tmp_path / "b"))
    assert sorted(r.id for r in again.collect()) == [1, 2]


def test_table_replace_and_append_hold_one_cohort(spark, sf001):
    cohort = LJ.listing_cohort(spark, sf001)
    _same(SJ.table_replace(spark, sf001), cohort)
    _same(SJ.table_append(spark, sf001), cohort)


def test_purge_matches_reference_sql(spark, sf001):
    assert_same_bag(SJ.prediction_store_purge(spark, sf001), sf001, SJ.PREDICTION_STORE_PURGE_SQL)


def test_counter_stream_ingest_is_distinct_clean_counters(spark, sf001):
    expected = clean_counters(Tables(spark, sf001).event_counters).distinct()
    _same(TJ.counter_stream_ingest(spark, sf001), expected)


def test_streams_read_counters_in_one_file_or_in_a_folder(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    tables.listing_snapshots.write.parquet(str(tmp_path / "listing_snapshots.parquet"))
    tables.event_counters.repartition(3).write.parquet(str(tmp_path / "event_counters.parquet"))
    for job in (TJ.counter_stream_ingest, TJ.streaming_listing_contacts):
        found = job(spark, str(tmp_path))
        assert found.count() > 0
        _same(found, job(spark, sf0001))


def _split_counters(spark, data_dir, parts):
    """Write the counters as several files, to feed a stream in pieces."""
    folder = tempfile.mkdtemp(prefix="counter-files-")
    rows = Tables(spark, data_dir).event_counters.withColumn("_part", F.abs(F.hash("classified_ref", "date_snapshot")) % parts)
    paths = []
    for part in range(parts):
        path = os.path.join(folder, f"part-{part}")
        rows.where(F.col("_part") == part).drop("_part").write.parquet(path)
        paths.append(path)
    return folder, paths


def test_counter_ingest_restarts_without_loss_or_duplicates(spark, sf0001):
    _, paths = _split_counters(spark, sf0001, 3)
    source = tempfile.mkdtemp(prefix="counter-source-")
    out = tempfile.mkdtemp(prefix="counter-out-")
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{i}-{name}"))
        stream = counter_stream(spark, source, max_files=1)
        ingest_counters(stream, f"{out}/table", f"{out}/checkpoint")
    expected = clean_counters(Tables(spark, sf0001).event_counters).distinct()
    _same(read_counters(spark, f"{out}/table"), expected)


def test_streaming_contacts_equal_batch_contacts(spark, sf001):
    _same(TJ.streaming_listing_contacts(spark, sf001), OJ.listing_contacts(spark, sf001))


def test_streaming_contacts_survive_restarts(spark, sf0001):
    _, paths = _split_counters(spark, sf0001, 3)
    source = tempfile.mkdtemp(prefix="contact-source-")
    out = tempfile.mkdtemp(prefix="contact-out-")
    cohort = LJ.listing_cohort(spark, sf0001)
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{i}-{name}"))
        updates = contact_totals_stream(counter_stream(spark, source, max_files=1), cohort)
        run_contact_totals(updates, f"{out}/totals", f"{out}/checkpoint")
    _same(current_totals(spark, f"{out}/totals"), OJ.listing_contacts(spark, sf0001))


def test_declared_counter_schema_is_used(spark, sf0001):
    stream = counter_stream(spark, sf0001, file_glob="event_counters.parquet")
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == [n for n, _ in COUNTER_FIELDS]


def _store_rows(spark, rows):
    from carlead.schemas import PREDICTION_FIELDS

    return spark.createDataFrame(rows, ddl(PREDICTION_FIELDS))
