"""Streaming jobs over the engagement counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlead.operators.listings import listing_cohort
from carlead.session import run_folder
from carlead.sources.catalog import write_parquet
from carlead.sources.tables import Tables, table_path
from carlead.streaming.contacts import contact_totals_stream, current_totals, run_contact_totals
from carlead.streaming.counters import counter_stream, ingest_counters, read_counters


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters table as a stream. The table may be one file or a folder of files: only as a
    pattern (hence the braces) does a stream accept both."""
    return counter_stream(spark, table_path(data_dir, "{event_counters}"))


def counter_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the counter files into a cleaned, duplicate-free counters table; returns its rows."""
    folder = run_folder(spark, "counter_stream_ingest")
    ingest_counters(_counters(spark, data_dir), f"{folder}/event_counters", f"{folder}/checkpoint")
    return read_counters(spark, f"{folder}/event_counters")


def streaming_listing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each new listing's 45-day contact total from the counter stream; returns the totals."""
    folder = run_folder(spark, "streaming_listing_contacts")
    # The fixed side of the stream-static join is read by every micro-batch:
    # write the cohort once instead of re-deriving it from the snapshots each time.
    cohort = write_parquet(listing_cohort(Tables(spark, data_dir).listing_snapshots), f"{folder}/cohort")
    updates = contact_totals_stream(_counters(spark, data_dir), cohort)
    run_contact_totals(updates, f"{folder}/totals", f"{folder}/checkpoint")
    return current_totals(spark, f"{folder}/totals")
