"""Loading daily snapshots into a table partitioned by load day.

Every write replaces the partitions of all load days in its range (dynamic
partition overwrite), and the files of a write become visible only when its job
commits. So loading one day, a range, or rerunning a day after a failed attempt
always leaves each day exactly once. Each day also gets one marker row without a
``year``, so that a day whose source has become empty is replaced too; readers
leave the markers out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.functions.dates import partition_date
from carlead.sources.tables import date_partition_scan

LOAD_DAY = "load_date"


def load_snapshot_days(snapshots: DataFrame, location: str, start: dt.date, end: dt.date) -> None:
    """Load every load day in ``[start, end]`` into its own partition of the table at ``location``.

    Days already in the table outside the written days are left as they are.
    """
    rows = date_partition_scan(snapshots, start, end).withColumn(LOAD_DAY, partition_date())
    markers = snapshots.sparkSession.range(0, (end - start).days + 1, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(LOAD_DAY)
    )
    rows = rows.unionByName(markers, allowMissingColumns=True)
    # Rebalance by load day: adaptive execution merges small days and splits
    # large ones into right-sized tasks, so each day is written as a few files
    # of the advisory size rather than one small file per task and day.
    (
        rows.hint("rebalance", LOAD_DAY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DAY)
        .parquet(location)
    )


def load_snapshot_day(snapshots: DataFrame, location: str, day: dt.date) -> None:
    """Load (or reload) a single load day."""
    load_snapshot_days(snapshots, location, day, day)


def read_loaded_snapshots(spark: SparkSession, location: str, schema: str, columns: list[str]) -> DataFrame:
    """The loaded rows with their original columns; a load-day filter prunes partitions."""
    return spark.read.schema(f"{schema}, {LOAD_DAY} DATE").parquet(location).where("year IS NOT NULL").select(*columns)


def loaded_days(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {LOAD_DAY} DATE").parquet(location).where("year IS NOT NULL").select(LOAD_DAY).distinct()
