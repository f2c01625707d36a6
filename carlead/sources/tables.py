"""Reading the marketplace tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.functions.dates import partition_date
from carlead.schemas import TABLE_FIELDS, ddl, names
from carlead.sources.catalog import write_parquet


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of a table: ``<data_dir>/<name><suffix>`` (a file or a folder of parts)."""
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, data_dir: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one marketplace table as Parquet with its declared schema, columns in declared order.

    The declared schema makes Spark skip footer-based inference, and the scan
    reads only the columns a later projection keeps.
    """
    fields = TABLE_FIELDS[name]
    df = spark.read.schema(ddl(fields)).parquet(table_path(data_dir, name, suffix))
    return df.select(*names(fields))


def in_date_range(day: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= day <= end`` with typed date literals, so Catalyst folds and pushes them."""
    return day.between(F.lit(start), F.lit(end))


def date_partition_scan(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose load partition (integer year, month, day) lies in ``[start, end]``.

    On a table laid out as ``year=/month=/day=`` folders the same predicate
    prunes whole partitions before any file is opened.
    """
    return df.where(in_date_range(partition_date(), start, end))


class Tables:
    """The marketplace tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, suffix: str = ".parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.suffix = suffix

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_FIELDS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self.suffix)

    def of_load_days(self, start: dt.date, end: dt.date, location: str) -> "Tables":
        """These tables, with only the snapshots and counters loaded in the range.

        Both are written to the new ``location``, so that readers of single days need not scan the whole history.
        """
        recent = Tables(self.spark, self.data_dir, self.suffix)
        for name in ("listing_snapshots", "event_counters"):
            setattr(recent, name, write_parquet(date_partition_scan(getattr(self, name), start, end), f"{location}/{name}"))
        return recent
