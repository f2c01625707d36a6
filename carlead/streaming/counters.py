"""Streaming ingestion of engagement counters into a cleaned, duplicate-free table.

Counters arrive as files. Each micro-batch is cleaned with the batch rules
(load day in range, quality, source) and its copies collapsed by a distinct
that combines map-side, so a row copied many times costs one row after the
first task. Rows already stored are then removed by an anti join against the
stored rows of the same load days only: the table is partitioned by load day,
and a semi join with the batch's list of days (a few rows, broadcast) lets
Spark prune every other day's files at run time.
Work per batch therefore follows the days the batch touches, and no state
grows with the table's history. There is no watermark: a row that arrives
days after its event day is still accepted.

Each batch writes into its own ``batch_id`` partitions with dynamic partition
overwrite, and the anti join ignores the batch's own partitions. A batch
replayed after a restart therefore replaces exactly what its earlier attempt
wrote, and files of an unfinished attempt are never visible, so restarts
neither lose nor duplicate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead import config
from carlead.functions.dates import partition_date
from carlead.operators.listings import clean_counters
from carlead.schemas import COUNTER_COLUMNS, COUNTER_FIELDS, ddl

LOAD_DAY = "load_date"
BATCH = "batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def counter_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Counter files of ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(ddl(COUNTER_FIELDS))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _stored(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{ddl(COUNTER_FIELDS)}, {LOAD_DAY} DATE, {BATCH} BIGINT").parquet(target)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def new_counter_rows(batch: DataFrame, stored: DataFrame | None, batch_id: int, start: dt.date, end: dt.date) -> DataFrame:
    """The batch's clean rows, one copy each, that no earlier batch stored."""
    rows = clean_counters(batch, start, end).distinct().withColumn(LOAD_DAY, partition_date())
    if stored is None:
        return rows
    days = rows.select(LOAD_DAY).distinct()
    earlier = stored.where(F.col(BATCH) != batch_id).join(F.broadcast(days), LOAD_DAY, "left_semi").drop(BATCH)
    same_row = [rows[c].eqNullSafe(earlier[c]) for c in COUNTER_COLUMNS] + [rows[LOAD_DAY] == earlier[LOAD_DAY]]
    return rows.join(earlier, same_row, "left_anti")


def ingest_counters(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> None:
    """Run the ingestion until the source has no new files, adding new rows to ``target``."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_counter_rows(batch, _stored(spark, target), batch_id, start, end)
        # Rebalance by day so each day of the batch is written as a few right-sized
        # files instead of one small file per task.
        (
            fresh.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .hint("rebalance", LOAD_DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_DAY, BATCH)
            .parquet(target)
        )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counters(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the counters table, with their ten columns."""
    stored = _stored(spark, target)
    if stored is None:
        return spark.createDataFrame([], ddl(COUNTER_FIELDS))
    return stored.select(*COUNTER_COLUMNS)
