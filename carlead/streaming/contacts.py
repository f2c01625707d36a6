"""Each new listing's 45-day contact total, maintained from a stream of counter rows.

Contact counter rows are joined to the fixed cohort on the listing with the
horizon condition, then grouped by listing into keyed state: the latest event
day seen and the sum of its rows. A row for a later day replaces the total, a
row for the same day adds to it, an earlier day changes nothing. Late rows
therefore keep correcting a listing until the stream ends, and the final
state equals the batch result. Each listing's rows are folded chunk by
chunk, so a listing with many rows never has to fit in memory at once.

Updated totals are written per micro-batch to a folder named by batch id,
replaced if the batch is replayed after a restart; the current total of a
listing is the one from its latest batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carlead import config
from carlead.operators.listings import clean_counters, contact_events
from carlead.operators.temporal import horizon_join
from carlead.sources.catalog import missing_path
from carlead.streaming.counters import use_rocksdb_state

STATE_SCHEMA = "last_day int, total long"
OUTPUT_SCHEMA = "reference string, total_ic long, last_day int"


def _fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last_day, total = state.get if state.exists else (None, 0)
    for chunk in chunks:
        if chunk.empty:
            continue
        days = chunk["event_day"].to_numpy()
        day = int(days.max())
        day_total = int(chunk["toto"].to_numpy()[days == day].sum())
        if last_day is None or day > last_day:
            last_day, total = day, day_total
        elif day == last_day:
            total += day_total
    if last_day is None:
        return
    state.update((last_day, total))
    yield pd.DataFrame({"reference": [key[0]], "total_ic": [total], "last_day": [last_day]})


def contact_totals_stream(
    counters: DataFrame,
    cohort: DataFrame,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
    days: int = config.HORIZON_DAYS,
) -> DataFrame:
    """A streaming DataFrame of (reference, total_ic) updates from counter rows."""
    pairs = horizon_join(cohort, contact_events(clean_counters(counters, start, end)), days=days)
    events = pairs.select("reference", F.datediff("event_date", F.lit(dt.date(1970, 1, 1))).alias("event_day"), "toto")
    return events.groupBy("reference").applyInPandasWithState(
        _fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def run_contact_totals(updates: DataFrame, target: str, checkpoint: str) -> None:
    """Run until the source has no new files, writing each batch's updates under ``target``."""
    use_rocksdb_state(updates.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    """The latest total of every listing across the written batches; none before the first batch."""
    try:
        written = spark.read.schema(f"{OUTPUT_SCHEMA}, batch_id long").parquet(target)
    except AnalysisException as error:
        if missing_path(error):
            return spark.createDataFrame([], "reference string, total_ic long")
        raise
    return written.groupBy("reference").agg(F.max_by("total_ic", "batch_id").alias("total_ic"))
