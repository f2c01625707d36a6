"""Reading a query's result from a warehouse over JDBC, split into parallel range reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def warehouse_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The rows of ``query`` as a DataFrame.

    With a numeric, date or timestamp ``partition_column`` and its bounds, the
    read is split into ``num_partitions`` range queries run by the executors
    in parallel; otherwise a single task reads the result. Credentials come
    from ``properties`` (``user``, ``password``, ``driver``), never from code.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS q")
        .option("fetchsize", str(fetch_size))
    )
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
