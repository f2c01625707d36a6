"""Helpers shared by the corpus operators: staged tables, numbering and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlead.session import run_folder

# A word is a run of anything but ASCII white space.
WORD = r"[^ \t-\r]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then reuse the rows instead of computing them again, also after
    an executor is lost.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most ``rows`` rows at a time in this session: texts can be long.

    Spark's default of 10,000 texts per batch, held several times over by each
    worker, takes more memory than the work itself. A smaller setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def broadcast_if_small(staged: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a staged table of short rows for broadcasting if it has few of them.

    Beyond that the join shuffles both sides, and adaptive execution splits hot keys.
    """
    return F.broadcast(staged) if staged.count() <= most_rows else staged


def numbered(df: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """Number the rows from 1 in the given order, without bringing them into one task.

    Rows are range-partitioned and sorted; each partition's first number comes
    from the row counts of the partitions before it (one small row per partition).
    """
    partition, row = F.shiftright("_position", 33), F.col("_position").bitwiseAND((1 << 33) - 1)
    placed = stage(df.orderBy(*order).withColumn("_position", F.monotonically_increasing_id()), "numbered")
    counts = placed.groupBy(partition.alias("_partition")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), partition == F.col("_partition"))
        .withColumn(name, F.col("_start") + row + 1)
        .drop("_position", "_partition", "_start")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (two columns of one type).

    Returns (node, component) for every node that is not itself the smallest of
    its component. Alternates two contractions, each a grouped minimum and a
    join: first every node ties its larger neighbours to its smallest neighbour,
    then its smaller ones. The links end as one star per component. Each round is
    written to the shared folder, so plans stay short and nothing is collected.
    Links with a NULL end are ignored.
    """
    left, right = edges.columns
    ordered = [F.greatest(left, right).alias("a"), F.least(left, right).alias("b")]
    links = stage(edges.where(F.col(left) != F.col(right)).select(*ordered).distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        # A row (a, b) gives (b, m); the row of the minimum itself gives (a, m).
        tied = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        smaller = larger.join(least, "a").select(tied.alias("a"), F.col("m").alias("b"))
        links = stage(smaller.distinct(), "components")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
