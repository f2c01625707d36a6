"""Named tables in the session catalogue: replace, create-and-append, delete by predicate.

Tables are external Parquet tables whose files live at a caller-given
location, normally a fresh folder under the cluster's shared working folder.
Nothing here deletes data: writes refuse an existing location, and replacing
a table re-points its name at a new location, leaving the old files to the
data's retention rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write ``df`` to the new ``location``, then let ``name`` stand for it; returns the table.

    A failed write leaves the old table as it was, and ``df`` may read that table. A table
    with the same columns is pointed at the new files in one catalogue step, so readers find
    either the old rows or the new ones. Only a table with other columns is dropped and made
    anew. Tables are external: dropping one removes only its catalogue entry.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    columns = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name):
        kept = spark.catalog.getTable(name).tableType == "EXTERNAL"
        if kept and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.table(name)


def append_rows(df: DataFrame, name: str, location: str, schema_ddl: str) -> DataFrame:
    """Create the typed table ``name`` when absent, then append ``df``; existing rows stay untouched."""
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION '{location}'")
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name)
    return spark.table(name)


def delete_where(df: DataFrame, predicate: Column, location: str) -> DataFrame:
    """Write the rows where ``predicate`` is not true to a new ``location``; returns them.

    Rows where the predicate is NULL are kept. Parquet files cannot be
    rewritten in place, so the result goes to a new location, never the input's.
    """
    kept = df.where(~F.coalesce(predicate, F.lit(False)))
    kept.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to the new ``location`` and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_parquet(spark: SparkSession, location: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(location)
