"""Headed CSV folders that read back exactly what was written.

Spark's CSV defaults lose information: inference turns ``01000`` into 1000,
the writer trims surrounding spaces, and an empty string reads back as NULL.
These options keep every value: a declared schema, no trimming, RFC 4180
quoting (a quote inside a field is doubled), multi-line records, and an
explicit NULL marker so that NULL and ``''`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Written for NULL fields; a quoted "" is an empty string.
NULL_MARKER = "␀"

LOSSLESS_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_sink(df: DataFrame, location: str, **options: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing whatever was at ``location``."""
    df.write.mode("overwrite").options(**{**LOSSLESS_OPTIONS, **options}).csv(location)


def csv_source(spark: SparkSession, location: str, schema: str, **options: str) -> DataFrame:
    """Read a headed CSV folder with a declared schema (DDL string); no type inference.

    Use the same options as the writer; ``nullValue`` names the NULL marker.
    """
    read_options = {**LOSSLESS_OPTIONS, **options}
    read_options.pop("emptyValue", None)
    return spark.read.schema(schema).options(**read_options).csv(location)
