"""Tables in parts (days, buckets) that are replaced one by one.

A change writes the new content of the parts it touches to a folder of its own. One last
write then records which folder holds each part. So the other parts keep their files,
readers never see half a change, and a change that stopped half-way counts for nothing.
Nothing is deleted here: replaced files are left to the data's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlead.sources.catalog import missing_path

STATES = "number long, base long, notes map<string,string>, folders map<string,string>"


@dataclass(frozen=True)
class State:
    """Where each part lies after a change; ``base`` is the number of the state that was changed."""

    number: int = 0
    base: int = 0
    notes: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)

    def of(self, table: str) -> dict[str, str]:
        """Folders of one table's parts, by part."""
        return {key.partition("/")[2]: folder for key, folder in self.folders.items() if key.startswith(f"{table}/")}


def load_state(spark: SparkSession, location: str, number: int | None = None) -> State:
    """The newest state, or the one with the given number; an empty one if there is none."""
    try:
        states = spark.read.schema(STATES).json(f"{location}/states")
    except AnalysisException as error:
        if missing_path(error):
            return State()
        raise
    chosen = states if number is None else states.where(F.col("number") == number)
    found = chosen.orderBy(F.desc("number")).first()
    return State(**found.asDict()) if found else State()


def save_state(spark: SparkSession, location: str, base: State, notes: Mapping[str, str], folders: Mapping[str, str]) -> State:
    """Make a change visible: a new state with the folders of ``base``, replaced or extended by ``folders``."""
    state = State(load_state(spark, location).number + 1, base.number, dict(notes), {**base.folders, **folders})
    row = (state.number, state.base, state.notes, state.folders)
    spark.createDataFrame([row], STATES).coalesce(1).write.mode("append").json(f"{location}/states")
    return state


def new_folder(location: str) -> str:
    """A fresh folder for the files of one change."""
    return f"{location}/changes/{uuid.uuid4().hex[:12]}"


def write_parts(rows: DataFrame, part: Column, table: str, folder: str) -> dict[str, str]:
    """Write ``rows`` to ``folder``, split by ``part``; returns the folders by ``table/part``.

    The names of the parts are gathered during the write; there must be a bounded number of them.
    """
    seen = Observation()
    named = rows.withColumn("in_part", part.cast("string"))
    observed = named.observe(seen, F.collect_set("in_part").alias("parts"))
    observed.hint("rebalance", "in_part").write.partitionBy("in_part").parquet(f"{folder}/{table}")
    return {f"{table}/{value}": f"{folder}/{table}/in_part={value}" for value in seen.get["parts"]}


def read_folders(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    """All rows of the given folders; no folders give no rows."""
    paths = sorted(folders)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
