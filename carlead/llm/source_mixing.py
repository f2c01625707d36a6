"""Mix sources to target weights, exact to the word.

Every document gets a pseudo-random key from its id. Within a source, documents
are taken in key order until the source's word budget is used up; a budget above
the source's size starts further epochs. The running word counts come from
distributed prefix sums: keys are spread evenly, so equal slices of the key range
hold about equally many documents, also of a source that has most of the rows;
each slice is summed on its own and starts at the total of the slices before it.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlead.llm.common import WORD, numbered, stage


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights in turn."""
    ranked = numbered(sources, [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("number")


def source_targets(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all words.

    ``sources`` has ``source_size`` and ``weight``. A target is in proportion to
    the weight, but at most ``max_epochs`` times the source's size; what is cut
    off goes to the other sources by weight until none is above its limit. So all
    sources below their limit have the same target per weight, which is found from
    sums over the sources, raised until no further source reaches its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not row[1]:
            break
        raised = max(total - (row[0] or 0.0), 0.0) / row[1]
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def take_by_target(sized: DataFrame, targets: DataFrame, seed: int = 7, slice_rows: int = 200_000) -> DataFrame:
    """Add to each row of ``sized`` (doc_id, source, size) the words taken and whole copies taken.

    ``taken`` counts words: full epochs take a document whole each time, and the
    last epoch ends at the exact word. ``copies`` counts whole documents: the one
    that the cut falls in counts if at least half of it is taken. The order within
    a source depends on ids and ``seed`` only, so reruns agree.
    """
    bits = max(6, ceil(log2(max(1, sized.count() / slice_rows))))
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slice", F.shiftrightunsigned("key", 64 - bits)
    )
    before = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(F.col("source").alias("of"), "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select("of", F.col("slice").alias("at"), F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start"))
    )
    running = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = keyed.withColumn("end", F.sum("size").over(running))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    starts = starts.join(of.withColumnRenamed("of", "named"), F.col("of").eqNullSafe(F.col("named"))).drop("named")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("start") + F.col("end") - F.col("size"))))
    return (
        placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("epochs", epochs)
        .withColumn("part", part)
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
            (F.col("epochs") + F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)).alias("copies"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken and copies.

    A NULL source is a source of its own. NULL and empty texts have size 0 and are
    taken 0 words. Repeated rows are separate documents. Other columns are ignored.
    """
    sized = stage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mixing",
    )
    sources = stage(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mixing")
    return take_by_target(sized, source_targets(sources, share, max_epochs), seed)
