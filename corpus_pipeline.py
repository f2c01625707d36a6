"""Turn the raw ``documents`` table into tokenized training data, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before kept, and returns the columns of ``documents``; the last one returns tokens.
Rows with equal ids count as one document: they stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.llm import bpe
from carlead.llm.common import ASCII_SPACE, broadcast_if_small, limit_batches, read_table, stage
from carlead.llm.language_id import UNDETERMINED, fit_language_model, with_language
from carlead.llm.line_dedup import drop_copied_lines
from carlead.llm.simhash_dedup import near_duplicate_groups
from carlead.llm.source_mixing import mix_sources


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and reject documents without a letter.

    Where no language could be learned, ``lang`` stays as it is.
    """
    known = F.col("lang_pred") != UNDETERMINED
    found = with_language(docs, fit_language_model(docs)).where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.when(known, F.col("lang_pred")).otherwise(F.col("lang"))).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing is left."""
    left = drop_copied_lines(docs)
    has_word = F.length(F.btrim("text", F.lit(ASCII_SPACE))) > 0
    return (
        left.where((F.col("n_lines_removed") == 0) | has_word)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    copies = stage(groups.where("doc_id != component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks: not at all, once or repeatedly."""
    mix = mix_sources(docs, weights=(5, 2, 1), share=1.5, max_epochs=2.0)
    copies = mix.groupBy(F.col("doc_id").alias("_of")).agg(F.max("copies").cast("int").alias("_copies"))
    copies = broadcast_if_small(stage(copies.where("_copies > 0"), "mix"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_of")))
    return taken.withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed 32-bit token ids of every document."""
    limit_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = docs.select("doc_id", "lang", "source", bpe.encode_column(F.col("text"), path).alias("tokens"))
    return tokens.withColumn("n_tokens", bpe.token_count(F.col("tokens")))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; each result is written before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus_{name}")
    return docs
