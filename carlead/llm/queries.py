"""Corpus jobs over the ``documents`` and ``pages`` tables of a data folder.

Each job takes (spark, data_dir), runs one operator over the whole table and
returns ids with digests of the results, small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.llm import bpe
from carlead.llm.common import limit_batches, read_table, stage
from carlead.llm.hard_negatives import hard_negatives
from carlead.llm.host_quality import judge_documents
from carlead.llm.html_extraction import main_text_column
from carlead.llm.language_id import fit_language_model, with_language
from carlead.llm.line_dedup import drop_copied_lines
from carlead.llm.simhash_dedup import near_duplicate_groups
from carlead.llm.source_mixing import mix_sources
from carlead.llm.substring_dedup import drop_repeated_strings
from carlead.llm.token_alignment import align_tokens, pair_counts, score_links
from carlead.llm.url_filter import judge_urls
from carlead.llm.warc import read_warc, write_warc
from carlead.session import run_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2.0)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digest of each document's token ids, and digest of the text decoded from them."""
    limit_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode_column(F.col("text"), path).alias("tokens"))
    return tokens.select(
        "doc_id",
        bpe.token_count(F.col("tokens")).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(F.col("tokens"), path).cast("binary"), 256).alias("decoded_sha256"),
    )


def predicted_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept by its own rules and its host's verdict."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus."""
    return drop_copied_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each page's record."""
    folder = run_folder(spark, "warc_archive")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark.read.format("binaryFile").load(folder))
    page = lambda urn: F.regexp_extract(urn, r"(\d+)$", 1).cast("long")
    read = stage(
        records.select(
            page(F.col("id")).alias("page_id"),
            F.octet_length("payload").cast("long").alias("own_bytes"),
            F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
            F.col("type").alias("record_type"),
            F.when(F.col("refers_to").isNotNull(), page(F.col("refers_to"))).alias("refers_to"),
            "intact",
        ),
        "warc",
    )
    responses = read.where("record_type = 'response'").select(F.col("page_id").alias("of"), F.col("own_bytes").alias("their_bytes"))
    return read.join(responses, F.col("refers_to") == F.col("of"), "left").select(
        "page_id",
        F.coalesce("own_bytes", "their_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents"), length=200)
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary lie on each other in each document."""
    limit_batches(spark)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("token_groups", 256)).otherwise("")
    aligned = stage(aligned.withColumn("groups_sha256", digest).drop("token_groups"), "token_alignment")
    scores = score_links(aligned, stage(pair_counts(aligned), "token_alignment"), "doc_id").withColumnRenamed("doc_id", "_of")
    zero_if_none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(scores, F.col("doc_id") == F.col("_of"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero_if_none("n_best"), zero_if_none("count_sum"), "groups_sha256"
    )


# Hosts and paths whose URLs are blocked or allowed whatever the templates say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by the template of its path on its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; the labels of every seventh are shifted by one, as wrong labels would be."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").withColumn("label", shifted)
    return hard_negatives(rows, is_anchor=F.col("id") % 50 == 0)
