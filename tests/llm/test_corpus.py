"""Near duplicates, mixing, fingerprints, tokens, archives and languages against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlead.llm import bpe
from carlead.llm.common import connected_components
from carlead.llm.document_fingerprints import as_text, build_lexicon, fingerprints, likeness
from carlead.llm.language_id import fit_language_model, with_language
from carlead.llm.simhash_dedup import near_duplicate_groups, near_groups, simhash
from carlead.llm.source_mixing import mix_sources
from carlead.llm.warc import read_warc, write_warc
from corpus_pipeline import identify_language


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_bit_planes_find_the_links_of_a_plain_comparison(max_bits):
    rng = random.Random(max_bits)
    center = rng.getrandbits(64)
    prints = [center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(300)]
    data = np.array(prints, np.uint64)
    assert near_groups(np.zeros(300, int), data, max_bits, at_once=50).tolist() == plain_groups(prints, max_bits)
    halves = plain_groups(prints[:150], max_bits) + [150 + g for g in plain_groups(prints[150:], max_bits)]
    assert near_groups(np.repeat([0, 1], 150), data, max_bits).tolist() == halves


def test_near_duplicate_groups_of_odd_documents(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group[8] == 7 and group[4] == group[5] == group[6] == 4
    assert simhash(None) == 0 and simhash("A b") == simhash("a B")
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_mix_reaches_every_target(spark, odd_docs, no_docs):
    rows = [(i, "w " * (i % 50), f"s{i % 4}" if i % 9 else None) for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "max", "size": "sum", "source_size": "max"})
    assert ((by_source.taken - by_source.target).abs() <= 1).all() and (by_source["size"] == by_source.source_size).all()
    assert abs(by_source.target.sum() - 1.5 * mixed["size"].sum()) < 1
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0


def test_fingerprints_follow_the_shared_terms(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(200)) for _ in range(300)]
    texts.append(texts[0].rsplit(" ", 20)[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints(docs, build_lexicon(docs, max_share=0.2), ["doc_id"]).cache()
    first = prints.where("doc_id = 0").select(F.col("parts").alias("first"))
    alike = {r[0]: r[1] for r in prints.join(first).select("doc_id", likeness(F.col("parts"), F.col("first"))).collect()}
    assert alike[0] == 1 and alike[300] > 0.3 and max(alike[i] for i in range(1, 300)) < 0.3
    odd = fingerprints(odd_docs, build_lexicon(odd_docs), ["doc_id"]).select("doc_id", as_text(F.col("parts"))).collect()
    found = dict(odd)
    assert found[7] == found[8] and 4 not in found
    assert build_lexicon(no_docs).count() == 0


def test_terms_of_a_text_with_many_copies_stay_in_the_lexicon(spark):
    words = [f"copied{i}" for i in range(100)]
    texts = [" ".join(words)] * 150 + [" ".join(["changed", *words[1:]])] + [f"own{i} text{i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints(docs.where("doc_id IN (0, 150)"), build_lexicon(docs), ["doc_id"]).orderBy("doc_id").collect()
    pair = spark.createDataFrame([(prints[0].parts, prints[1].parts)], "a array<int>, b array<int>")
    assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] > 0.3


def test_bpe_equals_the_tokenizers_library(odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = tokenizers.Tokenizer.from_file(path)
    texts = [r.text or "" for r in odd_docs.collect()] + ["aaaaaaa" * 50, "<|endoftext|><|endoftext|>x", "   \x1c x\r\n", "".join(map(chr, range(1, 0x3000)))]
    model = bpe.ByteBpe(path, remembered_words=10)
    for text, packed in zip(texts * 2, model.encode_batch(texts) + model.encode_batch(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == expected.encode(text, add_special_tokens=False).ids
        assert model.decode(packed) == text
    tokens = odd_docs.select("text", bpe.encode_column(F.col("text"), path).alias("tokens"))
    for row in tokens.select("text", "tokens", bpe.decode_column(F.col("tokens"), path).alias("back")).collect():
        assert row.back == (row.text or "")


def test_archives_round_trip(spark, tmp_path):
    pages = ["<p>same</p>", "<p>same</p>", "", None, "é\r\n\r\nWARC/1.1\r\n" * 3000, "x" * 16_384]
    rows = spark.createDataFrame([(i, f"http://x/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    write_warc(rows, str(tmp_path / "a"), segment_bytes=1000, chunk_bytes=333)
    read = {r.id.rsplit(":")[-1]: r for r in read_warc(spark.read.format("binaryFile").load(str(tmp_path / "a"))).collect()}
    assert len(read) == len(pages) and all(r.intact for r in read.values())
    assert [read[str(i)].type for i in range(6)] == ["revisit", "response", "revisit", "response", "response", "response"]
    assert read["0"].refers_to == "urn:page:1"
    assert [bytes(read[str(i)].payload).decode() for i in (1, 3, 4, 5)] == [pages[1], "", pages[4], pages[5]]


def test_languages_are_learned(spark, odd_docs, no_docs):
    rng = random.Random(1)
    words = {"en": ["the", "and", "that", "with", "hand"], "de": ["der", "und", "nicht", "mit", "über"], "fr": ["les", "est", "été", "pour", "où"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang) for i in range(300) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = with_language(docs.where("doc_id >= 200"), fit_language_model(docs.where("doc_id < 200")))
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    assert found.where("score NOT BETWEEN 0 AND 1").count() == 0
    odd = with_language(odd_docs, fit_language_model(docs)).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {4, 5, 6}
    assert {r.lang_pred for r in with_language(odd_docs, fit_language_model(no_docs)).collect()} == {"und"}


@pytest.mark.parametrize("labelled", ["", "12 + 30 = 42"])
def test_documents_stay_when_no_language_can_be_learned(spark, labelled):
    rows = [(1, "some words", None), (2, "été", None), (3, None, None), (4, "12 34", None), (5, labelled, "en" if labelled else None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, identify_language(spark, docs, "").collect())) == [(1, "some words", None), (2, "été", None)]
