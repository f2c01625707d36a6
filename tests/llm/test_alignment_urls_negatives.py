"""Token alignment, URL templates and hard negatives against plain versions on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlead.llm.hard_negatives import SEGMENTS, Vectors, exact_scores, hard_negatives, score_bounds, segment_summaries
from carlead.llm.token_alignment import PAIR_BASE, align_tokens, load_tokenizers, merge_path, overlaps, pair_counts, score_links
from carlead.llm.url_filter import judge_urls


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_of_the_merge_path_give_every_overlap(piece):
    rng = random.Random(piece)
    for _ in range(30):
        size = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size - 1)), size})) for _ in "ab")
        cuts = merge_path(a, b, piece)
        assert all((np.diff(c) >= 0).all() and c[0] == 0 and c[-1] == len(side) for c, side in zip(cuts, (a, b)))
        assert np.max(np.diff(cuts[0]) + np.diff(cuts[1])) <= piece + 1
        spans = lambda ends: list(zip([0, *ends[:-1]], ends))
        expected = [
            (i, j, p[1] == q[1]) for i, p in enumerate(spans(a)) for j, q in enumerate(spans(b)) if p[0] < q[1] and q[0] < p[1]
        ]
        assert [tuple(x) for x in zip(*(part.tolist() for part in overlaps(a, b, piece)))] == expected


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_aligned_tokens_spell_the_text_in_groups(odd_docs, no_docs, vocabularies):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabularies[0])
    library.encode_special_tokens = True
    a, b = load_tokenizers(*vocabularies)
    names = {i: token for i, token in zip(a.ids, a.spelled)}
    rows = align_tokens(odd_docs, *vocabularies).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == odd_docs.where("doc_id IS NOT NULL").count()
    for row in rows:
        if not row.text:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.token_groups, row.pairs) == (0, 0, 0, 0, "", [])
            continue
        groups = [[[int(i) for i in side.split(",")] for side in group.split("|")] for group in row.token_groups.split(";")]
        assert [i for group in groups for i in group[0]] == library.encode(" " + row.text, add_special_tokens=False).ids
        assert [i for group in groups for i in group[1]] == b.model.encode(row.text)
        spelled = [(b"".join(names[i] for i in x), b"".join(b.spelled[i] for i in y)) for x, y in groups]
        assert all(x == y for x, y in spelled) and b"".join(x for x, _ in spelled) == (" " + row.text).encode()
        assert row.n_groups == len(groups) and row.n_links == sum(row.times) == row.n_a + row.n_b - row.n_groups
    assert align_tokens(no_docs, *vocabularies).count() == 0


@pytest.mark.parametrize("most_broadcast", [0, 2, 1000])
def test_links_are_scored_by_the_documents_that_hold_their_pair(spark, most_broadcast):
    pairs = {1: {(1, 1): 2, (1, 2): 1}, 2: {(1, 1): 1, (2, 5): 4}, 3: {(2, 6): 1, (1, 1): 1, (1, 2): 1}, 4: {}}
    rows = [(i, [a * PAIR_BASE + b for a, b in held], list(held.values())) for i, held in pairs.items()]
    aligned = spark.createDataFrame(rows, "doc_id long, pairs array<bigint>, times array<int>")
    count = lambda pair: sum(pair in held for held in pairs.values())
    best = lambda pair: count(pair) == max(count(p) for held in pairs.values() for p in held if p[0] == pair[0])
    expected = {
        i: (sum(n for p, n in held.items() if best(p)), sum(n * count(p) for p, n in held.items())) for i, held in pairs.items() if held
    }
    found = score_links(aligned, pair_counts(aligned), "doc_id", most_broadcast).collect()
    assert {r.doc_id: (r.n_best, r.count_sum) for r in found} == expected


def test_rules_decide_by_the_longest_fit(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = {
        "HTTP://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://other-net/": ("other-net", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net#/en/": ("x.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "taken", 1) for u in urls] * 2, "url string, host string, verdict int")
    rows = judge_urls(table, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)
    assert judge_urls(table.limit(0), rules).count() == 0


def test_templates_reject_what_is_blocked_often_enough(spark):
    rows = [(f"http://a.org/shop/{i}", True) for i in range(30)] + [(f"http://a.org/sale/{i}.html", True) for i in range(30)]
    rows += [(f"http://a.org/news/{i}", i == 0) for i in range(30)] + [("http://b.org/shop/1", True)]
    rows += [(f"http://a.org/{part}/999", None) for part in ("shop", "sale", "news", "about")] + [("http://b.org/shop/2", None)]
    rows += [(f"http://c.org/{chr(97 + i % 26)}{chr(97 + i // 26)}/x", i < 60) for i in range(70)]
    table = spark.createDataFrame(rows, "url string, blocked boolean")
    found = {r.url: r for r in judge_urls(table, {}, blocked_col="blocked").collect()}
    verdict = lambda url: found[url].verdict
    assert verdict("http://a.org/shop/999") == verdict("http://a.org/sale/1.html") == "block"
    assert verdict("http://a.org/news/999") == verdict("http://a.org/about/999") == "allow"
    # One label is too little, and what blocked and other URLs share is a wildcard where values abound.
    assert verdict("http://b.org/shop/2") == "allow"
    assert found["http://a.org/shop/999"].template == "/sale|shop/*" and found["http://c.org/aa/x"].template == "/*/x"
    assert found["http://c.org/aa/x"].blocked_share == pytest.approx((60 + 5 * 122 / 161) / 75)


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = {i: (label, v) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    result = set()
    for anchor in (i for i in whole if i % 5 == 0):
        label, vector = whole[anchor]
        ranked = sorted((-sum(map(int.__mul__, vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [x for x in ranked if whole[x[1]][0] == label][:5]:
            near = [x for x in ranked if whole[x[1]][0] != label and -50 * score <= -100 * x[0] <= -95 * score]
            result |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near[:3], 1)}
    return result


@pytest.mark.parametrize("sizes", [{}, {"anchors_per_part": 7, "rows_per_part": 30}])
def test_hard_negatives_match_a_plain_search(spark, sizes):
    rng = random.Random(3)
    centers = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centers[i % 3]], i % 4) for i in range(150)]
    rows += [(i, rows[0][1], i % 2) for i in range(150, 190)] + [(190, None, 1), (191, [None] * 20, 1), (195, [math.inf] * 20, 1), (200, [0.1] * 20, None)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    found = [tuple(r) for r in hard_negatives(table, F.col("id") % 5 == 0, **sizes).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 5 == 0).count() == 0


def test_segment_summaries_bound_every_score():
    rng = np.random.default_rng(0)
    values = np.floor(rng.normal(size=(60, 50)) * 100)
    summaries = []
    for segments in SEGMENTS:
        mean, deviation = segment_summaries(values, segments)
        scale = np.sqrt(-(-50 // segments))
        summaries.append((mean * scale, deviation * scale))
    rows = Vectors(np.arange(60), np.zeros(60), values, summaries)
    widths = []
    for level in range(len(SEGMENTS)):
        lower, upper = score_bounds(rows, rows, level)
        assert (lower <= exact_scores(rows, rows)).all() and (exact_scores(rows, rows) <= upper).all()
        widths.append((upper - lower).mean())
    assert widths[1] < widths[0]
