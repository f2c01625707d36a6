"""Quality measures, copied lines, repeated strings and main text against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carlead.llm.host_quality import judge_documents
from carlead.llm.html_extraction import main_text, main_text_column
from carlead.llm.line_dedup import drop_copied_lines, most_changed, shared_words, trimmed, word_count, word_half_keys
from carlead.llm.substring_dedup import drop_repeated_strings

SPACE = " \t\n\x0b\x0c\r"


def test_quality_measures_match_a_plain_count(odd_docs, no_docs):
    rows = judge_documents(odd_docs).collect()
    texts = defaultdict(list)
    for row in odd_docs.collect():
        texts[row.doc_id].append(row.text or "")
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = texts[row.doc_id][0]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.kept == (not row.base_failed and not row.host_rejected)
    assert judge_documents(no_docs).count() == 0


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = "These are a dozen quite ordinary words that nobody could ever object to."
    rows = [(i, "bad" if i % 10 else "bad too", "bad.example") for i in range(300)] + [(300, good, "bad.example")]
    rows += [(1000 + i, f"{good} {i}", f"good{i % 7}.example") for i in range(300)]
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[300].host_rejected and not judged[300].base_failed and not judged[300].kept
    assert all(judged[1000 + i].kept for i in range(300))


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def alike_but_for_words(a: str, b: str) -> bool:
    """One run of words differs, of at most an eighth of each line; exact below 64 words."""
    a, b = a.split(" "), b.split(" ")
    short = min(len(a), len(b))
    start = next((i for i in range(short) if a[i] != b[i]), short)
    end = next((i for i in range(short - start) if a[-1 - i] != b[-1 - i]), short - start)
    return short >= 5 and all(len(x) - start - end <= max(1, len(x) // 8) for x in (a, b))


def plain_line_dedup(rows: list[tuple], min_chars: int) -> dict:
    seen, result = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            own = line.strip(SPACE)
            near = len(own) >= min_chars and any(
                len(s) >= min_chars and (within_one_edit(own, s) or alike_but_for_words(own, s)) for s in seen
            )
            if not own or (own not in seen and not near):
                kept.append(line)
            if own:
                seen.append(own)
        result[doc_id] = "\n".join(kept)
    return result


def test_copied_lines_match_a_plain_search(spark):
    line = "a line of some length, number 17, that many pages share"
    edits = [line, line[1:], line + "s", line.replace("17", "18"), line.replace("17", "1 7"), line.replace("17", "99"), line[:20] + line[21:], "x" * 256, "x" * 257, "x" * 255 + "y", "abc", "abd", "abc"]
    rows = [(i, f"{e}\n\nown line {i * 7919} of document {i} {'w' * i}") for i, e in enumerate(edits)]
    got = {r.doc_id: r.text for r in drop_copied_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain_line_dedup(rows, 20)


def test_lines_with_a_few_other_words_are_copies(spark):
    words = [f"word{i}" for i in range(40)]
    edit = lambda n, at, gone, *new: " ".join([*words[:at], *new, *words[at + gone : n]])
    lines = [edit(n, 0, 0) for n in (4, 6, 17, 40)]
    lines += [edit(4, 1, 1, "x"), edit(6, 0, 1, "other"), edit(6, 5, 1), edit(6, 2, 2, "two", "others"), edit(17, 8, 2, "a", "b"), edit(17, 8, 3, "d", "e", "f")]
    lines += [edit(40, 20, 0, "five", "more", "words", "come", "here"), edit(40, 20, 0, "six", "others", "stand", "right", "between", "them"), edit(40, 35, 5), edit(40, 3, 1, "far").replace("word30", "apart")]
    rows = list(enumerate(lines))
    got = {r.doc_id: r.text for r in drop_copied_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain_line_dedup(rows, 20)
    assert [i for i in got if i > 3 and not got[i]] == [5, 6, 8, 10, 12]
    long = [" ".join(f"w{i}" if not 300 <= i < 300 + n else f"x{n}-{i}" for i in range(1000)) for n in (0, 90, 130)]
    got = {r.doc_id: r.text for r in drop_copied_lines(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).collect()}
    assert got == {0: long[0], 1: "", 2: long[2]}


def test_line_dedup_keeps_rows_and_columns_of_odd_tables(odd_docs, no_docs):
    result = drop_copied_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_lines_removed"]
    rows = result.collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in rows}
    assert texts[4] is None and texts[5] == "" and texts[8] == ""
    assert texts[3] == "" and texts[2].startswith("Fresh")
    assert drop_copied_lines(no_docs).count() == 0


def test_rows_with_one_id_lose_only_their_own_copied_lines(spark):
    copied = "this line stands in two documents"
    rows = [(1, copied)] + [(i, f"{text} begins\n{end}") for i in (None, 7) for text, end in ((f"first {i}", copied), (f"second {i}", f"unique {i}"))]
    got = drop_copied_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [copied, "first 7 begins", "first None begins", "second 7 begins\nunique 7", "second None begins\nunique None"]
    assert sorted(r.text for r in got.collect()) == sorted(expected)


@pytest.mark.parametrize("length", [5, 20])
def test_repeated_strings_match_a_plain_search(odd_docs, no_docs, length):
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    starts = defaultdict(int)
    for _, data in texts:
        for i in range(len(data) - length + 1):
            starts[data[i : i + length]] += 1
    expected = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if starts[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        expected.append((doc_id, bytes(c for c, g in zip(data, gone) if not g), len([s for s in bytes(gone).split(b"\0") if s])))
    rows = drop_repeated_strings(odd_docs, length=length).collect()
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert order([(r.doc_id, bytes(r.kept), r.n_spans) for r in rows]) == order(expected)
    assert drop_repeated_strings(no_docs, length=length).count() == 0


def test_main_text_keeps_the_article_and_drops_the_rest():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy, buy, buy now.</div>"
        "<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>text,\n here.<p>Second; one.<br>Third.</p></article>"
        "<section id=comments><p>I agree, with all of it. Truly.</p></section><footer>&copy; 2020</footer>"
    )
    assert main_text(page) == "A & B First boldtext, here. Second; one. Third."
    plain = (
        "<div id=top>Menu a b</div><div class='content'><h2>Title</h2><p>Some long text, with commas. And more of it; so it goes.</p>"
        "</div><div><a>x</a><br><a>y</a></div>"
    )
    assert main_text(plain) == "Title Some long text, with commas. And more of it; so it goes."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_main_text_stays_beside_a_long_block_and_in_lists():
    paragraph = "<p>" + "Some words of an ordinary paragraph, which ends here. " * 5 + "</p>"
    for tag in ("pre", "blockquote"):
        page = f"<body><ul><li><a>Home</a><li><a>News</a></ul><div>{paragraph * 19}<{tag}>{'Many more words, all in one block. ' * 300}</{tag}></div>"
        text = main_text(page)
        assert text.count("ordinary") == 95 and text.count("Many") == 300 and "Home" not in text
    cells = "<ul><li>salt<li>flour</ul><table><tr><td>12 g<td>500 g</table>"
    assert main_text(f"<body><div>{paragraph * 3}{cells}</div>").endswith("salt flour 12 g 500 g")


def test_main_text_stays_in_wrappers_with_telling_names():
    text = "The article itself, with a few sentences. Here is one; here is another."
    side = "<div class='sidebar'><article>Read this, too.</article></div>"
    for name in ("has-sidebar", "content-sidebar-wrap", "widget"):
        for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            assert main_text(f"<body><div class='{name}'>{inner}{side}</div><div class='menu'>Home</div>") == text


def test_main_text_of_a_table(spark):
    rows = spark.createDataFrame([("<p>x</p>",), (None,), ("<p>x</p>",)], "html string")
    assert sorted(r[0] for r in rows.select(main_text_column(rows.html)).collect()) == ["", "x", "x"]


def test_one_failing_document_does_not_condemn_its_host(spark):
    good = "These are a dozen quite ordinary words that nobody could ever object to."
    # Made up for the test: 500 hosts of one document each, a fifth of which fail; then a large host that fails as a whole.
    single = [(i, "too short" if i % 5 == 0 else f"{good} {i}", f"h{i}.example") for i in range(500)]
    large = [(1000 + i, "too short", "bad.example") for i in range(200)]
    judged = lambda rows: judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.host_rejected for r in judged(single))
    assert {r.host for r in judged(single + large) if r.host_rejected} == {"bad.example"}


ARTICLE = "<p>The river rose again last night, and the mill stood in water. Nobody was hurt.</p>" * 3
COMMENT = "<p>I remember the flood of my childhood, when we rowed to school, and all of us sang.</p>" * 9


@pytest.mark.parametrize(
    "page",
    [
        f"<body><svg class='x'/><div>{ARTICLE}</div></body>",
        f"<body><article>{ARTICLE}<div class='comments'>{COMMENT}</div></article></body>",
        f"<body><div>{ARTICLE}</div><section id='comment-list'>{COMMENT}</section></body>",
        f"<body><div>{ARTICLE}</div><div class='site-footer'><p>All rights reserved, since 1990.</p></div></body>",
        f"<body><div class='cookie-banner'><p>We use cookies, as all do.</p></div><div>{ARTICLE}</div></body>",
        f"<body><div class='has-sidebar'><div>{ARTICLE}</div></div></body>",
        f"<body><div class='content-sidebar-wrap'><article>{ARTICLE}</article></div></body>",
    ],
)
def test_the_article_stays_and_what_surrounds_it_goes(page):
    assert main_text(page) == " ".join(re.findall("<p>(.*?)</p>", ARTICLE))


def test_lines_are_trimmed_only_where_white_space_stands_at_an_end(spark):
    ends = ["", " ", "\t\r", "\x0b ", "\x0c", " "]
    lines = spark.createDataFrame([(a + middle + b,) for a in ends for b in ends for middle in ("", "é", "two words")], "line string")
    found = lines.select("line", trimmed(F.col("line")).alias("trimmed")).collect()
    assert all(row.trimmed == row.line.strip(" \t\n\x0b\x0c\r") for row in found)


def test_a_line_has_one_key_a_side_unless_a_shorter_copy_would_share_fewer_words(spark):
    lines = spark.createDataFrame([(" ".join(map(str, range(n))),) for n in range(5, 80)], "line string")
    lines = lines.withColumn("words", word_count(F.col("line")))
    shares = [shared_words(n) for n in (F.col("words"), F.col("words") - most_changed(F.col("words")))]
    keys = lines.select("words", F.size(word_half_keys(F.col("line"), F.col("words"), 1)).alias("keys"), F.size(F.array_distinct(F.array(*shares))).alias("shares"))
    rows = keys.collect()
    assert [row.words for row in rows] == list(range(5, 80))
    assert all(row["keys"] == row.shares for row in rows) and {row["keys"] for row in rows} == {1, 2}
