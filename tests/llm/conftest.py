from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: NULLs, empty, long and repeated texts, shared lines and clashing column names."""
    a = "the quick brown fox jumps over the lazy dog and runs far away from the old barn tonight"
    b = "ein kleiner Hund läuft über die Straße und sucht seinen Ball hinter dem großen Haus"
    shared = "This long line stands in many documents and should be kept only once."
    texts = [
        (1, f"{a}\n{shared}\n{b}", "en", "s1"),
        (2, f"{shared}\nFresh words that occur nowhere else at all, honestly.", "en", None),
        (3, f"{shared[:-1]}!\n{b}", "de", "s1"),
        (4, None, None, "s2"),
        (5, "", "en", "s2"),
        (6, " \t\n\n", None, None),
        (7, f"{a} tonight\nshort", "en", "s3"),
        (8, f"{a} tonight\nshort", "en", "s3"),
        (8, f"{a} tonight\nshort", "en", "s3"),
        (9, "one two three four five " * 400 + "\nfox", "en", "s1"),
        (10, "éàü 漢字 🙂 <|endoftext|> it's 123 $$$", "fr", "s2"),
        (None, "a row without an id keeps its text in the end", "en", "s1"),
    ]
    rows = [(*t, "x", -1, "y") for t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, line string, size int, host string"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
