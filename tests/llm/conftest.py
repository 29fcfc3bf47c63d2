"""Small made-up documents with the oddities that corpora have."""

from __future__ import annotations

import pytest

PROSE = " ".join(f"Keeper {i} saw ship {7 * i} pass, wrote {i + 90} lines and slept." for i in range(20))

#: doc_id, text, lang, source, n_chars, and columns whose names the operations use themselves.  Invented for the tests.
ODD_ROWS = [
    (1, PROSE, "en", "a", 1, "x", 0),
    (2, PROSE + " ", "en", "a", 1, "x", 0),
    (2, PROSE + " ", "en", "a", 1, "x", 0),
    (3, PROSE.replace("slept", "stood", 1), "en", None, 1, None, 0),
    (None, PROSE, None, "a", None, "x", None),
    (4, None, "de", "b", 0, "x", 0),
    (5, "", "de", "b", 0, "x", 0),
    (6, " \n\t ", "de", "b", 3, "x", 0),
    (7, "one\u0085two three　four 😀 \x00", "fr", "c", 9, "x", 0),
    (8, "word " * 30_000, "fr", "c", 150_000, "x", 0),
    (9, "Home | About | Contact | Login\n" * 3 + PROSE, "en", "c", 9, "x", 0),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, quality int"


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
