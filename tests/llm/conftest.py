"""Small documents with everything that real ones may hold."""

import pytest

#: Made up for the tests: columns that also occur inside the operators.
ODD_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row int, word string, key string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    prose = "the cat of the house sat on the mat and saw that it was good for all of us " * 3
    rows = [(1, prose, "en", "a"), (2, prose, "en", "a"), (2, prose, "en", "a"), (3, None, None, None), (4, "", "en", "b"),
            (5, " \t\n ", "de", "b"), (None, "x", "en", None), (6, "é😀 ▁   <b>&amp;</b>\r\n\x00", "fr", "c"),
            (7, "a" * 5000, "en", "c"), (8, "word " * 30_000, "en", "a"), (9, prose.replace(" ", "\n"), "xx", "b")]
    return spark.createDataFrame([(*r, None, "i", 1, "w", "k") for r in rows], ODD_COLUMNS)
