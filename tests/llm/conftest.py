from __future__ import annotations

import pytest

#: Made-up texts: null, empty, blank, repeated, in several scripts, very long,
#: and with an end-of-text string.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "The same few words, told twice over in one short text.",
    "The same few words, told twice over in one short text.",
    "Größe, élan y corazón — 東京 🙂",
    "a<|endoftext|>b </s>",
    "word gap " * 30_000,
    "x" * 50_000,
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string, row int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts in a table with columns named like those that operators add."""
    rows = [(i, t, None, "ab"[i % 2] if i % 3 else None, None, 7, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
