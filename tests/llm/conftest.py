import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, empty and repeated texts, repeated rows and an extra column named like a result."""
    rows = [(1, None, "a"), (2, "", "b"), (3, "one two three four five six", "c"), (3, "one two three four five six", "c"),
            (4, "one two three four five six", None), (5, "x" * 5000, "d"), (6, "word " * 30_000, "e"), (7, "  \n\t ", "f")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")
