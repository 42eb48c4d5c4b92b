import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows."""

    def build(rows):
        full = [
            (r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows
        ]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture(params=["sf0.01", "odd"])
def corpus(request):
    """Folders of tables: plain ones, and ones with nulls and repeated rows if present."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    return folder
