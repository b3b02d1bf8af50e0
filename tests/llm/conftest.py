import pytest


@pytest.fixture
def docs(spark):
    """A documents table from a list of (doc_id, text); other columns are filled in."""

    def make(rows):
        full = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
