import pytest

#: Columns of documents, and some more whose names the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, gone int, fp int"


@pytest.fixture
def make_docs(spark):
    """A table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)``."""

    def make(rows):
        filled = [(i, t, None, (more or [None])[0], None if t is None else len(t), 1, "x", 2, 3) for i, t, *more in rows]
        return spark.createDataFrame(filled, DOCS).repartition(3)

    return make
