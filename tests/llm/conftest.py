import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows, with a column the operators don't know."""

    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "a", len(r[1] or ""), 7) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, n_chars long, size int")

    return build
