import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or full rows."""

    def make(rows):
        full = [r if len(r) == 5 else (r[0], r[1], "en", "web", len(r[1]) if r[1] is not None else None) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """NULLs in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    from pyspark.sql import functions as F
    words = " ".join(f"word{i % 977}" for i in range(30_000))
    docs = make_docs([
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words), (6, words), (7, "x" * 200_000),
        (None, "a text without a number"), (None, None, None, None, None),
        (9, "the same row twice", "en", None, 18), (9, "the same row twice", "en", None, 18)])
    names = ["row", "size", "kept", "fingerprint", "uses", "group", "id", "spans", "pattern", "stratum", "n_words"]
    return docs.withColumns({n: F.lit("mine") for n in names})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
