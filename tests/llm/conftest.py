import pytest

# Made-up texts: rows with NULLs, repeats, ties, very long and very short texts.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, size long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (or (id, text) pairs), with extra columns whose names operators use themselves."""
    def make(*texts):
        rows = [text if isinstance(text, tuple) else (at, text) for at, text in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 1 else None, len(t or ""), 9.0, -1) for i, t in rows], DOCS)
    return make
