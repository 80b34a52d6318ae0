import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, place string, _metadata string"


@pytest.fixture
def docs(spark):
    """Builds documents from (doc_id, text, source), with further columns whose names could clash."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", s, None if t is None else len(t), "x", "y", "z") for i, t, s in rows], SCHEMA)

    return build
