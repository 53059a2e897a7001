import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, row string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, repeated rows and columns
    whose names an operator might use itself."""
    rows = [
        (1, "the red fox runs over the hill", "en", "a", 30, "s", "x", "r"),
        (1, "the red fox runs over the hill", "en", "a", 30, "s", "x", "r"),
        (2, "", "en", "b", 0, None, None, None),
        (3, None, None, None, None, None, None, None),
        (None, "no id at all here", "en", "a", 17, "s", "x", "r"),
        (4, "?! ... \t\n", None, "", 9, "s", "x", "r"),
        (5, "wort " * 30_000, "de", "b", 150_000, "s", "x", "r"),
        (6, "Ünïcödé 漢字 🙂 café", "fr", "c", 20, "s", "x", "r"),
    ]
    return spark.createDataFrame(rows, SCHEMA)
