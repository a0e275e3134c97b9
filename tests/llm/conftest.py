import pytest

TEXTS = [  # made up for the tests
    None, "", " ", "one", "two words", "  lead and trail \n", "a\tb\nc\r\nd", "it's he'll don't 'S",
    "one two three " * 40, "one two three " * 40, "ünï cödé 🙂 Σ É é", "x" * 3000, "<|endoftext|> mid <|endoftext|>",
    "12 345 ½ !!! ---", "same text here", "same text here", "same text here",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and repeated texts; a null and a repeated id; columns with clashing names."""
    rows = [(i * 3 + 1, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id", "x", "y"), (1000, "again", None, None), (1000, "again", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, hashes string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)
