import pytest

# Made-up texts: nulls, empty and blank ones, repeats, near repeats and a very long one.
TEXTS = [
    None, "", " \t\n", "one", "one", "One two three", "a b c d e f g h", "a b c d e f g h", "x" * 50_000,
    "word " * 30_000, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(3, 200)), "é ß 漢字 😀 end",
]


@pytest.fixture(scope="session")
def mixed(spark):
    """Odd documents whose extra columns carry names that the operators use themselves."""
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", None, "a"][i % 3], i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, kept string")


@pytest.fixture(scope="session")
def nothing(mixed):
    return mixed.limit(0)


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")
