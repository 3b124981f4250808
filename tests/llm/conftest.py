import pytest
from pyspark.sql import DataFrame

#: Made up for the tests: nulls, blanks, repeats, control strings and a very long text.
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [None, "", " \t\n", "One word", "word", PASSAGE, f"before {PASSAGE} after", f"{PASSAGE} {PASSAGE}", LONG,
         LONG + " end", "na " * 80, "the cat and the dog\n" * 12, "Łódź <|endoftext|> ÉCOLE'S 12 </turn> ### x\\",
         " ".join(f"only{i}" for i in range(40)), " ".join(f"only{i}" for i in range(40)).upper(), "### *** %%% $$$ " * 20]


@pytest.fixture(scope="session")
def docs(spark) -> DataFrame:
    """Odd documents with ids, two sources, a null source and columns whose names clash with results."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 2}", i, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string")


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return docs.limit(0)
