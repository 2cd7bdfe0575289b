import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with nulls, empty and odd texts, repeats, and columns with misleading names."""
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \n ", "one", "a  b\t c", "ÉÀ ü 日本", passage, passage, passage + " end", "x " * 4000, "a" * 30_000, "Line one\nLine one\nLine two\n"]
    names = ["doc_id", "text", "lang", "source", "f", "key", "row", "label"]
    rows = [(i, t, "en" if i % 2 else None, [None, "s", "t"][i % 3], *["odd"] * 4) for i, t in enumerate(texts)]
    schema = StructType([StructField(n, LongType() if n == "doc_id" else StringType()) for n in names])
    return spark.createDataFrame([*rows, rows[6]], schema)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
