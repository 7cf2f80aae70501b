import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (text, source) pairs."""

    def build(texts, first_id=0):
        rows = []
        for i, x in enumerate(texts):
            text, source = x if isinstance(x, tuple) else (x, f"s{i % 3}")
            rows.append((first_id + i, text, "en", source, len(text or "")))
        return spark.createDataFrame(rows, DOCUMENT)

    return build
