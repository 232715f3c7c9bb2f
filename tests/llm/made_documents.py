import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def docs_of(spark: SparkSession):
    """Build a documents table from (doc_id, text) pairs made up for a test, with columns whose names clash with outputs."""

    def build(rows):
        full = [(i, t, "en", f"src{k % 2}", None if t is None else len(t), "x") for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string")

    return build
