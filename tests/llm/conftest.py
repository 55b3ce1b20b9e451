import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows: list) -> DataFrame:
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with awkward content."""
    return [None, "", " \n\t ", "one", "é ü 中文 ñ", "a a a a a a", "same line\nsame line\n\nother", "x" * 5000,
            "it's we'll 'quoted' don't 12 ½ ok?!  two  spaces \n", "same line\nsame line\n\nother", "w " * 3000]
