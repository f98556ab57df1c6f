import pytest


@pytest.fixture()
def rows(spark):
    """Builds documents from texts, with a column that a careless join would mix up."""
    def make(texts, **more):
        n = len(texts)
        columns = {"doc_id": list(range(n)), "text": texts, "lang": ["en"] * n, "source": ["s"] * n, "key": ["x"] * n} | more
        return spark.createDataFrame(list(zip(*columns.values())), "doc_id long, text string, lang string, source string, key string")
    return make
