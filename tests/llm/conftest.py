import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    Document,
    make_edge_case_corpus,
    make_documents_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def corpus() -> list[Document]:
    return make_edge_case_corpus()


@pytest.fixture(scope="session")
def docs(spark, corpus, tmp_path_factory) -> DataFrame:
    """The edge-case corpus, with extra columns whose names collide with those used by the operators."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_clashing_columns(make_documents_df(spark, corpus)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])
