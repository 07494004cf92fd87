import pytest

from tests.conftest import data_folder

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_documents_and_decodes_them(spark):
    folder = data_folder("odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[: len(documents.columns)] == documents.columns
    assert 0.7 * documents.count() < out.count() < documents.count()
    assert out.where("not exact or n_tokens = 0").isEmpty()
