from corpus_pipeline import STAGES, run
from tests.conftest import data_dir


def test_stages_filter_and_pack(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.toArrow())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert all(a > b for a, b in zip(counts, counts[1:], strict=False))
    assert counts[-1] > 0.7 * counts[0]
    assert run(spark, folder).select("doc_id").distinct().count() == counts[-1]
