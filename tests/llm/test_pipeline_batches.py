"""How many documents the corpus pipeline hands to a Python worker at once."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def _batch_sizes(docs, *_, **__):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])
    return docs.mapInArrow(run, "n long")


def test_workers_get_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.packing, "pack_documents", _batch_sizes)
    monkeypatch.setattr(corpus_pipeline.queries, "vocabulary", lambda name: name)
    own = spark.newSession()
    docs = own.range(5000).coalesce(1).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    sizes = [row.n for row in dict(corpus_pipeline.STAGES)["packing"](own, docs, "").collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000
