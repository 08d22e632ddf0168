"""The whole corpus pipeline over odd and empty tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data


def test_odd_documents_become_sequences(spark, tmp_path):
    docs = spark.read.parquet(f"{data('odd')}/documents.parquet").limit(150)
    # Repeated rows, null and empty texts, and a column named like one that a stage makes.
    extra = docs.limit(1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(docs.schema, (10**6, "", None, None, None))])
    table = docs.unionByName(docs.limit(20)).unionByName(extra).withColumn("component_id", F.lit("mine"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data('odd')}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(found["doc_id"].dropna()) <= {r.doc_id for r in table.select("doc_id").collect()}
    assert found["doc_id"].nunique() > 50
    taken = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (taken["length"].sum() <= 2048).all()
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in taken)


def test_no_documents(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data('odd')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
