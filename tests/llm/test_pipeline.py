"""All stages of the corpus pipeline together, on documents with nulls, repeated rows and copies."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_odd_documents_go_through_all_stages(spark, sf_small, scratch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    clean = docs.join(spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id", "left_semi").orderBy(F.desc("n_chars"))
    copied = clean.first()
    odd = docs.limit(4).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    copies = clean.limit(1).withColumn("doc_id", F.explode(F.array(*[F.lit(10**6 + i) for i in range(5)])))
    docs.unionByName(odd).unionByName(copies).unionByName(docs.limit(5)).withColumn("set", F.lit("x")).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert copied.doc_id in kept
    assert not kept & set(range(10**6, 10**6 + 5))
    assert len(kept) > 0.3 * docs.count()

    empty = os.path.join(scratch, "empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
