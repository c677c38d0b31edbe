"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before has
kept; every stage but the last returns documents with the columns they came with.  Run it with
``run(spark, tables_dir)``, where ``tables_dir`` holds documents, labels and benchmark, and
TOKENIZER_DIR names the folder of the tokenizer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import decontamination, jobs, packing, quality, secrets, similarity
from autoledger.operators.keys import ensure_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents unlike the labelled good ones."""
    return quality.resample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops all near copies of a document but the one with the smallest id."""
    return similarity.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces the secrets in texts by a mark; ``n_chars`` follows."""
    clean = secrets.redact(secrets.find_secrets(docs))
    length = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    return clean.withColumn("n_chars", length).select(docs.columns) if "n_chars" in docs.columns else clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the documents' tokens into pieces and gives each its place in a sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that stay; stages are stored in the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
