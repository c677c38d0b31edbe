"""Ready-to-run jobs over a folder of corpus tables: (spark, tables_dir) to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import decontamination, language, neighbours, packing, phrases, quality, repeats, secrets, similarity, whitening


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the long stretches that occur more than once."""
    return repeats.remove_repeats(_read(spark, tables_dir, "documents"), with_text=False)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages that an earlier one has."""
    return phrases.remove_repeats(_read(spark, tables_dir, "documents"), with_text=False)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_path())


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its secrets by kind and where they lie."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["rank"] < 3)
    count = lambda rank: F.size(F.filter("secret_spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("secret_spans")).alias("spans"),
    )


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn by their likeness to labelled good ones, with their weights."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.resample(docs, _read(spark, tables_dir, "labels")).select("doc_id", "log_weight", "draw")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in a document."""
    return decontamination.find_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "benchmark"))


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return similarity.link_documents(_read(spark, tables_dir, "documents"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_read(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    network = language.learn(docs, ~held_out)
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), network).select("doc_id", "held_out", "lang_pred", "score")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first sixteen whitened components."""
    return whitening.whiten(_read(spark, tables_dir, "embeddings"))
