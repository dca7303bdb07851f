"""Prepares the documents of a table folder for training: rates, filters, deduplicates, decontaminates and encodes.

Each stage takes the documents that its predecessor kept and returns them with the same columns; the last one adds
their piece ids. ``run`` stores every stage's result below the checkpoint folder, so a lost executor costs a stage's
task and never a repetition of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.decontamination import with_leaks
from stationflow.llm.jobs import GOOD, bound_batches, quality_model, table, tokenizer_file
from stationflow.llm.pieces import encoded
from stationflow.llm.quality_rules import judge_quality
from stationflow.llm.simhash import one_of_each
from stationflow.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= GOOD)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    bound_batches(spark)
    return one_of_each(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return with_leaks(docs, table(spark, sf_dir, "benchmark")).where("size(leaks) = 0").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    bound_batches(spark)
    return docs.withColumn("piece_ids", encoded(F.col("text"), tokenizer_file("piece_bpe_32k.model"))["piece_ids"])


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
