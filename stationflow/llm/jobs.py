"""The corpus jobs: each applies one operator to a whole table of a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.decontamination import with_leaks
from stationflow.llm.main_text import extract_main_text
from stationflow.llm.pieces import encoded
from stationflow.llm.quality_model import QualityModel, fit_quality
from stationflow.llm.quality_rules import judge_quality
from stationflow.llm.simhash import near_duplicates
from stationflow.llm.token_counts import count_tokens
from stationflow.llm.training_order import read_order, write_shards
from stationflow.llm.url_filter import ALLOW, BLOCK, Rule, declared_links, judge_urls
from stationflow.llm.vector_forest import near_duplicate_vectors
from stationflow.llm.warc import RECORD_ID, bundle_pages, read_bundles
from stationflow.session import scratch_path

BATCH_ROWS = 500
#: Longest text, in tokens, that fits the context of the models the corpus is for.
CONTEXT_TOKENS = 4096
#: Least probability of a good text.
GOOD = 0.7
#: Least cosine of two embeddings that say the same.
SAME = 0.93
URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def bound_batches(spark: SparkSession) -> None:
    """Makes the session hand texts to Python in small batches: ten thousand long ones may outgrow a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the folder that the variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_file("piece_bpe_32k.model"), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return near_duplicates(table(spark, tables, "documents"))


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and the verdict of the rules."""
    judged = judge_quality(table(spark, tables, "documents").select("doc_id", "text", "lang"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its aliases."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    judged = judge_urls(pages.select("page_id", "url"), declared_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page in seekable bundles, reads them back and returns what each record holds."""
    folder = scratch_path(spark, "bundles")
    bundle_pages(table(spark, tables, "pages")).write.option("compression", "none").parquet(folder)
    records = read_bundles(spark.read.parquet(folder))

    def page(record: str) -> Column:
        return F.expr(f"try_cast(substring({record}, {len(RECORD_ID) + 1}) as bigint)")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that documents hold: a row per document and item."""
    found = with_leaks(table(spark, tables, "documents").select("doc_id", "text"), table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.containment"
    )


def held_out(key: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is good, by a model of the labelled ones."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    score = quality_model(documents, table(spark, tables, "labels")).score(F.col("text"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every document's token sequences in training order and returns where each one stands."""
    folder = scratch_path(spark, "shards")
    write_shards(table(spark, tables, "documents"), folder, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return read_order(spark.read.parquet(folder)).withColumnRenamed("key", "doc_id")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return documents.select("doc_id", encoded(F.col("text"), model).alias("pieces")).select("doc_id", "pieces.*")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's near-duplicates of the same label: their number and the group's first one."""
    return near_duplicate_vectors(table(spark, tables, "embeddings"), SAME)
