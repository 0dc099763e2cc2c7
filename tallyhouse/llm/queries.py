"""The corpus queries: each applies one operator, with its usual parameters, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.contamination import find_contamination
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import near_duplicates as group_near_duplicates
from tallyhouse.llm.page_text import main_text
from tallyhouse.llm.quality import fit_quality, quality_score
from tallyhouse.llm.repeated_text import remove_repeats
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import fit_toxicity, toxicity_score
from tallyhouse.session import fresh_state_path


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "hit_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is.  A fifth of the labels, by document id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    score = toxicity_score(F.col("text"), fit_toxicity(docs, labels))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to, named by its least document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is.  A third of the labels, by document id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    score = quality_score(F.col("text"), fit_quality(docs, labels))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat anywhere in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the documents, write their token ids to binary files, and describe each document as the files hold it.

    Without ``tokenizer_file``, takes ``word_bpe_49k.json`` from the folder in the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    folder = fresh_state_path(spark, "token_ids")
    tokenizer_file = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    write_token_files(docs, folder, tokenizer_file, end_id=1, word_by_word=True)
    return read_token_files(spark, folder).select(
        F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
