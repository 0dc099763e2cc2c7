"""Prepare a corpus for training a language model: five stages over the documents table.

Each stage takes (spark, docs, data_dir) and returns what it leaves of ``docs``.
``run`` applies them in turn and writes each stage's result as Parquet below the
checkpoint folder, so a later stage never repeats the work of an earlier one.

All stages take an empty table, and leave it empty.  Null texts count as empty, and
further columns are kept, whatever their names.  A document without an id is a document
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.contamination import find_contamination
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import without_near_duplicates
from tallyhouse.llm.repeated_text import remove_repeats
from tallyhouse.llm.toxicity import fit_toxicity, toxicity_score
from tallyhouse.llm.words import use_small_batches
from tallyhouse.session import fresh_state_path
from tallyhouse.sources.tables import with_storage_order


def _apart(docs: DataFrame) -> DataFrame:
    """The id and text, and all other columns in one, where an operator's own columns can't clash with them."""
    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Back to the columns of ``docs``."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_rest").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.  Each repeated row is judged alone, as copies score the same."""
    use_small_batches(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.withColumn("_toxicity", toxicity_score(F.col("text"), model)).where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies, that with the least id; of repeated rows, one stays."""
    return _together(without_near_duplicates(_apart(docs)), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere out of the texts; characters cut in half go too.  No document is dropped."""
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string"))
    cut = _together(remove_repeats(_apart(docs)).withColumn("text", text), docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark; those without words stay."""
    found = find_contamination(_apart(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _together(found.where("not contaminated"), docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a mix of the sources by weight takes, with the number of words ``taken``, repeats counted.

    Adds ``size`` and ``target`` too; input columns of these names are replaced.
    Repeated rows are separate documents, and each comes out at most once.
    """
    results = ["size", "target", "taken"]
    docs = with_storage_order(docs.drop(*[c for c in docs.columns if c.lower() in results]), "_row")
    taken = mix_sources(docs.select("_row", "doc_id", "text", "source"), identity=("doc_id", "text", "source")).where("taken > 0")
    return docs.join(taken.select("_row", *results), "_row").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_state_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
