"""Clean a corpus of documents and turn it into token ids, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes each stage's result to the shared checkpoint folder and reads it
back, so that a lost executor costs one stage's tasks, not the whole chain.

Ids may repeat or be null. The first stage therefore gives every row a key of
its own (``ROW``), which is written with its result; later stages tell rows
apart by it, and the last one drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.llm import bpe, decontamination, jaccard_join, language_id, secrets_scan
from benchlens.session import fresh_dir
from benchlens.sources.tables import read_table

#: The column that holds each row's own key between the first and the last stage.
ROW = "row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters; ``lang`` becomes the language that the text is written in.

    Adds the row keys.
    """
    model = language_id.train(docs.select("doc_id", "lang", "text"))
    known = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near duplicates (five words, similarity 0.8).

    It is the row with the smallest id; rows without id are kept only where no row of the group has one.
    """
    groups = jaccard_join.near_duplicates(docs, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return docs.join(kept.select(ROW), ROW).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    leaks = decontamination.find_leaks(docs.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secrets_scan.mask_secrets(docs, doc_id=ROW)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, without its text."""
    return bpe.encode_texts(docs, bpe.tokenizer_spec()).drop("text", ROW).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", hide_secrets),
    ("tokenization", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the last one's rows."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
