"""From raw documents to token ids: filter, drop near copies, cut repeated passages, mix and encode.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written as Parquet in the
shared folder of `spark.checkpoint.dir` and read again for the next one. All stages but the last return
the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bpe import encode_texts
from gridlens.llm.jaccard import similar_documents
from gridlens.llm.mixing import mix_sources, take_copies
from gridlens.llm.passages import remove_repeated_passages
from gridlens.llm.quality import judge_quality
from gridlens.session import checkpoint_dir
from gridlens.sources.tables import parquet_scan, table_path


def keep_prose(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every group of near copies, one row: the one with the smallest id, or without one if none has any.

    Rows are compared under numbers of their own, because ids can be missing or occur more than once.
    """
    folder = f"{checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = parquet_scan(spark, folder)
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without long passages that occur more than once; others keep their text as it is."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as its source's target asks."""
    return take_copies(mix_sources(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs.drop("n_chars"), decoded=True, keep_text=False)


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under `base_dir`."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = parquet_scan(spark, table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = parquet_scan(spark, f"{folder}/{number}")
    return docs
