"""The jobs of this subpackage: each takes (spark, base_dir) and reads `<base_dir>/<table>.parquet`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bpe import encode_texts
from gridlens.llm.byte_bpe import encode_bytes
from gridlens.llm.jaccard import similar_documents
from gridlens.llm.licenses import scan_licenses
from gridlens.llm.mixing import mix_sources
from gridlens.llm.passages import remove_repeated_passages
from gridlens.llm.quality import judge_quality
from gridlens.llm.url_filter import judge_urls
from gridlens.llm.vectors import near_vectors
from gridlens.llm.warc import archive_pages, archived_pages
from gridlens.llm.whitening import whiten
from gridlens.session import checkpoint_dir
from gridlens.sources.tables import parquet_scan, table_path


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return parquet_scan(spark, table_path(base_dir, table))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    judged = judge_quality(read(spark, base_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"measures.{c}") for c in counts), "base_failed", "kept")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices found in every document."""
    return scan_licenses(read(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = judge_urls(read(spark, base_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(read(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages that occur more than once are removed."""
    cut = remove_repeated_passages(read(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read(spark, base_dir, "documents").select("doc_id", "text"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, decoded=True, keep_text=False)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every page in the shared folder and reads the archives back."""
    folder = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    archive_pages(read(spark, base_dir, "pages"), folder)
    return archived_pages(spark, folder)


def vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near duplicates every vector has, and the group it belongs to."""
    return near_vectors(read(spark, base_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, scaled to variance one."""
    found = whiten(read(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    encoded = encode_bytes(read(spark, base_dir, "documents").select("doc_id", "text"), decoded=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
