"""The operators applied to the tables of a data folder, with the settings used in production.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.decontaminate import find_leaks
from eddy.llm.exact_search import nearest_vectors
from eddy.llm.fuzzy_lines import remove_fuzzy_lines
from eddy.llm.main_text import extract_main_text
from eddy.llm.ngram_jaccard import similar_documents
from eddy.llm.packing import pack_documents
from eddy.llm.quality import judge_quality
from eddy.llm.repeated_passages import remove_repeated_passages
from eddy.llm.toxicity import score_toxicity
from eddy.llm.url_filter import filter_urls
from eddy.llm.vector_codes import codebook_digest, encode_vectors, label_errors
from eddy.llm.warc import store_records, write_archives
from eddy.session import run_dir

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is accepted, by rule or by the character models."""
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with payload digests.

    Damaged parts are logged in the partition ``quarantined=true`` of the table of records.
    """
    archives = write_archives(_table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    return store_records(archives, run_dir(spark, "archive-records"), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(_table(spark, data_dir, "documents")).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repeats, tokeniser fit and verdict of every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def _fold() -> Column:
    """The fold of a document id, from 0 to 3; fold 2 is never learnt from."""
    return F.crc32(F.col("id").cast("string").cast("binary")) % 4


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    scored = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                            learn=_fold().isin(0, 1), calibrate=_fold() == 3)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a three-word shingle similarity of 0.9 or more."""
    return similar_documents(_table(spark, data_dir, "documents"), width=3, percent=90).withColumnRenamed("n_ngrams", "n_shingles")


def documents_without_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return remove_fuzzy_lines(_table(spark, data_dir, "documents"))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words without the passages of 20 words or more that occurred earlier."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight code bytes, with its error, its label's error and a digest of the codebooks."""
    vectors = _table(spark, data_dir, "embeddings")
    codes, books = encode_vectors(vectors)
    return label_errors(codes, vectors).withColumn("codebooks_sha256", F.lit(codebook_digest(books)))
