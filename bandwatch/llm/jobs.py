"""Text corpus jobs over a folder of tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bandwatch.llm.digest_index import exact_duplicates
from bandwatch.llm.mixing import words_taken
from bandwatch.llm.near_documents import near_duplicate_documents
from bandwatch.llm.near_lines import deduplicate_lines
from bandwatch.llm.near_vectors import near_duplicate_vectors
from bandwatch.llm.packing import default_tokenizer, pack_documents
from bandwatch.llm.personal_data import find_personal_data
from bandwatch.llm.quality import resample
from bandwatch.llm.repeated_passages import remove_repeated_passages
from bandwatch.llm.simhash import edited_fingerprints
from bandwatch.llm.token_alignment import align_tokens
from bandwatch.llm.web_archives import read_archives, write_archives
from bandwatch.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and components among vectors of one label."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: 3-word shingles, similarity of 85 per cent or more."""
    return near_duplicate_documents(_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without repeated and nearly repeated lines."""
    return deduplicate_lines(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the sources to target weights takes of each document."""
    return words_taken(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier, as counts and digests."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that pass the quality filter."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of edited copies and of the neighbours."""
    return edited_fingerprints(_table(spark, tables_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives under the shared folder and read back."""
    folder = run_dir(spark, "web-archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents, _ = align_tokens(_table(spark, tables_dir, "documents"),
                                os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                os.path.join(folder, "piece_bpe_32k.model"))
    return documents


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, one of which is kept."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))
