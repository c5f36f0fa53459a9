"""Corpus queries with production settings for the `documents`, `pages` and `benchmark` tables."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.capture_index import build_capture_index
from tillflow.llm.decontamination import find_benchmark_matches
from tillflow.llm.exact import exact_copies
from tillflow.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tillflow.llm.lines import remove_similar_lines
from tillflow.llm.packing import pack_pieces
from tillflow.llm.sharding import assign_shards, build_duplicate_edges
from tillflow.llm.simhash import find_near_duplicates
from tillflow.llm.substrings import remove_repeats
from tillflow.llm.tables import select_texts
from tillflow.llm.tokens import tokenize_into_pieces
from tillflow.llm.urls import classify_urls
from tillflow.llm.warc import read_archives, resolve_revisits, write_archives
from tillflow.operators.staging import scratch_path
from tillflow.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096
SHARDS = 16

URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with a checksum.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id=END_ID, max_length=SEQUENCE_LENGTH, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, returning one row per piece."""
    return packed_pieces(read_corpus_table(spark, data_dir))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return remove_similar_lines(read_corpus_table(spark, data_dir))


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_copies(read_corpus_table(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating exact duplicates."""
    docs = read_corpus_table(spark, data_dir)
    metadata = select_texts(docs).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    sharded = assign_shards(metadata, build_duplicate_edges(docs), SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def dedupe_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a cleaned-text hash."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and index their captures by URL."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    index = resolve_revisits(
        build_capture_index(read_archives(spark, path, payloads=False))
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "position", "capture_no")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(docs, train_corpus_language_model(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("shares").alias("n_languages"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    ).drop("url")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, paired with the matching benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(read_corpus_table(spark, data_dir), benchmark)
