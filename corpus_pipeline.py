"""Five-stage pipeline that turns raw documents into packed training sequences.

Filter stages return the retained rows unchanged, with all their columns. The first stage drops
null, empty and blank texts, and the second deduplicates repeated rows. A null `lang` only excludes
a document from language model training. Texts are never truncated, and empty input produces empty
output. See the operator docstrings for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.exact import drop_exact_duplicates
from tillflow.llm.language import drop_unknown_languages
from tillflow.llm.plans.queries import (
    train_corpus_language_model,
    packed_pieces,
    read_corpus_table,
)
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.llm.tables import materialize_document_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are mostly outside the labelled languages."""
    return drop_unknown_languages(docs, train_corpus_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the last of each group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 4096-token sequence."""
    return packed_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize_document_scan(stage(spark, docs, sf_dir), name)
    return docs
