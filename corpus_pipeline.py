"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination and tokenization.

Each stage takes the Spark session, the full output of the previous stage, and the table directory.
All but the last only filter rows, preserving any extra columns. Texts are never truncated, duplicate
rows are kept or dropped together until deduplication picks one, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jobs import PIECE_MODEL, read_table, tokenizer_file
from tillwatch.llm.language_id import drop_rejected
from tillwatch.llm.pieces import encode_texts
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language learned from rows with a ``lang`` label."""
    return drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, the one with the smallest id, from each group of exact or near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` for each row. Null texts yield no pieces."""
    return encode_texts(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
