"""Jobs that run the operators with production settings over a directory of ``<table>.parquet`` tables.

Jobs that train a model can save it to the ``save_to`` directory. Passing that directory as ``model`` skips training.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.context_tree import score_by_model, score_texts
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.embedding_dedup import find_similar_vectors
from tillwatch.llm.language_id import identify_by_model, identify_languages
from tillwatch.llm.pieces import encode_texts
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_by_model,
    classify_urls,
)
from tillwatch.session import new_checkpoint_path

SHARDS = 24
TOKEN_LIMIT = 1024
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the local directory in ``$TOKENIZER_DIR``."""
    return (
        f"{tokenizer_dir}/{name}"
        if tokenizer_dir
        else f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


def held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds as held out, using only a hash of the id. Null ids are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 2, F.lit(True)
    ).alias("held_out")


def context_tree_scores(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score every document by context-tree weighting, training on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    if model:
        return score_by_model(docs, model)
    return score_texts(
        docs, ~held_out(7), keep=["doc_id", held_out(7)], save_to=save_to
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, map_folder: str | None = None
) -> DataFrame:
    """Assign every document to one of 24 shards of nearly equal byte size; ``slot`` is its position in the shard."""
    checksum = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    map_folder = map_folder or new_checkpoint_path(spark, "slot-map")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"),
        map_folder,
        SHARDS,
        keep=["doc_id", checksum],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's BPE tokens and flag documents that exceed the 1,024-token context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Allow or block every page by the URL rules or, if none matches, by similarity to the URLs they label."""
    pages = read_table(spark, data_dir, "pages")
    return (
        classify_by_model(pages, model, URL_RULES)
        if model
        else classify_urls(pages, URL_RULES, save_to=save_to)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's word-level 10-gram overlap with the benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they decode back to the original text."""
    return encode_texts(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Predict every document's language, training on the labels from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    if model:
        return identify_by_model(docs, model)
    return identify_languages(
        docs,
        F.when(~held_out(4), F.col("lang")),
        keep=["doc_id", held_out(4)],
        save_to=save_to,
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9 and flag the one to keep in each cluster."""
    components = find_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
