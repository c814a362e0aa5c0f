"""Contract tests for every operator: empty input, null and duplicate ids, and column name conflicts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import tokenize_words
from tillwatch.llm.arrays import SortedHashIndex, rebatch_by_group
from tillwatch.llm.context_tree import score_texts
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.embedding_dedup import find_similar_vectors
from tillwatch.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, URL_RULES, tokenizer_file
from tillwatch.llm.language_id import identify_languages
from tillwatch.llm.pieces import encode_texts
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.llm.texts import split_words
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.url_filter import classify_urls
from tillwatch.session import new_checkpoint_path, create_small_df

SCHEMA = "doc_id bigint, text string, lang string, embedding array<float>"
ROWS = [(1, "http://example.net/ one", "aa", [1.0])] * 2 + [
    (None, "two", None, [2.0]),
    (None, None, "bb", None),
]
CONFLICTING_COLUMNS = "kept id key row node label size score shard verdict n_tokens n_hit n_pieces component_id".split()

OPERATORS = {
    "context_tree": score_texts,
    "sharding": lambda df, keep: assign_shards(
        df, new_checkpoint_path(df.sparkSession, "map"), 3, keep=keep
    ),
    "token_counts": lambda df, keep: count_tokens(
        df, tokenizer_file(BYTE_TOKENIZER), keep=keep
    ),
    "url_filter": lambda df, keep: classify_urls(df, URL_RULES, url="text", keep=keep),
    "decontamination": lambda df, keep: find_contamination(
        df, df, item_id="doc_id", keep=keep
    ),
    "simhash": find_near_duplicates,
    "pieces": lambda df, keep: encode_texts(df, tokenizer_file(PIECE_MODEL), keep=keep),
    "language_id": identify_languages,
    "embedding_dedup": lambda df, keep: find_similar_vectors(df, "doc_id", keep=keep),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name](create_small_df(spark, [], SCHEMA), keep=["doc_id"]).collect()
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_overwrites_conflicting_columns(spark, name):
    df = create_small_df(spark, ROWS, SCHEMA).withColumns(
        {column: F.lit("mine") for column in [*CONFLICTING_COLUMNS, "a.b"]}
    )
    result_df = OPERATORS[name](
        df, keep=["doc_id", "text", "`a.b`", *CONFLICTING_COLUMNS]
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in ROWS
    )
    assert {(row["a.b"], row.kept, row.id, row.node, row.label) for row in rows} == {
        ("mine",) * 5
    }
    assert any(rows[0][column] != "mine" for column in CONFLICTING_COLUMNS)


@given(st.lists(st.text(" \t\nAb\x00é", max_size=8), min_size=1, max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts], pa.binary())[1:])
    actual = [word.decode().removesuffix(" ") for word in words.strings().to_pylist()]
    assert actual == [word for text in texts for word in tokenize_words(text)]
    assert list(np.diff(words.text_bounds)) == [
        len(tokenize_words(text)) for text in texts
    ]


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_hash_index_matches_linear_search(hashes, extra_queries):
    hashes = sorted(hashes)
    queries = [*hashes, *extra_queries, 0, 2**64 - 1]
    indices = SortedHashIndex(np.array(hashes, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    assert list(indices) == [
        hashes.index(value) if value in hashes else len(hashes) for value in queries
    ]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    chunks = [chunk["key"].to_pylist() for chunk in rebatch_by_group(batches, "key")]
    assert sum(chunks, []) == sorted(keys) and all(chunks)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
