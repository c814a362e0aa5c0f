import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_sorted_by_id, generate_text
from tillwatch.llm.jobs import PIECE_MODEL, tokenizer_file
from tillwatch.llm.pieces import decode_pieces
from tillwatch.operators import joins
from tillwatch.session import materialize, create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Synthetic test corpus and benchmark item.
BENCHMARK_ITEM = generate_text(1000, 25)
CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(50)] + [
    generate_text(50, 200_000)
]
UNKNOWN_LANGUAGE_TEXTS = [None, "", "12 34", "текст на совсем другом языке"]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[1].upper(), f"{CLEAN_TEXTS[50]} kato"]
CONTAMINATED_TEXTS = [
    f"{generate_text(70, 60)} {BENCHMARK_ITEM} {generate_text(71, 60)}"
]


@pytest.fixture
def corpus(spark, tmp_path):
    texts = CLEAN_TEXTS + CONTAMINATED_TEXTS + DUPLICATE_TEXTS + UNKNOWN_LANGUAGE_TEXTS
    rows = [
        (
            n,
            text,
            None if text in UNKNOWN_LANGUAGE_TEXTS else "aa",
            None,
            len(text or ""),
        )
        for n, text in enumerate(texts)
    ]
    create_small_df(spark, rows + rows[2:4], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_output_decodes_to_only_clean_documents(spark, corpus):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus), tokenizer_file(PIECE_MODEL)
    )
    assert collect_sorted_by_id(decoded_df) == list(enumerate(CLEAN_TEXTS))


def test_stages_drop_expected_rows_and_preserve_schema_without_broadcast(
    spark, corpus, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", -1)
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("doc", "row_key", "listed", "rejected", "kept", "root", "a.b")
    }
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns(
        conflicting_columns
    )
    expected_dtypes = docs.dtypes
    id_counts = [
        len(CLEAN_TEXTS + CONTAMINATED_TEXTS + DUPLICATE_TEXTS),
        len(CLEAN_TEXTS + CONTAMINATED_TEXTS),
        len(CLEAN_TEXTS),
    ]
    for (_, stage), id_count, duplicate_ids in zip(
        corpus_pipeline.STAGES, id_counts, [[2, 3], [], []]
    ):
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == expected_dtypes
        assert [row.doc_id for row in collect_sorted_by_id(docs)] == sorted(
            [*range(id_count), *duplicate_ids]
        )


def test_all_stages_handle_empty_corpus(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_small_df(spark, [], SCHEMA), corpus).isEmpty()
